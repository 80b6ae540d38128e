"""Publishing transactions to the topic, keyed by account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.operators.lake import to_messages
from ledgerwatch.sources.topic import DEFAULT_TOPIC

# Leader-only acknowledgement, as the producer is configured.
ACKS = "1"


def publish(tx: DataFrame, brokers: str, topic: str = DEFAULT_TOPIC, options: dict[str, str] | None = None) -> None:
    """Write transactions to ``topic`` as keyed JSON messages (batch).

    Messages with the same account share a key and so a topic partition.
    Needs the ``spark-sql-kafka`` package on the classpath.
    """
    writer = (
        to_messages(tx).write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .option("kafka.acks", ACKS)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def publish_stream(tx: DataFrame, brokers: str, checkpoint: str, topic: str = DEFAULT_TOPIC) -> StreamingQuery:
    """The streaming form of :func:`publish`, with its own checkpoint."""
    return (
        to_messages(tx).writeStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .option("kafka.acks", ACKS)
        .option("checkpointLocation", checkpoint)
        .start()
    )
