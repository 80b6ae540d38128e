"""Streaming copies of the topic: raw bronze, typed lake, per-partition accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.functions.instants import hour_parts
from ledgerwatch.operators.decode import accepted
from ledgerwatch.schemas import LAKE_PARTITIONS
from ledgerwatch.sinks import commit
from ledgerwatch.sinks.lake import spread_over_hours
from ledgerwatch.streaming.detector import decoded_stream
from ledgerwatch.streaming.runner import batch_name, count_metric


def bronze_query(messages: DataFrame, path: str, checkpoint: str, name: str = "bronze") -> StreamingQuery:
    """Copy raw messages, bytes untouched, into Parquet partitioned by UTC arrival date.

    The file sink and the checkpoint make the copy exactly-once across stops
    and restarts: a file is visible only once its batch is committed.
    """
    rows = count_metric(messages, "messages_read").select(
        "partition", "offset", "key", "value",
        F.col("timestamp").alias("arrival"),
        F.to_date("timestamp").alias("arrival_date"),
    )
    return (
        rows.writeStream.format("parquet")
        .partitionBy("arrival_date")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .start()
    )


def lake_rows_query(messages: DataFrame, path: str, checkpoint: str, name: str = "topic-lake",
                    writers: int | None = None) -> StreamingQuery:
    """Decode and write each accepted message once into the lake, by hour of arrival.

    Each micro-batch spreads its rows over ``writers`` tasks across the hours
    it holds (default: the session's shuffle partitions) and is published
    through a commit marker named after the batch, so a replayed batch adds
    nothing twice.
    """
    spark = messages.sparkSession
    tx = accepted(decoded_stream(messages, "quarantine"))
    rows = tx.select(
        "transaction_id", "account_id", "amount", "currency", "merchant_category",
        F.col("event_time").alias("timestamp"),
        *hour_parts(F.col("arrival")),
    )
    n = writers or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batch: DataFrame, batch_id: int) -> None:
        run = batch_name(spark, checkpoint, batch_id)
        if commit.is_committed(spark, path, run):
            commit.publish(spark, path, run)
            return
        batch = batch.persist()
        try:
            commit.stage(spread_over_hours(batch, n), path, run, list(LAKE_PARTITIONS))
            commit.commit(spark, path, run)
            commit.publish(spark, path, run, created_here=True)
        finally:
            batch.unpersist()

    return (
        rows.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .start()
    )


def partition_counts_query(messages: DataFrame, path: str, checkpoint: str, name: str = "topic-partitions") -> StreamingQuery:
    """Messages, offsets and arrival range per topic partition, kept current in a table.

    The aggregate's state has one row per topic partition; each micro-batch
    writes the complete, current table.
    """
    counts = messages.groupBy("partition").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .start()
    )
