"""The transaction topic, from a broker or from a replay table of its messages.

Both give the broker's message layout (:data:`ledgerwatch.schemas.MESSAGE`),
so decoding and detection do not care where messages come from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch import fs
from ledgerwatch.schemas import MESSAGE

DEFAULT_TOPIC = "transactions"


def read_topic(
    spark: SparkSession,
    brokers: str,
    topic: str = DEFAULT_TOPIC,
    starting: str = "earliest",
    group_id_prefix: str = "fraud-detector",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` as a stream.

    ``starting`` is ``"earliest"``, ``"latest"`` or a JSON offsets map.
    Offsets are tracked by the query's checkpoint, not by a consumer group,
    so a restart neither skips nor repeats a message. Needs the
    ``spark-sql-kafka`` package on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("groupIdPrefix", group_id_prefix)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def stream_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay Parquet files of topic messages as a stream.

    ``path`` is a folder of messages in the broker layout, or one such file
    (read through its folder with a file-name filter). Each file is read
    once per checkpoint, in order of modification time.
    """
    reader = spark.readStream.schema(MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not fs.is_dir(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
