"""Session conventions shared by every job.

All times in this library are UTC. Jobs call :func:`configure` so that
hour truncation, dates and display text do not depend on the session zone
a caller happened to pick.

Work folders (streaming checkpoints, staged writes, stores created by a
job) live under the shared folder named by ``spark.checkpoint.dir``. On a
cluster that setting must name storage every executor can reach; only a
``local`` master without the setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and make sure a checkpoint folder is known."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A payload that repeats a key is still an object; its last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``. When it is unset and the master is
    local, a fresh private folder is created and recorded in the session,
    so RDD checkpoints and job work folders agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="ledgerwatch-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def empty_frame(spark: SparkSession, schema):
    """An empty DataFrame of ``schema`` (a StructType or DDL text), built in the JVM."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import StructType, _parse_datatype_string

    if not isinstance(schema, StructType):
        schema = _parse_datatype_string(schema)
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
