"""The alert store: a Parquet table of alerts, each account and window once.

Appends are replay-safe. Each append anti-joins the new alerts with the
stored ones on account and window (reading only key columns in the new
alerts' window range), gives the rest ids above the stored maximum and
writes them in one job, retrying a failed write a bounded number of
times. A micro-batch that is replayed after a failure therefore adds
nothing the first attempt already stored.

A JDBC table can serve as the store too (:func:`append_jdbc`); there the
database's own unique constraint on (account, window) is the final guard
against concurrent writers.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from ledgerwatch import fs
from ledgerwatch.operators.alerts import conform_alerts, merge_alerts, unseen_alerts, with_new_ids
from ledgerwatch.schemas import ALERT_COLUMNS, MONEY, STORED_ALERT, STORED_ALERT_COLUMNS
from ledgerwatch.session import empty_frame

DEFAULT_RETRIES = 3


class AlertStore:
    """Alerts stored as Parquet under ``root``, in numbered versions.

    ``<root>/v<N>/`` holds the rows of version N; a pointer file
    ``<root>/_version=<N>`` is created once that folder is complete, and
    readers take the highest pointer. Appends add files to the current
    version; a merge writes a whole new version and then adds its pointer,
    so readers switch from the old table to the new one in one step.
    ``money`` is the type of ``total_amount``; always open a store with its own.
    """

    def __init__(self, spark: SparkSession, root: str, on_error: str = "fail", money: DecimalType = MONEY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.on_error = on_error
        self.money = money
        self.schema = StructType([StructField(f.name, money) if f.name == "total_amount" else f for f in STORED_ALERT])

    def version(self) -> int:
        names = fs.list_names(self.spark, self.root)
        found = [int(n.split("=", 1)[1]) for n in names if n.startswith("_version=")]
        return max(found) if found else 0

    @property
    def path(self) -> str:
        """Folder of the current version's files."""
        return f"{self.root}/v{self.version():010d}"

    def read(self) -> DataFrame:
        path = self.path
        if not fs.exists(self.spark, path):
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def _publish(self, version: int) -> None:
        fs.write_text(self.spark, f"{self.root}/_version={version}", "")

    def seed(self, rows: DataFrame) -> None:
        """Start the store with existing stored rows, ids and repeats kept."""
        version = self.version() + 1
        rows.select(*STORED_ALERT_COLUMNS).write.mode("overwrite").parquet(f"{self.root}/v{version:010d}")
        self._publish(version)

    @property
    def rejected_path(self) -> str:
        """Alerts that broke the table contract, with the rule, when ``on_error`` is quarantine."""
        return f"{self.root}/rejected"

    def append(self, alerts: DataFrame, retries: int = DEFAULT_RETRIES) -> int:
        """Store the alerts whose account and window are not stored yet; returns rows added.

        Alerts are first checked against the table contract: by default a
        violation stops the write; with ``on_error="quarantine"`` violating
        alerts go to :attr:`rejected_path` instead.
        """
        accepted, rejected = conform_alerts(alerts.select(*ALERT_COLUMNS), self.on_error, self.money)
        if rejected is not None:
            rejected.write.mode("append").parquet(self.rejected_path)
        # An append reads its alerts several times; their source is read once.
        alerts = accepted.select(*ALERT_COLUMNS).persist()
        try:
            for attempt in range(retries + 1):
                try:
                    stored = self.read()
                    new = unseen_alerts(alerts, stored)
                    metrics = Observation(f"alert_append_{uuid.uuid4().hex[:8]}")
                    staged = with_new_ids(new, stored).observe(metrics, F.count(F.lit(1)).alias("rows"))
                    staged.write.mode("append").parquet(self.path)
                    return int(metrics.get.get("rows", 0))
                except Exception:
                    if attempt == retries:
                        raise
                    time.sleep(min(2 ** attempt, 30))
            return 0
        finally:
            alerts.unpersist()

    def merge(self, computed: DataFrame) -> None:
        """Upsert computed alerts (see :func:`ledgerwatch.operators.alerts.merge_alerts`) as a new version."""
        version = self.version() + 1
        merged = merge_alerts(self.read(), computed.select(*ALERT_COLUMNS))
        merged.write.mode("overwrite").parquet(f"{self.root}/v{version:010d}")
        self._publish(version)

    def sink(self, retries: int = DEFAULT_RETRIES):
        """A ``foreachBatch`` function appending each micro-batch of alerts."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # Kept for the duration of the write so the stateful plan of the
            # micro-batch runs once, however many passes the append makes.
            batch = batch.persist()
            try:
                if batch.count():
                    self.append(batch, retries)
            finally:
                batch.unpersist()

        return write_batch


class AlertTable:
    """A database table as the detector's store: each account and window once."""

    def __init__(self, url: str, table: str = "fraud_alerts", properties: dict | None = None):
        self.url, self.table, self.properties = url, table, properties

    def sink(self, retries: int = DEFAULT_RETRIES):
        """A ``foreachBatch`` function appending each micro-batch of alerts."""
        return lambda batch, batch_id: append_jdbc(batch, self.url, self.table, self.properties, retries)


def append_jdbc(alerts: DataFrame, url: str, table: str = "fraud_alerts", properties: dict | None = None,
                retries: int = DEFAULT_RETRIES) -> int:
    """Append alerts to a JDBC table, skipping windows it already holds; returns rows added.

    Existing keys in the batch's window range are read back with the range
    in the pushed query, so a replayed batch inserts nothing twice. The
    table's ``id`` (a serial column) is left to the database; a table created
    here gets ``account_id VARCHAR(20)``. Concurrent writers still need a
    unique constraint on (account_id, window_start, window_end).
    """
    spark = alerts.sparkSession
    props = dict(properties or {})
    alerts = alerts.select(*ALERT_COLUMNS).where(F.col("account_id").isNotNull()).persist()
    try:
        lo, hi = alerts.agg(F.min("window_start"), F.max("window_end")).first()
        if lo is None:
            return 0
        for attempt in range(retries + 1):
            try:
                new = alerts
                if _jdbc_table_exists(spark, url, table, props):
                    query = (f'(SELECT "account_id", "window_start", "window_end" FROM {table} '
                             f"""WHERE "window_start" >= {{ts '{lo}'}} AND "window_end" <= {{ts '{hi}'}}) k""")
                    stored = spark.read.jdbc(url, query, properties=props)
                    new = alerts.join(stored, ["account_id", "window_start", "window_end"], "left_anti")
                new = new.persist()
                added = new.count()
                if added:
                    new.write.mode("append").option("createTableColumnTypes", "account_id VARCHAR(20)").jdbc(
                        url, table, properties=props)
                new.unpersist()
                return added
            except Exception:
                if attempt == retries:
                    raise
                time.sleep(min(2 ** attempt, 30))
        return 0
    finally:
        alerts.unpersist()


def _jdbc_table_exists(spark: SparkSession, url: str, table: str, props: dict) -> bool:
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        info.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        meta = conn.getMetaData()
        for name in (table, table.upper(), table.lower()):
            rs = meta.getTables(None, None, name, None)
            try:
                if rs.next():
                    return True
            finally:
                rs.close()
        return False
    finally:
        conn.close()
