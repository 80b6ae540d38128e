"""A durable table of what the detector reads and raises, kept while it runs.

Each micro-batch adds its counts per hour under a commit marker named after the
batch, so a replayed batch counts once and the table outlives the process. Rows
dropped as late are only known to the engine; a listener writes one small file per
batch with their number.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from ledgerwatch import fs
from ledgerwatch.functions.instants import hour_start
from ledgerwatch.operators.alerts import conform_alerts
from ledgerwatch.operators.decode import ACCEPTED, classify_messages
from ledgerwatch.schemas import ALERT_COLUMNS, MONEY_SUM
from ledgerwatch.session import empty_frame
from ledgerwatch.sinks import commit
from ledgerwatch.streaming.runner import batch_name

COUNTS = {"rows_read": "bigint", "transactions": "bigint", "alerts_raised": "bigint", "at_risk_volume": "decimal(22,2)"}
SCHEMA = "hour_start timestamp, " + ", ".join(f"{name} {kind}" for name, kind in COUNTS.items())
LATE_SCHEMA = "query string, batch bigint, rows_dropped_late bigint"


class MetricsTable:
    """Counts per hour and micro-batch below one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def add(self, rows: DataFrame, run: str) -> None:
        """Add a batch's counts per ``hour_start``; other counts are 0."""
        whole = [F.col(c) if c in rows.columns else F.lit(0).cast(kind).alias(c) for c, kind in COUNTS.items()]
        commit.append_once(rows.select("hour_start", *whole).coalesce(1), f"{self.path}/counts", run)

    def by_hour(self) -> DataFrame:
        """One row per hour with a message or an alert."""
        counts = f"{self.path}/counts"
        if not fs.exists(self.spark, counts):
            return empty_frame(self.spark, SCHEMA)
        rows = self.spark.read.schema(SCHEMA).parquet(counts)
        return rows.groupBy("hour_start").agg(*[F.sum(c).cast(kind).alias(c) for c, kind in COUNTS.items()])

    def dropped_late(self) -> DataFrame:
        """Rows dropped as late per query and micro-batch, as the engine counts them behind its partial sums."""
        late = f"{self.path}/late"
        return self.spark.read.schema(LATE_SCHEMA).json(late) if fs.exists(self.spark, late) else empty_frame(self.spark, LATE_SCHEMA)


@dataclass
class MeteredStore:
    """An alert store whose micro-batches are counted in a metrics table too."""

    store: object
    metrics: MetricsTable
    checkpoint: str

    def sink(self):
        write = self.store.sink()

        def write_and_count(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            try:
                write(batch, batch_id)
                stored, _ = conform_alerts(batch.select(*ALERT_COLUMNS), "quarantine")
                counts = stored.groupBy(hour_start(F.col("detected_at")).alias("hour_start")).agg(
                    F.count("*").alias("alerts_raised"), F.sum("total_amount").cast(MONEY_SUM).alias("at_risk_volume")
                )
                self.metrics.add(counts, batch_name(self.metrics.spark, self.checkpoint, batch_id))
            finally:
                batch.unpersist()

        return write_and_count


def message_counts_query(messages: DataFrame, metrics: MetricsTable, checkpoint: str, name: str = "message-counts",
                         trigger: dict | None = None) -> StreamingQuery:
    """Count messages and accepted transactions per hour of arrival."""

    def count(batch: DataFrame, batch_id: int) -> None:
        counts = classify_messages(batch).groupBy(hour_start(F.col("arrival")).alias("hour_start")).agg(
            F.count("*").alias("rows_read"), F.count_if(F.col("outcome") == ACCEPTED).alias("transactions")
        )
        metrics.add(counts, batch_name(metrics.spark, checkpoint, batch_id))

    writer = messages.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint).queryName(name)
    return (writer.trigger(**trigger) if trigger else writer).start()


class LateRows(StreamingQueryListener):
    """Writes the rows that each micro-batch dropped as late, if any."""

    def __init__(self, metrics: MetricsTable):
        self.metrics = metrics

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        dropped = sum(int(op.numRowsDroppedByWatermark or 0) for op in p.stateOperators or [])
        if dropped:
            folder = f"{self.metrics.path}/late"
            fs.mkdirs(self.metrics.spark, folder)
            row = {"query": str(p.id), "batch": p.batchId, "rows_dropped_late": dropped}
            fs.write_text(self.metrics.spark, f"{folder}/{p.id}-{p.batchId}.json", json.dumps(row))

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass
