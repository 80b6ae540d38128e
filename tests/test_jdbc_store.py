"""The JDBC alert writer and reader against an in-process Derby database.

The database lives in memory inside the test's own JVM; no server or port is used.
"""

import decimal
import uuid

from ledgerwatch.schemas import ALERT
from ledgerwatch.sinks.alert_store import append_jdbc
from ledgerwatch.sources.alerts import read_alerts_jdbc
from tests.helpers import ts

D = decimal.Decimal


def test_replayed_batch_is_stored_once(spark):
    url = f"jdbc:derby:memory:alerts{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    w0, w1, w2 = ts("2026-02-21 10:00:00"), ts("2026-02-21 10:01:00"), ts("2026-02-21 10:02:00")
    batch = spark.createDataFrame([
        ("ACC-001", D("10000.01"), 2, w0, w1, w1),
        ("ACC-002", D("11000.00"), 2, w1, w2, w2),
    ], ALERT)
    assert append_jdbc(batch, url, "fraud_alerts", props) == 2
    assert append_jdbc(batch, url, "fraud_alerts", props) == 0
    later = spark.createDataFrame([("ACC-001", D("14000.00"), 2, w1, w2, w2)], ALERT)
    assert append_jdbc(later, url, "fraud_alerts", props) == 1
    rows = read_alerts_jdbc(spark, url, "fraud_alerts", props, lower="2026-02-21 10:00:00",
                            upper="2026-02-21 10:03:00", partitions=3)
    assert rows.rdd.getNumPartitions() == 3
    got = sorted((r["account_id"], r["window_start"]) for r in rows.collect())
    assert got == [("ACC-001", w0), ("ACC-001", w1), ("ACC-002", w1)]
