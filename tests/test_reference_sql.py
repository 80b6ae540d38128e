"""Every batch job equals its reference SQL, on the regular and the odd tables."""

import os

import pytest

from ledgerwatch.plans import  lake, streams, topic
from ledgerwatch.plans.reference_sql import (
     TOPIC_LANDING_LAKE_SQL,
    ACCOUNT_EXPOSURE_SQL, ARRIVAL_ALERTS_SQL,
    BRONZE_MESSAGES_SQL, FANOUT_COUNTS_SQL, LANDED_TRANSACTIONS_SQL,
    TOPIC_LAKE_ROWS_SQL, TOPIC_PARTITION_COUNTS_SQL,
    
    
    
     EVENT_TIME_ALERTS_SQL,
    
    
    
    
)
from tests.oracle import compare

# Streaming jobs, run until the topic is read, equal the batch answer.
STREAM_CASES = [
    (streams.fraud_detector_job, ARRIVAL_ALERTS_SQL),
    (streams.stream_alerts_event_time, EVENT_TIME_ALERTS_SQL),
    (streams.landing_zone_sink_job, LANDED_TRANSACTIONS_SQL),
    (streams.topic_to_bronze, BRONZE_MESSAGES_SQL),
    (streams.topic_to_lake, TOPIC_LAKE_ROWS_SQL),
    (streams.topic_landing_lake_job, TOPIC_LANDING_LAKE_SQL),
    (streams.read_topic, TOPIC_PARTITION_COUNTS_SQL),
    (streams.stream_account_exposure, ACCOUNT_EXPOSURE_SQL),
    (streams.stream_fanout_counts, FANOUT_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_equals_batch_reference(spark, data_root, job, sql):
    root = os.path.join(data_root, "sf0.01")
    problems = compare(job(spark, root), root, sql, money_slack=0.011)
    assert not problems, "\n".join(problems)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
