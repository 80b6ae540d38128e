"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is a complete query over the tables registered as views
under their own names (``tx_messages``, ``alert_rows``, ``lake_transactions``,
``events``). They restate the rules independently of the Spark plans and
serve as test oracles; times are returned as UTC timestamps without zone.
"""

# Every topic message with its outcome and decoded fields.
CLASSIFIED_MESSAGES_CTE = r"""
WITH raw AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS arrival, "key", "value",
           CASE WHEN "value" IS NOT NULL AND octet_length("value") > 0 THEN try(decode("value")) END AS txt
    FROM tx_messages
), parsed AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt END AS j FROM raw
), typed AS (
    SELECT *,
           CASE WHEN j IS NOT NULL THEN json_type(j) END AS top,
           CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN json_type(j, '$.account_id') END AS acc_t,
           CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN json_type(j, '$.amount') END AS amt_t,
           CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.amount') END AS amt_s
    FROM parsed
), classified AS (
    SELECT *,
        CASE
            WHEN "value" IS NULL OR octet_length("value") = 0 THEN 'no_value'
            WHEN j IS NOT NULL AND top = 'NULL' THEN 'skipped'
            WHEN j IS NULL OR top <> 'OBJECT' THEN 'malformed'
            WHEN acc_t IS NULL OR acc_t IN ('NULL', 'OBJECT', 'ARRAY') THEN 'bad_account'
            WHEN amt_t IS NULL OR amt_t = 'NULL' THEN 'accepted'
            WHEN amt_t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                 AND coalesce(isfinite(TRY_CAST(amt_s AS DOUBLE)), false) THEN 'accepted'
            ELSE 'bad_amount'
        END AS outcome
    FROM typed
), accepted AS (
    SELECT "partition", "offset", arrival, "key", "value",
           json_extract_string(j, '$.transaction_id') AS transaction_id,
           json_extract_string(j, '$.account_id') AS account_id,
           coalesce(TRY_CAST(amt_s AS DOUBLE), 0.0) AS amount,
           json_extract_string(j, '$.currency') AS currency,
           json_extract_string(j, '$.merchant_category') AS merchant_category,
           json_extract_string(j, '$.timestamp') AS "timestamp",
           CASE WHEN regexp_matches(json_extract_string(j, '$.timestamp'),
                    '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2}(:\d{2})?)$')
                THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ))
           END AS event_time
    FROM classified WHERE outcome = 'accepted'
)
"""

# Per account and window of arrival: sum and count (one minute unless replaced).
_TOTALS = r"""
, totals AS (
    SELECT account_id,
           make_timestamp(CAST(floor(epoch_us({t}) / {us}) AS BIGINT) * {us}) AS window_start,
           make_timestamp(CAST(floor(epoch_us({t}) / {us}) AS BIGINT) * {us} + {us}) AS window_end,
           sum(amount) AS amount_sum, count(*) AS transaction_count
    FROM {src} GROUP BY ALL
), alerts AS (
    SELECT account_id,
           CAST(floor(amount_sum * 100 + 0.5) / 100 AS DECIMAL(12,2)) AS total_amount,
           CAST(transaction_count AS INTEGER) AS transaction_count,
           window_start, window_end, window_end AS detected_at
    FROM totals WHERE floor(amount_sum * 100 + 0.5) / 100 > 10000
)
"""


def _with_totals(t: str = "arrival", us: int = 60_000_000, src: str = "accepted") -> str:
    return CLASSIFIED_MESSAGES_CTE + _TOTALS.format(t=t, us=us, src=src)


DECODED_TRANSACTIONS_SQL = CLASSIFIED_MESSAGES_CTE + """
SELECT "partition", "offset", arrival, transaction_id, account_id, amount, currency,
       merchant_category, "timestamp", event_time FROM accepted
"""

REJECTED_MESSAGES_SQL = CLASSIFIED_MESSAGES_CTE + """
SELECT "partition", "offset", arrival, outcome AS reason, "value" AS raw_value
FROM classified WHERE outcome NOT IN ('accepted', 'skipped')
"""

OUTCOMES_BY_HOUR_SQL = CLASSIFIED_MESSAGES_CTE + """
SELECT date_trunc('hour', arrival) AS hour_start, outcome, count(*) AS messages
FROM classified GROUP BY ALL
"""

WINDOW_TOTALS_SQL = _with_totals() + """
SELECT account_id, window_start, window_end, amount_sum, transaction_count FROM totals
"""

ARRIVAL_ALERTS_SQL = _with_totals() + "SELECT * FROM alerts"

DAILY_ARRIVAL_ALERTS_SQL = _with_totals(us=86_400_000_000) + "SELECT * FROM alerts"

EVENT_TIME_ALERTS_SQL = CLASSIFIED_MESSAGES_CTE + """
, timed AS (SELECT * FROM accepted WHERE event_time IS NOT NULL)
""" + _TOTALS.format(t="event_time", us=60_000_000, src="timed") + "SELECT * FROM alerts"

THRESHOLD_SWEEP_SQL = _with_totals() + """
, r AS (SELECT account_id, floor(amount_sum * 100 + 0.5) / 100 AS total FROM totals)
SELECT CAST(t.threshold AS BIGINT) AS threshold,
       CAST(count(r.total) AS BIGINT) AS alerts,
       CAST(count(DISTINCT r.account_id) AS BIGINT) AS accounts,
       CAST(coalesce(sum(CAST(r.total AS DECIMAL(12,2))), 0) AS DECIMAL(22,2)) AS at_risk_volume
FROM (VALUES (5000), (10000), (20000), (50000), (100000)) AS t(threshold)
LEFT JOIN r ON r.total > t.threshold
GROUP BY t.threshold
"""

ALERT_EPISODES_SQL = _with_totals() + """
, marked AS (
    SELECT *, CASE WHEN lag(window_end) OVER (PARTITION BY account_id ORDER BY window_start) = window_start
                   THEN 0 ELSE 1 END AS is_new
    FROM alerts
), numbered AS (
    SELECT *, sum(is_new) OVER (PARTITION BY account_id ORDER BY window_start) AS episode FROM marked
)
SELECT account_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(*) AS windows, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_amount,
       CAST(sum(transaction_count) AS BIGINT) AS transaction_count
FROM numbered GROUP BY account_id, episode
"""

ALERT_DRILLDOWN_SQL = _with_totals() + """
SELECT a.account_id, a.window_start, a.total_amount, m."partition", m."offset", m.arrival,
       m.transaction_id, m.amount, m.currency, m.merchant_category
FROM accepted m JOIN alerts a
  ON m.account_id = a.account_id AND m.arrival >= a.window_start AND m.arrival < a.window_end
"""

MIXED_CURRENCY_ALERTS_SQL = _with_totals() + """
SELECT a.account_id, a.window_start, a.total_amount,
       list_sort(list_distinct(list(m.currency) FILTER (WHERE m.currency IS NOT NULL))) AS currencies,
       bool_or(m.currency IS NULL) AS null_currency
FROM alerts a JOIN accepted m
  ON m.account_id = a.account_id AND m.arrival >= a.window_start AND m.arrival < a.window_end
GROUP BY a.account_id, a.window_start, a.total_amount
HAVING count(DISTINCT m.currency) + max(CASE WHEN m.currency IS NULL THEN 1 ELSE 0 END) > 1
"""

STRADDLING_BURSTS_SQL = _with_totals() + """
, b AS (
    SELECT m."partition", m."offset", m.account_id, m.arrival,
           (SELECT sum(o.amount) FROM accepted o WHERE o.account_id = m.account_id
              AND o.arrival >= m.arrival AND o.arrival < m.arrival + INTERVAL 60 SECOND) AS s,
           (SELECT count(*) FROM accepted o WHERE o.account_id = m.account_id
              AND o.arrival >= m.arrival AND o.arrival < m.arrival + INTERVAL 60 SECOND) AS n
    FROM accepted m
)
SELECT account_id, "partition", "offset", arrival,
       CAST(floor(s * 100 + 0.5) / 100 AS DECIMAL(12,2)) AS burst_total, CAST(n AS BIGINT) AS burst_count
FROM b
WHERE floor(s * 100 + 0.5) / 100 > 10000
  AND NOT EXISTS (SELECT 1 FROM alerts a WHERE a.account_id = b.account_id
      AND a.window_start IN (make_timestamp(CAST(floor(epoch_us(b.arrival) / 60000000) AS BIGINT) * 60000000),
                             make_timestamp(CAST(floor(epoch_us(b.arrival) / 60000000) AS BIGINT) * 60000000 + 60000000)))
"""

DETECT_AND_REPORT_SQL = _with_totals() + """
SELECT account_id, count(*) AS alert_count, CAST(sum(total_amount) AS DECIMAL(22,2)) AS at_risk_volume,
       CAST(sum(transaction_count) AS BIGINT) AS total_transactions, max(detected_at) AS last_detected
FROM alerts WHERE detected_at >= TIMESTAMP '2026-03-08 12:00:00'
GROUP BY account_id ORDER BY at_risk_volume DESC, account_id
"""

DUPLICATE_MESSAGES_SQL = CLASSIFIED_MESSAGES_CTE + """
SELECT transaction_id, count(*) AS copies, count(DISTINCT "value") AS distinct_payloads,
       count(DISTINCT account_id) AS accounts, min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM accepted WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
"""

LATE_ARRIVALS_BY_HOUR_SQL = CLASSIFIED_MESSAGES_CTE + """
SELECT date_trunc('hour', arrival) AS hour_start, count(*) AS messages, count(event_time) AS timed,
       count(*) FILTER (WHERE epoch_us(arrival) - epoch_us(event_time) > 60000000) AS late,
       max((epoch_us(arrival) - epoch_us(event_time)) / 1e6) AS max_lag_seconds
FROM accepted GROUP BY ALL
"""

KEY_MISMATCHES_SQL = CLASSIFIED_MESSAGES_CTE + """
SELECT "partition", "offset", arrival, decode("key") AS key_text, account_id
FROM accepted WHERE "key" IS NULL OR decode("key") <> account_id
"""

# Alert store queries.

CONFORMED_ALERT_IDS_SQL = """
SELECT id, sha256(concat_ws('|', length(account_id)::VARCHAR, account_id,
                 epoch_us(window_start)::VARCHAR, epoch_us(window_end)::VARCHAR)) AS alert_id,
       account_id, total_amount, transaction_count, timezone('UTC', window_start) AS window_start,
       timezone('UTC', window_end) AS window_end, timezone('UTC', coalesce(detected_at, window_end)) AS detected_at
FROM alert_rows
WHERE account_id IS NOT NULL AND length(account_id) <= 20 AND total_amount IS NOT NULL
  AND transaction_count IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
"""

FIRST_ALERT_COPIES_SQL = """
SELECT arg_min(id, id) AS id, account_id, arg_min(total_amount, id) AS total_amount,
       arg_min(transaction_count, id) AS transaction_count, timezone('UTC', window_start) AS window_start,
       timezone('UTC', window_end) AS window_end, timezone('UTC', arg_min(detected_at, id)) AS detected_at,
       count(*) AS copies
FROM alert_rows GROUP BY account_id, window_start, window_end
"""

ALERTS_DETECTED_BETWEEN_SQL = """
SELECT id, account_id, total_amount, transaction_count, timezone('UTC', window_start) AS window_start,
       timezone('UTC', window_end) AS window_end, timezone('UTC', detected_at) AS detected_at
FROM alert_rows
WHERE timezone('UTC', detected_at) >= TIMESTAMP '2026-03-05 00:00:00'
  AND timezone('UTC', detected_at) < TIMESTAMP '2026-03-06 00:00:00'
"""

TOP_EXPOSURE_ACCOUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY at_risk_volume DESC, account_id) AS INTEGER) AS rank, *
FROM (SELECT account_id, CAST(sum(total_amount) AS DECIMAL(22,2)) AS at_risk_volume, count(*) AS alert_count
      FROM alert_rows GROUP BY account_id)
ORDER BY at_risk_volume DESC, account_id LIMIT 10
"""

ALERT_VOLUME_BY_HOUR_SQL = """
SELECT date_trunc('hour', timezone('UTC', detected_at)) AS hour_start, count(*) AS alerts,
       count(DISTINCT account_id) AS accounts, CAST(sum(total_amount) AS DECIMAL(22,2)) AS at_risk_volume,
       CAST(sum(transaction_count) AS BIGINT) AS transactions
FROM alert_rows GROUP BY ALL
"""

ALERT_LATENCY_BY_HOUR_SQL = """
SELECT date_trunc('hour', timezone('UTC', window_end)) AS hour_start, count(*) AS alerts,
       avg((epoch_us(detected_at) - epoch_us(window_end)) / 1e6) AS mean_delay_seconds,
       max((epoch_us(detected_at) - epoch_us(window_end)) / 1e6) AS max_delay_seconds,
       count(*) FILTER (WHERE (epoch_us(detected_at) - epoch_us(window_end)) / 1e6 > 60) AS late_alerts
FROM alert_rows GROUP BY ALL
"""

_CURRENT_HOUR = "timezone('UTC', detected_at) >= TIMESTAMP '2026-03-08 12:00:00'"

HOURLY_DASHBOARD_SQL = f"""
SELECT account_id, alert_count, at_risk_volume, total_transactions, last_detected,
       'MYR ' || format('{{:,.2f}}', at_risk_volume) AS at_risk_text,
       strftime(last_detected, '%Y-%m-%d %H:%M:%S') AS last_seen_text,
       '2026-03-08 12:00 UTC' AS report_hour
FROM (SELECT account_id, count(*) AS alert_count, CAST(sum(total_amount) AS DECIMAL(22,2)) AS at_risk_volume,
             CAST(sum(transaction_count) AS BIGINT) AS total_transactions,
             timezone('UTC', max(detected_at)) AS last_detected
      FROM alert_rows WHERE {_CURRENT_HOUR} GROUP BY account_id)
ORDER BY at_risk_volume DESC, account_id
"""

HEADLINE_TOTALS_SQL = f"""
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_at_risk, count(*) AS total_alerts,
       count(DISTINCT account_id) AS accounts_flagged
FROM alert_rows WHERE {_CURRENT_HOUR}
"""

ALERT_COUNTS_SQL = "SELECT account_id, count(*) AS alert_count FROM alert_rows GROUP BY account_id"

# Lake queries.

_DISTINCT_LAKE = """
WITH d AS (
    SELECT DISTINCT transaction_id, account_id, amount, currency, merchant_category,
           timezone('UTC', "timestamp") AS "timestamp"
    FROM lake_transactions
), kept AS (SELECT * FROM d WHERE account_id IS NOT NULL AND "timestamp" IS NOT NULL)
"""

DAILY_ACCOUNT_TOTALS_SQL = _DISTINCT_LAKE + """
SELECT account_id, CAST("timestamp" AS DATE) AS day, count(*) AS transactions,
       coalesce(sum(amount), 0.0) AS amount_sum
FROM kept GROUP BY ALL
"""

LAKE_BACKFILL_ALERTS_SQL = _DISTINCT_LAKE + """
, totals AS (
    SELECT account_id,
           make_timestamp(CAST(floor(epoch_us("timestamp") / 60000000) AS BIGINT) * 60000000) AS window_start,
           sum(coalesce(amount, 0.0)) AS amount_sum, count(*) AS transaction_count
    FROM kept GROUP BY ALL
)
SELECT account_id, CAST(floor(amount_sum * 100 + 0.5) / 100 AS DECIMAL(12,2)) AS total_amount,
       CAST(transaction_count AS INTEGER) AS transaction_count, window_start,
       window_start + INTERVAL 1 MINUTE AS window_end, window_start + INTERVAL 1 MINUTE AS detected_at
FROM totals WHERE floor(amount_sum * 100 + 0.5) / 100 > 10000
"""

LAKE_HOURLY_VOLUME_SQL = """
SELECT "year", "month", "day", "hour", count(*) AS "rows", count(DISTINCT transaction_id) AS transactions,
       sum(amount) AS amount_sum, timezone('UTC', min("timestamp")) AS first_time,
       timezone('UTC', max("timestamp")) AS last_time
FROM lake_transactions GROUP BY ALL
"""

LAKE_INGEST_LAG_SQL = """
SELECT "year", "month", "day", "hour", make_timestamp("year", "month", "day", "hour", 0, 0) AS partition_start,
       count(*) AS "rows", count("timestamp") AS timed,
       count(*) FILTER (WHERE timezone('UTC', "timestamp")
                        < make_timestamp("year", "month", "day", "hour", 0, 0) - INTERVAL 1 HOUR) AS late_rows,
       timezone('UTC', min("timestamp")) AS oldest
FROM lake_transactions GROUP BY ALL
"""

NORMALIZED_EVENTS_SQL = """
SELECT CAST(event_id AS VARCHAR) AS transaction_id,
       CASE WHEN user_id IS NOT NULL THEN printf('ACC-%03d', user_id) END AS account_id,
       floor("value" * 100 + 0.5) / 100 AS amount, 'MYR' AS currency, event_type AS merchant_category,
       ts AS "timestamp"
FROM events
"""

# Registered query name -> the reference SQL that states its result.
BY_QUERY = {
    "decode_transactions": DECODED_TRANSACTIONS_SQL,
    "quarantine_messages": REJECTED_MESSAGES_SQL,
    "payload_rejects_by_hour": OUTCOMES_BY_HOUR_SQL,
    "window_totals": WINDOW_TOTALS_SQL,
    "daily_window_alerts": DAILY_ARRIVAL_ALERTS_SQL,
    "event_time_alerts": EVENT_TIME_ALERTS_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "alert_episodes": ALERT_EPISODES_SQL,
    "alert_transactions_drilldown": ALERT_DRILLDOWN_SQL,
    "mixed_currency_alert_windows": MIXED_CURRENCY_ALERTS_SQL,
    "straddling_bursts": STRADDLING_BURSTS_SQL,
    "detect_and_report": DETECT_AND_REPORT_SQL,
    "duplicate_messages": DUPLICATE_MESSAGES_SQL,
    "late_arrivals_by_hour": LATE_ARRIVALS_BY_HOUR_SQL,
    "message_key_consistency": KEY_MISMATCHES_SQL,
    "conform_alerts": CONFORMED_ALERT_IDS_SQL,
    "alert_store_dedup": FIRST_ALERT_COPIES_SQL,
    "alerts_detected_between": ALERTS_DETECTED_BETWEEN_SQL,
    "top_exposure_accounts": TOP_EXPOSURE_ACCOUNTS_SQL,
    "alert_volume_by_hour": ALERT_VOLUME_BY_HOUR_SQL,
    "alert_latency_by_hour": ALERT_LATENCY_BY_HOUR_SQL,
    "hourly_dashboard_job": HOURLY_DASHBOARD_SQL,
    "headline_totals": HEADLINE_TOTALS_SQL,
    "alert_counts": ALERT_COUNTS_SQL,
    "daily_account_totals": DAILY_ACCOUNT_TOTALS_SQL,
    "lake_alert_backfill": LAKE_BACKFILL_ALERTS_SQL,
    "lake_hourly_volume": LAKE_HOURLY_VOLUME_SQL,
    "lake_ingest_lag": LAKE_INGEST_LAG_SQL,
    "normalize_events": NORMALIZED_EVENTS_SQL,
}

# Streaming jobs: once the whole topic is read, each equals a batch answer.

LANDED_TRANSACTIONS_SQL = CLASSIFIED_MESSAGES_CTE + """
SELECT transaction_id, account_id, amount, currency, merchant_category, "timestamp" FROM accepted
"""

BRONZE_MESSAGES_SQL = """
SELECT "partition", "offset", "key", "value", timezone('UTC', "timestamp") AS arrival,
       CAST(timezone('UTC', "timestamp") AS DATE) AS arrival_date
FROM tx_messages
"""

TOPIC_LAKE_ROWS_SQL = CLASSIFIED_MESSAGES_CTE + """
SELECT transaction_id, account_id, amount, currency, merchant_category, event_time AS "timestamp",
       CAST(year(arrival) AS INTEGER) AS "year", CAST(month(arrival) AS INTEGER) AS "month",
       CAST(day(arrival) AS INTEGER) AS "day", CAST(hour(arrival) AS INTEGER) AS "hour"
FROM accepted
"""

TOPIC_PARTITION_COUNTS_SQL = """
SELECT "partition", count(*) AS message_count, min("offset") AS min_offset, max("offset") AS max_offset,
       timezone('UTC', min("timestamp")) AS first_arrival, timezone('UTC', max("timestamp")) AS last_arrival
FROM tx_messages GROUP BY "partition"
"""

ACCOUNT_EXPOSURE_SQL = _with_totals() + """
SELECT account_id, count(*) AS alert_count, CAST(sum(total_amount) AS DECIMAL(22,2)) AS at_risk_volume,
       CAST(sum(transaction_count) AS BIGINT) AS total_transactions, max(detected_at) AS last_detected
FROM alerts GROUP BY account_id
"""

FANOUT_COUNTS_SQL = _with_totals() + """
SELECT 'alerts' AS branch, (SELECT count(*) FROM tx_messages) AS input_rows, (SELECT count(*) FROM alerts) AS output_rows
UNION ALL
SELECT 'landing', (SELECT count(*) FROM tx_messages), (SELECT count(*) FROM accepted)
"""

BY_QUERY.update({
    "fraud_detector_job": ARRIVAL_ALERTS_SQL,
    "landing_zone_sink_job": LANDED_TRANSACTIONS_SQL,
    "stream_alerts_event_time": EVENT_TIME_ALERTS_SQL,
    "topic_to_bronze": BRONZE_MESSAGES_SQL,
    "topic_to_lake": TOPIC_LAKE_ROWS_SQL,
    "read_topic": TOPIC_PARTITION_COUNTS_SQL,
    "stream_account_exposure": ACCOUNT_EXPOSURE_SQL,
    "stream_fanout_counts": FANOUT_COUNTS_SQL,
})

# Landing snapshot (listing and lines) queries.

_TOP_LEVEL_JSONL = ("path LIKE 'landing-zone/%' AND NOT contains(substr(path, 14), '/') "
                    "AND ends_with(path, '.jsonl')")
_SETTLED = f"{_TOP_LEVEL_JSONL} AND timezone('UTC', modified_at) <= TIMESTAMP '2026-03-08 23:59:50'"

_CLASSIFIED_LINES = r"""
, classified_lines AS (
    SELECT path, t, t = '' AS blank,
           t <> '' AND NOT (CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END) AS bad
    FROM (SELECT l.path, regexp_replace(l.line, '\r$', '') AS t FROM landing_lines l JOIN files f USING (path))
)
"""

SETTLED_LANDING_FILES_SQL = f"""
SELECT path, size_bytes, timezone('UTC', modified_at) AS modified_at, size_bytes = 0 AS empty
FROM landing_files WHERE {_SETTLED}
"""

LANDING_INVENTORY_SQL = r"""
WITH files AS (SELECT * FROM landing_files)
""" + _CLASSIFIED_LINES + f"""
SELECT f.path, f.size_bytes, timezone('UTC', f.modified_at) AS modified_at,
       CAST(coalesce(c.lines, 0) AS BIGINT) AS lines, CAST(coalesce(c.blank_lines, 0) AS BIGINT) AS blank_lines,
       CAST(coalesce(c.bad_lines, 0) AS BIGINT) AS bad_lines,
       coalesce(({_SETTLED.replace('path', 'f.path').replace('modified_at', 'f.modified_at')}), false) AS eligible
FROM landing_files f LEFT JOIN (
    SELECT path, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank_lines,
           count(*) FILTER (WHERE bad) AS bad_lines
    FROM classified_lines GROUP BY path) c USING (path)
"""

BAD_LANDING_FILES_SQL = f"""
WITH files AS (SELECT * FROM landing_files WHERE {_SETTLED} AND size_bytes > 0)
""" + _CLASSIFIED_LINES + """
SELECT path, count(*) AS lines, count(*) FILTER (WHERE bad) AS bad_lines
FROM classified_lines GROUP BY path HAVING count(*) FILTER (WHERE bad) > 0
"""

ROWS_READ_PER_FILE_SQL = f"""
WITH files AS (SELECT * FROM landing_files WHERE {_SETTLED})
""" + _CLASSIFIED_LINES + """
SELECT path, count(*) FILTER (WHERE NOT blank) AS "rows"
FROM classified_lines GROUP BY path
HAVING count(*) FILTER (WHERE bad) = 0 AND count(*) FILTER (WHERE NOT blank) > 0
"""

ALERT_EXPORT_SQL = """
SELECT id, account_id, total_amount, transaction_count, timezone('UTC', window_start) AS window_start,
       timezone('UTC', window_end) AS window_end, timezone('UTC', detected_at) AS detected_at,
       CAST(timezone('UTC', detected_at) AS DATE) AS detected_date
FROM alert_rows
"""

ALERT_RECONCILIATION_SQL = _with_totals() + """
, s AS (
    SELECT account_id, timezone('UTC', window_start) AS window_start, arg_min(id, id) AS stored_id,
           arg_min(total_amount, id) AS stored_total, arg_min(transaction_count, id) AS stored_count
    FROM alert_rows GROUP BY account_id, timezone('UTC', window_start)
)
SELECT coalesce(s.account_id, c.account_id) AS account_id, coalesce(s.window_start, c.window_start) AS window_start,
       CASE WHEN s.stored_id IS NULL THEN 'missing' WHEN c.account_id IS NULL THEN 'extra' ELSE 'changed' END AS status,
       s.stored_id, CAST(s.stored_total AS DECIMAL(12,2)) AS stored_total,
       CAST(c.total_amount AS DECIMAL(12,2)) AS computed_total,
       CAST(s.stored_count AS INTEGER) AS stored_count, CAST(c.transaction_count AS INTEGER) AS computed_count
FROM s FULL OUTER JOIN alerts c ON s.account_id = c.account_id AND s.window_start = c.window_start
WHERE s.stored_id IS NULL OR c.account_id IS NULL
   OR s.stored_total <> c.total_amount OR s.stored_count <> c.transaction_count
"""

BY_QUERY.update({
    "alert_store_export": ALERT_EXPORT_SQL,
    "alert_reconciliation": ALERT_RECONCILIATION_SQL,
})

TOPIC_LAKE_COVERAGE_SQL = CLASSIFIED_MESSAGES_CTE + """
, ids AS (SELECT DISTINCT transaction_id FROM lake_transactions WHERE transaction_id IS NOT NULL)
SELECT CAST(arrival AS DATE) AS day, count(*) AS accepted, count(a.transaction_id) AS with_id,
       count(*) FILTER (WHERE a.transaction_id IS NOT NULL AND a.transaction_id IN (SELECT transaction_id FROM ids)) AS in_lake,
       count(*) FILTER (WHERE a.transaction_id IS NOT NULL AND a.transaction_id NOT IN (SELECT transaction_id FROM ids)) AS missing_from_lake
FROM accepted a GROUP BY ALL
"""

BY_QUERY["topic_lake_coverage"] = TOPIC_LAKE_COVERAGE_SQL

# Each distinct transaction with a scan of its account's earlier ones.
ACCOUNT_VELOCITY_SQL = _DISTINCT_LAKE + """
, t AS (SELECT * FROM kept WHERE account_id IS NOT NULL AND "timestamp" IS NOT NULL),
i AS (SELECT account_id, "timestamp" AS at, count(*) AS n, coalesce(sum(amount), 0.0) AS amount FROM t GROUP BY ALL),
s AS (
    SELECT a.account_id, a.at,
           coalesce(sum(b.n) FILTER (WHERE b.at >= a.at - INTERVAL 24 HOURS), 0) AS prior_count,
           coalesce(sum(b.amount) FILTER (WHERE b.at >= a.at - INTERVAL 24 HOURS), 0.0) AS prior_amount,
           epoch_us(a.at) - max(epoch_us(b.at)) AS since
    FROM i a LEFT JOIN i b ON a.account_id = b.account_id AND b.at < a.at GROUP BY a.account_id, a.at
)
SELECT t.*, CAST(prior_count AS BIGINT) AS prior_count, prior_amount, since / 1e6 AS seconds_since_previous
FROM t JOIN s ON t.account_id = s.account_id AND t."timestamp" = s.at
"""

LANDING_TO_ALERT_LATENCY_SQL = """
WITH t AS (
    SELECT DISTINCT transaction_id, account_id, amount, currency, merchant_category, "timestamp" AS sent
    FROM landed_transactions WHERE account_id IS NOT NULL AND "timestamp" IS NOT NULL
), a AS (
    SELECT account_id, window_start, window_end, min(id) AS id, arg_min(detected_at, id) AS detected_at
    FROM landed_alerts GROUP BY account_id, window_start, window_end
)
SELECT date_trunc('hour', timezone('UTC', sent)) AS hour_start, count(*) AS transactions, count(DISTINCT id) AS alerts,
       avg((epoch_us(detected_at) - epoch_us(sent)) / 1e6) AS mean_latency_seconds,
       max((epoch_us(detected_at) - epoch_us(sent)) / 1e6) AS max_latency_seconds
FROM t JOIN a ON t.account_id = a.account_id AND sent >= window_start AND sent < window_end
GROUP BY 1
"""

# Every accepted message in the one hour in which the sync converts them.
TOPIC_LANDING_LAKE_SQL = CLASSIFIED_MESSAGES_CTE + """
SELECT transaction_id, account_id, amount, currency, merchant_category, event_time AS "timestamp",
       2026 AS year, 3 AS month, 9 AS day, 0 AS hour
FROM accepted
"""

BY_QUERY.update({
    "account_velocity": ACCOUNT_VELOCITY_SQL,
    "landing_to_alert_latency": LANDING_TO_ALERT_LATENCY_SQL,
    "topic_landing_lake_job": TOPIC_LANDING_LAKE_SQL,
})

# Rows read and alerts raised per hour.
STREAM_METRICS_SQL = _with_totals() + """
, r AS (
    SELECT date_trunc('hour', arrival) AS hour_start, count(*) AS rows_read,
           count(*) FILTER (WHERE outcome = 'accepted') AS transactions
    FROM classified GROUP BY ALL
), a AS (
    SELECT date_trunc('hour', window_end) AS hour_start, count(*) AS alerts_raised, sum(total_amount) AS at_risk_volume
    FROM alerts GROUP BY ALL
)
SELECT coalesce(r.hour_start, a.hour_start) AS hour_start, coalesce(rows_read, 0) AS rows_read,
       coalesce(transactions, 0) AS transactions, coalesce(alerts_raised, 0) AS alerts_raised,
       CAST(coalesce(at_risk_volume, 0) AS DECIMAL(22,2)) AS at_risk_volume
FROM r FULL OUTER JOIN a ON r.hour_start = a.hour_start
"""

BY_QUERY["stream_metrics_job"] = STREAM_METRICS_SQL
