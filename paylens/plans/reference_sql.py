"""Reference SQL (DuckDB dialect) stating what several jobs return, over the
tables registered as views ``txn_landing`` and ``dq_rules``. The test suite
runs each statement and compares it with the Spark job of the same name.

Timestamps come out as UTC wall-clock ``TIMESTAMP`` values; counts are cast
to ``BIGINT`` and scores to ``DOUBLE`` so the types line up with Spark's.
"""

from __future__ import annotations

# Clean rows of the landing feed, masked and dated: the silver rows.
_SILVER = """
silver AS (
    SELECT step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest,
           isFraud, isFlaggedFraud,
           event_time AT TIME ZONE 'UTC' AS event_time,
           file_time AT TIME ZONE 'UTC' AS file_time,
           source_file,
           sha256(translate(nameOrig, 'CM', '')) AS nameOrig,
           sha256(translate(nameDest, 'CM', '')) AS nameDest,
           CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS transaction_date,
           coalesce(amount >= 10000, false) AS is_high_value
    FROM txn_landing
    WHERE amount > 0
      AND type IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
      AND nameOrig IS NOT NULL AND nameDest IS NOT NULL
)"""

# The six velocity measures over a group of rows.
_MEASURES = """
    count(*)::BIGINT AS tx_count,
    sum(amount)::DOUBLE AS total_amount,
    avg(amount)::DOUBLE AS avg_amount,
    max(amount)::DOUBLE AS max_amount,
    (count(*) FILTER (WHERE isFraud = 1))::BIGINT AS fraud_count,
    (count(*) FILTER (WHERE amount >= 10000))::BIGINT AS high_value_count"""


def _score(label: bool = True) -> str:
    fraud = " OR fraud_count > 0" if label else ""
    return f"""
    CAST(CASE WHEN high_value_count >= 3{fraud} THEN 0.9
              WHEN high_value_count = 2 THEN 0.7
              WHEN high_value_count = 1 THEN 0.4
              ELSE 0.1 END AS DOUBLE)"""


def _velocity(label: bool = True, slide_minutes: int = 15, n_windows: int = 4) -> str:
    slide_us = slide_minutes * 60_000_000
    return f"""
WITH {_SILVER.strip()},
pairs AS (
    SELECT s.*, make_timestamp((epoch_us(event_time) // {slide_us} - i) * {slide_us}) AS window_start
    FROM silver s, range({n_windows}) r(i)
    WHERE event_time IS NOT NULL
),
grouped AS (
    SELECT nameOrig, type AS transaction_type, transaction_date, window_start,
           window_start + INTERVAL 1 HOUR AS window_end, {_MEASURES}
    FROM pairs
    GROUP BY ALL
),
scored AS (
    SELECT *, {_score(label)} AS fraud_score FROM grouped
)
SELECT nameOrig, transaction_type, transaction_date, tx_count, total_amount, avg_amount, max_amount,
       fraud_count, high_value_count, window_start, window_end, fraud_score,
       fraud_score >= 0.7 AS is_suspicious
FROM scored"""


TYPE_DISTRIBUTION = """
SELECT type, count(*)::BIGINT AS count FROM txn_landing GROUP BY type ORDER BY count DESC"""

LABEL_DISTRIBUTION = """
SELECT isFraud, count(*)::BIGINT AS count FROM txn_landing GROUP BY isFraud"""

AMOUNT_STATS_BY_TYPE = """
SELECT type, sum(amount)::DOUBLE AS total_amount, avg(amount)::DOUBLE AS avg_amount, count(*)::BIGINT AS count
FROM txn_landing GROUP BY type ORDER BY total_amount DESC NULLS LAST"""

# Rounds f / n half up in integers, so no binary fraction gets in the way.
FRAUD_RATE_BY_TYPE = """
SELECT type, count(*)::BIGINT AS total, (count(*) FILTER (WHERE isFraud = 1))::BIGINT AS fraud_count,
       CAST(((20000 * (count(*) FILTER (WHERE isFraud = 1)) + count(*)) // (2 * count(*))) / 10000.0 AS DOUBLE)
           AS fraud_rate
FROM txn_landing GROUP BY type ORDER BY fraud_rate DESC"""

HIGH_VALUE_BY_LABEL = """
SELECT isFraud, count(*)::BIGINT AS count FROM txn_landing WHERE amount >= 10000 GROUP BY isFraud"""

FLAG_VS_LABEL = """
SELECT isFlaggedFraud, isFraud, count(*)::BIGINT AS count FROM txn_landing
GROUP BY isFlaggedFraud, isFraud ORDER BY isFlaggedFraud NULLS FIRST, isFraud NULLS FIRST"""

VELOCITY_BY_ACCOUNT = f"""
WITH timed AS (
    SELECT nameOrig, amount, isFraud, TIMESTAMP '2025-06-01 00:00:00' + to_hours(step - 1) AS t
    FROM txn_landing WHERE step IS NOT NULL
),
pairs AS (
    SELECT timed.*, make_timestamp((epoch_us(t) // 900000000 - i) * 900000000) AS window_start
    FROM timed, range(4) r(i)
),
grouped AS (
    SELECT nameOrig, window_start, window_start + INTERVAL 1 HOUR AS window_end, {_MEASURES}
    FROM pairs GROUP BY ALL
),
scored AS (SELECT *, {_score()} AS fraud_score FROM grouped)
SELECT *, fraud_score >= 0.7 AS is_suspicious FROM scored"""

VELOCITY_PREVIEW = f"""
SELECT * FROM ({VELOCITY_BY_ACCOUNT}) v ORDER BY nameOrig NULLS FIRST, window_start LIMIT 10"""

SUSPICIOUS_SUMMARY = f"""
SELECT is_suspicious, count(*)::BIGINT AS count FROM ({VELOCITY_BY_ACCOUNT}) v GROUP BY is_suspicious"""

DISTINCT_SCORES = f"""
SELECT DISTINCT fraud_score FROM ({VELOCITY_BY_ACCOUNT}) v ORDER BY fraud_score"""

GOLD_VELOCITY_SCORED = _velocity()

VELOCITY_SCORE_NO_LABEL = _velocity(label=False)

VELOCITY_TUMBLING_HOURLY = _velocity(slide_minutes=60, n_windows=1)

SUSPICIOUS_ACCOUNTS = f"""
SELECT nameOrig, count(*)::BIGINT AS suspicious_windows,
       (count(*) FILTER (WHERE fraud_count > 0))::BIGINT AS fraud_windows,
       max(fraud_score) AS max_score, min(window_start) AS first_suspicious_start,
       max(window_end) AS last_suspicious_end
FROM ({GOLD_VELOCITY_SCORED}) v WHERE is_suspicious GROUP BY nameOrig"""

GOLD_DAILY_REPORT = f"""
WITH {_SILVER.strip()},
agg AS (
    SELECT transaction_date, type AS transaction_type,
           count(*)::BIGINT AS total_transactions,
           sum(amount)::DOUBLE AS total_volume,
           avg(amount)::DOUBLE AS avg_transaction_amount,
           (count(*) FILTER (WHERE isFraud = 1))::BIGINT AS fraud_transactions,
           (count(*) FILTER (WHERE isFraud = 0))::BIGINT AS legitimate_transactions,
           coalesce(sum(amount) FILTER (WHERE isFraud = 1), 0)::DOUBLE AS fraud_volume,
           (count(*) FILTER (WHERE is_high_value))::BIGINT AS high_value_transactions,
           count(DISTINCT nameOrig)::BIGINT AS unique_originators,
           count(DISTINCT nameDest)::BIGINT AS unique_recipients
    FROM silver GROUP BY ALL
)
SELECT *, fraud_transactions / total_transactions AS fraud_rate,
       fraud_volume / nullif(total_volume, 0) AS fraud_volume_rate
FROM agg"""

GOLD_COMPACT_REPORT = f"""
SELECT transaction_date, transaction_type, total_transactions, total_volume, avg_transaction_amount,
       fraud_transactions, high_value_transactions, unique_originators, fraud_rate
FROM ({GOLD_DAILY_REPORT}) d"""

LAYER_ROW_COUNTS = f"""
WITH {_SILVER.strip()}
SELECT 'bronze' AS layer, (SELECT count(*) FROM txn_landing)::BIGINT AS row_count
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver)::BIGINT
UNION ALL SELECT 'velocity', (SELECT count(*) FROM ({GOLD_VELOCITY_SCORED}) v)::BIGINT
UNION ALL SELECT 'daily', (SELECT count(*) FROM ({GOLD_DAILY_REPORT}) d)::BIGINT"""

MASKING_COLLISION_AUDIT = f"""
WITH {_SILVER.replace("sha256(translate(nameOrig, 'CM', '')) AS nameOrig", "nameOrig")
              .replace("sha256(translate(nameDest, 'CM', '')) AS nameDest", "nameDest").strip()},
ids AS (SELECT nameOrig AS raw_id FROM silver UNION SELECT nameDest FROM silver)
SELECT sha256(translate(raw_id, 'CM', '')) AS account_digest, list_sort(list(raw_id)) AS raw_ids,
       count(*)::BIGINT AS n_ids
FROM ids GROUP BY 1 HAVING count(*) >= 2"""

# Silver merge over batches of equal file_time: a row survives when a key
# part is NULL or when no earlier batch holds its key.
SILVER_MERGE_KEYS = f"""
WITH {_SILVER.strip()},
firsts AS (
    SELECT *, min(file_time) OVER (PARTITION BY step, nameOrig, nameDest, amount) AS first_batch FROM silver
)
SELECT step, type, amount, nameOrig, nameDest, source_file, file_time FROM firsts
WHERE step IS NULL OR amount IS NULL OR file_time = first_batch"""

# Stream replay: one landing file per micro-batch in (file_time, source_file)
# order; W_b is the latest event time of earlier batches minus 2 hours.
_STREAM_PAIRS = f"""
WITH {_SILVER.strip()},
files AS (
    SELECT source_file, (row_number() OVER (ORDER BY min(file_time), source_file) - 1) // 1 AS batch
    FROM txn_landing GROUP BY source_file
),
timed AS (
    SELECT s.*, f.batch, row_number() OVER () AS rid
    FROM silver s JOIN files f USING (source_file) WHERE event_time IS NOT NULL
),
marks AS (
    SELECT batch, max(max_t) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 2 HOUR AS watermark
    FROM (SELECT batch, max(event_time) AS max_t FROM timed GROUP BY batch) b
),
pairs AS (
    SELECT t.*, m.watermark,
           make_timestamp((epoch_us(event_time) // 900000000 - i) * 900000000) AS window_start
    FROM timed t JOIN marks m USING (batch), range(4) r(i)
)"""

STREAM_VELOCITY = f"""
{_STREAM_PAIRS},
grouped AS (
    SELECT nameOrig, type AS transaction_type, transaction_date, window_start,
           window_start + INTERVAL 1 HOUR AS window_end, {_MEASURES}
    FROM pairs
    WHERE watermark IS NULL OR window_start + INTERVAL 1 HOUR > watermark
    GROUP BY ALL
),
scored AS (SELECT *, {_score()} AS fraud_score FROM grouped)
SELECT nameOrig, transaction_type, transaction_date, tx_count, total_amount, avg_amount, max_amount,
       fraud_count, high_value_count, window_start, window_end, fraud_score, fraud_score >= 0.7 AS is_suspicious
FROM scored
WHERE window_end <= (SELECT max(event_time) FROM timed) - INTERVAL 2 HOUR"""

# The same stream with ten landing files per micro-batch.
STREAM_VELOCITY_BATCHED = STREAM_VELOCITY.replace(
    "(row_number() OVER (ORDER BY min(file_time), source_file) - 1) // 1 AS batch",
    "(row_number() OVER (ORDER BY min(file_time), source_file) - 1) // 10 AS batch",
)

STREAM_ALERTS = f"""
SELECT * FROM ({STREAM_VELOCITY}) v WHERE is_suspicious"""

STREAM_LATE_DROP_COUNT = f"""
{_STREAM_PAIRS},
per_row AS (
    SELECT count(*) FILTER (WHERE window_start + INTERVAL 1 HOUR <= watermark) AS late
    FROM pairs GROUP BY rid
)
SELECT coalesce(sum(late), 0)::BIGINT AS late_pairs,
       (count(*) FILTER (WHERE late > 0))::BIGINT AS late_rows,
       (count(*) FILTER (WHERE late = 4))::BIGINT AS lost_rows
FROM per_row"""

# The rule table's eleven rules as the tests' data holds them: sequence,
# name, effective action and condition. The reports below follow them.
_RULES = (
    (1, "valid_amount", "warn", "amount > 0"),
    (2, "valid_transaction_type", "warn", "type IN ('CASH_IN','CASH_OUT','DEBIT','PAYMENT','TRANSFER')"),
    (3, "non_null_origin", "drop", "nameOrig IS NOT NULL"),
    (4, "non_null_destination", "drop", "nameDest IS NOT NULL"),
    (5, "valid_fraud_flag", "fail", "isFraud IN (0, 1)"),
    (6, "valid_flagged_fraud", "drop", "isFlaggedFraud IN (0, 1)"),
    (7, "valid_balance_non_negative", "warn", "newbalanceOrig >= 0 AND newbalanceDest >= 0"),
    (8, "high_value_flag_consistency", "warn",
     "NOT (amount > 200000 AND type IN ('TRANSFER','CASH_OUT') AND isFlaggedFraud = 0)"),
    (9, "step_in_range", "warn", "step BETWEEN 1 AND 743"),
    (10, "origin_balance_known", "warn", "oldbalanceOrg IS NOT NULL"),
    (11, "event_time_present", "warn", "event_time IS NOT NULL"),
)


def _rule_counts(ordered: bool) -> str:
    parts = []
    survived: list[str] = []
    for seq, name, action, cond in _RULES:
        where = f"WHERE {' AND '.join(survived)}" if ordered and survived else ""
        dropped = f"count(*) FILTER (WHERE coalesce(({cond}), false) = false)" if action == "drop" else "0"
        parts.append(
            f"SELECT {seq}::BIGINT AS rule_seq, '{name}' AS name, '{action}' AS action, "
            f"count(*)::BIGINT AS rows_seen, "
            f"(count(*) FILTER (WHERE NOT ({cond})))::BIGINT AS false_count, "
            f"(count(*) FILTER (WHERE ({cond}) IS NULL))::BIGINT AS null_count, "
            f"({dropped})::BIGINT AS dropped FROM txn_landing {where}"
        )
        if action == "drop":
            survived.append(f"coalesce(({cond}), false)")
    return "\nUNION ALL\n".join(parts)


RULE_REPORT = _rule_counts(ordered=True)

RULE_PROFILE = f"""
SELECT rule_seq, name, action, rows_seen - false_count - null_count AS pass_count, false_count, null_count
FROM ({_rule_counts(ordered=False)}) p"""


def _survivors_before(seq: int) -> str:
    conds = [f"coalesce(({c}), false)" for s, _, a, c in _RULES if a == "drop" and s < seq]
    return " AND ".join(conds) if conds else "true"


RULE_REPORT_BY_FILE = "\nUNION ALL\n".join(
    f"SELECT source_file, {seq}::BIGINT AS rule_seq, '{name}' AS name, "
    f"(count(*) FILTER (WHERE {_survivors_before(seq)}))::BIGINT AS rows_seen, "
    f"(count(*) FILTER (WHERE {_survivors_before(seq)} AND NOT ({cond})))::BIGINT AS false_count, "
    f"(count(*) FILTER (WHERE {_survivors_before(seq)} AND ({cond}) IS NULL))::BIGINT AS null_count "
    f"FROM txn_landing GROUP BY source_file"
    for seq, name, _, cond in _RULES
)

FAIL_RULE_CHECK = "\nUNION ALL\n".join(
    f"SELECT {seq}::BIGINT AS rule_seq, '{name}' AS name, "
    f"(count(*) FILTER (WHERE NOT ({cond})))::BIGINT AS would_fail "
    f"FROM txn_landing WHERE {_survivors_before(seq)}"
    for seq, name, action, cond in _RULES
    if action == "fail"
)

APPLY_RULE_SET = f"""
SELECT step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest,
       isFraud, isFlaggedFraud, event_time AT TIME ZONE 'UTC' AS event_time, source_file,
       file_time AT TIME ZONE 'UTC' AS file_time
FROM txn_landing WHERE {_survivors_before(len(_RULES) + 1)}"""

CSV_EXPORT_CHUNKED = """
SELECT step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest,
       isFraud, isFlaggedFraud
FROM txn_landing"""

# Rows removed by the drop rules, each with the first drop rule removing it.
SILVER_QUARANTINE = f"""
SELECT step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest,
       isFraud, isFlaggedFraud, event_time AT TIME ZONE 'UTC' AS event_time, source_file,
       file_time AT TIME ZONE 'UTC' AS file_time,
       CASE WHEN NOT coalesce(nameOrig IS NOT NULL, false) THEN 3
            WHEN NOT coalesce(nameDest IS NOT NULL, false) THEN 4
            ELSE 6 END::BIGINT AS rule_seq,
       CASE WHEN NOT coalesce(nameOrig IS NOT NULL, false) THEN 'non_null_origin'
            WHEN NOT coalesce(nameDest IS NOT NULL, false) THEN 'non_null_destination'
            ELSE 'valid_flagged_fraud' END AS rule_name
FROM txn_landing WHERE NOT ({_survivors_before(len(_RULES) + 1)})"""


BALANCE_RECONCILIATION = """
WITH sides AS (
    SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS transaction_date, type AS transaction_type,
           abs(newbalanceOrig - (oldbalanceOrg - CASE type WHEN 'CASH_IN' THEN -amount ELSE amount END)) AS s,
           CASE WHEN NOT regexp_matches(nameDest, '^[\\s\\p{Z}]*[mM]')
                THEN abs(newbalanceDest - (oldbalanceDest + CASE type WHEN 'CASH_IN' THEN -amount ELSE amount END)) END AS r
    FROM txn_landing
    WHERE amount > 0 AND type IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
      AND nameOrig IS NOT NULL AND nameDest IS NOT NULL
)
SELECT transaction_date, transaction_type, count(*)::BIGINT AS transactions,
       count(s)::BIGINT AS sender_checked, (count(*) FILTER (s > 0.005))::BIGINT AS sender_breaks,
       coalesce(sum(s) FILTER (s > 0.005), 0) AS sender_gap,
       count(r)::BIGINT AS recipient_checked, (count(*) FILTER (r > 0.005))::BIGINT AS recipient_breaks,
       coalesce(sum(r) FILTER (r > 0.005), 0) AS recipient_gap
FROM sides GROUP BY ALL
"""

# Rows that were delivered again under another file name count once.
_ONCE = f"""
WITH {_SILVER.strip()},
once AS (
    SELECT DISTINCT step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest,
           newbalanceDest, isFraud, isFlaggedFraud, event_time
    FROM silver
)"""

CASH_OUT_TRAILS = f"""{_ONCE},
transfers AS (SELECT *, row_number() OVER () AS id FROM once WHERE type = 'TRANSFER')
SELECT t.nameOrig, t.nameDest, t.event_time AS transfer_time, t.amount, t.isFraud,
       count(*)::BIGINT AS cash_outs, sum(c.amount) AS cashed_out, min(c.event_time) AS first_cash_out
FROM transfers t JOIN once c
  ON c.type = 'CASH_OUT' AND c.nameOrig = t.nameDest
 AND c.event_time > t.event_time AND c.event_time <= t.event_time + INTERVAL 24 HOUR
GROUP BY t.id, t.nameOrig, t.nameDest, t.event_time, t.amount, t.isFraud
"""

_EARLIER = "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING"
_LAST_DAY = "RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING"

FRAUD_FEATURES = f"""{_ONCE},
dated AS (SELECT *, row_number() OVER () AS id FROM once WHERE event_time IS NOT NULL),
incoming AS (
    SELECT id, sum(received) OVER (PARTITION BY account ORDER BY event_time {_LAST_DAY}) AS received_amount
    FROM (SELECT id, nameOrig AS account, event_time, NULL AS received FROM dated
          UNION ALL SELECT NULL, nameDest, event_time, amount FROM dated)
)
SELECT nameOrig, nameDest, type AS transaction_type, event_time, amount, isFraud,
       count(*) OVER (PARTITION BY nameOrig ORDER BY event_time {_LAST_DAY}) AS sent_count,
       coalesce(sum(amount) OVER (PARTITION BY nameOrig ORDER BY event_time {_LAST_DAY}), 0) AS sent_amount,
       coalesce(received_amount, 0) AS received_amount,
       count(DISTINCT nameOrig) OVER (PARTITION BY nameDest ORDER BY event_time {_LAST_DAY}) AS recipient_senders,
       count(*) OVER (PARTITION BY nameOrig, nameDest ORDER BY event_time {_EARLIER}) AS paid_before,
       max(event_time) OVER (PARTITION BY nameOrig ORDER BY event_time {_EARLIER}) AS last_sent
FROM dated JOIN incoming USING (id)
"""

FRAUD_RINGS = _ONCE.replace("WITH", "WITH RECURSIVE", 1) + """,
fraud AS (SELECT * FROM once WHERE isFraud = 1),
links AS (
    SELECT nameOrig AS a, nameDest AS b FROM fraud UNION SELECT nameDest, nameOrig FROM fraud
),
reach AS (
    SELECT a, a AS b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
),
placed AS (SELECT a AS account, min(b) AS ring_id, count(*)::BIGINT AS ring_accounts FROM reach GROUP BY a)
SELECT p.account, p.ring_id, p.ring_accounts, r.*  EXCLUDE (ring_id)
FROM placed p JOIN (
    SELECT ring_id, count(*)::BIGINT AS ring_transactions, sum(amount) AS ring_volume,
           min(event_time) AS first_time, max(event_time) AS last_time
    FROM fraud JOIN placed ON nameOrig = account GROUP BY ring_id
) r USING (ring_id)
"""

ALERT_BACKTEST = f"""
WITH windows AS ({VELOCITY_SCORE_NO_LABEL}),
{_SILVER.strip()},
scored AS (
    SELECT s.id, any_value(s.amount) AS amount, any_value(s.isFraud) AS isFraud, max(w.fraud_score) AS score
    FROM (SELECT *, row_number() OVER () AS id FROM silver WHERE event_time IS NOT NULL) s
    JOIN windows w ON w.nameOrig = s.nameOrig AND w.transaction_type = s.type
     AND w.transaction_date = s.transaction_date AND s.event_time >= w.window_start AND s.event_time < w.window_end
    GROUP BY s.id
),
counted AS (
    SELECT threshold, (count(*) FILTER (score >= threshold))::BIGINT AS alerted,
           (count(*) FILTER (score >= threshold AND isFraud = 1))::BIGINT AS alerted_fraud,
           (count(*) FILTER (score < threshold AND isFraud = 1))::BIGINT AS missed_fraud,
           coalesce(sum(amount) FILTER (score >= threshold AND isFraud = 1), 0) AS alerted_fraud_volume
    FROM (SELECT unnest([0.4, 0.7, 0.8, 0.9])::DOUBLE AS threshold) CROSS JOIN scored GROUP BY threshold
)
SELECT *, alerted_fraud / nullif(alerted, 0) AS alert_precision,
       alerted_fraud / nullif(alerted_fraud + missed_fraud, 0) AS alert_recall
FROM counted
"""
