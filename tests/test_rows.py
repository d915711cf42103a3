"""Hand-worked cases on small rows built here: cleansing, masking, rules,
scores, windows and reports."""

import datetime as dt
import hashlib
import logging

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from paylens.functions.columns import hash_account
from paylens.operators import reports, velocity
from paylens.plans import jobs
from paylens.schema import TRANSACTION_SCHEMA


def txn(step, type_, amount, orig, dest, fraud=0, flag=0, bal=1000.0):
    return (step, type_, amount, orig, bal, bal, dest, bal, bal, fraud, flag)


# Made up for the tests: four clean rows, and one for each way to be dirty.
DIRTY = [
    txn(12, "CASH_OUT", 18250.40, "C31", "C77", 1, 0),
    txn(12, "DEBIT", 640.75, "C32", "M78"),
    txn(13, "CASH_OUT", 412000.0, "C33", "C79"),
    txn(14, "payment", 99.9, "C34", "M80"),
    txn(15, "CASH_IN", -7.25, "C35", "C81"),
    txn(15, "PAYMENT", 310.0, None, "M82"),
    txn(16, "TRANSFER", 27.6, "C36", None),
    txn(17, "CASH_OUT", 5100.25, "C31", "C83", 1, 1),
    txn(18, None, 12.0, "C37", "C84", 0, 2),
]


@pytest.fixture
def dirty(spark):
    return spark.createDataFrame(DIRTY, TRANSACTION_SCHEMA)


def test_silver_keeps_clean_rows(dirty):
    silver = jobs.silver_rows(jobs.bronze_rows(dirty.withColumn("event_time", F.lit(None).cast("timestamp"))))
    rows = silver.collect()
    assert sorted((r["amount"], r["is_high_value"]) for r in rows) == [
        (640.75, False), (5100.25, False), (18250.4, True), (412000.0, True)]


def test_digests(spark):
    df = spark.createDataFrame([("C5550001",), ("M42",), (None,), ("C123",), ("M123",), ("1C2M3",)], "id string")
    got = [r[0] for r in df.select(hash_account("id")).collect()]
    assert got[0] == hashlib.sha256(b"5550001").hexdigest()
    assert got[1] == hashlib.sha256(b"42").hexdigest()
    assert got[2] is None
    assert got[3] == got[4] == got[5]


def _at(spark, rows):
    schema = "nameOrig string, type string, amount double, isFraud int, event_time timestamp, transaction_date date"
    return spark.createDataFrame(rows, schema)


def test_score_tiers(spark):
    t = dt.datetime(2025, 6, 1, 0, 5)
    d = t.date()
    rows = []
    for i, hv in enumerate([0, 1, 2, 3]):
        rows += [(f"a{i}", "TRANSFER", 20000.0, 0, t, d)] * hv + [(f"a{i}", "TRANSFER", 5.0, 0, t, d)]
    rows.append(("fraud", "TRANSFER", 5.0, 1, t, d))
    scored = velocity.scored_velocity(_at(spark, rows))
    scores = {r["nameOrig"]: r["fraud_score"] for r in scored.select("nameOrig", "fraud_score").distinct().collect()}
    assert scores == {"a0": 0.1, "a1": 0.4, "a2": 0.7, "a3": 0.9, "fraud": 0.9}
    total = scored.agg(F.sum("tx_count")).first()[0]
    assert total == 4 * len(rows)


def test_window_edge_and_midnight(spark):
    edge = _at(spark, [("a", "TRANSFER", 1.0, 0, dt.datetime(2025, 6, 1, 1, 0), dt.date(2025, 6, 1))])
    starts = sorted(r["window_start"] for r in velocity.scored_velocity(edge).collect())
    assert [s.strftime("%H:%M") for s in starts] == ["00:15", "00:30", "00:45", "01:00"]
    night = _at(spark, [
        ("a", "TRANSFER", 1.0, 0, dt.datetime(2025, 6, 1, 23, 50), dt.date(2025, 6, 1)),
        ("a", "TRANSFER", 1.0, 0, dt.datetime(2025, 6, 2, 0, 5), dt.date(2025, 6, 2)),
    ])
    shared = dt.datetime(2025, 6, 1, 23, 15)
    gold = velocity.scored_velocity(night).where(F.col("window_start") == F.lit(shared))
    assert gold.count() == 2
    proto = velocity.velocity_metrics(night, ["nameOrig"], "event_time").where(F.col("window_start") == F.lit(shared))
    assert proto.first()["tx_count"] == 2


def test_daily_report_on_dirty_rows(spark, dirty):
    timed = dirty.withColumn("event_time", F.lit(dt.datetime(2025, 6, 1, 12)).cast("timestamp"))
    report = {r["transaction_type"]: r for r in reports.daily_report(jobs.silver_rows(jobs.bronze_rows(timed))).collect()}
    out = report["CASH_OUT"]
    assert (out["total_transactions"], out["fraud_transactions"], out["legitimate_transactions"]) == (3, 2, 1)
    assert out["total_volume"] == pytest.approx(435350.65)
    assert out["avg_transaction_amount"] == pytest.approx(435350.65 / 3)
    assert out["fraud_volume"] == pytest.approx(23350.65)
    assert (out["unique_originators"], out["unique_recipients"]) == (2, 3)
    assert out["fraud_rate"] == pytest.approx(2 / 3)
    debit = report["DEBIT"]
    assert (debit["total_transactions"], debit["fraud_rate"], debit["fraud_volume_rate"]) == (1, 0.0, 0.0)


def test_null_label_counts_in_neither(spark):
    t = dt.datetime(2025, 6, 1, 1)
    rows = [(5, "TRANSFER", 50.0, "C1", 0.0, 0.0, "C2", 0.0, 0.0, None, 0, t)]
    schema = StructType(TRANSACTION_SCHEMA.fields + [StructField("event_time", TimestampType())])
    df = spark.createDataFrame(rows, schema)
    r = reports.daily_report(jobs.silver_rows(jobs.bronze_rows(df))).first()
    assert (r["total_transactions"], r["fraud_transactions"], r["legitimate_transactions"]) == (1, 0, 0)


def test_fraud_rate_rounds_half_up(spark):
    rows = [("T", 1 if i < 57 else 0) for i in range(800)]
    df = spark.createDataFrame(rows, "type string, isFraud int")
    assert reports.fraud_rate_by_type(df).first()["fraud_rate"] == 0.0713


def test_masking_collisions(spark):
    rows = [txn(1, "PAYMENT", 5.0, "C123", "M123"), txn(1, "PAYMENT", 5.0, "C123 ", "M9"), txn(1, "PAYMENT", 5.0, "C9", "M8")]
    out = reports.masking_collisions(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()
    by = {tuple(r["raw_ids"]): r["n_ids"] for r in out}
    assert by == {("C123", "M123"): 2, ("C9", "M9"): 2}


def test_environment_settings():
    from paylens.settings import settings_for

    assert (settings_for("prod").max_files_per_trigger, settings_for("prod").trigger_interval) == (10, "once")
    assert settings_for("staging").max_files_per_trigger == 5


def test_published_table_replaces_managed_and_staged_content(spark):
    from paylens.sources.tables import publish_location
    from paylens.workspace import Workspace

    ws = Workspace(spark)
    table = ws.table("published")
    spark.range(3).write.saveAsTable(table)
    for rows in (5, 7):
        spark.range(rows).write.parquet(ws.path(f"folder-{rows}"))
        publish_location(spark, table, ws.path(f"folder-{rows}"), layer="silver")
        assert spark.table(table).count() == rows


def test_windows_are_the_same_before_and_after_the_shuffle(spark):
    times = ["2025-06-01 00:00:00", "2025-06-01 00:14:59.999999", "2025-06-01 23:50:00", "2025-06-02 00:05:00.000001", None]
    rows = [(k % 2, float(k), 1, t) for k, t in enumerate(times * 3)]
    df = spark.createDataFrame(rows, "k long, amount double, isFraud int, at string").withColumn("at", F.col("at").cast("timestamp"))
    for size, slide in (("1 hour", "15 minutes"), ("50 minutes", "15 minutes"), ("1 hour", "1 hour")):
        plain, once = (
            sorted(velocity.velocity_metrics(df.coalesce(1), ["k"], "at", window_duration=size, slide_duration=slide, together=x).collect())
            for x in (False, True)
        )
        assert plain == once and len(plain) > 3
