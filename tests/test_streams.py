"""Real Structured Streaming runs over small landing folders built here,
checked against the batch replay of the same micro-batches."""

import datetime as dt
import os
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import spark_rows
from folders import local_dir
from paylens.plans import jobs
from paylens.sources.landing import stream_landing_files
from paylens.streaming import jobs as streams
from paylens.workspace import Workspace

SCHEMA = pa.schema(
    [
        ("step", pa.int32()),
        ("type", pa.string()),
        ("amount", pa.float64()),
        ("nameOrig", pa.string()),
        ("oldbalanceOrg", pa.float64()),
        ("newbalanceOrig", pa.float64()),
        ("nameDest", pa.string()),
        ("oldbalanceDest", pa.float64()),
        ("newbalanceDest", pa.float64()),
        ("isFraud", pa.int32()),
        ("isFlaggedFraud", pa.int32()),
        ("event_time", pa.timestamp("us", tz="UTC")),
        ("source_file", pa.string()),
        ("file_time", pa.timestamp("us", tz="UTC")),
    ]
)
BASE = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def row(name, minutes, amount=50.0, fraud=0, orig="C100", dest="C200", type_="TRANSFER"):
    t = BASE + dt.timedelta(minutes=minutes)
    return {
        "step": int(minutes // 60) + 1, "type": type_, "amount": amount, "nameOrig": orig, "oldbalanceOrg": 0.0,
        "newbalanceOrig": 0.0, "nameDest": dest, "oldbalanceDest": 0.0, "newbalanceDest": 0.0,
        "isFraud": fraud, "isFlaggedFraud": 0, "event_time": t, "source_file": name, "file_time": None,
    }


def land(folder, files, start_index=0):
    """Writes each file's rows as one Parquet file, modification times in order."""
    os.makedirs(folder, exist_ok=True)
    for i, (name, rows) in enumerate(files, start=start_index):
        ft = BASE + dt.timedelta(hours=i)
        for r in rows:
            r["file_time"] = ft
        path = os.path.join(folder, f"f{i:05d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=SCHEMA), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


# Late-data scenario: times in minutes after midnight; file 3 carries 00:20
# (lost) and 03:20 (counts only in the window starting 03:15).
LATE_FILES = [
    ("f0.csv", [row("f0.csv", 10)]),
    ("f1.csv", [row("f1.csv", 360, amount=20000.0)]),
    ("f2.csv", [row("f2.csv", 365)]),
    ("f3.csv", [row("f3.csv", 20), row("f3.csv", 200, orig="C101")]),
    ("f4.csv", [row("f4.csv", 720, fraud=1)]),
]


# More made-up files: a midnight crossing, a repeat and a late high-value row.
MERGE_FILES_LATE = [
    ("g0.csv", [row("g0.csv", 23 * 60 + 50), row("g0.csv", 24 * 60 + 5), row("g0.csv", 24 * 60 + 5)]),
    ("g1.csv", [row("g1.csv", 26 * 60, amount=50000.0), row("g1.csv", 22 * 60 + 30, amount=30000.0)]),
    ("g2.csv", [row("g2.csv", 25 * 60 + 59, orig="C7"), row("g2.csv", 40 * 60, orig="C7", fraud=1)]),
]


def spark_schema(spark):
    return spark.createDataFrame(
        [],
        "step int, type string, amount double, nameOrig string, oldbalanceOrg double, newbalanceOrig double, "
        "nameDest string, oldbalanceDest double, newbalanceDest double, isFraud int, isFlaggedFraud int, "
        "event_time timestamp, source_file string, file_time timestamp",
    ).schema


def run_velocity(spark, folder, ws, name, files_per_batch=1):
    table = ws.table(name)
    stream = stream_landing_files(spark, folder, spark_schema(spark), "parquet", files_per_batch)
    q = streams.start_velocity_stream(stream, table, ws.checkpoint(name), trigger="once")
    q.awaitTermination()
    return q, spark.table(table)


def test_bronze_stream_restart_loads_each_file_once(spark):
    ws = Workspace(spark)
    folder = local_dir(ws, "landing", "bronze")
    land(folder, LATE_FILES[:2])
    table = ws.table("transactions_raw")
    for _ in range(2):
        stream = stream_landing_files(spark, folder, spark_schema(spark), "parquet", 1)
        streams.start_bronze_stream(stream, table, ws.checkpoint("bronze"), trigger="once").awaitTermination()
    land(folder, LATE_FILES[2:], start_index=2)
    stream = stream_landing_files(spark, folder, spark_schema(spark), "parquet", 1)
    streams.start_bronze_stream(stream, table, ws.checkpoint("bronze"), trigger="once").awaitTermination()
    assert spark.table(table).count() == sum(len(f[1]) for f in LATE_FILES)
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    assert props.get("layer") == "bronze"


MERGE_FILES = [
    ("m0.csv", [row("m0.csv", 10, orig="C1"), row("m0.csv", 10, orig="C1"), {**row("m0.csv", 11), "step": None}]),
    ("m1.csv", [row("m1.csv", 10, orig="C1"), row("m1.csv", 70, orig="C2"), {**row("m1.csv", 11), "step": None}]),
    ("m2.csv", [row("m2.csv", 70, orig="C2"), row("m2.csv", 130, orig="C3")]),
]


def test_incremental_and_running_daily_reports(spark):
    from paylens.operators import reports

    ws = Workspace(spark)
    folder = local_dir(ws, "landing", "daily")
    land(folder, LATE_FILES + MERGE_FILES + MERGE_FILES_LATE)
    landing = spark.read.parquet(folder)
    full = reports.daily_report(jobs.silver_rows(jobs.bronze_rows(landing)))
    handler = streams.IncrementalDailyReport(ws.table("silver_by_date"), ws.table("daily"))
    stream = stream_landing_files(spark, folder, spark_schema(spark), "parquet", 2)
    streams.start_incremental_daily_stream(stream, handler, ws.checkpoint("incr"), trigger="once").awaitTermination()
    assert spark_rows(spark.table(ws.table("daily")), full.columns)[0] == spark_rows(full)[0]
    stream = stream_landing_files(spark, folder, spark_schema(spark), "parquet", 3)
    streams.start_daily_report_stream(stream, ws.table("running"), ws.checkpoint("running"),
                                      trigger="once").awaitTermination()
    # Tiny distinct counts are exact in the sketch.
    assert spark_rows(spark.table(ws.table("running")), full.columns)[0] == spark_rows(full)[0]


def test_running_report_estimates_large_groups(spark):
    rows = spark.range(60_000).selectExpr(
        "'PAYMENT' AS type", "DATE '2025-06-01' AS transaction_date", "1.0D AS amount", "0 AS isFraud",
        "true AS is_high_value", "concat('C', id) AS nameOrig", "concat('M', id) AS nameDest",
    )
    report = streams.running_daily_report(rows).first()
    assert abs(report["unique_originators"] - 60_000) < 1_800 and abs(report["unique_recipients"] - 60_000) < 1_800


def test_listener_reports_late_pairs_per_batch(spark):
    import time

    ws = Workspace(spark)
    folder = local_dir(ws, "landing", "listener")
    land(folder, LATE_FILES)
    listener = streams.LateRowsListener()
    spark.streams.addListener(listener)
    try:
        q, _ = run_velocity(spark, folder, ws, "velocity")
        for _ in range(50):
            if len(listener.recent.get(str(q.id), [])) >= len(q.recentProgress):
                break
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    assert sum(n for _, n in listener.recent[str(q.id)]) == 7


def test_local_checkpoints_are_written_directly(spark):
    key = streams.FILE_MANAGER
    for checkpoint, used in (("/mnt/shared/chk", streams.DIRECT_FILES), ("file:///chk", streams.DIRECT_FILES), ("hdfs://store/chk", None)):
        with streams.stream_settings(spark, checkpoint):
            assert spark.conf.get(key, None) == used
        assert spark.conf.get(key, None) is None
    spark.conf.set(key, "chosen.by.the.Session")
    try:
        with streams.stream_settings(spark, "/mnt/shared/chk"):
            assert spark.conf.get(key) == "chosen.by.the.Session"
        assert spark.conf.get(key) == "chosen.by.the.Session"
    finally:
        spark.conf.unset(key)


def test_settings_hold_until_a_stream_has_made_its_sources(spark, monkeypatch):
    ws = Workspace(spark)
    folder = local_dir(ws, "landing", "sources")
    land(folder, LATE_FILES)
    settings, seen = streams.stream_settings, []

    @contextmanager
    def watched(*args, **others):
        with settings(*args, **others):
            yield
            seen.extend(q.status["message"] for q in spark.streams.active)

    monkeypatch.setattr(streams, "stream_settings", watched)
    query, _ = run_velocity(spark, folder, ws, "velocity")
    assert query.exception() is None and not [message for message in seen if message.startswith("Initializing")]


def test_merges_broadcast_only_what_was_measured(spark):
    planned, measured = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    limit, used = spark.conf.get(planned), []

    def handler(batch, batch_id):
        used.append([batch.sparkSession.conf.get(key) for key in (planned, measured)])

    ws = Workspace(spark)
    folder = local_dir(ws, "landing", "broadcasts")
    land(folder, LATE_FILES)
    stream = stream_landing_files(spark, folder, spark_schema(spark), "parquet", 1)
    streams.start_silver_merge_stream(stream, handler, ws.checkpoint("merge"), trigger="once").awaitTermination()
    assert used and all(pair == ["-1", limit] for pair in used)
    assert spark.conf.get(planned) == limit
