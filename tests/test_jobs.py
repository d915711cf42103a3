"""Laws of the registered jobs over the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from paylens.plans import runs
from paylens.schema import TRANSACTION_COLUMNS


@pytest.fixture(scope="module")
def txn(spark, sf01):
    return runs.landing(spark, sf01)


def test_export_round_trip_on_landing_rows(spark, sf01, txn):
    back = runs.csv_export_chunked(spark, sf01, rows_per_file=500)
    assert spark_rows(back)[0] == spark_rows(txn.select(*TRANSACTION_COLUMNS))[0]


def test_bronze_load_keeps_every_row(spark, sf01, txn):
    bronze = runs.bronze_batch_load(spark, sf01)
    cols = txn.columns
    assert spark_rows(bronze, cols)[0] == spark_rows(txn, cols)[0]
    assert bronze.select("ingestion_timestamp").distinct().count() == 1


def test_rule_report_laws(spark, sf01, txn):
    report = sorted(runs.rule_report(spark, sf01).collect(), key=lambda r: r["rule_seq"])
    assert report[0]["rows_seen"] == txn.count()
    for prev, cur in zip(report, report[1:]):
        assert cur["rows_seen"] == prev["rows_seen"] - prev["dropped"]
    survivors = runs.apply_rule_set(spark, sf01).count()
    assert survivors == report[-1]["rows_seen"] - report[-1]["dropped"]
    by_file = runs.rule_report_by_file(spark, sf01).groupBy("rule_seq").agg(
        F.sum("rows_seen").alias("s"), F.sum("false_count").alias("f"), F.sum("null_count").alias("n"))
    totals = {r["rule_seq"]: (r["s"], r["f"], r["n"]) for r in by_file.collect()}
    assert totals == {r["rule_seq"]: (r["rows_seen"], r["false_count"], r["null_count"]) for r in report}
    for r in runs.rule_profile(spark, sf01).collect():
        assert r["pass_count"] + r["false_count"] + r["null_count"] == txn.count()
    assert [r["would_fail"] for r in runs.fail_rule_check(spark, sf01).collect()] == [0]


def test_silver_layers_agree(spark, sf01):
    clean = runs.silver_clean(spark, sf01)
    refresh = runs.silver_batch_refresh(spark, sf01)
    cols = [c for c in refresh.columns if c != "ingestion_timestamp"]
    assert spark_rows(clean, cols)[0] == spark_rows(refresh, cols)[0]
    assert clean.where(F.col("delta_operation") != "INSERT").count() == 0
    full = runs.silver_clean_full_rules(spark, sf01)
    assert full.count() == clean.where(F.col("isFlaggedFraud").isin(0, 1)).count()


def test_merges(spark, sf01):
    keys = ["step", "nameOrig", "nameDest", "amount"]
    dedup = runs.silver_merge_dedup(spark, sf01)
    clean = runs.clean_silver(spark, sf01)
    assert dedup.count() == dedup.select(*keys).distinct().count() == clean.select(*keys).distinct().count()
    merged = runs.silver_merge(spark, sf01)
    streamed = runs.stream_silver_merge(spark, sf01)
    cols = keys + ["source_file", "type", "isFraud"]
    assert spark_rows(merged, cols)[0] == spark_rows(streamed, cols)[0]


def test_velocity_variants(spark, sf01):
    keys = ["nameOrig", "transaction_type", "transaction_date", "window_start"]
    gold = {tuple(r[k] for k in keys): r for r in runs.gold_velocity_scored(spark, sf01).collect()}
    nolabel = runs.velocity_score_no_label(spark, sf01).collect()
    assert len(nolabel) == len(gold)
    for r in nolabel:
        g = gold[tuple(r[k] for k in keys)]
        assert r["fraud_score"] <= g["fraud_score"]
        assert r["fraud_score"] == g["fraud_score"] or g["fraud_count"] > 0
    hourly = runs.velocity_tumbling_hourly(spark, sf01).agg(F.sum("tx_count")).first()[0]
    assert hourly == runs.clean_silver(spark, sf01).where(F.col("event_time").isNotNull()).count()
    one = runs.stream_velocity_batched(spark, sf01, files_per_batch=1)
    assert spark_rows(one)[0] == spark_rows(runs.stream_velocity(spark, sf01))[0]
    late = runs.stream_late_drop_count(spark, sf01).first()
    assert late["lost_rows"] <= late["late_rows"] <= late["late_pairs"] <= 4 * late["late_rows"]


def test_batch_runner_twice_gives_the_same_tables(spark, sf01, txn):
    from paylens.plans import jobs
    from paylens.workspace import Workspace

    ws = Workspace(spark)
    names = [ws.table(n) for n in ("transactions_raw", "transactions_clean", "daily_fraud_report_compact")]
    first = jobs.medallion_batch(spark, txn, *names)
    gold = spark_rows(spark.table(names[2]))[0]
    second = jobs.medallion_batch(spark, txn, *names)
    assert (first.bronze, first.silver, first.gold) == (second.bronze, second.silver, second.gold)
    assert first.bronze == txn.count()
    assert spark_rows(spark.table(names[2]))[0] == gold


def test_redelivered_files_against_brute_force(spark, sf01):
    import collections

    import pandas as pd

    got = {r["first_file"]: sorted(r["repeat_files"]) for r in runs.redelivered_files(spark, sf01).collect()}
    pdf = pd.read_parquet(f"{sf01}/txn_landing.parquet")
    cols = list(TRANSACTION_COLUMNS) + ["event_time"]
    content = {}
    for name, part in pdf.groupby("source_file"):
        rows = collections.Counter(tuple(None if pd.isna(v) else v for v in r) for r in part[cols].itertuples(index=False))
        content[name] = (frozenset(rows.items()), part["file_time"].min())
    groups = collections.defaultdict(list)
    for name, (rows, ft) in content.items():
        groups[rows].append((ft, name))
    want = {}
    for files in groups.values():
        if len(files) > 1:
            files.sort()
            want[files[0][1]] = sorted(n for _, n in files[1:])
    assert got == want


def test_quarantine_holds_exactly_the_dropped_rows(spark, sf01, txn):
    report = {r["rule_seq"]: r for r in runs.rule_report(spark, sf01).collect()}
    quarantine = runs.silver_quarantine(spark, sf01)
    by_rule = {r["rule_seq"]: r["count"] for r in quarantine.groupBy("rule_seq").count().collect()}
    assert by_rule == {k: r["dropped"] for k, r in report.items() if r["dropped"] > 0}
    kept = runs.apply_rule_set(spark, sf01)
    assert quarantine.count() + kept.count() == txn.count()
    cols = txn.columns
    both = spark_rows(kept.unionByName(quarantine.select(*cols)), cols)[0]
    assert both == spark_rows(txn, cols)[0]
