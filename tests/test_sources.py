"""Landing readers, table sinks, maintenance jobs and ordered helpers on
small inputs built here."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import spark_rows
from folders import local_dir
from paylens.operators.sequence import global_index, prefix_max
from paylens.plans import jobs
from paylens.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from paylens.sources import landing as src
from paylens.sources import tables
from paylens.workspace import Workspace

HEADER = ",".join(TRANSACTION_COLUMNS)


def write_files(folder, files):
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)


@pytest.fixture
def ws(spark):
    return Workspace(spark)


def test_malformed_csv_cells(spark, ws):
    folder = local_dir(ws, "landing", "csv")
    # Made-up landing lines: a bad number, a short row, a long row, a quoted
    # comma, a blank line and a header that names the columns differently.
    write_files(folder, {
        "a/one.csv": "\n".join([
            "step,type,amount,nameDest,oldbalanceOrg,newbalanceOrig,nameOrig,x,y,z,w,extra",
            '1,PAYMENT,12O45.50,C1,1,2,M1,3,4,0,0',
            '2,TRANSFER,"1,200.50",C2',
            "",
            '3, CASH_IN ,5.5,"C3, Jr",1,2,M3,3,4,0,0,99,100',
        ]),
        "b/header_only.csv": HEADER,
    })
    rows = sorted(src.read_transactions_csv(spark, folder).collect(), key=lambda r: r["step"])
    assert [r["step"] for r in rows] == [1, 2, 3]
    assert rows[0]["amount"] is None and rows[0]["nameOrig"] == "C1" and rows[0]["nameDest"] == "M1"
    assert rows[1]["amount"] is None and rows[1]["oldbalanceOrg"] is None and rows[1]["isFlaggedFraud"] is None
    assert rows[2]["type"] == " CASH_IN " and rows[2]["nameOrig"] == "C3, Jr" and rows[2]["isFlaggedFraud"] == 0


def test_header_only_gives_empty_typed_table(spark, ws):
    folder = local_dir(ws, "landing", "empty")
    write_files(folder, {"only.csv": HEADER + "\n"})
    df = src.read_transactions_csv(spark, folder)
    assert df.count() == 0 and df.schema == TRANSACTION_SCHEMA


def test_schema_document_drives_types(spark, ws):
    folder = local_dir(ws, "landing", "doc")
    write_files(folder, {"f.csv": HEADER + "\n7,PAYMENT,5.0,C1,1,2,M1,3,4,0,0\n"})
    doc = json.loads(TRANSACTION_SCHEMA.json())
    path = os.path.join(local_dir(ws, "conf"), "schema.json")
    with open(path, "w") as fh:
        json.dump(doc, fh)
    same = src.read_csv_with_schema_document(spark, folder, path)
    assert same.schema == TRANSACTION_SCHEMA
    doc["fields"][0]["type"] = "string"
    with open(path, "w") as fh:
        json.dump(doc, fh)
    changed = src.read_csv_with_schema_document(spark, folder, path)
    assert changed.schema["step"].dataType.simpleString() == "string"
    assert [f.dataType for f in changed.schema.fields[1:]] == [f.dataType for f in TRANSACTION_SCHEMA.fields[1:]]
    assert changed.first()["amount"] == 5.0


def test_export_round_trip_keeps_odd_values(spark, ws):
    # Made-up odd strings: spaces, no-break spaces, quotes, commas,
    # backslashes, a newline, empty text and NULL.
    odd = ["", None, "  lead", "trail ", 'say "hi"', "a,b", "back\\", "line\nbreak", "Zürich ✓"]
    rows = [(i, v, float(i) / 3, v, 1.5e300, -0.0, "M1", 2.0, 3.0, 0, None) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, TRANSACTION_SCHEMA)
    folder = ws.path("export")
    tables.export_csv_chunks(df.repartition(1), folder, rows_per_file=4)
    back = tables.read_export(spark, folder, TRANSACTION_SCHEMA)
    assert spark_rows(back)[0] == spark_rows(df)[0]
    n_files = len([f for f in os.listdir(folder.removeprefix("file:")) if f.endswith(".csv")])
    assert n_files >= -(-len(rows) // 4)


def test_compaction_keeps_rows_and_limits_files(spark, ws):
    small = ws.path("small")
    df = spark.range(0, 500).withColumn("v", F.col("id") * 2)
    df.repartition(50).write.parquet(small)
    target = ws.path("compacted")
    n = tables.compact(spark, small, target)
    assert n == 1
    files = [f for f in os.listdir(target.removeprefix("file:")) if f.endswith(".parquet")]
    assert len(files) <= n
    assert spark_rows(spark.read.parquet(target))[0] == spark_rows(df)[0]
    assert len([f for f in os.listdir(small.removeprefix("file:")) if f.endswith(".parquet")]) == 50


def test_evolving_append_widens_schema(spark, ws):
    table = ws.table("evolving")
    first = spark.createDataFrame([(1, "a")], "step int, source_file string")
    tables.write_table(first, table)
    later = spark.createDataFrame([(2, "b", dt.datetime(2025, 6, 2))], "step int, source_file string, event_time timestamp")
    tables.append_evolving(later, table)
    got = {r["step"]: r["event_time"] for r in spark.table(table).collect()}
    assert got == {1: None, 2: dt.datetime(2025, 6, 2)}


def test_change_feed(spark):
    before = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "c", 30)], "d int, t string, n bigint")
    after = spark.createDataFrame([(1, "a", 10), (2, "b", 21), (None, "c", 30), (3, "e", 5)], "d int, t string, n bigint")
    before = before.union(spark.createDataFrame([(4, "gone", 1)], before.schema))
    out = {(r["d"], r["t"], r["change_type"]): r["n"] for r in tables.change_feed(before, after, ["d", "t"], ["n"]).collect()}
    assert out == {
        (2, "b", "update_preimage"): 20,
        (2, "b", "update_postimage"): 21,
        (3, "e", "insert"): 5,
        (4, "gone", "delete"): 1,
    }


def test_table_tags_and_partitioned_write(spark, ws):
    table = ws.table("tagged")
    df = spark.createDataFrame([(dt.date(2025, 6, 1), "A", 1), (dt.date(2025, 6, 2), "B", 2)],
                               "transaction_date date, transaction_type string, n int")
    n = tables.write_table(df, table, partition_by=["transaction_date"],
                           cluster_by=["transaction_date", "transaction_type"], layer="gold", comment="x")
    assert n == 2
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    assert props["layer"] == "gold"
    parts = spark.sql(f"SHOW PARTITIONS {table}").count()
    assert parts == 2


@pytest.mark.parametrize("seed", [1, 2])
def test_global_index_and_prefix_max_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    data = [(rnd.randint(0, 20), f"k{i}", rnd.choice([None, rnd.randint(0, 1000)])) for i in range(300)]
    df = spark.createDataFrame(data, "a int, b string, v int").repartition(7)
    indexed = global_index(df, ["a", "b"], "idx")
    got = sorted((r["a"], r["b"], r["idx"]) for r in indexed.collect())
    assert [g[2] for g in got] == list(range(len(data)))
    with_max = prefix_max(indexed, "idx", "v", "pm", exclusive=True, bucket_size=13).collect()
    by_idx = {r["idx"]: r for r in with_max}
    running = None
    for i in range(len(data)):
        assert by_idx[i]["pm"] == running
        v = by_idx[i]["v"]
        if v is not None:
            running = v if running is None else max(running, v)
    w = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inclusive = prefix_max(indexed, "idx", "v", "pm", exclusive=False, bucket_size=13)
    check = inclusive.withColumn("ref", F.max("v").over(w)).where(~F.col("pm").eqNullSafe(F.col("ref")))
    assert check.count() == 0


def test_silver_from_csv_dates_by_step(spark):
    rows = [(3, "PAYMENT", 20000.0, "C12", 1.0, 1.0, "M12", 1.0, 1.0, 0, 0),
            (None, "PAYMENT", 5.0, "C13", 1.0, 1.0, "M13", 1.0, 1.0, 0, 0),
            (3, "payment", 5.0, "C14", 1.0, 1.0, "M14", 1.0, 1.0, 0, 0)]
    out = jobs.silver_from_csv(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()
    assert len(out) == 2
    dated = {r["nameOrig"]: (r["event_time"], r["transaction_date"], r["is_high_value"]) for r in out}
    assert sorted(dated.values(), key=str) == sorted(
        [(dt.datetime(2025, 6, 1, 2), dt.date(2025, 6, 1), True), (None, None, False)], key=str)


def test_read_evolving_folder(spark, ws):
    folder = ws.path("evolving_files")
    spark.createDataFrame([(1, "a")], "step int, source_file string").write.parquet(f"{folder}/part=1")
    spark.createDataFrame([(2, "b", 5.0)], "step int, source_file string, amount double").write.parquet(f"{folder}/part=2")
    got = {r["step"]: r["amount"] for r in tables.read_evolving(spark, folder).collect()}
    assert got == {1: None, 2: 5.0}
