"""CSV lines that lose data, and pseudonyms that need a secret. The lines are made up."""

import csv
import glob
import re

import pandas as pd
from pyspark.sql import functions as F

from paylens.plans import runs
from paylens.schema import TRANSACTION_COLUMNS
from paylens.sources.landing import lossy_lines, read_transactions_csv

HEADER = ",".join(TRANSACTION_COLUMNS)
GOOD = "1,PAYMENT,10.5,C1,1.0,2.0,M1,0.0,0.0,0,0"


def test_lossy_lines(spark):
    lines = [
        ("a", 1, HEADER, None), ("a", 2, GOOD, None), ("a", 3, "", None), ("a", 4, "  ", None),
        ("a", 5, GOOD.replace("10.5", "N/A"), (11, ["amount"])),
        ("a", 6, GOOD.replace("10.5", '"1,200.50"'), (11, ["amount"])),
        ("a", 7, GOOD.replace("PAYMENT", '"PAY, ' + "x, " * 9_000 + '"'), None),
        ("a", 8, GOOD + ",7", (12, [])), ("a", 9, "1,PAYMENT", (2, [])), ("a", 10, ",,,,,,,,,,", None),
        ("a", 11, "x,,12O,,,,,,,zwei,", (11, ["step", "amount", "isFraud"])),
        ("b", 1, HEADER.replace("nameOrig", "nameDest", 1), (11, [])), ("c", 1, HEADER + ",more", (12, [])), ("d", 1, "", (1, [])),
    ]
    table = spark.createDataFrame([r[:3] for r in lines], "file_name string, line_no int, line string")
    got = {(r.file_name, r.line_no): (r.cells, r.lost_columns) for r in lossy_lines(table).collect()}
    assert got == {r[:2]: r[3] for r in lines if r[3]}


def test_lines_not_listed_lose_no_cell(spark, sf01, tmp_path):
    lines = pd.read_parquet(f"{sf01}/csv_lines.parquet")
    listed = {(r.file_name, r.line_no) for r in runs.csv_quarantine(spark, sf01).collect()}
    data = lines[(lines.line_no > 1) & (lines.line.str.strip() != "")]
    kept = [r.line for r in data.itertuples() if (r.file_name, r.line_no) not in listed]
    assert 0 < len(data) - len(kept) < len(kept)
    (tmp_path / "kept.csv").write_text("\n".join([HEADER, *kept]), encoding="utf-8")
    empty = [sum(row[k] == "" for row in csv.reader(kept)) for k in range(11)]
    read = read_transactions_csv(spark, f"file://{tmp_path}")
    assert list(read.select([F.count_if(F.col(c).isNull()) for c in TRANSACTION_COLUMNS]).first()) == empty
