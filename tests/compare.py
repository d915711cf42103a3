"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

VIEWS = ("txn_landing", "dq_rules", "csv_lines")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return datetime.datetime(value.year, value.month, value.day)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6) if abs(value) < 1e9 else float(f"{value:.12g}")
    if isinstance(value, pd.Timestamp):
        value = value.tz_convert(None) if value.tzinfo else value
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "tolist"):
        value = value.tolist()
        if isinstance(value, list):
            return tuple(value)
        return _norm(value)
    if isinstance(value, list):
        return tuple(value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(sdf, columns: list[str] | None = None) -> tuple[list[tuple], list[str]]:
    cols = columns or sdf.columns
    pdf = pd.DataFrame([r.asDict(recursive=True) for r in sdf.select(*cols).collect()], columns=cols)
    return rows(pdf, cols), cols


def assert_same(sdf, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    got, cols = spark_rows(sdf, columns)
    want = rows(expected, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (c, g, w)
            else:
                assert a == b, (c, g, w)
