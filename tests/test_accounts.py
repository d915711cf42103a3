"""Account jobs against a plain recomputation over all rows."""

from collections import defaultdict
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from paylens.operators import accounts
from paylens.plans import jobs, runs
from paylens.schema import TRANSACTION_COLUMNS


def by_sender(rows):
    groups = defaultdict(list)
    for r in rows:
        if r["event_time"]:
            groups[r["nameOrig"]].append(r)
    return {k: sorted(v, key=lambda r: r["event_time"]) for k, v in groups.items()}


def close(got, want):
    got, want = sorted(got, key=str), sorted(want, key=str)
    assert len(got) == len(want) > 0
    for a, b in zip(got, want):
        assert all(x == pytest.approx(y, abs=1e-4) if isinstance(x, float) and y is not None else x == y for x, y in zip(a, b)), (a, b)


def test_burst_limits(spark):
    times = ["10:00:00", "10:15:00", "10:30:00.000001", "23:50:00", "23:50:00"]
    row = {c: 1 for c in ("step", "isFraud", "isFlaggedFraud")} | {"type": "TRANSFER", "nameOrig": "a", "nameDest": "b"}
    rows = [row | {"amount": float(k), "event_time": f"2025-06-01 {t}"} for k, t in enumerate(times)]
    rows.append(row | {"amount": 9.0, "event_time": "2025-06-02 00:05:00"})
    silver = spark.createDataFrame(rows).withColumn("event_time", F.col("event_time").cast("timestamp"))
    silver = silver.withColumns({c: F.lit(0.0) for c in ("oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")})
    got = accounts.activity_bursts(silver.union(silver)).select("tx_count", "total_amount").collect()
    assert sorted(map(tuple, got)) == [(2, 1.0), (3, 16.0)]


def test_exposure_in_a_circle(spark):
    """Two accounts that pay each other, one of which received fraud."""
    rows = [("x", "a", 100.0, 1), ("a", "b", 50.0, 0), ("b", "a", 100.0, 0), ("b", "b", 50.0, None), ("b", "c", 5.0, 0)]
    silver = spark.createDataFrame(rows, "nameOrig string, nameDest string, amount double, isFraud int")
    others = [c for c in TRANSACTION_COLUMNS if c not in silver.columns and c != "type"]
    silver = silver.withColumns({c: F.lit(0) for c in others} | {"type": F.lit("TRANSFER"), "event_time": F.current_timestamp()})
    got = {r["account"]: r["fraud_exposure"] for r in accounts.fraud_exposure(silver).collect()}
    a = 0.5 / (1 - 0.425 * 0.425 / (1 - 0.425))  # a = 0.5 + 0.425 b and b = 0.425 a + 0.425 b
    b = 0.425 * a / (1 - 0.425)
    assert got == pytest.approx({"a": a, "b": b, "c": 0.85 * b}, abs=1e-6)


def test_period_report(spark, sf01):
    silver = runs.clean_silver(spark, sf01).where("event_time IS NOT NULL").toPandas()
    silver["date"] = silver.event_time.dt.normalize()
    first = pd.concat([silver[[c, "date"]].set_axis(["account", "date"], axis=1) for c in ("nameOrig", "nameDest")]).groupby("account").date.min()
    starts = {"day": silver.date, "week": silver.date - pd.to_timedelta(silver.date.dt.weekday, "D"), "month": silver.date.dt.to_period("M").dt.start_time}
    want = []
    for kind, start in starts.items():
        for types in (silver.type, pd.Series("ALL", silver.index)):
            for (s, t), g in silver.groupby([start, types]):
                active = set(g.nameOrig) | set(g.nameDest)
                fraud = g[g.isFraud == 1]
                want.append((kind, s.date(), t, len(g), float(g.amount.sum()), len(fraud), float(fraud.amount.sum()), len(active), int((first[list(active)] >= s).sum())))
    close([tuple(r) for r in runs.period_report(spark, sf01).collect()], want)
