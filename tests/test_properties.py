"""Properties checked on random small inputs against brute-force versions."""

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paylens.operators import  velocity

KEYS = ("step", "nameOrig", "nameDest", "amount")
SCHEMA = "batch int, step int, nameOrig string, nameDest string, amount double, tag int"

# Random rows drawn from a few values each, so keys repeat across batches.
ROWS = st.lists(
    st.tuples(
        st.integers(0, 3),
        st.one_of(st.none(), st.integers(1, 3)),
        st.sampled_from(["a", "b", None]),
        st.sampled_from(["x", "y"]),
        st.sampled_from([1.0, 2.5]),
        st.integers(0, 1000),
    ),
    min_size=0,
    max_size=25,
)

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_force_merge(rows, null_safe=False, dedup=False):
    """Merges batch after batch into a list, as a loop of single merges."""
    table = []
    for b in sorted({r[0] for r in rows}):
        batch = [r for r in rows if r[0] == b]
        if dedup:
            seen, unique = set(), []
            for r in batch:
                if r[1:5] not in seen:
                    seen.add(r[1:5])
                    unique.append(r)
            batch = unique
        stored = {r[1:5] for r in table}
        for r in batch:
            key = r[1:5]
            if not null_safe and any(v is None for v in key):
                table.append(r)
            elif key not in stored:
                table.append(r)
    return table


RULE_ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-2, 3)), st.one_of(st.none(), st.sampled_from(["a", "b"]))),
    max_size=30,
)


TIMES = st.lists(
    st.tuples(st.sampled_from(["p", "q"]), st.integers(0, 60 * 30), st.sampled_from([5.0, 20000.0])),
    min_size=1,
    max_size=20,
)


@SLOW
@given(TIMES)
def test_windows_hold_each_row_four_times_and_repartitioning_changes_nothing(spark, rows):
    base = dt.datetime(2025, 6, 1)
    data = [(n, "TRANSFER", a, 0, base + dt.timedelta(minutes=m), (base + dt.timedelta(minutes=m)).date())
            for n, m, a in rows]
    df = spark.createDataFrame(
        data, "nameOrig string, type string, amount double, isFraud int, event_time timestamp, transaction_date date")
    scored = velocity.scored_velocity(df)
    assert scored.agg(F.sum("tx_count")).first()[0] == 4 * len(rows)
    again = velocity.scored_velocity(df.repartition(3))
    assert sorted(map(tuple, scored.collect())) == sorted(map(tuple, again.collect()))
    # Brute force: a row at t lies in windows starting at the four 15-minute
    # marks in (t - 1 hour, t].
    expected = collections.Counter()
    for n, m, a in rows:
        first = m - m % 15
        for i in range(4):
            start = first - 15 * i
            day = (base + dt.timedelta(minutes=m)).date()
            expected[(n, day, base + dt.timedelta(minutes=start))] += 1
    got = {(r["nameOrig"], r["transaction_date"], r["window_start"]): r["tx_count"] for r in scored.collect()}
    assert got == dict(expected)
