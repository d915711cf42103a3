"""Plan shape of the main jobs: pushed filters, pruned columns, the number
of shuffles, and no Python in the row path."""

import contextlib
import io
import re

from paylens.operators import reports, velocity
from paylens.plans import jobs, runs


def plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def shuffles(text: str) -> list[str]:
    return re.findall(r"Exchange (\w+)", text)


def no_python(text: str) -> bool:
    return not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|MapInPandas|MapInArrow", text)


def test_silver_is_narrow_and_filters_reach_the_scan(spark, sf01):
    text = plan(runs.clean_silver(spark, sf01), "formatted")
    assert shuffles(text) == []
    assert "GreaterThan(amount,0.0)" in text and "IsNotNull(nameOrig)" in text
    assert no_python(text)


def test_velocity_is_one_shuffle(spark, sf01):
    text = plan(velocity.scored_velocity(runs.clean_silver(spark, sf01)))
    assert shuffles(text) == ["hashpartitioning"]
    # Rows are placed in their windows after the shuffle, so each travels once.
    assert re.search(r"hashpartitioning\(nameOrig#\d+, transaction_type#\d+, transaction_date#\d+, ", text)
    assert "Generate explode" in text and "Expand" not in text and no_python(text)
    # Only the columns the measures need are read.
    read = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "oldbalanceOrg" not in read and "file_time" not in read


def test_clustered_velocity_is_one_shuffle_of_its_input(spark, sf01):
    text = plan(velocity.scored_velocity(runs.clean_silver(spark, sf01), cluster_by=jobs.VELOCITY_CLUSTER))
    assert shuffles(text) == ["rangepartitioning"] and text.index("Generate explode") < text.index("rangepartitioning")


def test_daily_report_two_aggregation_levels(spark, sf01):
    text = plan(reports.daily_report(runs.clean_silver(spark, sf01)))
    assert shuffles(text) == ["hashpartitioning", "hashpartitioning"]
    assert no_python(text)


def test_accounts_are_masked_after_the_shuffles(spark, sf001):
    for job in (runs.activity_bursts, runs.account_balance_history):
        text = plan(job(spark, sf001))
        assert "sha2(" in text and text.rindex("sha2(") < text.index("Exchange")


def test_merged_rows_are_masked_after_the_shuffles(spark, sf001):
    for dedup in (False, True):
        text = plan(runs.merged_silver(runs.landing(spark, sf001), dedup))
        assert "sha2(" in text and text.rindex("sha2(") < text.index("Exchange")
