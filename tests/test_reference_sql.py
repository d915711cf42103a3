"""Each job against its reference SQL on the sf0.01 tables."""

import pytest

from compare import assert_same, duck
from paylens.plans import reference_sql as ref
from paylens.plans import runs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silver_merge_keeps_first_batch_rows(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    cols = ["step", "type", "amount", "nameOrig", "nameDest", "source_file", "file_time"]
    assert_same(runs.silver_merge(spark, data), duck(data, ref.SILVER_MERGE_KEYS), cols)
