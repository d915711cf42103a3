"""What runs leave on disk."""

import os
import time

from pyspark.sql import functions as F

from paylens.workspace import briefly_written, written


def shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    names = blocks.getAllFiles().mkString("\n").split("\n")
    return {name for name in names if os.path.basename(name).startswith("shuffle_")}


def test_written_rows_leave_no_shuffle_files(spark):
    halves = [spark.range(1000 * k, 1000 * k + 1000).groupBy((F.col("id") % 700).alias("k")).count() for k in range(2)]
    before = shuffle_files(spark)
    assert written(halves[0], "counts", halves[1]).agg(F.sum("count")).first()[0] == 2000
    halves[0].write.format("noop").mode("overwrite").save()
    kept = shuffle_files(spark) - before
    written(halves[0], "counts")
    end = time.time() + 20
    while shuffle_files(spark) - before - kept and time.time() < end:
        time.sleep(0.2)
    assert kept and not shuffle_files(spark) - before - kept


def test_briefly_written_rows_are_deleted(spark):
    with briefly_written(spark.range(5), "five") as rows:
        folder = os.path.dirname(rows.inputFiles()[0]).removeprefix("file://")
        assert rows.count() == 5 and os.path.isdir(folder)
    assert not os.path.exists(folder)
