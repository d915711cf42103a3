"""Where a run keeps its tables, checkpoints and landing copies.

Everything a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir``, inside a fresh run folder, so runs never collide
and executors on any host see the same files. Only a local session without
that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Whether Spark deletes a job's shuffle files as soon as the job has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job output.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset on a
    local master (tests, a laptop), a temporary folder is created and set as
    the checkpoint directory; on a cluster an unset value is an error, since
    a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("Set spark.checkpoint.dir to a folder shared by all executors.")
    root = tempfile.mkdtemp(prefix="paylens-")
    sc.setCheckpointDir(root)
    return root


def _write(parts: tuple[DataFrame, ...], path: str) -> DataFrame:
    spark = parts[0].sparkSession
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        for part in parts:
            part.write.mode("append").parquet(path)
    finally:
        spark.conf.unset(FREE_SHUFFLES) if before is None else spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(parts[0].schema).parquet(path)


def _new_path(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, *more: DataFrame) -> DataFrame:
    """The same rows, written once to the shared folder and read back.

    Cuts the lineage, so an executor lost later costs a re-read and not a
    recomputation, and lets several consumers share one computation. Shuffle
    files are deleted right after the write. With ``more`` frames of the same
    columns, one is written after the other, so their shuffles never need disk
    at the same time.
    """
    return _write((df, *more), _new_path(df.sparkSession, name))


@contextmanager
def briefly_written(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``written``, but the files are deleted at the end of the block."""
    spark = df.sparkSession
    path = _new_path(spark, name)
    try:
        yield _write((df,), path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


class Workspace:
    """A run folder with its own table namespace (a database at a location)."""

    def __init__(self, spark: SparkSession, root: str | None = None, name: str | None = None):
        self.spark = spark
        base = root or shared_root(spark)
        self.run_id = name or uuid.uuid4().hex[:12]
        self.root = f"{base.rstrip('/')}/paylens-run-{self.run_id}"
        self.database = f"paylens_{self.run_id}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.path('warehouse')}'"
        )

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)
