"""Table sinks: overwrite or append with row counts, partitioned and
clustered layouts, table tags, schema evolution, compaction, chunked CSV
export and change feeds between two table states.

Tables are Parquet in the session catalog. Row counts come from an
``Observation`` on the write itself, so reporting them costs no second scan.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paylens.schema import TRANSACTION_COLUMNS

log = logging.getLogger(__name__)


def clustered(df: DataFrame, cluster_by: list[str] | tuple[str, ...]) -> DataFrame:
    """Range-partitions on the clustering columns and sorts within each task.

    Each output file then covers a narrow, sorted key range, so min/max
    statistics in the Parquet footers let readers skip files and row groups.
    Range boundaries come from a sample, so no single task takes a whole date.
    """
    cols = list(cluster_by)
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)


def tag_table(spark: SparkSession, table: str, layer: str | None = None, comment: str | None = None, **props) -> None:
    """Sets the table's layer tag, other properties and comment."""
    tags = dict(props)
    if layer:
        tags["layer"] = layer
    if tags:
        kv = ", ".join(f"'{k}' = '{v}'" for k, v in tags.items())
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({kv})")
    if comment:
        escaped = comment.replace("'", "\\'")
        spark.sql(f"COMMENT ON TABLE {table} IS '{escaped}'")


def write_table(
    df: DataFrame,
    table: str,
    mode: str = "overwrite",
    partition_by: list[str] | tuple[str, ...] | None = None,
    cluster_by: list[str] | tuple[str, ...] | None = None,
    layer: str | None = None,
    comment: str | None = None,
) -> int:
    """Writes ``df`` to ``table`` and returns the number of rows written.

    ``overwrite`` replaces the content, ``append`` adds to it. With
    ``cluster_by`` rows are range-partitioned and sorted on those columns
    before the write; ``partition_by`` makes one folder per value.
    """
    # The observation sits above the range exchange: the sampling job that
    # picks range bounds must not add to the count.
    out = clustered(df, cluster_by) if cluster_by else df
    obs = Observation(f"rows_{table.replace('.', '_')}")
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = out.write.format("parquet").mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    rows = int(obs.get.get("rows", 0))
    spark = df.sparkSession
    if layer or comment:
        tag_table(spark, table, layer=layer, comment=comment)
    log.info("%s %d rows into %s", mode, rows, table)
    return rows


def publish_location(spark: SparkSession, table: str, folder: str, layer: str | None = None,
                     comment: str | None = None) -> None:
    """Points ``table`` at a folder of Parquet files written and checked
    beforehand: a catalog change only, so readers switch from the old
    content to the new at once and no data is copied. The old files stay,
    as older readers may still be reading them; clear them by age. Only a
    table whose columns change is dropped and made anew."""
    same = spark.catalog.tableExists(table) and (
        spark.table(table).dtypes == spark.read.parquet(folder).dtypes
    )
    if same:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")
    if layer or comment:
        tag_table(spark, table, layer=layer, comment=comment)


def overwrite_partitions(df: DataFrame, table: str, cluster_by: list[str] | None = None) -> int:
    """Replaces only the partitions of ``table`` that ``df`` holds rows for.

    Uses dynamic partition overwrite, so other partitions stay as stored and
    readable throughout. ``df`` must carry the table's columns; they are
    matched by name.
    """
    spark = df.sparkSession
    cols = spark.table(table).columns
    out = df.select(*cols)
    out = clustered(out, cluster_by) if cluster_by else out
    obs = Observation(f"rows_{table.replace('.', '_')}")
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        out.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return int(obs.get.get("rows", 0))


def append_evolving(df: DataFrame, table: str) -> None:
    """Appends ``df`` to ``table``, first adding any new columns to the
    table's schema. Stored files are not rewritten; their rows read the new
    columns as NULL."""
    spark = df.sparkSession
    existing = {f.name for f in spark.table(table).schema.fields}
    new = [f for f in df.schema.fields if f.name not in existing]
    if new:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({ddl})")
    cols = spark.table(table).columns
    df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in cols]).write.mode(
        "append"
    ).format("parquet").saveAsTable(table)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Reads a Parquet folder whose files were written with growing schemas:
    the union of all columns, NULL where a file lacks one. Merging footers
    costs a look at every file's schema, so tables use ``append_evolving``
    and the catalog schema instead."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def data_size(spark: SparkSession, path: str, suffix: str = "*.parquet") -> tuple[int, int]:
    """Total bytes and number of data files under ``path``.

    Lists the files with the binary-file source, which reads only file
    metadata when the content column is not selected.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", suffix)
        .option("recursiveFileLookup", "true")
        .load(path)
        .agg(F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"), F.count(F.lit(1)).alias("files"))
        .first()
    )
    return int(files["bytes"]), int(files["files"])


def compact(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    target_file_bytes: int = 64 * 1024 * 1024,
) -> int:
    """Rewrites a Parquet table made of many small files into few large ones
    at ``target_path``, rows unchanged, and returns the file count asked for.

    The count is at most ``max(1, ceil(bytes / target_file_bytes))``. Tasks
    read several small files each and nothing is shuffled. The source files
    stay in place, so readers of the old location are not disturbed.
    """
    total, _ = data_size(spark, source_path)
    n_files = max(1, math.ceil(total / target_file_bytes))
    spark.read.parquet(source_path).coalesce(n_files).write.mode("errorifexists").parquet(target_path)
    return n_files


CSV_EXPORT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_csv_chunks(
    df: DataFrame,
    landing_dir: str,
    rows_per_file: int = 100,
    max_files: int | None = None,
    order_by: list[str] | None = None,
) -> None:
    """Writes the transaction columns as headed CSV files of at most
    ``rows_per_file`` data rows each, to replay as a landing feed.

    NULL is written as an empty cell and an empty string as ``""``, quotes
    are doubled and white space is kept, so reading back with
    ``read_export`` gives the same values. ``max_files`` replays only the
    first ``rows_per_file * max_files`` rows in ``order_by`` order (a
    distributed top-k), for a short feed.
    """
    if max_files is not None:
        df = df.orderBy(*(order_by or ["step"])).limit(rows_per_file * max_files)
    (
        df.select(*TRANSACTION_COLUMNS)
        .write.options(**CSV_EXPORT_OPTIONS)
        .option("maxRecordsPerFile", rows_per_file)
        .mode("errorifexists")
        .csv(landing_dir)
    )


# Stands in for a quoted empty cell while reading an export, so that an
# empty string and NULL (an empty unquoted cell) stay apart.
_EMPTY_MARK = "\u0000empty\u0000"


def read_export(spark: SparkSession, landing_dir: str, schema) -> DataFrame:
    """Reads files written by ``export_csv_chunks`` back under ``schema``:
    an empty unquoted cell is NULL, a quoted empty cell an empty string."""
    raw = (
        spark.read.options(**CSV_EXPORT_OPTIONS)
        .option("multiLine", "true")
        .option("emptyValue", _EMPTY_MARK)
        .schema(schema)
        .csv(landing_dir)
    )
    fixed = [
        F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.simpleString() == "string"
        else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*fixed)


def change_feed(
    before: DataFrame,
    after: DataFrame,
    keys: list[str],
    compare: list[str],
) -> DataFrame:
    """Row changes from ``before`` to ``after`` with a ``change_type`` column.

    Groups match on ``keys`` with NULL equal to NULL. A key only in ``after``
    is an ``insert``, one only in ``before`` a ``delete``; a key in both whose
    ``compare`` columns differ gives an ``update_preimage`` and an
    ``update_postimage`` row. One full outer join; unchanged keys vanish.
    """
    value_cols = [c for c in before.columns if c not in keys]
    b = before.withColumn("__present", F.lit(True)).alias("b")
    a = after.withColumn("__present", F.lit(True)).alias("a")
    cond = [F.col(f"b.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys]
    joined = b.join(a, cond, "full_outer")

    def image(side: str, change: str):
        return F.struct(
            *[F.col(f"{side}.{k}").alias(k) for k in keys],
            F.lit(change).alias("change_type"),
            *[F.col(f"{side}.{c}").alias(c) for c in value_cols],
        )

    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
    in_b = F.col("b.__present").isNotNull()
    in_a = F.col("a.__present").isNotNull()
    changes = (
        F.when(~in_b, F.array(image("a", "insert")))
        .when(~in_a, F.array(image("b", "delete")))
        .when(differs, F.array(image("b", "update_preimage"), image("a", "update_postimage")))
    )
    return joined.where(changes.isNotNull()).select(F.inline(changes))
