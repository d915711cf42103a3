"""Readers for the landing zone: headed CSV files, batch or streaming.

Columns bind by position whatever the header says (``enforceSchema``), a cell
that does not parse becomes NULL without touching its neighbours, missing
trailing cells are NULL, extra cells are dropped and blank lines give no row:
Spark's permissive CSV mode does all of this in the JVM scan.
"""

from __future__ import annotations

import json
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylens.schema import TRANSACTION_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
    # Landing paths may nest per day or producer; walk them all, and do not
    # turn directory names into partition columns.
    "recursiveFileLookup": "true",
}


def read_transactions_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Reads headed landing CSV under the transaction schema (or ``schema``)."""
    return spark.read.options(**CSV_OPTIONS).schema(schema or TRANSACTION_SCHEMA).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Reads headed CSV and infers column types from the data, as an
    exploration notebook does. Inference scans the files an extra time, so
    production jobs pass a schema instead."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def load_schema_document(path: str) -> StructType:
    """Loads a Spark JSON schema document (``{"type": "struct", "fields": [...]}``).

    The document is configuration read once on the driver; field metadata
    such as descriptions is kept on the resulting fields.
    """
    with open(path, encoding="utf-8") as fh:
        return StructType.fromJson(json.load(fh))


def read_csv_with_schema_document(spark: SparkSession, path: str, schema_path: str) -> DataFrame:
    """Reads headed landing CSV under the schema held in a JSON document."""
    return read_transactions_csv(spark, path, load_schema_document(schema_path))


#: A cell with the comma before it; commas between double quotes belong to the cell.
_CELL = r',(?:(?:"[^"]*")+[^,]*|[^,]*)'


def lossy_lines(lines: DataFrame, schema: StructType = TRANSACTION_SCHEMA) -> DataFrame:
    """The lines of landing CSV files from which ``read_transactions_csv`` silently loses data.

    ``lines`` has file_name, line_no (from 1) and line. A header is listed if
    it doesn't name the schema's columns in order, as the file may hold other
    data than it is read as. Another line is listed if it has too few or too
    many cells, or a cell that its column's type can't hold. Blank lines and
    empty cells lose nothing. ``cells`` counts a line's cells, and
    ``lost_columns`` names those that are read as NULL in spite of their text.
    """
    names = schema.fieldNames()
    texts = ", ".join(f"`{name}` string" for name in names)
    read = lines.select(
        "file_name", "line_no", "line",
        F.regexp_count(F.concat(F.lit(","), "line"), F.lit(_CELL)).cast("long").alias("cells"),
        F.from_csv("line", texts).alias("text"),
        F.from_csv("line", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)).alias("value"),
    )
    lost = F.array_compact(F.array(*[
        F.when((F.length(F.col("text")[name]) > 0) & F.col("value")[name].isNull(), F.lit(name)) for name in names
    ]))
    is_header = F.col("line_no") == 1
    named = F.array(*[F.col("text")[name] for name in names]) == F.array(*map(F.lit, names))
    read = read.withColumns({
        "lost_columns": F.when(is_header, F.array().cast("array<string>")).otherwise(lost),
        "misnamed": ~F.coalesce(named, F.lit(False)),
    })
    odd_size = F.col("cells") != len(names)
    return read.where(
        (is_header & (F.col("misnamed") | odd_size))
        | (~is_header & (F.trim("line") != "") & (odd_size | (F.size("lost_columns") > 0)))
    ).select("file_name", "line_no", "line", "cells", "lost_columns")


def with_source_path(df: DataFrame, landing_root: str, name: str = "source_file") -> DataFrame:
    """Adds each row's landing file path relative to ``landing_root``.

    Uses the scan's hidden ``_metadata.file_path`` column, so the file name
    costs nothing per row beyond the string itself.
    """
    root = urlparse(landing_root).path.rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    # File paths come back as URIs; keep what follows the landing root's path.
    rel = path.substr(F.instr(path, root) + F.lit(len(root)), F.length(path))
    return df.withColumn(name, rel)


def stream_landing_files(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    file_format: str = "csv",
    max_files_per_trigger: int = 1,
    max_file_age: str = "3650d",
) -> DataFrame:
    """Streams the files of a landing directory, each file once, in the order
    they landed (file modification time), at most ``max_files_per_trigger``
    files per micro-batch. The sink's checkpoint records consumed files, so a
    restart skips them.

    ``max_file_age`` is wide so that a backlog older than a week is not
    skipped when a stream starts late.
    """
    reader = (
        spark.readStream.schema(schema or TRANSACTION_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", max_file_age)
    )
    if file_format == "csv":
        reader = reader.options(**CSV_OPTIONS)
    else:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.format(file_format).load(path)
