"""Groups documents whose SimHash fingerprints differ in only a few bits.

A fingerprint has 64 bits, each set by a majority of the document's shingle
hashes. It is cut into so few segments that of two fingerprints within the
distance, one segment differs in at most one bit. Leaving out one bit of a
segment at a time gives 64 keys for each fingerprint, and two fingerprints
within the distance always share a key. So an equality join finds every pair,
and a count of the differing bits verifies it.

Fingerprints that share a key aren't all paired with each other, as a large
group of near copies would make a row of every pair:

1. Each is compared with the smallest and the largest one of its key only.
2. What hangs together by then is a part. Within a key, only fingerprints
   outside the key's largest part are compared with those of other parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paylens.operators.components import components
from paylens.workspace import written

SEED = 42


def fingerprint(text: str | None, width: int) -> int:
    """SimHash of all ``width``-word shingles, repeats included, with A-Z in lower case.

    Fewer words are one shingle; without words the fingerprint is 0. A bit is
    set if more than half of the shingles' XXH64 hashes have it.
    """
    words = (text or "").encode().lower().split()  # bytes know ASCII letters and blanks only
    if not words:
        return 0
    joined, size = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size + 1) - 1
    start = (end - size)[: max(1, len(words) - width + 1)].tolist()
    end = end[min(width, len(words)) - 1 :].tolist()
    votes = np.zeros(64, np.int64)
    for k in range(0, len(start), 1 << 14):
        pieces = zip(start[k : k + (1 << 14)], end[k : k + (1 << 14)])
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in pieces], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(start), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, width: int) -> Column:
    """The fingerprint of each text as a (signed) long."""

    def of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([fingerprint(x.as_py(), width) for x in column], pa.int64())

    of.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(of, "long")(text)


def deletion_keys(mark: Column, distance: int) -> Column:
    """Array of 64 keys; fingerprints within ``distance`` bits have at least one in common."""
    segments = max(2, distance // 2 + 1)
    borders = [-(-64 * k // segments) for k in range(segments + 1)]
    keys = []
    for low, high in zip(borders, borders[1:]):
        for bit in range(low, high):
            kept = ((1 << (high - low)) - 1) & ~(1 << (bit - low))
            keys.append(F.shiftrightunsigned(mark, low).bitwiseAND(F.lit(kept)).bitwiseOR(F.lit(bit << 32)))
    return F.array(*keys)


def close_parts(marks: DataFrame, distance: int) -> DataFrame:
    """Rows (mark, part): fingerprints with equal parts are linked, directly or through others.

    ``marks`` has each fingerprint once. A part is named after one of them.
    """
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance
    postings = marks.select("mark", F.explode(deletion_keys(F.col("mark"), distance)).alias("key"))
    ends = postings.groupBy("key").agg(F.min("mark").alias("low"), F.max("mark").alias("high"), F.count(F.lit(1)).alias("n"))
    ends = ends.where("n > 1").withColumnRenamed("key", "shared")
    # Of two fingerprints alone with a key, the smaller one is all that the other can meet.
    worth = (F.col("n") > 2) | ((F.col("mark") != F.col("low")) & near("mark", "low"))
    # Spark takes the postings to be as small as the marks, and would send all of them to every task.
    met = postings.hint("merge").join(ends, (F.col("key") == F.col("shared")) & worth).drop("shared")
    met = written(met, "met-marks")
    links = [met.where(F.col("mark") != F.col(end)).where(near("mark", end)).select("mark", end).toDF("a", "b") for end in ("low", "high")]
    parts = components(links[0].union(links[1]).distinct())
    parts = written(parts.select(F.col("node").alias("mark"), F.col("component").alias("part")), "mark-parts")

    members = met.where("n > 2").join(parts, "mark", "left").select("key", "mark", F.coalesce("part", "mark").alias("part"))
    members = written(members, "mark-members")
    sizes = members.groupBy("key", "part").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("key").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count(F.lit(1)).alias("parts"))
    split = members.join(main.where("parts > 1"), "key")
    x = split.where("part != main").select("key", F.col("mark").alias("x"), F.col("part").alias("a"))
    y = split.select("key", F.col("mark").alias("y"), F.col("part").alias("b"))
    more = x.join(y, (x["key"] == y["key"]) & (F.col("a") != F.col("b")) & near("x", "y")).select("a", "b").distinct()

    tops = components(more)
    known = marks.join(parts, "mark", "left").select("mark", F.coalesce("part", "mark").alias("part"))
    return known.join(tops, known["part"] == tops["node"], "left").select("mark", F.coalesce("component", "part").alias("part"))


def fingerprint_groups(docs: DataFrame, text: str = "text", width: int = 5, distance: int = 4) -> DataFrame:
    """A row for every row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in ``distance`` bits or fewer are
    linked, and ``component_id`` is the smallest doc_id that links lead to.
    Texts without words, NULL included, have fingerprint zero and are linked
    like any other. Rows without a doc_id link nothing and have no
    component_id. Other columns of ``docs`` play no role.
    """
    rows = written(docs.select("doc_id", fingerprints(F.col(text), width).alias("mark")), "fingerprints")
    classes = written(rows.where("doc_id IS NOT NULL").groupBy("mark").agg(F.min("doc_id").alias("least")), "marks")
    parts = written(classes.join(close_parts(classes.select("mark"), distance), "mark"), "named-marks")
    first = parts.groupBy("part").agg(F.min("least").alias("component_id"))
    named = parts.join(first, "part").select("mark", "component_id")
    return rows.join(named, "mark", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
