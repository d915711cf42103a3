"""Removes lines that an earlier line of the corpus already says.

An exact set-similarity join, in DataFrame operations only. A line is the set
of its word shingles (a short line is one shingle), and two lines match at a Jaccard similarity of 0.8 or
more. Matching sets of n tokens must share one among the first
n - ceil(0.8 * n) + 1 of them, in whatever order all lines agree on. That is
used twice:

1. In the order of their hashes, which needs no statistics. Only lines that
   share such a token with another line can match at all; few do.
2. Among those, with the rarest tokens first, so that passages which thousands
   of lines share hardly ever bring two lines together. Sizes and the tokens'
   positions rule out most of the pairs left, and the rest are compared. A line
   that has found its match among the first lines stops asking.

Equal lines are one line to all this, with the place where it first occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from paylens.workspace import written


_BLANKS = r"[\x20\x09-\x0D]+"
_LINE = ["line_a", "line_b"]


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """Rows (doc_id, line_no, line, line_a, line_b); the last two name the line's text."""
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    return lines.select("*", F.xxhash64("line").alias("line_a"), F.hash("line").alias("line_b"))


def _with_tokens(lines: DataFrame, width: int) -> DataFrame:
    """Adds ``tokens``: distinct hashes of all ``width``-word shingles of a line.

    Hashes of neighbours are hashed together: words to pairs, then pairs that
    stand two apart to fours, and so on. Each array is a column of its own, so
    that it is computed once. A line of fewer words has its whole word sequence
    as its one token; a blank line has none.
    """
    words = F.transform(F.array_remove(F.split("line", _BLANKS), ""), lambda w: F.xxhash64(w))
    lines, have = lines.withColumn("hashes", words), 1
    count = F.size("words")
    lines = lines.withColumn("words", F.col("hashes"))
    while have < width:
        step = min(have, width - have)
        later = F.slice("hashes", F.lit(1 + step), F.size("hashes"))
        lines = lines.withColumn("hashes", F.zip_with("hashes", later, lambda a, b: F.xxhash64(a, b)))
        have += step
    whole = F.slice("hashes", F.lit(1), F.greatest(count - (width - 1), F.lit(0)))
    short = F.when(count.between(1, width - 1), F.array(F.xxhash64("words")))
    return lines.withColumn("tokens", F.coalesce(short, F.array_distinct(whole))).drop("hashes", "words")


def _prefix(size: Column, percent: int) -> Column:
    return (size - F.ceil(size * percent / 100) + 1).cast("int")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The places of lines that match the earlier line they are paired with."""
    pairs = written(pairs, "line-pairs")
    # Spark knows the size of what is written, so few pairs don't make it shuffle all sets.
    paired = pairs.select("place").union(pairs.select("earlier"))
    sets = written(sets.join(paired, "place", "left_semi"), "paired-sets")
    others = sets.toDF("earlier", "earlier_tokens")
    both = F.size(F.array_intersect("tokens", "earlier_tokens"))
    either = F.size("tokens") + F.size("earlier_tokens") - both
    return pairs.join(sets, "place").join(others, "earlier").where(100 * both >= percent * either).select("place").distinct()


def repeated_lines(docs: DataFrame, text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, line_no) of all lines that match an earlier one.

    Earlier means a smaller doc_id, or the same and a smaller line number (from
    0). Lines of fewer than ``width`` words match when all their words are the
    same; blank lines never match. Rows that share a doc_id count as one
    document; rows without one take no part.
    """
    size = F.size("tokens")
    lines = _with_tokens(_lines(docs, text), width).withColumn("tokens", F.sort_array("tokens"))
    first_tokens = F.slice("tokens", F.lit(1), _prefix(size, percent)).alias("first_tokens")
    lines = written(lines.select("doc_id", "line_no", *_LINE, first_tokens), "lines").where(F.size("first_tokens") > 0)
    place = F.struct("doc_id", "line_no")
    firsts = written(lines.groupBy(*_LINE).agg(F.min(place).alias("first")), "first-lines")

    postings = lines.select("line_a", F.explode("first_tokens").alias("token"))
    shared = postings.groupBy("token").agg(F.min("line_a").alias("x"), F.max("line_a").alias("y")).where("x != y")
    shared = written(shared.select("token"), "shared-tokens")
    likely = written(postings.join(shared, "token", "left_semi").select("line_a").distinct(), "likely-lines")

    chosen = firsts.join(likely, "line_a", "left_semi").select("first.*")
    sets = _lines(docs, text).join(chosen, ["doc_id", "line_no"]).dropDuplicates(["doc_id", "line_no"])
    number = F.monotonically_increasing_id().alias("line")  # fixed from here on, as the rows are written
    sets = written(_with_tokens(sets, width).select(number, place.alias("place"), "tokens"), "line-sets")

    tokens = sets.select("line", F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    line = Window.partitionBy("line")  # tokens of no other line come first, and only their number matters
    rank = F.row_number().over(line.orderBy("times", "token")) - F.count(F.lit(1)).over(line)
    ranked = tokens.join(counts, "token").select("line", "token", rank.alias("rank"))
    rare = ranked.join(sets.select("line", "place", size.alias("size")), "line").withColumn("at", F.col("size") + F.col("rank"))
    rare = rare.where(F.col("at") <= _prefix(F.col("size"), percent)).select("place", "size", "token", "at")
    rare, sets = written(rare, "rare-tokens"), sets.select("place", "tokens")

    # One earlier match is enough. Most copies match the first line of their size that has one of
    # their rare tokens, so only the others are compared with all lines before them.
    leaders = rare.groupBy("token", "size").agg(F.min("place").alias("earlier"))
    led = rare.join(leaders, ["token", "size"]).where("earlier < place").select("place", "earlier").distinct()
    led = written(_similar(led, sets, percent), "led-lines")
    x, y = rare.alias("x"), rare.join(led, "place", "left_anti").alias("y")
    needed = f"ceil({percent} * (x.size + y.size) / {100 + percent})"
    pairs = x.join(y, F.expr(
        f"x.token = y.token AND x.place < y.place"
        f" AND 100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)"
        f" AND 1 + least(x.size - x.at, y.size - y.at) >= {needed}"
    )).select(F.col("y.place").alias("place"), F.col("x.place").alias("earlier")).distinct()
    later = led.union(_similar(pairs, sets, percent)).toDF("first")

    matched = firsts.join(later.withColumn("matched", F.lit(True)), "first", "left")
    again = lines.join(matched, _LINE).where(F.col("matched") | (place != F.col("first")))
    return again.select("doc_id", "line_no").distinct()


def remove_repeated_lines(docs: DataFrame, text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without their repeated lines (see ``repeated_lines``).

    Documents of which no line is left are dropped; texts that were NULL, empty
    or blank before stay as they are, and so do rows without a doc_id.
    """
    removed = repeated_lines(docs, text, width, percent).groupBy(F.col("doc_id").alias("__id")).agg(
        F.collect_list("line_no").alias("__removed")
    )
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line, k: ~F.array_contains("__removed", k))
    joined = docs.join(removed, docs["doc_id"] == removed["__id"], "left").withColumn(
        text, F.when(F.col("__removed").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    )
    return joined.where(F.col("__removed").isNull() | (F.trim(text) != "")).drop("__id", "__removed")
