"""Groups documents whose sets of word shingles are nearly equal.

1. Documents with equal sets form a class, and only one of each class goes on.
2. Each has a MinHash signature; documents that agree in a whole band of it
   are candidates. At a similarity of 0.8, one pair in some 300,000 shares no
   band.
3. A pair's signatures are compared a batch at a time. It is dropped as soon as
   the posterior probability of a sufficient similarity falls below a chosen
   miss probability. Survivors are compared exactly, on their full texts.

A band's documents aren't joined with each other, which would make a row of
every pair in large groups of near copies. All are first compared with the
smallest id in the band, and most then hang together already. Those that don't
are compared with all others that have met the same smallest id. This happens
in blocks of bounded size, of which only links between groups come out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.operators.components import components
from paylens.llm.flat_text import flat_words, slices
from paylens.workspace import written

BANDS, BAND_ROWS = 24, 4
#: Most documents and shingles on one side of a block, on average.
BLOCK_DOCS, BLOCK_SHINGLES = 100, 1 << 20
_HASHES = BANDS * BAND_ROWS

_random = np.random.default_rng(20)
_BYTE = _random.integers(0, 1 << 64, 256, np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]  # A-Z count as a-z
_PLACE = _random.integers(0, 1 << 64, 64, np.uint64) | np.uint64(1)
_FACTOR = _random.integers(0, 1 << 32, _HASHES, np.uint32) | np.uint32(1)
_SHIFT = _random.integers(0, 1 << 32, _HASHES, np.uint32)
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(way: str, count: int) -> np.ndarray:
    """Powers 0 to count - 1 of the base, or of its inverse, modulo 2**64."""
    if len(_powers[way]) < count:
        steps = np.full(max(count, 1 << 21), _BASE if way == "up" else pow(_BASE, -1, 1 << 64), np.uint64)
        steps[0] = 1
        _powers[way] = np.cumprod(steps)
    return _powers[way][:count]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of all rows, and the row borders.

    A text of fewer than ``width`` words has its whole word sequence as its one
    shingle; without words, or NULL, it has none.
    """
    data, start, end, owner = flat_words(column)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power("up", len(data)), out=sums[1:])
    words = _mixed((sums[end] - sums[start]) * _power("down", len(data) + 1)[start])
    last = np.cumsum(np.bincount(owner, minlength=len(column)))  # the word after each row's last
    at = np.arange(len(words))
    begins = (at + width <= last[owner]) | (at == np.concatenate([[0], last])[owner])
    at, owner = at[begins], owner[begins]
    shingles = np.zeros(len(at), np.uint64)
    for k in range(width):
        there = at + k < last[owner]
        shingles[there] += words[at[there] + k] * _PLACE[k]
    shingles = _mixed(shingles)
    borders = np.searchsorted(owner, np.arange(len(column) + 1))
    sets = [np.unique(shingles[a:b]) for a, b in zip(borders[:-1], borders[1:])]
    return np.concatenate([shingles[:0], *sets]), np.cumsum([0, *map(len, sets)])


_SKETCH = "struct<n_shingles:long,set_a:long,set_b:long,signature:binary,bands:array<long>>"


def _sketches(column: pa.Array, width: int) -> pa.Array:
    sets, borders = shingle_sets(column, width)
    size = np.diff(borders)
    full = np.flatnonzero(size)
    signature = np.zeros((len(column), _HASHES), np.uint32)
    sums = np.zeros((2, len(column)), np.uint64)
    if len(full):
        first, short = borders[:-1][full], (sets >> np.uint64(32)).astype(np.uint32)
        for k in range(_HASHES):
            signature[full, k] = np.minimum.reduceat(short * _FACTOR[k] + _SHIFT[k], first)
        sums[0, full] = np.add.reduceat(sets, first)
        sums[1, full] = np.add.reduceat(_mixed(sets), first)
    rows = signature.reshape(len(column), BANDS, BAND_ROWS).astype(np.uint64)
    bands = _mixed((rows * _PLACE[:BAND_ROWS]).sum(2, dtype=np.uint64) + _PLACE[BAND_ROWS : BAND_ROWS + BANDS])
    bands = pa.ListArray.from_arrays(
        pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32)), pa.array(bands.ravel().view(np.int64))
    )
    return pa.StructArray.from_arrays(
        [pa.array(size.astype(np.int64)), *(pa.array(s.view(np.int64)) for s in sums),
         pa.array([s.tobytes() for s in signature], pa.binary()), bands],
        ["n_shingles", "set_a", "set_b", "signature", "bands"],
    )


def sketch(text: Column, width: int) -> Column:
    """Set size, a 128-bit key of the set, signature and band keys of a text."""

    def sketches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in (part for column in columns for part in slices(column, 1 << 20)):
            yield _sketches(part, width)

    sketches.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(sketches, _SKETCH)(text)


def fewest_matches(threshold: float, miss: float, batch: int) -> list[tuple[int, int]]:
    """After each batch of n hashes, the fewest matches that keep a pair.

    With every similarity equally likely beforehand, m matches of n leave a
    chance of P(Binomial(n + 1, threshold) <= m) that it is sufficient.
    """
    least = []
    for n in range(batch, _HASHES + 1, batch):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least.append((n, m))
    return least


def _alike(left: np.ndarray, right: np.ndarray, needed: list[tuple[int, int]]) -> np.ndarray:
    """Which rows of two signature matrices stay plausible after every batch."""
    open_ones, done = np.arange(len(right)), 0
    matches = np.zeros(len(right), np.int64)
    for n, least in needed:
        matches[open_ones] += (left[open_ones, done:n] == right[open_ones, done:n]).sum(1)
        open_ones, done = open_ones[matches[open_ones] >= least], n
    return open_ones


def _signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), _HASHES)


def plausible(a: Column, b: Column, threshold: float, miss: float, batch: int = 16) -> Column:
    """Whether two signatures leave a sufficient similarity possible."""
    needed = fewest_matches(threshold, miss, batch)

    def compare(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for one, other in columns:
            keep = np.zeros(len(one), bool)
            keep[_alike(_signatures(one), _signatures(other), needed)] = True
            yield pa.array(keep)

    compare.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(compare, "boolean")(a, b)


def similar(a: Column, b: Column, width: int, percent: int) -> Column:
    """Whether 100 * shared shingles >= percent * all shingles of two texts."""

    def compare(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for one, other in columns:
            for k in range(0, len(one), 500):
                sides = []
                for side in (one.slice(k, 500), other.slice(k, 500)):
                    texts = pc.dictionary_encode(side)  # a text that meets many others is cut up once
                    sets, borders = shingle_sets(texts.dictionary, width)
                    sides.append([sets[borders[i] : borders[i + 1]] for i in texts.indices.to_pylist()])
                shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sides)]
                yield pa.array([100 * n >= percent * (len(x) + len(y) - n) for n, x, y in zip(shared, *sides)], pa.bool_())

    compare.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(compare, "boolean")(a, b)


def shingle_bytes(text: Column, width: int) -> Column:
    """The distinct shingle hashes of a text, 8 bytes each."""

    def sets_of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in (part for column in columns for part in slices(column, 1 << 20)):
            sets, borders = shingle_sets(part, width)
            yield pa.array([sets[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:])], pa.binary())

    sets_of.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(sets_of, "binary")(text)


def block_links(block: pa.Table, percent: int, needed: list[tuple[int, int]]) -> pa.Table:
    """Links between the ``asks`` rows of a block and its other rows.

    Rows have doc_id, part, asks, signature and shingles. Links that join no
    further parts are left out, so there are fewer links than parts.
    """
    block = block.filter(pc.greater(pc.binary_length(block["shingles"]), 0))
    if not len(block):
        return pa.table({"a": block["doc_id"], "b": block["doc_id"]})
    signatures = _signatures(block["signature"])
    sets = [np.frombuffer(x, np.uint64) for x in block["shingles"].to_pylist()]
    size = np.array([len(x) for x in sets])
    distinct, places = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(places, np.cumsum(size)[:-1])
    part = block["part"].combine_chunks().dictionary_encode().indices.to_numpy()
    part, asks = part.copy(), block["asks"].to_numpy()
    inside, found = np.zeros(len(distinct), bool), []
    for one in np.flatnonzero(asks):
        others = np.flatnonzero(~asks & (part != part[one]))
        others = others[_alike(np.broadcast_to(signatures[one], (len(others), _HASHES)), signatures[others], needed)]
        if not len(others):
            continue
        inside[sets[one]] = True
        borders = np.cumsum(size[others]) - size[others]
        shared = np.add.reduceat(inside[np.concatenate([sets[k] for k in others])], borders, dtype=np.int64)
        inside[sets[one]] = False
        near = others[100 * shared >= percent * (size[one] + size[others] - shared)]
        parts, at = np.unique(part[near], return_index=True)
        found += [(one, other) for other in near[at]]
        part[np.isin(part, parts)] = part[one]
    ids = block["doc_id"]
    one, other = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": ids.take(pa.array(one)), "b": ids.take(pa.array(other))})


def links_in_blocks(members: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links (a, b) between different parts of the documents that met one first.

    ``members`` has first, doc_id, part and loose: whether the document is in
    another part than ``first``. ``sets`` has doc_id, signature and shingles.
    Only loose documents ask, as all others are in one part. A group's askers
    and its documents are dealt into blocks, and every two blocks meet once.
    """
    members = members.join(sets, "doc_id")
    filled = F.octet_length("shingles") / 8

    def blocks(rows: Column) -> Column:
        full = F.greatest(F.sum(F.when(rows, 1)) / BLOCK_DOCS, F.sum(F.when(rows, filled)) / BLOCK_SHINGLES)
        return F.ceil(full).cast("int")

    members = written(members, "members")
    grid = members.groupBy("first").agg(blocks(F.col("loose")).alias("rows"), blocks(F.lit(True)).alias("columns"))
    members = members.join(grid.where("rows > 0"), "first")
    own = F.xxhash64("doc_id")
    asking = members.where("loose").withColumns({
        "asks": F.lit(True), "row": F.pmod(own, "rows").cast("int"), "column": F.explode(F.expr("sequence(0, columns - 1)"))
    })
    asked = members.withColumns({
        "asks": F.lit(False), "row": F.explode(F.expr("sequence(0, rows - 1)")), "column": F.pmod(own, "columns").cast("int")
    })
    needed = fewest_matches(percent / 100, miss, 16)

    def compare(block: pa.Table) -> pa.Table:
        return block_links(block, percent, needed)

    kind = members.schema["doc_id"].dataType.simpleString()
    return asking.union(asked).groupBy("first", "row", "column").applyInArrow(compare, f"a {kind}, b {kind}")


def possible_members(rows: DataFrame, members: DataFrame, words: int = 1 << 18) -> DataFrame:
    """The rows whose doc_id is, or looks like, one of ``members``, found without a shuffle.

    Each member sets one of 64 * ``words`` bits, so the table that all tasks get
    has ``words`` rows at most. The more members, the more other rows stay.
    """
    place = f"pmod(xxhash64(doc_id), {64 * words}L)"
    word, place = F.expr(f"{place} div 64"), F.expr(f"cast({place} % 64 AS int)")
    bits = members.select(word.alias("word"), place.alias("place")).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, place))").alias("bits"))
    return rows.withColumns({"word": word, "place": place}).join(F.broadcast(written(bits, "member-bits")), "word").where(
        "getbit(bits, place) = 1"
    ).select(*rows.columns)


def near_duplicate_groups(
    docs: DataFrame, text: str = "text", width: int = 5, percent: int = 80, miss: float = 1e-6
) -> DataFrame:
    """A row for every document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of distinct ``width``-word shingles
    (A-Z in lower case) have a Jaccard similarity of ``percent`` or more.
    ``component_id`` is the smallest doc_id that links lead to, and ``kept`` is
    true for that document. Documents without words are linked with nothing,
    and so are rows without a doc_id (``component_id`` NULL, kept). A doc_id
    that occurs with several texts is linked through any of them.
    """
    sketches = docs.select("doc_id", sketch(F.col(text), width).alias("s")).select("doc_id", "s.*")
    rows = written(sketches, "sketches")
    known = rows.where("doc_id IS NOT NULL AND n_shingles > 0")
    set_key = ["set_a", "set_b", "n_shingles"]
    classes = written(known.groupBy(*set_key).agg(F.min("doc_id").alias("class_id")), "classes")

    heads = known.join(classes, set_key).where("doc_id = class_id").select("doc_id", "signature", "bands")
    heads = written(heads, "class-sketches")
    in_bands = heads.select("doc_id", F.explode("bands").alias("band"))
    firsts = in_bands.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    met = in_bands.join(firsts.where("first != last"), "band").where("doc_id != first").select("first", "doc_id")
    met = written(met.distinct(), "met")

    signatures = heads.select("doc_id", "signature")
    candidates = met.select("doc_id").union(met.select("first")).distinct()
    candidates = written(candidates, "candidates")
    texts = possible_members(docs.select("doc_id", F.col(text).alias("body")), candidates)
    texts = written(texts.join(candidates, "doc_id", "left_semi"), "candidate-texts")
    pairs = met.toDF("a", "b")
    for side in ("b", "a"):
        pairs = pairs.join(signatures.toDF(side, f"signature_{side}"), side)
    likely = pairs.where(plausible(F.col("signature_a"), F.col("signature_b"), percent / 100, miss)).select("a", "b")
    likely = written(likely, "likely-pairs")
    for side in ("b", "a"):
        likely = likely.join(texts.toDF(side, f"text_{side}"), side)
    links = likely.where(similar(F.col("text_a"), F.col("text_b"), width, percent)).select("a", "b")
    links = written(links.distinct(), "first-links")

    groups = components(links)
    members = met.join(groups.toDF("doc_id", "part"), "doc_id", "left").join(groups.toDF("first", "home"), "first", "left")
    members = members.select("first", "doc_id", F.coalesce("part", "doc_id").alias("part"), F.coalesce("home", "first").alias("home"))
    members = written(members.withColumn("loose", F.col("part") != F.col("home")).drop("home"), "parts")
    open_groups = members.where("loose").groupBy("first").agg(F.count(F.lit(1)).alias("n"))
    members = members.join(open_groups.select("first"), "first")
    open_texts = texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = open_texts.select("doc_id", shingle_bytes(F.col("body"), width).alias("shingles"))
    more = links_in_blocks(members, signatures.join(sets, "doc_id"), percent, miss)

    groups = components(links.union(more))
    named = classes.join(groups, classes["class_id"] == groups["node"], "left").select(
        *set_key, F.coalesce("component", "class_id").alias("component_id")
    )
    alone = rows.where("doc_id IS NULL OR n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    found = known.join(named, set_key).select("doc_id", "n_shingles", "component_id").union(alone)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
