"""Judges documents by how well a model of trusted text predicts them.

The model is an interpolated, modified Kneser-Ney model of words and pairs of
neighbouring words. A pair's count, less a discount, gives the chance of its
second word after the first; what the discounts free goes to the chance of the
second word alone. That chance comes from how many different words stand before
it in the trusted texts, and what is freed there goes to the word's spelling,
so unseen words have a chance too.

Counts grow with the text, so no task has them all: they are joined with the
words and pairs of each document by hash. The logarithm of a text's chance is
made a plain sum for that, with one term for each of its words and pairs.

Spelling is judged by a model of the same kind over four symbols in a row. A
symbol is a letter, or the kind of any other character: capital, digit, space,
line break, letter beyond ASCII, mark. This model has at most ``SYMBOLS`` ** 4
entries, so every task has it.

A document is rejected when its perplexity lies outside the range that trusted
documents of its language have, with allowance for short texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.flat_text import slices, text_bytes
from paylens.llm.shared import resident
from paylens.workspace import briefly_written, written

ORDER = 4
_START, _CAPITAL, _DIGIT, _SPACE, _BREAK, _STOP, _COMMA, _MARK, _ACCENTED = 0, *range(27, 35)
SYMBOLS = 35

_SYMBOL = np.full(256, _MARK, np.int32)
_SYMBOL[ord("a") : ord("z") + 1] = np.arange(1, 27)
_SYMBOL[ord("A") : ord("Z") + 1] = _CAPITAL
_SYMBOL[ord("0") : ord("9") + 1] = _DIGIT
_SYMBOL[[ord(" "), ord("\t")]] = _SPACE
_SYMBOL[[ord("\n"), ord("\r")]] = _BREAK
_SYMBOL[ord(".")], _SYMBOL[ord(",")] = _STOP, _COMMA
_SYMBOL[0xC0:] = _ACCENTED

#: How many characters each symbol stands for, about.
_CHOICES = np.ones(SYMBOLS)
_CHOICES[[_CAPITAL, _DIGIT, _MARK, _ACCENTED]] = 26, 10, 32, 1_920

#: Short texts vary more; all are judged as if so many characters of usual text came with them.
STEADY = 200

#: Joins with counts are done in so many parts, one after the other, which divides the disk that they need.
PARTS = 8

_END = 1  # the word that ends every text
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ``ORDER`` symbols that end at each character, as one number; row borders."""
    data, borders = text_bytes(column)
    first = (data & 0xC0) != 0x80  # a character's first byte
    borders = np.concatenate([[0], np.cumsum(first)])[borders]
    symbols = _SYMBOL[data[first]]
    since = np.arange(len(symbols)) - np.repeat(borders[:-1], np.diff(borders))
    codes = symbols.copy()
    for back in range(1, ORDER):
        before = np.where(since[back:] >= back, symbols[:-back], _START)
        codes[back:] += before.astype(np.int32) * SYMBOLS**back
    return codes, borders


def count_grams(docs: DataFrame, text: str = "text") -> DataFrame:
    """Rows (gram, times) over all texts, summed within each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = resident("gram-counts", lambda: np.zeros(SYMBOLS**ORDER, np.int64))
        times[:] = 0
        for part in (part for batch in batches for part in slices(batch.column(0))):
            codes, _ = grams(part)
            times += np.bincount(codes, minlength=len(times))
        seen = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(times[seen])], ["gram", "times"])

    partial = docs.select(text).mapInArrow(count, "gram long, times long")
    return partial.groupBy("gram").agg(F.sum("times").alias("times"))


def _discounts(kinds: Sequence[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    n = [max(1, int(k)) for k in kinds]
    share = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(np.clip(k - (k + 1) * share * n[k] / n[k - 1], 0.1, k) for k in (1, 2, 3))])


def probabilities(times: np.ndarray) -> np.ndarray:
    """The chance of each gram's last symbol after the others.

    ``times`` has a count for every possible gram. Shorter grams are counted by
    how many different symbols come before them, not by how often they occur.
    """
    levels = [times.reshape([SYMBOLS] * ORDER)]
    for _ in range(ORDER - 1):
        levels.append((levels[-1] > 0).sum(0))

    def refine(shorter: np.ndarray, counts: np.ndarray) -> np.ndarray:
        off = _discounts([(counts == k).sum() for k in range(1, 5)])[np.minimum(counts, 3)]
        total = counts.sum(-1, keepdims=True)
        seen = np.maximum(total, 1)
        return np.where(total > 0, (counts - off) / seen + off.sum(-1, keepdims=True) / seen * shorter, shorter)

    return reduce(refine, reversed(levels), np.full(SYMBOLS, 1 / SYMBOLS)).ravel()


def train(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probabilities of all grams, from all texts given."""
    times = np.zeros(SYMBOLS**ORDER, np.int64)
    found = written(count_grams(docs, text), "grams").toArrow()  # at most SYMBOLS ** ORDER rows
    times[found["gram"].to_numpy()] = found["times"].to_numpy()
    return np.log(probabilities(times)).astype(np.float32)


def _words(column: pa.Array, chances: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and row of every word, each row's end included, and how likely its spelling is.

    Blanks separate words. Characters from U+0800 on are words of their own, as
    many of their scripts have no blanks.
    """
    data, borders = text_bytes(column)
    first = (data & 0xC0) != 0x80
    character = np.cumsum(first) - 1
    blank = (data == 0x20) | (data - np.uint8(9) < 5)
    wide = (data >= 0xE0)[first][character]
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:] = blank | wide
    fresh[borders] = True
    begins = first & ~blank & (wide | fresh[:-1])
    start = np.flatnonzero(begins)
    hashes, spelled = np.zeros(0, np.uint64), np.zeros(len(start))
    if len(start):
        place = np.arange(len(data)) - start[np.maximum(np.cumsum(begins) - 1, 0)]
        letters = _mixed((place.astype(np.uint64) << np.uint64(8)) + data + np.uint64(1))
        letters[blank] = 0
        hashes = _mixed(np.add.reduceat(letters, start))
        if chances is not None:
            likely = np.where(blank[first], 0.0, chances[grams(column)[0]])
            spelled = np.add.reduceat(likely, character[start])
    owner = np.searchsorted(borders, start, "right") - 1
    ends = np.cumsum(np.bincount(owner, minlength=len(column)))
    return (
        np.insert(hashes, ends, np.uint64(_END)), np.insert(owner, ends, np.arange(len(column))),
        np.insert(spelled, ends, 0.0),
    )


def _pairs(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every pair of neighbours, and the place of its first word."""
    at = np.flatnonzero(owner[:-1] == owner[1:])
    return _mixed(words[at] * _ODD + words[at + 1]), at


def count_words(docs: DataFrame, letters: Broadcast, made: int, text: str = "text") -> DataFrame:
    """Rows (gram, one, other, times, spelled) of all words and pairs; only a pair has ``one`` and ``other``.

    ``spelled`` adds up how likely the spelling of each occurrence of a word is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances = resident(("letter-chances", made), lambda: letters.value)
        for part in (part for batch in batches for part in slices(batch.column(0))):
            words, owner, spelled = _words(part, chances)
            pairs, at = _pairs(words, owner)
            seen, group, times = np.unique(words, return_inverse=True, return_counts=True)
            none = pa.nulls(len(seen), pa.int64())
            sums = pa.array(np.bincount(group, spelled, len(seen)))
            yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64)), none, none, pa.array(times), sums], names)
            seen, where, times = np.unique(pairs, return_index=True, return_counts=True)
            both = (words[at[where] + k].view(np.int64) for k in (0, 1))
            columns = [pa.array(x) for x in (seen.view(np.int64), *both, times)]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(seen), pa.float64())], names)

    names = ["gram", "one", "other", "times", "spelled"]
    partial = docs.select(text).mapInArrow(count, "gram long, one long, other long, times long, spelled double")
    return partial.groupBy("gram").agg(
        F.max("one").alias("one"), F.max("other").alias("other"), F.sum("times").alias("times"), F.sum("spelled").alias("spelled")
    )


def _parts(df: DataFrame, number: Column) -> list[DataFrame]:
    """The rows in ``PARTS`` frames, by a number that is spread evenly."""
    part = F.coalesce(F.pmod(number, F.lit(PARTS)), F.lit(0))
    return [df.where(part == k) for k in range(PARTS)]


def word_model(counts: DataFrame) -> tuple[DataFrame, float]:
    """Rows (gram, seen, term), and the logarithm of the chance that a word is new.

    ``seen`` is how often the texts have a word or pair, ``term`` what each
    occurrence adds to the logarithm of a text's chance. A word's term holds its
    chance alone and, as the word before another, the share that its pairs leave
    to words alone. A pair's term makes up for both.
    """
    with briefly_written(counts, "word-grams") as counts:
        return _word_model(counts)


def _word_model(counts: DataFrame) -> tuple[DataFrame, float]:
    words, pairs = counts.where("one IS NULL"), counts.where("one IS NOT NULL")
    how_many = lambda column: [F.count_if(F.col(column) == k) for k in range(1, 5)]
    off = lambda column, by: F.element_at(F.array(*map(F.lit, by.tolist())), F.least(F.col(column), F.lit(3)).cast("int") + 1)

    by_times = _discounts(pairs.agg(*how_many("times")).first())
    after = pairs.groupBy(F.col("one").alias("gram")).agg(F.sum("times").alias("pairs"), F.sum(off("times", by_times)).alias("freed"))
    before = pairs.groupBy(F.col("other").alias("gram")).agg(F.count(F.lit(1)).alias("before"))
    words = words.join(after, "gram", "left").join(before, "gram", "left").select(
        "gram", "times", "spelled", "pairs", "freed", F.coalesce("before", F.lit(0)).alias("before")
    )
    words = written(words, "words")
    *kinds, total = words.agg(*how_many("before"), F.sum("before")).first()
    by_before = _discounts(kinds)
    freed = (words.agg(F.sum(off("before", by_before))).first()[0] or 0.0) / total if total else 1.0
    chance = (F.col("before") - off("before", by_before)) / (total or 1) + freed * F.exp(F.col("spelled") / F.col("times"))
    words = words.select("gram", "times", "pairs", F.log(chance).alias("alone"), F.log(F.col("freed") / F.col("pairs")).alias("left"))

    singles = words.select("gram", F.col("times").alias("seen"), (F.col("alone") + F.coalesce("left", F.lit(0.0))).alias("term"))
    one = words.select(F.col("gram").alias("one"), "pairs", "left")
    other = words.select(F.col("gram").alias("other"), "alone")
    back = F.col("left") + F.col("alone")
    together = F.log((F.col("times") - off("times", by_times)) / F.col("pairs") + F.exp(back)) - back
    joined = [
        part.join(one, "one").join(other, "other").select("gram", F.col("times").alias("seen"), together.alias("term"))
        for part in _parts(pairs, F.col("gram"))
    ]
    return written(singles, "word-model", *joined), float(np.log(freed or 1.0))


def text_chances(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Rows (text_hash, chance, chance_by_others), the logarithms of each text's chance.

    The second leaves out words and pairs that no other trusted text has, so
    that a trusted text isn't judged by itself.
    """
    letters = train(trusted) - np.log(_CHOICES)[np.arange(SYMBOLS**ORDER) % SYMBOLS].astype(np.float32)
    shared, made = docs.sparkSession.sparkContext.broadcast(letters), hash(letters.tobytes())
    model, new = word_model(count_words(trusted, shared, made))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances = resident(("letter-chances", made), lambda: shared.value)
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                texts = batch.column(0).slice(at, len(part)).to_numpy()
                at += len(part)
                words, owner, spelled = _words(part, chances)
                pairs, first = _pairs(words, owner)
                for found, rows, likely in ((words, owner, spelled), (pairs, owner[first], None)):
                    _, where, group, times = np.unique(
                        found + rows.astype(np.uint64) * _ODD, return_index=True, return_inverse=True, return_counts=True
                    )
                    sums = pa.nulls(len(where), pa.float32()) if likely is None else pa.array(
                        np.bincount(group, likely, len(where)).astype(np.float32)
                    )
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(texts[rows[where]]), pa.array(found[where].view(np.int64)), pa.array(times.astype(np.int32)), sums],
                        ["text_hash", "gram", "times", "spelled"],
                    )

    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    unseen = F.coalesce(F.col("times") * F.lit(new) + F.col("spelled"), F.lit(0.0))
    known = F.col("times") * F.col("term")
    copies = F.count_if(F.col("gram") == _END)  # equal texts are summed together
    chances = [
        part.mapInArrow(split, "text_hash long, gram long, times int, spelled float")
        .join(model.hint("merge"), "gram", "left").groupBy("text_hash").agg(
            (F.sum(F.coalesce(known, unseen)) / copies).alias("chance"),
            (F.sum(F.when(F.col("seen") > F.col("times"), known).otherwise(unseen)) / copies).alias("chance_by_others"),
        )
        for part in _parts(texts, F.col("text_hash"))
    ]
    return written(chances[0], "text-chances", *chances[1:])


def judge_documents(
    docs: DataFrame, trusted: DataFrame, low: float = 0.001, high: float = 0.999, slack: float = 0.05
) -> DataFrame:
    """Adds ``perplexity`` (per character) and ``accepted`` to every document.

    ``trusted`` holds the doc_id of documents known to be good; the model and
    the limits come from all of their texts. A language's limits are the
    ``low`` and ``high`` quantiles of its trusted documents, widened by
    ``slack``; a language without trusted documents has the limits of all.
    Documents without text have no perplexity and are accepted, and so is
    everything when nothing is trusted. Columns that are called like the new
    ones are replaced.
    """
    docs = docs.drop("perplexity", "accepted")
    # Labels grow with the corpus, so they are never sent to all tasks, even while they are few.
    good = trusted.where("doc_id IS NOT NULL").select("doc_id").distinct().hint("merge")
    with briefly_written(docs.select("doc_id", "text").join(good, "doc_id", "left_semi"), "trusted-texts") as known:
        chances = text_chances(docs, known)
    texts = docs.select("doc_id", "lang", F.xxhash64("text").alias("text_hash"), F.char_length("text").alias("size"))
    flagged = texts.distinct().join(good.withColumn("good", F.lit(True)), "doc_id", "left")
    chance = F.when(F.col("good"), F.col("chance_by_others")).otherwise(F.col("chance"))
    scored = flagged.join(chances, "text_hash").withColumn("size", F.expr("nullif(size, 0)"))
    scored = written(scored.withColumnRenamed("lang", "__lang"), "chances")
    known = scored.where("good")
    mean = -F.sum(F.when(F.col("size") > 0, F.col("chance_by_others"))) / F.sum("size")
    usual = known.agg(mean).first()[0] or 0.0
    means = known.where("__lang IS NOT NULL").groupBy("__lang").agg(mean.alias("mean"))
    padding = STEADY * F.coalesce("mean", F.lit(usual))
    padded = lambda chance: F.exp((padding - F.col(chance)) / (F.col("size") + STEADY))
    scored = scored.join(means, "__lang", "left").select(
        "*", padded("chance_by_others").alias("least"),
        F.when(F.col("good"), padded("chance_by_others")).otherwise(padded("chance")).alias("most"),
    )
    ends = F.percentile_approx("least", F.array(F.lit(low), F.lit(high)), F.lit(100_000))
    overall = scored.where("good").agg(ends).first()[0] or [0.0, float("inf")]
    limits = scored.where("good AND __lang IS NOT NULL").groupBy("__lang").agg(ends.alias("ends"))
    bound = lambda k: F.coalesce(F.get("ends", F.lit(k)), F.lit(overall[k]))
    # Untrusted copies of trusted texts are very likely as a whole, which isn't held against them.
    fits = (F.col("least") >= bound(0) * (1 - slack)) & (F.col("most") <= bound(1) * (1 + slack))
    judged = scored.join(limits, "__lang", "left").select(
        F.col("doc_id").alias("__id"), "__lang", F.col("text_hash").alias("__hash"),
        F.exp(-chance / F.col("size")).alias("perplexity"), F.coalesce(fits, F.lit(True)).alias("accepted"),
    )
    named = docs.withColumn("__text", F.xxhash64("text"))
    same = (F.col("__text") == F.col("__hash")) & named["doc_id"].eqNullSafe(F.col("__id")) & named["lang"].eqNullSafe(F.col("__lang"))
    return named.join(judged, same).drop("__text", "__id", "__lang", "__hash")
