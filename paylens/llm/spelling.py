"""Groups the spelling variants of a corpus's words under their usual form.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such words have nearly the same letters: each has at most one letter
too many and one too few. A trie is built on that:

1. Its first levels count the letters of four broad groups. They are Spark's
   grouping key. A word asks under its own counts and under those that the
   change of one letter leads to, each pair of words on one side only.
2. Each task goes on with its words' counts letter by letter. The search goes
   depth first, with a surplus and a deficit of one letter to spend.
3. Words in the leaves reached are verified code point by code point.

Keys with many words are dealt into blocks of bounded size, and every block of
words meets every block of asking words once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.workspace import written

#: Letters of words: basic Latin and the letters of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
BROAD, FINE = 4, 32
#: Most words of one side of a block, on average, and of a leaf.
BLOCK_WORDS, LEAF_WORDS = 8_192, 32
#: What a row is in its key: a word to be found, or one that asks under its own or another key.
HELD, AT_HOME, AWAY = range(3)
#: Distinct words that a task counts before it hands them on.
MOST_COUNTED = 250_000


def count_words(docs: DataFrame, text: str = "text", least_length: int = 5) -> DataFrame:
    """Rows (word, n) of all runs of letters, with A-Z in lower case."""
    run = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                seen.update(run.findall((value.as_py() or "").encode().lower().decode()))  # bytes know A-Z only
                if len(seen) > MOST_COUNTED:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has the letters of each of ``FINE`` groups."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % FINE
    cells = np.repeat(np.arange(len(words)), size) * FINE + letters
    return np.bincount(cells, minlength=len(words) * FINE).reshape(-1, FINE)


def _lay_out(words: DataFrame) -> DataFrame:
    """Rows (key, word, n, asks): each word under its own key, and where it asks.

    A word asks under keys for one letter less, and for a letter of an earlier
    group replaced by one of a later group.
    """

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = np.eye(BROAD, dtype=np.int64)
        moves = [0 * step[0], *-step, *(step[j] - step[i] for i in range(BROAD) for j in range(i + 1, BROAD))]
        for batch in batches:
            own = letter_counts(batch["word"].to_pylist()).reshape(len(batch), -1, BROAD).sum(1)
            for asks, move in [(HELD, moves[0]), (AT_HOME, moves[0]), *((AWAY, m) for m in moves[1:])]:
                there = np.flatnonzero((own + move >= 0).all(1))
                keys = pa.FixedSizeListArray.from_arrays(pa.array((own[there] + move).astype(np.int32).ravel()), BROAD)
                rows = batch.take(pa.array(there))
                yield pa.RecordBatch.from_arrays(
                    [keys.cast(pa.list_(pa.int32())), rows["word"], rows["n"], pa.array(np.full(len(there), asks, np.int32))],
                    ["key", "word", "n", "asks"],
                )

    return words.select("word", "n").mapInArrow(lay, "key array<int>, word string, n long, asks int")


def _bits(counts: np.ndarray) -> np.ndarray:
    """Two bits for each letter group: whether there is one letter, and a second."""
    at = np.arange(FINE, dtype=np.uint64)
    return ((counts > 0).astype(np.uint64) << at | (counts > 1).astype(np.uint64) << (at + np.uint64(FINE))).sum(1, dtype=np.uint64)


def alike(have: np.ndarray, want: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of two tables of letter counts that a change of one letter may turn into each other.

    All pairs come out that differ by a surplus and a deficit of at most one.
    """
    have_bits, want_bits = _bits(have), _bits(want)
    levels = np.argsort(-have.var(0), kind="stable")  # letters that tell words apart come first
    have, want = have[:, levels], want[:, levels]
    order = np.lexsort(have.T[::-1])
    have = have[order]

    def descend(low: int, high: int, level: int, asking: np.ndarray, surplus: np.ndarray, deficit: np.ndarray):
        if high - low <= LEAF_WORDS or level == FINE:
            words = order[low:high]
            most = max(1, (1 << 20) // len(words))
            for part in (asking[k : k + most] for k in range(0, len(asking), most)):
                mine, its = want_bits[part][:, None], have_bits[words]
                fits = (np.bitwise_count(mine & ~its) < 2) & (np.bitwise_count(its & ~mine) < 2)
                found, word = np.nonzero(fits)
                yield words[word], part[found]
            return
        counts = have[low:high, level]
        borders = [0, *(np.flatnonzero(np.diff(counts)) + 1).tolist(), high - low]
        for begin, end in zip(borders, borders[1:]):
            more = want[asking, level] - counts[begin]
            going = np.flatnonzero((more <= surplus) & (-more <= deficit))
            if len(going):
                more = more[going]
                yield from descend(
                    low + begin, low + end, level + 1, asking[going],
                    surplus[going] - np.maximum(more, 0), deficit[going] - np.maximum(-more, 0),
                )

    one = np.ones(len(want), np.int64)
    yield from descend(0, len(have), 0, np.arange(len(want)), one, one)


def _one_change(short: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which rows of code points differ in one place, or by one that only ``other`` has."""
    length = short.shape[1]
    same = short == other[:, :length]
    if other.shape[1] == length:
        return same.sum(1) == length - 1
    tail = (short == other[:, 1:])[:, ::-1]
    return np.logical_and.accumulate(same, 1).sum(1) + np.logical_and.accumulate(tail, 1).sum(1) >= length


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def near_in_block(block: pa.Table) -> pa.Table:
    """For each word of a block with near words there: how many, and the most frequent one."""
    words, n, asks = block["word"].to_pylist(), block["n"].to_numpy(), block["asks"].to_numpy()
    order = np.array(sorted(range(len(words)), key=lambda k: (-n[k], words[k])), np.int64)
    rank = np.argsort(order)
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    size = np.fromiter(map(len, words), np.int64, len(words))
    of = lambda rows: [words[k] for k in rows]
    held = np.flatnonzero(asks == HELD)
    for more in (0, 1) if len(held) else ():  # a key has words of one length, and longer ones ask there too
        asking = np.flatnonzero((asks != HELD) & (size == size[held[0]] + more))
        if not len(asking):
            continue
        have, want = _codes(of(held)), _codes(of(asking))
        for x, y in alike(letter_counts(of(held)), letter_counts(of(asking))):
            for k in range(0, len(x), 1 << 16):
                a, b = x[k : k + (1 << 16)], y[k : k + (1 << 16)]
                true = _one_change(have[a], want[b])
                a, b = held[a[true]], asking[b[true]]
                once = (asks[b] == AWAY) | (rank[a] < rank[b])  # words with the same key meet twice
                for one, other in ((a[once], b[once]), (b[once], a[once])):
                    near += np.bincount(one, minlength=len(words))
                    np.minimum.at(best, one, rank[other])
    found = np.flatnonzero(near)
    at = order[best[found]]
    named = [block["word"].take(pa.array(rows)) for rows in (found, at)]
    return pa.table([named[0], pa.array(near[found]), pa.array(n[at]), named[1]], ["word", "near", "near_n", "near_word"])


def near_words(words: DataFrame) -> DataFrame:
    """Rows (word, n_near, near_n, near_word) of all words with near ones; the last two describe the most frequent.

    ``words`` has ``word`` and ``n``, each word once.
    """
    rows = _lay_out(words)
    held = rows.where(F.col("asks") == HELD).groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).alias("blocks"))
    held = written(held, "word-keys")
    own, every = F.pmod(F.xxhash64("word"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = rows.join(held, "key")
    blocks = rows.where(F.col("asks") == HELD).select("*", own.alias("row"), every.alias("column")).union(
        rows.where(F.col("asks") != HELD).select("*", every.alias("row"), own.alias("column"))
    )
    blocks = blocks.drop("blocks").repartition("key", "row", "column")  # else a key's blocks could stay in one task
    found = blocks.groupBy("key", "row", "column").applyInArrow(
        near_in_block, "word string, near long, near_n long, near_word string"
    )
    first = F.min(F.struct((-F.col("near_n")).alias("k"), "near_word"))
    best = found.groupBy("word").agg(F.sum("near").alias("n_near"), first.alias("best"))
    return best.select("word", "n_near", (-F.col("best.k")).alias("near_n"), F.col("best.near_word").alias("near_word"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Rows (word, root): where the forms of each word lead to in the end.

    ``forms`` has ``word`` and ``form``. Each round follows twice as many steps
    as the one before.
    """
    steps = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.toDF("at", "next")
        steps = steps.join(further, steps["root"] == further["at"], "left")
        steps = written(steps.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def spelling_variants(
    docs: DataFrame, text: str = "text", least_length: int = 5, least_times: int = 3, times_more: int = 2
) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n), one for each word of the texts.

    Words are runs of letters with A-Z in lower case, of at least
    ``least_length`` letters and ``least_times`` occurrences (n). ``n_near``
    counts a word's near words. The most frequent of them (of equals, the first
    in code-point order) is its ``form``, with ``form_n`` occurrences, if it
    occurs at least ``times_more`` times as often as the word. Forms of forms
    lead to the ``root``; a word without a form is its own. Texts that are NULL
    or empty add nothing, and other columns play no role.
    """
    words = written(count_words(docs, text, least_length).where(F.col("n") >= least_times), "words")
    near = words.join(near_words(words), "word", "left")
    near = written(near.withColumn("usual", F.coalesce(F.col("near_n") >= times_more * F.col("n"), F.lit(False))), "near-words")
    roots = last_forms(near.where("usual").select("word", F.col("near_word").alias("form")))
    return near.join(roots, "word", "left").select(
        "word", F.when(F.col("usual"), F.col("near_word")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("usual"), F.col("near_n")).alias("form_n"),
    )
