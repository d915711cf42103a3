"""Byte-pair encoding of whole texts: propose greedily, verify, repair.

A word's encoding is fixed by the merge list, but merging pair by pair is
slow. This operator guesses instead: the longest vocabulary entries from left
to right. A guess is the true encoding exactly when every pair of neighbouring
tokens is stable, that is when no merge would ever have crossed the border
between the two, and that test runs over all borders of a batch at once with
numpy. Only the words that fail it are merged step by step.

The vocabulary (a ``tokenizers`` JSON file of the word-end kind) has a fixed
size, so it is broadcast; texts never leave their partition.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.flat_text import slices
from paylens.llm.shared import resident

#: Python splits on these four control characters too, the tokenizer doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
_NO_MERGE = 1 << 40
_NEVER = np.int64(_NO_MERGE)


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class WordBpe:
    """Encoder and decoder for one vocabulary file.

    A worker remembers the last ``cache_words`` to twice as many distinct words.
    """

    def __init__(self, content: str, cache_words: int = 250_000):
        spec = json.loads(content)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = 1 + max(chain(self.vocab.values(), self.special.values()))
        self.tokens = [""] * size
        for token, i in chain(self.vocab.items(), self.special.items()):
            self.tokens[i] = token
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.by_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        # By its first three letters: how long a vocabulary entry can be.
        self.reach: dict[str, int] = {}
        for token in self.vocab:
            plain = token.removesuffix(self.end)
            self.reach[plain[:3]] = max(self.reach.get(plain[:3], 0), len(plain))
        self.letters = _byte_letters()
        self.cache: dict[str, bytes] = {}  # token ids as 32-bit numbers
        self.older: dict[str, bytes] = {}
        self.cache_words = cache_words

        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        left = np.array([self.vocab[a] for a, _ in pairs], np.int64)
        right = np.array([self.vocab[b] for _, b in pairs], np.int64)
        made = np.array([self.vocab[a + b] for a, b in pairs], np.int64)
        self.size = size
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        # The first merge that yields a token is the one that makes it.
        self.rank[made[::-1]] = np.arange(len(pairs))[::-1]
        self.left[made[::-1]], self.right[made[::-1]] = left[::-1], right[::-1]
        keys = left * size + right
        order = np.argsort(keys, kind="stable")
        self.merge_keys, self.merge_ranks = keys[order], order.astype(np.int64)
        self.merges = {(a, b): (r, m) for r, (a, b, m) in enumerate(zip(left.tolist(), right.tolist(), made.tolist()))}

    # Verifying

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
        return np.where(self.merge_keys[at] == keys, self.merge_ranks[at], _NEVER)

    def stable(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of neighbours, whether no merge crosses their border.

        Takes both tokens apart again, latest merge first. At every moment in
        between, the two pieces that touched at the border must not have had a
        merge that came before the next step.
        """
        good = np.ones(len(a), bool)
        at, x, y = np.arange(len(a)), a.astype(np.int64), b.astype(np.int64)
        until = np.full(len(a), _NEVER)
        while len(at):
            crossed = self._merge_rank(x, y) < until
            good[at[crossed]] = False
            rx, ry = self.rank[x], self.rank[y]
            go = ~crossed & ((rx >= 0) | (ry >= 0))
            at, x, y, rx, ry = at[go], x[go], y[go], rx[go], ry[go]
            undo_right = ry >= rx  # of equal merges, the left one came first
            until = np.where(undo_right, ry + 1, rx)
            x, y = np.where(undo_right, x, self.right[x]), np.where(undo_right, self.left[y], y)
        return good

    # Encoding

    def _propose(self, word: str) -> list[int]:
        vocab, reach, end, n, at, out = self.vocab, self.reach, self.end, len(word), 0, []
        while at < n:
            stop = min(n, at + reach.get(word[at : at + 3], 2))
            while True:
                piece = word[at:stop] + end if stop == n else word[at:stop]
                if piece in vocab:
                    break
                stop -= 1
            out.append(vocab[piece])
            at = stop
        return out

    def merge(self, word: str) -> list[int]:
        """A word's encoding by merging step by step.

        Scans a short word for its next merge; a long one keeps them in a heap,
        which takes n log n steps.
        """
        ids = [self.vocab[c] for c in word[:-1]] + [self.vocab[word[-1] + self.end]]
        return self._merge_long(ids) if len(ids) > 40 else self._merge_short(ids)

    def _merge_short(self, ids: list[int]) -> list[int]:
        find, none = self.merges.get, (_NO_MERGE, 0)
        found = [find(pair, none) for pair in zip(ids, ids[1:])]
        while found:
            rank, made = first = min(found)
            if rank == _NO_MERGE:
                break
            i = found.index(first)
            ids[i : i + 2] = [made]
            del found[i]
            if i:
                found[i - 1] = find((ids[i - 1], made), none)
            if i < len(found):
                found[i] = find((made, ids[i + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(m[0], i, ids[i], ids[i + 1]) for i in range(n - 1) if (m := self.merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = self.merges[a, b][1], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for p, q in ((before[i], i), (i, after[i])):
                if p >= 0 and q < n and (m := self.merges.get((ids[p], ids[q]))):
                    heapq.heappush(heap, (m[0], p, ids[p], ids[q]))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Encodes words written in byte letters."""
        guesses = [self._propose(w) for w in words]
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter(chain.from_iterable(guesses), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        border = owner[1:] == owner[:-1]
        keys, where = np.unique((flat[:-1] * self.size + flat[1:])[border], return_inverse=True)
        bad = ~self.stable(keys // self.size, keys % self.size)[where]
        for k in np.unique(owner[1:][border][bad]).tolist():
            guesses[k] = self.merge(words[k])
        return guesses

    def _learn(self, chunks: list[str]) -> None:
        """Encodes unseen stretches between white space into the cache."""
        parts, words = [], {}
        for chunk in chunks:
            if chunk.isascii() and chunk.isalpha():
                parts.append([words.setdefault(chunk.lower(), len(words))])
                continue
            plain = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
            found = []
            for w in self.split.findall(plain):
                if not (w.isascii() and w.isprintable()):
                    w = "".join(map(self.letters.__getitem__, w.encode()))
                found.append(words.setdefault(w, len(words)))
            parts.append(found)
        ids = [np.array(w, np.int32).tobytes() for w in self.encode_words(list(words))]
        for chunk, found in zip(chunks, parts):
            self.cache[chunk] = ids[found[0]] if len(found) == 1 else b"".join([ids[k] for k in found])

    def _chunks(self, text: str) -> list[str]:
        if any(c in text for c in _SEPARATORS):
            return [c for c in _SPACE.split(text) if c]
        return text.split()

    def _pieces(self, text: str) -> list[str]:
        """Stretches between white space; the special tokens stand alone."""
        if self.by_special is None or not any(s in text for s in self.special):
            return self._chunks(text)
        return [c for part in self.by_special.split(text) for c in ([part] if part in self.special else self._chunks(part))]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for NULL."""
        chunked = [self._pieces(t) if t else [] for t in texts]
        if len(self.cache) > self.cache_words:
            self.older, self.cache = self.cache, {}
        self.cache.update({s: np.int32(i).tobytes() for s, i in self.special.items()})
        if unseen := set(chain.from_iterable(chunked)).difference(self.cache):
            self.cache.update({c: self.older[c] for c in unseen if c in self.older})
            self._learn([c for c in unseen if c not in self.older])
        look = self.cache.__getitem__
        return [np.frombuffer(b"".join(map(look, c)), np.int32) for c in chunked]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids: their vocabulary entries, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))


def _loaded(shared) -> WordBpe:
    """The worker's encoder for a broadcast vocabulary."""
    return resident(("word-bpe", shared.value[0]), lambda: WordBpe(shared.value[1]))


class Tokenizer:
    """Column functions that encode and decode with one vocabulary file."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as f:
            content = f.read()
        shared = spark.sparkContext.broadcast((hash(content), content))

        def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = _loaded(shared)
            for part in (part for column in columns for part in slices(column)):
                ids = bpe.encode(part.to_pylist())
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))

        def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = _loaded(shared)
            for column in (whole.slice(k, 500) for whole in columns for k in range(0, len(whole), 500)):
                ends, flat = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
                yield pa.array([bpe.decode(flat[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])], pa.string())

        encode.__annotations__ = decode.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
        self._encode = F.arrow_udf(encode, "array<int>")
        self._decode = F.arrow_udf(decode, "string")

    def encode(self, text: Column) -> Column:
        """Token ids of a text; an empty list for NULL and for blank texts."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The text that token ids stand for; an empty one for NULL."""
        return self._decode(F.coalesce(ids, F.array().cast("array<int>")))


def tokenize_documents(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Adds ``token_ids``, ``n_tokens`` and ``decoded_text`` to every row.

    Texts are encoded whole. Columns of the same names are replaced.
    """
    tokenizer = Tokenizer(docs.sparkSession, vocabulary)
    encoded = docs.withColumn("token_ids", tokenizer.encode(F.col(text)))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).withColumn(
        "decoded_text", tokenizer.decode(F.col("token_ids"))
    )
