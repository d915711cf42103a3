"""Token counts of whole texts without building the tokens.

A word's greedy tokens are its longest vocabulary entries from left to right.
To count them in one pass, the vocabulary becomes a trie whose nodes know
where to go on when no longer entry can match: a failure link to the node of
the letters still open, and how many tokens are complete by then. Those
numbers are folded into one table of moves, so each byte of a text costs one
look-up, however often a match breaks off.

A word is counted with one leading space, as byte-level vocabularies store
the start of a word. Tokens never reach across white space.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.flat_text import flat_words, slices
from paylens.llm.shared import resident


def read_ranks(path: str) -> list[bytes]:
    """Entries of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return [base64.b64decode(line.split()[0]) for line in f if line.strip()]


class TokenCounter:
    """The automaton of one vocabulary. It must hold every single byte."""

    def __init__(self, vocabulary: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        is_entry = [False]
        for token in vocabulary:
            node = 0
            for byte in token:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    is_entry.append(False)
                node = children[node][byte]
            is_entry[node] = bool(token)
        if not all(is_entry[children[0].get(b, 0)] for b in range(256)):
            raise ValueError("The vocabulary lacks a single-byte entry, so some words have no tokens.")

        # fail[u], done[u]: the node to go on from, and the tokens complete by then,
        # when the letters that lead to u are followed by none of its children.
        count = len(children)
        fail, done, ready, order = [0] * count, [0] * count, [False] * count, []
        queue = deque([0])
        while queue:
            u = queue.popleft()
            order.append(u)
            for byte, v in children[u].items():
                queue.append(v)
                if is_entry[v]:
                    fail[v], done[v] = 0, 1
                    continue
                at, tokens = fail[u], done[u]
                while byte not in children[at]:
                    at, tokens = fail[at], tokens + done[at]
                fail[v], done[v] = children[at][byte], tokens

        # A node without children is left at once, so only inner nodes need a row of moves.
        row_of = {u: k for k, u in enumerate(u for u in order if children[u])}
        self.moves = np.zeros((len(row_of), 256), np.int32)
        self.rest = np.zeros(len(row_of), np.int64)

        def settle(u: int, tokens: int = 0) -> int:
            while u not in row_of:
                u, tokens = fail[u], tokens + done[u]
            return row_of[u] << 8 | tokens

        for u, k in row_of.items():
            if u:
                onward = settle(fail[u], done[u])
                self.moves[k] = self.moves[onward >> 8] + (onward & 0xFF)
                self.rest[k] = self.rest[onward >> 8] + (onward & 0xFF)
            for byte, v in children[u].items():
                self.moves[k, byte] = settle(v)
        self.moves = self.moves.ravel()

    def count(self, column: pa.Array) -> np.ndarray:
        """Tokens in each row's text; 0 for NULL."""
        words = flat_words(column)
        length = words.end - words.start
        order = np.argsort(-length, kind="stable")
        at, length = words.start[order], length[order]
        first = self.moves[0x20]
        state, tokens = np.full(len(at), first >> 8), np.full(len(at), first & 0xFF)
        longer = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
        for step, k in enumerate(longer.tolist()):  # the k words that have a letter at this step
            move = self.moves[(state[:k].astype(np.int64) << 8) + words.data[at[:k] + step]]
            tokens[:k] += move & 0xFF
            state[:k] = move >> 8
        tokens += self.rest[state]
        return np.bincount(words.owner[order], tokens, len(column)).astype(np.int64)


def count_tokens(docs: DataFrame, vocabulary: list[bytes], text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Adds the number of greedy vocabulary tokens in ``text`` as a long.

    NULL, empty and blank texts have 0. A column called ``name`` is replaced.
    The vocabulary has a fixed size, whatever the number of documents, and is
    broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast((hash(tuple(vocabulary)), vocabulary))

    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = resident(("token-counter", shared.value[0]), lambda: TokenCounter(shared.value[1]))
        for column in columns:
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *map(counter.count, slices(column))]))

    count.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(name, F.arrow_udf(count, "long")(F.col(text)))
