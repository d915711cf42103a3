"""Near-duplicate groups against all pairs compared directly."""

import random
import re

from paylens.llm import near_duplicates
from paylens.operators.components import components
from paylens.llm.near_duplicates import fewest_matches, near_duplicate_groups


def expected(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    top = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and top[i] != top[j]:
                low, high = sorted((top[i], top[j]))
                top = {k: low if v == high else v for k, v in top.items()}
    return {(i, len(sets[i]), top[i], top[i] == i) for i in sets}


def test_groups_equal_brute_force(spark, monkeypatch):
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abcdefgh", k=4))
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three", "É x", "é x"]
    for size in (6, 20, 40, 60, 90, 200):
        for _ in range(5):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base))
            for _ in range(6):  # chains of ever more changed copies, around the threshold
                for _ in range(pick.choice((0, 1, 1, 2))):
                    base[pick.randrange(size)] = word()
                texts.append(pick.choice((" ", "\n\t")).join(base).title())
    pick.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS Kept", "'x' AS band")
    for width, block in ((4, 100), (5, 3)):
        monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block)
        got = near_duplicate_groups(docs, width=width)
        assert {tuple(r) for r in got.collect()} == expected(rows, width, 80)


def test_odd_rows(spark):
    rows = [(None, "a b c d e f"), (None, None), (3, "a b c d e f"), (3, "a b c d e f"), (4, "a B c d e f"), (9, "z " * 60_000)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [
        (None, 2, None, True), (None, 0, None, True), (3, 2, 3, True), (3, 2, 3, True), (4, 2, 3, False), (9, 1, 9, True),
    ]))
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path(spark):
    ids = list(range(60))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (100, 101), (101, 101), (7, 7)], "a long, b long")
    got = {tuple(r) for r in components(links).collect()}
    assert got == {(k, 0) for k in range(1, 60)} | {(101, 100)}


def test_pruning_keeps_likely_pairs():
    for n, least in fewest_matches(0.8, 1e-6, 16):
        assert 0 <= least < 0.8 * n
