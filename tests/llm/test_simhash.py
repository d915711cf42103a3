"""Fingerprint groups against a plain computation and all pairs compared."""

import random
import re

from xxhash import xxh64_intdigest

from paylens.llm import simhash
from paylens.llm.simhash import close_parts, fingerprint_groups


def plain_fingerprint(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[k : k + width]) for k in range(max(1, len(words) - width + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(marks, distance):
    """The smallest item that links lead to, for each item of a dict item -> fingerprint."""
    top = {i: i for i in marks}
    for i in marks:
        for j in marks:
            if i < j and (marks[i] ^ marks[j]).bit_count() <= distance and top[i] != top[j]:
                low, high = sorted((top[i], top[j]))
                top = {k: low if v == high else v for k, v in top.items()}
    return top


def test_groups_equal_brute_force(spark):
    pick = random.Random(7)
    word = lambda: "".join(pick.choices("abcdeé", k=3))
    texts = [None, "", " \n\t", "one", "ONE", "one two", "É", "é", "word " * 3_000]
    for size in (5, 30, 300, 1_000):
        base = [word() for _ in range(size)]
        for _ in range(15):  # copies that change more and more
            texts.append(pick.choice((" ", "\n\t")).join(base).title())
            base[pick.randrange(size)] = word()
    texts += texts[9:20]
    pick.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS mark", "'x' AS part")
    for width in (4, 5):
        marks = {i: plain_fingerprint(t, width) for i, t in enumerate(texts)}
        top = plain_groups(marks, 4)
        got = [tuple(r) for r in fingerprint_groups(docs, width=width).collect()]
        assert sorted(got) == [(i, f"{marks[i]:016x}", top[i]) for i in sorted(marks)]
        assert 8 < len(set(top.values())) < len(set(marks.values()))


def test_parts_of_close_fingerprints(spark):
    pick = random.Random(3)
    for distance in (1, 3, 4, 6):
        marks = {0, -1}
        for _ in range(12):  # chains and bushes, with steps around the distance
            at = first = pick.getrandbits(64)
            for _ in range(25):
                at = pick.choice((at, at, first))
                for bit in pick.sample(range(64), pick.choice((distance - 1, distance, distance + 1))):
                    at ^= 1 << bit
                marks.add(at - (1 << 64) if at >> 63 else at)
        got = dict(map(tuple, close_parts(spark.createDataFrame([(m,) for m in marks], "mark long"), distance).collect()))
        top = plain_groups({m: m % (1 << 64) for m in marks}, distance)
        assert set(got) == marks
        assert len(set(got.values())) == len(set(top.values())) == len({(got[m], top[m]) for m in marks})


def test_postings_are_not_sent_to_every_task(spark, monkeypatch):
    plans, write = {}, simhash.written

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name)

    monkeypatch.setattr(simhash, "written", noted)
    close_parts(spark.range(100).selectExpr("xxhash64(id) AS mark"), 4).collect()
    assert "SortMergeJoin" in plans["met-marks"] and "Broadcast" not in plans["met-marks"]


def test_odd_rows(spark):
    rows = [(None, "one"), (None, None), (3, "one"), (3, "one"), (5, "two"), (1, ""), (7, None)]
    got = fingerprint_groups(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(None, None), (None, None), (3, 3), (3, 3), (5, 5), (1, 1), (7, 1)], key=str
    )
    assert fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
