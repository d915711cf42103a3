"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

from paylens.llm import spelling
from paylens.llm.spelling import spelling_variants


def one_change(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(texts):
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    times = Counter(w for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(text)))
    times = {w: n for w, n in times.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((v for v in times if one_change(w, v)), key=lambda v: (-times[v], v)) for w in times}
    form = {w: v[0] for w, v in near.items() if v and times[v[0]] >= 2 * times[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), times.get(form.get(w))) for w, n in times.items()}


def test_variants_equal_brute_force(spark, monkeypatch):
    pick = random.Random(5)
    letters = "abcdeéÉñzq"
    words = ["".join(pick.choices(letters, k=pick.randint(3, 9))) for _ in range(60)]
    for _ in range(400):  # misspellings of words and of misspellings
        word = pick.choice(words)
        at = pick.randrange(len(word))
        words.append(word[:at] + pick.choice(("", pick.choice(letters), word[at] + pick.choice(letters))) + word[at + 1 :])
    words += ["x" * 3_000, "x" * 3_001, "x" * 2_000 + "y" + "x" * 999]
    texts = [None, "", "12 ,.", "word" * 1_000]
    for k in range(120):
        chosen = pick.choices(words, [1 + 200 / (1 + i) for i in range(len(words))], k=40)
        texts.append("".join(pick.choice((w, w.title(), w.upper() if w.isascii() else w)) + pick.choice((" ", "-", "\n", "7")) for w in chosen))
    texts += [" ".join(words[-3:])] * 3 + [words[-3]] * 4
    docs = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("*", "1 AS word", "2 AS n")
    want = expected(texts)
    assert sum(form is not None for _, form, *_ in want) > 50 and any(form != root for _, form, root, *_ in want if form)
    for block in (8_192, 5):
        monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
        got = [tuple(r) for r in spelling_variants(docs).collect()]
        assert len(got) == len(want) and set(got) == want


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_trie_finds_all_like_words(monkeypatch):
    monkeypatch.setattr(spelling, "LEAF_WORDS", 2)
    pick = random.Random(9)
    words = ["".join(pick.choices("aabbcdef", k=pick.randint(4, 6))) for _ in range(150)]
    counts = spelling.letter_counts(words)
    found = {(words[a], words[b]) for x, y in spelling.alike(counts, counts) for a, b in zip(x.tolist(), y.tolist())}
    assert {(v, w) for v in words for w in words if v == w or one_change(v, w)} <= found
    assert len(found) < len(set(words)) ** 2 / 4
