"""Token counts and encodings against plain re-computations."""

import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paylens.llm.token_counts import TokenCounter, count_tokens, read_ranks
from paylens.llm.word_bpe import WordBpe, tokenize_documents

FOLDER = os.environ["TOKENIZER_DIR"]
WORD_BPE = f"{FOLDER}/word_bpe_49k.json"
# Made-up snippets that hit merges, case rules, odd white space and special tokens.
SNIPPETS = ["a", "th", "ing", "er", "'s", " ", "\n", "\x1c", "\x85", "É", "é", "Σ", "İ", "9", "!!", "<|endoftext|>",
            "<|", "日本", "🙂", "aaaa", "zq", "\x00", "x" * 90, "\t", "----"]


def random_texts(n, seed):
    pick = random.Random(seed)
    return [None, "", " \n"] + ["".join(pick.choices(SNIPPETS, k=pick.randint(0, 15))) for _ in range(n)]


def test_encoding_equals_the_library():
    ours = WordBpe(open(WORD_BPE, encoding="utf-8").read(), cache_words=500)
    library = Tokenizer.from_file(WORD_BPE)
    for text in random_texts(3000, 1):
        expected = library.encode(text or "", add_special_tokens=False)
        ids = ours.encode([text])[0].tolist()
        assert ids == expected.ids
        assert ours.decode(ids) == library.decode(expected.ids, skip_special_tokens=False)


def test_long_and_short_words_merge_alike():
    ours = WordBpe(open(WORD_BPE, encoding="utf-8").read())
    pick = random.Random(3)
    for _ in range(300):
        word = "".join(pick.choices("thinger", k=pick.randint(1, 60)))
        start = [ours.vocab[c] for c in word[:-1]] + [ours.vocab[word[-1] + "</w>"]]
        assert ours._merge_short(start[:]) == ours._merge_long(start[:])


def test_encoded_columns(spark):
    rows = [(1, "Hello world's end", "kept", 7), (2, None, "x", 8), (2, "", None, None), (3, "a " * 50_000, "y", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded_text string, token_IDS int")
    out = tokenize_documents(docs, WORD_BPE)
    got = {(r.doc_id, r.n_tokens, r.decoded_text[:21]) for r in out.collect()}
    assert got == {(1, 4, "hello</w> world</w> '"), (2, 0, ""), (3, 50_000, "a</w> a</w> a</w> a</")}
    assert tokenize_documents(docs.limit(0), WORD_BPE).count() == 0


def plain_count(text, vocabulary):
    total = 0
    for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode()):
        word = b" " + word
        while word:
            size = next(n for n in range(len(word), 0, -1) if word[:n] in vocabulary)
            word, total = word[size:], total + 1
    return total


def test_counts_equal_longest_match(spark):
    ranks = read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    counter, entries, texts = TokenCounter(ranks), set(ranks), random_texts(1500, 2)
    expected = [plain_count(t, entries) for t in texts]
    assert counter.count(pa.array(texts)).tolist() == expected
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("N_tokens", F.lit("old"))
    assert [r.n_tokens for r in count_tokens(docs, ranks).orderBy("doc_id").collect()] == expected
    assert count_tokens(docs.limit(0), ranks).count() == 0


def test_links_may_fall_back_several_times():
    singles = [bytes([b]) for b in range(256)]
    entries = [*singles, b" ab", b"abcabd", b"bca", b"cab", b"abcabcabe"]
    texts = ["abcabcabcabd", "ababcabcab abcabcabe", "c" * 9]
    assert TokenCounter(entries).count(pa.array(texts)).tolist() == [plain_count(t, set(entries)) for t in texts]


def test_vocabulary_without_a_byte_is_refused():
    with pytest.raises(ValueError):
        TokenCounter([b"a", b"b"])
