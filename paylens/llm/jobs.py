"""Corpus jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``.

Each applies one operator of this package to a whole table and returns one
row per document, page or match, with digests in place of long texts.
Vocabulary files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import (
    exact_search,
    language_model,
    line_dedup,
    mixing,
    near_duplicates,
    nearest,
    sharding,
    simhash,
    token_counts,
    warc,
    word_bpe,
)
from paylens.llm.shared import read_table, word_count
from paylens.workspace import written


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy byte-level tokens of every document."""
    docs = read_table(spark, data_dir, "documents")
    ranks = token_counts.read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))
    return token_counts.count_tokens(docs, ranks).select(
        "doc_id", word_count(F.col("text")).alias("n_words"), "n_tokens"
    )


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of both."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = word_bpe.tokenize_documents(docs, vocabulary_path("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near equal bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded = sharding.shard_documents(written(docs, "fingerprints"), ["size", "text_crc32", "text_hash"])
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its archive record says, after writing and reading archives."""
    return warc.archive_pages(read_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of four words."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), width=4)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with close fingerprints, by shingles of four words."""
    return simhash.fingerprint_groups(read_table(spark, data_dir, "documents"), width=4)


def nearest_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best whole-number inner products for every hundredth vector."""
    table = read_table(spark, data_dir, "embeddings").where(exact_search.usable(F.col("embedding")))
    vectors = table.select("vec_id", exact_search.whole_numbers(F.col("embedding")).alias("vector"))
    return exact_search.exact_top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def nearest_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty near-best inner products for every twentieth vector."""
    table = read_table(spark, data_dir, "embeddings").where(exact_search.usable(F.col("embedding")))
    vectors = table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document, and whether it is like trusted text."""
    labels = read_table(spark, data_dir, "labels")
    judged = language_model.judge_documents(
        read_table(spark, data_dir, "documents").select("doc_id", "lang", "text"),
        labels.where("quality = 1 AND toxic = 0"),
    )
    return judged.select("doc_id", "lang", "perplexity", "accepted")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's lines that an earlier line of the corpus already says."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    repeats = line_dedup.repeated_lines(docs).groupBy("doc_id").agg(
        F.sort_array(F.collect_list("line_no")).alias("repeated_lines")
    )
    none = F.array().cast("array<int>")
    return docs.select("doc_id").join(repeats, "doc_id", "left").select(
        "doc_id", F.coalesce("repeated_lines", none).alias("repeated_lines")
    )
