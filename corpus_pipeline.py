"""From raw documents to encoded training text, in five stages.

``run`` applies them in order. Each stage takes the documents that the one
before has kept, and its result is written to the shared folder before the
next one starts, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.jobs import vocabulary_path
from paylens.llm.language_model import judge_documents
from paylens.llm.line_dedup import remove_repeated_lines
from paylens.llm.mixing import mix_sources
from paylens.llm.near_duplicates import near_duplicate_groups
from paylens.llm.shared import read_table, word_count
from paylens.llm.word_bpe import tokenize_documents
from paylens.workspace import written


def keep_fluent(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are unlike the text labelled as good."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0")
    return judge_documents(docs, trusted).where("accepted").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes out lines that an earlier document or line has already."""
    return remove_repeated_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    others = near_duplicate_groups(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources reach their weights."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    copies = mix_sources(sized).select(F.col("doc_id").alias("id"), F.col("source").alias("origin"), "copies").distinct()
    same = docs["doc_id"].eqNullSafe(copies["id"]) & docs["source"].eqNullSafe(copies["origin"])
    taken = docs.join(copies.where("copies > 0"), same)
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with their number."""
    coded = tokenize_documents(docs, vocabulary_path("word_bpe_49k.json"))
    return coded.select("doc_id", "source", "lang", "n_tokens", "token_ids", F.sha2("decoded_text", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_fluent),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded documents of a folder of tables."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
