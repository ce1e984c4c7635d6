"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on what the one before kept.
``folder`` holds the tables, of which the stages read ``benchmark``.  All
stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import fingerprints, language, leakage, packing, repeats
from cadenza.llm.files import stored
from cadenza.llm.tokens import tokenizer_path
from cadenza.sources.store import table_path

LEAST_SCORE = 0.5  # documents go whose best language is less likely than this


def set_apart(docs: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with other names for columns that an operator would replace, and how to name them back."""
    taken = {name: f"_own_{name}" for name in names if name in docs.columns}
    return docs.withColumnsRenamed(taken), {other: name for name, other in taken.items()}


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in one of the languages that ``docs`` names.

    Empty and null texts go, and so do those without a letter and those in
    languages that no document names.
    """
    apart, back = set_apart(docs, "lang_pred", "score", "familiar")
    found = language.identify(apart, language.learn(docs))
    known = found.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE) & F.col("familiar"))
    return known.select(apart.columns).withColumnsRenamed(back)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near duplicates.

    Rows with the same doc_id stay or go together, and rows without one stay.
    """
    groups = fingerprints.near_duplicates(docs)
    copies = stored(groups.groupBy("doc_id").agg(F.min("component_id").alias("first")).filter("doc_id > first")
                    .select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur more than once; those with nothing left go."""
    apart, back = set_apart(docs, "n_words", "n_removed")
    left = repeats.remove_repeats(apart).filter(F.col("n_words") > F.col("n_removed"))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(apart.columns).withColumnsRenamed(back)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    return leakage.remove_leaks(docs, benchmark).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2,048."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each result written as a table for the next."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
