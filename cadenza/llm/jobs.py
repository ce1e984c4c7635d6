"""Text, page and vector jobs over a folder of tables, each taking (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import (archive, extraction, filter_audit, fingerprints, language, leakage, lexical_search, mixing, neighbours,
                         packing, quality, repeats, token_files)
from cadenza.llm.files import stored
from cadenza.llm.tokens import tokenizer_path
from cadenza.sources.store import table_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a web archive and list its records as they read back."""
    return (archive.archive_pages(read(spark, folder, "pages"), with_payload=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = extraction.extract(read(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and list what reads back."""
    found = token_files.token_file_round_trip(read(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"),
                                              end_id=1, with_ids=False)
    return found.drop("ids")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is in passages that it shares with benchmark items."""
    found = leakage.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2,048 tokens."""
    return packing.pack(read(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once each passage of 35 words that occurs twice is gone."""
    left = repeats.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_part(parts: int) -> F.Column:
    """The part of the corpus that a document is in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of those with a known one."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang", (document_part(5) == 0).alias("held_out"))
    model = language.learn(documents.filter("not held_out"))
    return language.identify(documents.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is a multiple of 20."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is a good one, learnt from three quarters of the labelled ones and the rest of the web text."""
    documents = read(spark, folder, "documents").select("doc_id", "text", (document_part(4) == 2).alias("held_out"))
    labels = read(spark, folder, "labels").select("doc_id", "quality").filter((document_part(4) != 2) & F.col("quality").isNotNull())
    prior = labels.agg(F.avg("quality")).first()[0]
    shown = documents.filter("not held_out")
    # A bounded number of labelled ids goes to the texts, so no text moves.
    good_ids = labels.filter("quality = 1").select("doc_id")
    good_ids = good_ids.filter(quality.sampling(good_ids, quality.SAMPLE_TEXTS))
    good = shown.join(F.broadcast(good_ids), "doc_id", "left_semi")
    model = quality.learn(good, shown, prior) if prior else None
    rated = quality.rate(documents, model)
    return rated.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of documents that it belongs to."""
    found = fingerprints.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    sizes = read(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix(stored(sizes, "document-sizes"), weights=(5, 2, 1))
    return mixed.select("doc_id", "size", "source_size", "target", (F.size("copies") * F.col("size")).alias("taken"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language in every order, and what that costs in good and toxic documents."""
    documents = filter_audit.mark_copies(stored(filter_audit.text_failures(read(spark, folder, "documents")), "text-failures"))
    labels = (read(spark, folder, "labels").groupBy("doc_id")
              .agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")))
    labelled = documents.join(labels, "doc_id", "left").withColumnRenamed("lang", "part")
    return filter_audit.audit_filters(labelled, ["short", "repetitive", "capitals", "marks", "copied"])


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match the terms of each benchmark item best."""
    return lexical_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=50)
