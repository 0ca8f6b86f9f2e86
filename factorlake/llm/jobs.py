"""The operators of this package applied to whole stored tables.

Every job takes (spark, tables_dir), reads the Parquet tables it needs from
that folder and returns one row per input row or finding, with digests in
place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm import (chat, decontaminate, embedding_dedup, jaccard_join, language_id, license_scan, line_dedup,
                            packing, quality, resampling, spelling, url_filter, warc)

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out() -> Column:
    """True for the third of the documents that no model learns from, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the tokenizer, in `folder` or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def jaccard_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles agree to 90 % or more."""
    return jaccard_join.near_duplicates(table(spark, tables_dir, "documents"), size=3, percent=90)


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return license_scan.scan_licenses(table(spark, tables_dir, "documents"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered from the perspective of every participant."""
    return chat.rotate_perspectives(table(spark, tables_dir, "conversations"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    documents = table(spark, tables_dir, "documents")
    model = language_id.train(documents.where(~held_out()).select("doc_id", "text", "lang"))
    found = language_id.predict_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the WARC archives of all pages hold when read back."""
    return warc.archive_round_trip(table(spark, tables_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(~held_out()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    scored = quality.score_quality(documents, quality.train(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in passages of the benchmark."""
    found = decontaminate.find_passages(table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), decontaminate.contaminated().alias("contaminated"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents after repeated lines are left to the first document that holds them."""
    kept = line_dedup.drop_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the URL rules and the links between hosts block."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarter of the documents drawn for being most like the benchmark's texts."""
    return resampling.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the documents with the spellings they vary, after one word in 199 lost a letter."""
    return spelling.group_spellings(table(spark, tables_dir, "documents"), typos=199)
