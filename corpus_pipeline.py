"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a table that is stored and
read again as the next stage's documents.  All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm import decontaminate, jaccard_join, jobs, language_id, line_dedup, packing
from factorlake.llm.shared import saved

#: Documents whose language is less certain than this are rejected.
LEAST_CERTAINTY = 0.5


def set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The table with neutral names for all columns but doc_id and text, and the columns that restore it.

    Operators add columns of their own, which thus never meet the table's.
    """
    names = {c: c if c in ("doc_id", "text") else f"own_column_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), [F.col(own).alias(c) for c, own in names.items()]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a known language; the others keep their own `lang`."""
    model = language_id.train(docs.where(~jobs.held_out()).select("doc_id", "text", "lang"))
    plain, own = set_aside(docs)
    found = language_id.predict_language(plain, model)
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_CERTAINTY)).select(own)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave lines that several documents hold to the first of them; documents left without a line go."""
    plain, own = set_aside(docs)
    cut = line_dedup.drop_repeated_lines(plain).where("n_dropped < n_lines").select(own)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one row of it.

    Rows that share a doc_id but not the text are documents of their own.
    """
    plain, own = set_aside(docs)
    known = plain.where("doc_id is not null").withColumn("document", F.col("doc_id"))
    digest = F.coalesce(F.md5(F.col("text").cast("binary")), F.lit(""))
    clashes = known.groupBy("doc_id").agg(F.min(digest).alias("lo"), F.max(digest).alias("hi")).where("lo < hi")
    if not clashes.isEmpty():  # number the documents in the order of their ids
        known = known.withColumn("digest", digest).drop("document")
        numbers = known.select("doc_id", "digest").distinct().orderBy("doc_id", "digest")
        numbers = saved(numbers.withColumn("document", F.monotonically_increasing_id()), "document-numbers")
        known = saved(known.join(numbers, ["doc_id", "digest"]), "numbered-documents")
    groups = jaccard_join.near_duplicates(known.select(F.col("document").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("document")).distinct()
    kept = known.join(first, "document", "left_semi").dropDuplicates(["document"])
    return kept.select(own).union(docs.where("doc_id is null"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is benchmark text."""
    plain, own = set_aside(docs)
    return decontaminate.remove_contaminated(plain, jobs.table(spark, sf_dir, "benchmark")).select(own)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("language id", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in `sf_dir`."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
