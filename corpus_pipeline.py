"""Prepares a training corpus from a table of documents, one stored stage after another.

Every stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with the columns of
``docs``; the last one adds how much of each document the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import decontamination, language_id, mixing, repeats, simhash
from stratus.llm.queries import read
from stratus.settings import new_work_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without text or without a letter."""
    found = language_id.identify(docs, language_id.fit(docs, F.col("doc_id")))
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; drop documents of which nothing is left."""
    left = repeats.remove_repeats(docs).where("n_removed = 0 or text != ''")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = decontamination.with_items_found(docs, read(spark, sf_dir, "benchmark"))
    return found.where(F.size("items_found") == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what the mix takes; ``taken`` says how many words of a document, repeats counted."""
    taken = mixing.mix(docs).where("taken > 0").select("doc_id", "taken")
    return docs.join(taken, "doc_id")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``, storing each result as Parquet in the shared folder."""
    work = new_work_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
