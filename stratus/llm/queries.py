"""Named queries over a folder of corpus tables, one function ``(spark, tables_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import decontamination, extraction, fill_in_middle, language_id, language_model, lexical_search
from stratus.llm import mixing, neighbours, quality, repeats, sentence_pieces, simhash
from stratus.llm.text import fold
from stratus.settings import checkpoint_root


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality, learning from four fifths of the labelled ones."""
    checkpoint_root(spark)
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    measured = quality.with_statistics(docs).select("doc_id", "statistics", (fold(F.col("doc_id"), 5) == 0).alias("held_out")).checkpoint()
    labels = read(spark, tables_dir, "labels").select("doc_id", "quality")
    model = quality.fit(measured.where("not held_out").join(labels, "doc_id"))
    scored = quality.score(measured, model)
    return scored.select("doc_id", "held_out", F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang", (fold(F.col("doc_id"), 3) == 1).alias("held_out"))
    model = language_id.fit(docs.where("not held_out"), F.col("doc_id"))
    return language_id.identify(docs, model).select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to passages seen before, and a digest of what is left."""
    cut = repeats.remove_repeats(read(spark, tables_dir, "documents"))
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item."""
    found = decontamination.with_items_found(read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("items_found").alias("item_id"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix to target weights takes."""
    return mixing.mix(read(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of every twentieth vector, searched among all vectors."""
    return neighbours.nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = extraction.with_main_text(read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a language model learned from nine tenths of them."""
    held_out = fold(F.col("doc_id"), 10) == 0
    scored = language_model.score(read(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encoded_documents(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text read back from them."""
    model = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentence_pieces.with_token_ids(read(spark, tables_dir, "documents").select("doc_id", "text"), model)
    decoded = sentence_pieces.with_decoded_text(encoded.drop("text"), model)
    return decoded.select(
        "doc_id", sentence_pieces.token_count("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, and that the text can be restored."""
    done = fill_in_middle.fill_in_middle(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return done.select(
        "doc_id", F.col("fim_units").alias("n"), F.col("fim_form").alias("form"),
        F.col("fim_prefix_chars").alias("prefix_chars"), F.col("fim_middle_chars").alias("middle_chars"),
        F.sha2("fim_text", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored("fim_text", "fim_form"), 256).alias("restored_sha256"),
    )


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that rank highest for every benchmark item."""
    return lexical_search.rank_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
