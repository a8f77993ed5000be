"""Every operator with standard parameters over a folder of tables.

A folder holds ``documents.parquet`` (doc_id, text, lang, source) and, for
some jobs, ``labels.parquet`` and ``pages.parquet``.  Each function takes
``(spark, folder)`` and returns one row per document or page unless it says
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.llm import (alignment, backoff, exact_dedup, language, licences, main_text, mixing, packing,
                          quality_rules, resampling, similarity_join, toxicity, warc)
from laneflow.sources.tables import read_table


def _remainder(parts: int):
    """A stable split of documents: the CRC-32 of the id's text modulo ``parts``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the standard mix takes of every document, with its source's target."""
    return mixing.mix(read_table(spark, folder, "documents")).drop("ranges")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and which document of each stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document and whether the standard rules keep it."""
    ledger = quality_rules.ledger(read_table(spark, folder, "documents"))
    return ledger.withColumn("base_failed", ~quality_rules.passes("base")).withColumn(
        "kept", quality_rules.passes("standard"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = _remainder(4) == 2
    parsers = language.learn(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), parsers).drop("text")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document to be of good quality and to be toxic, and whether it is toxic."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    categories = ("quality", "toxic")
    found = toxicity.predict(docs, toxicity.learn(docs, labels, categories), categories)
    return found.select("doc_id", F.col("quality").alias("quality_probability"),
                        F.col("toxic").alias("toxic_probability"), (F.col("toxic") > 0.5).alias("toxic"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read them back and return every capture.

    The table has no capture times, so a page's id stands for the second in
    which it was captured.
    """
    captured = F.timestamp_seconds(F.pmod("page_id", F.lit(1 << 31)))
    return warc.archived(read_table(spark, folder, "pages").withColumn("captured", captured))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in documents, one row each, with their passage."""
    return licences.licences(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences made of all documents, one row per piece."""
    return packing.pack(read_table(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a tenth of them is held out from learning."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _remainder(10) == 0)
    scores = backoff.scores(docs, ~F.col("held_out"))
    return scores.withColumn("held_out", _remainder(10) == 0)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its set of five-word runs and its group of similar texts."""
    return similarity_join.similar_texts(read_table(spark, folder, "documents"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents for likeness to the benchmark texts; the tenth that is drawn has ranks."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return alignment.align(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_texts(read_table(spark, folder, "pages"))
