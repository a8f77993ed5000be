"""From raw documents to training sequences.

Each stage works on all documents that the one before it kept.  ``run`` writes
what a stage returns to the shared folder before the next one reads it, so a
lost executor or a failed stage never repeats earlier ones.

Documents have ``doc_id, text, lang, source``; further columns, whatever their
names, are kept up to the last stage, and ``n_chars`` is brought up to date if
there is one.  Null texts and texts without a letter go in the first stage.
Repeated rows and equal texts are duplicates, whatever their ids; of each group
the longest original text stays, then that with the smallest id.  Missing ids
and sources are values of their own.  An empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.llm import exact_dedup, language, mixing, packing, similarity_join
from laneflow.llm.tables import stored
from laneflow.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any letter and fill in the language of those that have none given.

    Without any labelled text to learn from, that is ``und``, and the documents stay.
    """
    others = {name: f"kept_{i}" for i, name in enumerate(docs.columns) if name not in ("text", "lang")}
    found = language.identify(docs.withColumnsRenamed(others), language.learn(docs))
    has_letter = (F.col("lang_pred") != language.UNKNOWN) | F.col("text").rlike(r"\p{L}")
    filled = found.where(has_letter).withColumn("lang", F.coalesce("lang", "lang_pred"))
    return filled.select(*(F.col(others.get(name, name)).alias(name) for name in docs.columns))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.without_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return similarity_join.one_of_each_group(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, keep, cut or drop documents so that sources reach their target shares."""
    mixed = mixing.mixed_documents(docs)
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn("n_chars", F.length("text").cast(mixed.schema["n_chars"].dataType))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("similar texts", dissimilar_texts),
    ("source mix", source_mix),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
