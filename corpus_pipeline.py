"""Turns a table of documents into packed training sequences.

Each stage reads all that the one before it kept. Its result is written to shared storage
and read again, so the loss of an executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import decontamination, language_id, near_duplicates, packing, quality_rules
from ledgerlens.llm.common import read_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    return quality_rules.keep_good_documents(docs)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fit no language of the corpus."""
    return language_id.keep_known_languages(docs, language_id.fit_profiles(language_id.training_documents(docs)))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences of tokens."""
    return packing.pack_documents(docs, packing.word_tokenizer())


STAGES = [
    ("quality_rules", good_documents),
    ("language_id", known_languages),
    ("near_duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
