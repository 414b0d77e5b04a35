"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, and its result is written before
the next one starts. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabguard.llm import near_dedup, packing, quality_classifier, quality_rules, suffix_dedup
from tabguard.llm.storage import saved
from tabguard.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labels, does not reject."""
    return quality_classifier.keep_good_documents(docs, read_table(spark, sf_dir, "labels").select("doc_id", "quality"))


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose source is not rejected."""
    return quality_rules.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share; none that has nothing left."""
    return suffix_dedup.strip_repeats(docs).where(F.length("text") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their place in a training sequence."""
    return packing.with_checksums(packing.pack_documents(docs, packing.tokenizer_path()))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("quality rules", drop_rule_breakers),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
