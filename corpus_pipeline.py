"""From raw documents to packed training sequences.

Each stage takes what the one before kept. Results are written and read back between
stages, so that a lost executor never repeats an earlier one.

Stages decide by ``doc_id``: rows without one are dropped by the first stage, and rows that
share one are kept or dropped together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesense.llm.common import read_table, stored
from sitesense.llm.decontamination import find_leaks
from sitesense.llm.encoding import tokenizer_path
from sitesense.llm.packing import TOKENIZER, pack_documents
from sitesense.llm.quality_rules import quality_statistics
from sitesense.llm.repeated_passages import repeated_passages, without_repeats
from sitesense.llm.simhash import group_documents


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return docs.join(quality_statistics(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id."""
    heads = group_documents(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(heads, "doc_id", "left_semi").select(docs.columns)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    cut = without_repeats(docs, repeated_passages(docs))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return pack_documents(docs, tokenizer_path(TOKENIZER)).drop("ids")


STAGES = [("quality rules", good_documents), ("near-duplicates", distinct_documents),
          ("repeated passages", distinct_passages), ("decontamination", clean_documents), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
