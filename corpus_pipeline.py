"""Prepare a document corpus for language-model training, in five stages.

Each stage takes the documents that its predecessor kept.  ``run`` writes the
result of every stage to the session's shared folder and reads it back, so a
lost executor never recomputes an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rentlake.llm.decontamination import without_leaks
from rentlake.llm.jaccard_join import keep_one_of_each
from rentlake.llm.packing import pack_documents
from rentlake.llm.quality_model import keep_good_documents
from rentlake.llm.quality_rules import clean_documents
from rentlake.session import stored


def quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return keep_good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their boilerplate lines."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents packed into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
