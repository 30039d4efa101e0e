"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of the other tables. All but the last return documents with the
columns they came with. ``run`` writes every stage's result as Parquet in the
shared checkpoint folder, from where the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revscope.llm.bag_minhash import drop_near_duplicates
from revscope.llm.decontamination import drop_leaked_documents
from revscope.llm.length_buckets import pack_by_length
from revscope.llm.line_dedup import documents_without_repeats
from revscope.llm.quality_cascade import keep_good_documents
from revscope.llm.storage import stored, table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has."""
    return documents_without_repeats(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_leaked_documents(docs, table(spark, tables_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The batch and place of every document that is left."""
    return pack_by_length(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
