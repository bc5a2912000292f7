"""From raw documents to packed training sequences.

Each stage takes the documents the stage before it kept; the result of each is written and
read again, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm.common import materialise, read_input
from cadenza.llm.decontamination import drop_contaminated
from cadenza.llm.packing import pack_documents
from cadenza.llm.quality import keep_good_documents
from cadenza.llm.secrets import redact_secrets
from cadenza.llm.simhash import keep_one_of_each


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of poor quality go."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item go."""
    return drop_contaminated(docs, read_input(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Secret values are replaced in the texts."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, placed in fixed-length sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("secret scan", secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
