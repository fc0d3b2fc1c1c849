"""From raw documents to packed training sequences, one stage after another.

Each stage reads what the one before it wrote, so a stage that fails is run
again from its stored input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.mixing import mix_documents
from ledgerframe.llm.packing import pack_documents
from ledgerframe.llm.pii import redact
from ledgerframe.llm.quality import keep_good_documents
from ledgerframe.llm.simhash import drop_near_copies
from ledgerframe.session import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return keep_good_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data in their texts replaced by its kind."""
    return redact(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn to their source's target; one drawn twice is there twice."""
    return mix_documents(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences: the token ids of every piece of every document, those
    of one sequence next to each other by offset."""
    return pack_documents(docs, together=True)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
