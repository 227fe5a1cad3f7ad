"""Prepare a document table for training a language model.

Each stage works on all documents that the one before kept and is written as
Parquet, so a lost executor costs one stage at most. The last stage returns
the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.language import fit_languages, with_known_language
from quarry.llm.line_duplicates import without_repeated_lines
from quarry.llm.near_duplicates import without_near_duplicates
from quarry.llm.packing import pack_documents
from quarry.llm.personal_data import without_personal_data
from quarry.plans.common import materialize
from quarry.session import scratch_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, by a model fitted on their labels."""
    return with_known_language(docs, fit_languages(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line of any document."""
    return without_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return without_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into token sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in the table folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), scratch_dir(spark, name.replace(" ", "-")))
    return docs
