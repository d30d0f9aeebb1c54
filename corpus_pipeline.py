"""A training corpus from raw documents: filtered, deduplicated, mixed and tokenized.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir), works on all
documents that the step before it kept, and returns a DataFrame that is written out and
read again for the next one. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import bpe, exact_dedup, mixing, ngram_join, toxicity
from ledgerlens.llm.common import documents, store


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    return toxicity.without_toxic(spark, docs, tables_dir)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose texts differ in white space at most."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by similar 5-gram sets."""
    return ngram_join.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target shares."""
    return mixing.mix(docs).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add packed token ids and their number."""
    return bpe.tokenize(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared folder."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
