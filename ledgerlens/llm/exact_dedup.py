"""Exact duplicates by a tree merge of sorted digest runs.

Every document is reduced to a digest of its text without white space. The
digests of one scan partition form a run, grouped and sorted by digest. Rounds
of merging follow: each round joins ``fan_in`` neighbouring runs into one, and a
digest present in several of them keeps only the best document and the summed
count. After ``log(runs) / log(fan_in)`` rounds one run is left.

A digest that half of all documents share is one row per run from the start, so
no task ever holds a group of copies. A SHA-256 digest is paired with the length
of the text it stands for, which is checked at every level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import SPACES, documents, store

_KEY = ["digest", "n_bytes"]


def without_spaces(text: Column) -> Column:
    """The text without its white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def _merge_runs(digests: DataFrame, fan_in: int) -> DataFrame:
    """One row per digest: its best document and its number of copies."""
    runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    # The longest original text is best, then the smallest id; a null id comes last.
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id")))
    merged = digests.groupBy("run", *_KEY).agg(best.alias("best"), F.count(F.lit(1)).alias("copies"))
    while runs > 1:
        merged = merged.groupBy(F.floor(F.col("run") / fan_in).cast("int").alias("run"), *_KEY).agg(
            F.min("best").alias("best"), F.sum("copies").alias("copies")
        )
        runs = -(-runs // fan_in)
    return merged


def duplicate_groups(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """Which document stays of each group of equal texts, one row per input row.

    Reads ``doc_id`` and ``text``; other columns are ignored. Two texts are equal
    when they are identical without white space. ``keep_id`` is the document with
    the longest original text, then the smallest id; ``group_size`` counts rows.
    Null, empty and blank texts are all equal. Rows that repeat a ``doc_id`` within
    a group share its fate. An empty table gives an empty result.
    """
    plain = without_spaces(F.col("text"))
    digests = store(
        docs.select(
            "doc_id",
            F.unhex(F.sha2(plain.cast("binary"), 256)).alias("digest"),
            F.octet_length(plain).alias("n_bytes"),
            F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
            F.spark_partition_id().alias("run"),
        ),
        "digests",
    )
    # A text without copies needs no join: it keeps itself.
    repeated = _merge_runs(digests, fan_in).where("copies > 1")
    repeated = repeated.select(*_KEY, F.col("best.doc_id").alias("best_id"), "copies")
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("best_id"))
    return digests.join(repeated, _KEY, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """``docs`` without the documents that repeat another one's text."""
    dropped = duplicate_groups(docs, fan_in).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_groups(documents(spark, tables_dir))
