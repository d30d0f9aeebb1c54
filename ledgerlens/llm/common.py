"""What several text operators share: reading tables, word bytes, stored steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.storage import scratch_path
from ledgerlens.sources.tables import table_path

# The characters that separate words: space, tab, line feed, vertical tab, form
# feed, carriage return. Python's bytes.split() and bytes.strip() use the same six.
SPACES = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def text_bytes(text: Column) -> Column:
    """A text as UTF-8 bytes, with null as the empty text."""
    return F.coalesce(text, F.lit("")).cast("binary")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return the stored table.

    This cuts lineage: a lost executor recomputes nothing that was stored. The
    declared schema is used to read back, so an empty table keeps its columns.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows per batch for Python workers. A worker keeps the memory of its largest batch, so
# whole texts go in small ones; rows of a few numbers go in large ones, for speed.
TEXTS, NUMBERS = 500, 10_000


def send_in_batches(spark: SparkSession, rows: int) -> None:
    """Have the session send ``rows`` rows to a Python worker at once, from the next job on.

    Spark has no such setting for a single query.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added while the table has such a column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
