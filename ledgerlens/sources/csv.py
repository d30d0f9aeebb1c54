"""CSV exchange files: the labelled transactions file and the accounts file.

The transactions header repeats ``Account``, so files are always read by
position with a declared schema; header names never decide which column is
which. Writers keep fields exactly as stored (no whitespace trimming); a null
becomes an empty field and an empty string a quoted ``""``, and readers keep
that difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.normalize import check_lines, type_lines
from ledgerlens.schemas import (
    ACCOUNT_FIELDS,
    ACCOUNTS_CSV_HEADER,
    ACCOUNTS_SCHEMA,
    LABELLED_TEXT_SCHEMA,
    RAW_FIELDS,
    TRANSACTIONS_CSV_HEADER,
)

# Stands in for a quoted empty field while reading, so "" and null stay apart.
_EMPTY_MARK = "\u0001"

# A file with line breaks in its fields is read by one task, so files are kept small.
LINES_PER_FILE = 500_000

_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**_WRITE_OPTIONS, maxRecordsPerFile=LINES_PER_FILE).csv(path)


def _read_text(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("multiLine", line_breaks)
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            for f in schema.fields
        ]
    )


def write_transactions(labelled: DataFrame, path: str) -> None:
    """Write ledger lines with ``pattern_type`` and ``attempt_id`` as a CSV folder.

    Header: the eleven export names plus ``Pattern Type`` and ``Attempt ID``.
    The folder is replaced.
    """
    cols = RAW_FIELDS + ["pattern_type", "attempt_id"]
    out = labelled.select(
        *[F.col(c).cast("string").alias(h) for c, h in zip(cols, TRANSACTIONS_CSV_HEADER)]
    )
    _write(out, path)


def read_transactions_text(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """The labelled transactions CSV as thirteen text columns, by position.

    Set ``line_breaks`` to false when no field holds a line break: a large file is then
    split over many tasks, which is impossible while a break may be part of a field.
    """
    return _read_text(spark, path, LABELLED_TEXT_SCHEMA, line_breaks)


def read_transactions(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """The labelled transactions CSV as typed transfers; invalid lines are rejected.

    Columns: the typed transfer columns (without ``line_no``), ``pattern_type``
    and ``attempt_id`` as bigint. ``line_breaks`` is that of :func:`read_transactions_text`.
    """
    text = read_transactions_text(spark, path, line_breaks).withColumn("line_no", F.lit(None).cast("long"))
    checked = check_lines(text).where(F.col("reason").isNull())
    typed = type_lines(checked, ("pattern_type", "attempt_id"))
    return typed.drop("line_no").withColumn("attempt_id", F.col("attempt_id").try_cast("long"))


def write_accounts(accounts: DataFrame, path: str) -> None:
    """Write accounts rows unchanged as a CSV folder with the export header; replaces the folder."""
    out = accounts.select(*[F.col(c).alias(h) for c, h in zip(ACCOUNT_FIELDS, ACCOUNTS_CSV_HEADER)])
    _write(out, path)


def read_accounts_text(spark: SparkSession, path: str) -> DataFrame:
    """An accounts CSV folder as five text columns, by position."""
    return _read_text(spark, path, ACCOUNTS_SCHEMA)


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    """An accounts CSV folder typed and normalized: rows with a non-digit bank id are rejected."""
    from ledgerlens.operators.normalize import normalize_accounts

    return normalize_accounts(read_accounts_text(spark, path))
