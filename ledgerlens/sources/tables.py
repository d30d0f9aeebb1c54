"""Readers for the three exported inputs, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schemas import ACCOUNTS_SCHEMA, PATTERN_LINES_SCHEMA, RAW_LEDGER_SCHEMA

LEDGER = "ledger"
ACCOUNTS = "bank_accounts"
PATTERN_LINES = "pattern_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Every ledger line as exported: ``line_no`` and the eleven fields as text.

    Nothing is trimmed, parsed or inferred; malformed and repeated lines stay.
    """
    return spark.read.schema(RAW_LEDGER_SCHEMA).parquet(path)


def read_bank_accounts(spark: SparkSession, path: str) -> DataFrame:
    """The accounts file as exported: five text columns."""
    return spark.read.schema(ACCOUNTS_SCHEMA).parquet(path)


def read_pattern_lines(spark: SparkSession, path: str) -> DataFrame:
    """The laundering-attempt file: ``line_no`` and the raw line text."""
    return spark.read.schema(PATTERN_LINES_SCHEMA).parquet(path)


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_ledger(spark, table_path(tables_dir, LEDGER))


def bank_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_bank_accounts(spark, table_path(tables_dir, ACCOUNTS))


def pattern_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_pattern_lines(spark, table_path(tables_dir, PATTERN_LINES))
