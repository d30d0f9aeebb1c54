"""Load jobs: the typed transfers table and the accounts table.

Both declare their schemas, quarantine what fails validation with a reason,
and can be rerun after a stop: the transfers load replaces its outputs, and the
accounts load adds a batch whose rows replace older ones by key, so a second run
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.labels import label_transactions, read_pattern_blocks
from ledgerlens.operators.normalize import (
    check_lines,
    invalid_accounts,
    normalize_accounts,
    type_lines,
)
from ledgerlens.plans.storage import newest_rows, upsert
from ledgerlens.schemas import ACCOUNTS_SCHEMA, LOADED_TRANSFER_SCHEMA, RAW_FIELDS


def ingest_transactions(
    spark: SparkSession, raw_ledger: DataFrame, pattern_lines: DataFrame, out_dir: str
) -> DataFrame:
    """Validate, type and label the ledger; write ``transfers`` and ``quarantine``.

    Every line lands in exactly one of the two tables, each keyed by
    ``line_no``. Both are replaced as a whole, so a rerun after a stop leaves
    each line exactly once. Returns the written transfers table.
    """
    labelled = label_transactions(raw_ledger, read_pattern_blocks(pattern_lines))
    checked = check_lines(labelled)
    transfers = type_lines(checked.where(F.col("reason").isNull()), ("pattern_type", "attempt_id"))
    quarantine = check_lines(raw_ledger).where(F.col("reason").isNotNull()).select(
        "line_no", *RAW_FIELDS, "reason"
    )
    base = out_dir.rstrip("/")
    # Partitioned by calendar day so date scopes prune whole folders. Rebalancing gathers
    # each day in few files, and splits days that are too large for one.
    (
        transfers.withColumn("day", F.to_date("timestamp"))
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .partitionBy("day")
        .parquet(f"{base}/transfers")
    )
    quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    return read_transfers_table(spark, f"{base}/transfers")


def read_transfers_table(spark: SparkSession, path: str) -> DataFrame:
    """The typed transfers table written by :func:`ingest_transactions`.

    Keeps the ``day`` partition column so that :class:`~ledgerlens.operators.scope.Scope`
    date bounds prune partitions; analytics ignore the extra column.
    """
    return spark.read.schema(LOADED_TRANSFER_SCHEMA).parquet(path)


def ingest_accounts(spark: SparkSession, accounts: DataFrame, table_path: str) -> DataFrame:
    """Normalize the accounts file and merge it into the accounts table by
    (bank_id, account_number); rows with a non-digit bank id go to
    ``<table_path>_quarantine``. Returns the table after the merge.
    """
    valid = normalize_accounts(accounts).dropDuplicates(["bank_id", "account_number"])
    upsert(valid, table_path, ACCOUNTS_SCHEMA)
    invalid_accounts(accounts).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}_quarantine")
    return newest_rows(spark, table_path, ["bank_id", "account_number"], ACCOUNTS_SCHEMA)
