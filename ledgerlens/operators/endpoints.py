"""Accounts seen in the ledger, keyed by (bank number, account number)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import normalize_bank


def endpoint_rows(transfers: DataFrame, once_per_transfer: bool = False) -> DataFrame:
    """One (bank_id, account_number) row per transfer side.

    With ``once_per_transfer`` a self-transfer (same bank and account on both
    sides) yields one row instead of two.
    """
    sides = F.array(
        F.struct(F.col("from_bank").alias("bank_id"), F.col("from_account").alias("account_number")),
        F.struct(F.col("to_bank").alias("bank_id"), F.col("to_account").alias("account_number")),
    )
    if once_per_transfer:
        sides = F.array_distinct(sides)
    return transfers.select(F.inline(sides))


def distinct_endpoints(transfers: DataFrame) -> DataFrame:
    """Every distinct (bank_id, account_number) that sends or receives."""
    return endpoint_rows(transfers).distinct()


def account_keys(accounts: DataFrame) -> DataFrame:
    """Accounts rows plus ``_bank``: the bank number without zero padding."""
    return accounts.withColumn("_bank", normalize_bank(F.col("bank_id")))


def referenced_accounts(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Accounts rows, unchanged, whose (bank number, account number) is an endpoint.

    A left semi join: each accounts row is kept at most once and repeats of it
    stay, without ever multiplying rows.
    """
    ends = distinct_endpoints(transfers)
    keyed = account_keys(accounts)
    return keyed.join(
        ends,
        (keyed["_bank"] == ends["bank_id"]) & (keyed["account_number"] == ends["account_number"]),
        "left_semi",
    ).drop("_bank")


def orphan_endpoints(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Endpoints with no accounts row, with the number of transfers using each."""
    usage = endpoint_rows(transfers, once_per_transfer=True).groupBy(
        "bank_id", "account_number"
    ).agg(F.count(F.lit(1)).alias("transfer_count"))
    known = account_keys(accounts).select(F.col("_bank").alias("bank_id"), "account_number")
    return usage.join(known, ["bank_id", "account_number"], "left_anti")
