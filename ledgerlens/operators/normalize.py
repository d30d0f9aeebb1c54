"""Validation and typing of the raw ledger and the accounts file.

Every ledger line lands in exactly one of :func:`normalize_transactions` (valid,
typed) or :func:`invalid_lines` (with the first failing check), because both
are cut from the same :func:`check_lines` projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import amount_value, failing_check, normalize_bank, parse_ledger_time
from ledgerlens.functions.banks import is_digit_text
from ledgerlens.schemas import ACCOUNT_FIELDS, RAW_FIELDS, TRANSFER_COLUMNS


def check_lines(raw: DataFrame) -> DataFrame:
    """Raw lines plus ``reason``: the first failing check, null when valid.

    Also carries ``_time``, the parsed time. It is exploded from an array of one, because a
    plain column would be parsed again in every filter that uses it.
    """
    c = F.col
    return raw.select("*", F.explode(F.array(parse_ledger_time(c("timestamp")))).alias("_time")).withColumn(
        "reason",
        failing_check(
            c("_time"),
            c("from_bank"),
            c("to_bank"),
            c("from_account"),
            c("to_account"),
            c("amount_received"),
            c("amount_paid"),
            c("is_laundering"),
        ),
    )


def type_lines(checked: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed transfer columns (plus ``extra`` columns unchanged) for lines that
    passed :func:`check_lines`."""
    c = F.col
    return checked.select(
        "line_no",
        c("_time").alias("timestamp"),
        normalize_bank(c("from_bank")).alias("from_bank"),
        "from_account",
        normalize_bank(c("to_bank")).alias("to_bank"),
        "to_account",
        amount_value(c("amount_received")).alias("amount_received"),
        "receiving_currency",
        amount_value(c("amount_paid")).alias("amount_paid"),
        "payment_currency",
        "payment_format",
        (c("is_laundering") == "1").alias("is_laundering"),
        *extra,
    )


def normalize_transactions(raw: DataFrame) -> DataFrame:
    """Valid ledger lines as typed transfers; repeated lines stay.

    Banks lose their zero padding, the time is parsed without a zone, amounts
    become doubles and the label a boolean. Text fields keep case and spaces.
    """
    checked = check_lines(raw)
    return type_lines(checked.where(F.col("reason").isNull())).select(*TRANSFER_COLUMNS)


def normalize_labelled(labelled: DataFrame) -> DataFrame:
    """Valid labelled ledger lines as typed transfers with ``pattern_type`` and ``attempt_id``."""
    checked = check_lines(labelled)
    return type_lines(checked.where(F.col("reason").isNull()), ("pattern_type", "attempt_id"))


def invalid_lines(raw: DataFrame) -> DataFrame:
    """``line_no`` and ``reason`` of every line failing a check."""
    return check_lines(raw).where(F.col("reason").isNotNull()).select("line_no", "reason")


def quarantine_lines(raw: DataFrame) -> DataFrame:
    """Invalid lines with their raw fields and reason, for a quarantine table."""
    return check_lines(raw).where(F.col("reason").isNotNull()).select(
        "line_no", *RAW_FIELDS, "reason"
    )


def bank_id_map(raw: DataFrame) -> DataFrame:
    """Every distinct raw bank text of the ledger with the bank number it denotes."""
    banks = raw.select(F.explode(F.array("from_bank", "to_bank")).alias("raw_bank"))
    return (
        banks.where(F.col("raw_bank").isNotNull())
        .distinct()
        .select(
            "raw_bank",
            normalize_bank(F.col("raw_bank")).alias("bank_id"),
        )
        .withColumn("valid", F.col("bank_id").isNotNull())
    )


def normalize_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts rows whose bank id is digits, with the id's zero padding removed.

    One row per input row; exact repeats stay; other columns are unchanged.
    """
    return accounts.where(F.coalesce(is_digit_text(F.col("bank_id")), F.lit(False))).select(
        *[
            normalize_bank(F.col(n)).alias(n) if n == "bank_id" else F.col(n)
            for n in ACCOUNT_FIELDS
        ]
    )


def invalid_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts rows whose bank id is null or not digits, with a reason."""
    return accounts.where(~F.coalesce(is_digit_text(F.col("bank_id")), F.lit(False))).withColumn(
        "reason", F.lit("bank")
    )
