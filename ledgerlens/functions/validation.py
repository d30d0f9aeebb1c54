"""Validation and typing of raw ledger lines.

A line is valid when its time is a real calendar time written
``year/month/day hour:minute`` (four-digit year, one- or two-digit other
fields), both banks are non-empty ASCII digit strings, both accounts are
present, both amounts are non-negative decimals and the label is ``0`` or ``1``.
:func:`failing_check` names the first check a line fails, in that order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.banks import is_digit_text

_TIME_PATTERN = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})\z"
_AMOUNT_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"

# Names of the checks, in the order they are applied.
CHECKS = ["timestamp", "bank", "account", "amount", "label"]


def parse_ledger_time(c: Column) -> Column:
    """Parse ledger time text to TIMESTAMP_NTZ; null when malformed or impossible.

    One pattern match checks the shape; the text is then cast as a whole, with the
    separators that a cast expects, and an impossible date or time gives null.
    """
    text = F.concat(F.translate(c, "/", "-"), F.lit(":00"))
    return F.when(c.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def _amount_ok(c: Column) -> Column:
    return F.coalesce(c.rlike(_AMOUNT_PATTERN), F.lit(False))


def _account_ok(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def failing_check(
    parsed_time: Column,
    from_bank: Column,
    to_bank: Column,
    from_account: Column,
    to_account: Column,
    amount_received: Column,
    amount_paid: Column,
    is_laundering: Column,
) -> Column:
    """The name of the first failing check, or null for a valid line.

    ``parsed_time`` is the line's time as parsed by :func:`parse_ledger_time`.
    """
    bank_ok = F.coalesce(is_digit_text(from_bank) & is_digit_text(to_bank), F.lit(False))
    return (
        F.when(parsed_time.isNull(), F.lit("timestamp"))
        .when(~bank_ok, F.lit("bank"))
        .when(~(_account_ok(from_account) & _account_ok(to_account)), F.lit("account"))
        .when(~(_amount_ok(amount_received) & _amount_ok(amount_paid)), F.lit("amount"))
        .when(~F.coalesce(is_laundering.isin("0", "1"), F.lit(False)), F.lit("label"))
    )


def amount_value(c: Column) -> Column:
    """A validated amount text as double."""
    return c.try_cast("double")


def money(c: Column) -> Column:
    """An amount as an exact decimal, for sums that must not depend on row order."""
    return c.cast("decimal(30,10)")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (zone-less timestamps)."""
    return F.timestamp_diff("SECOND", start, end)
