"""Bank id handling.

Ledger exports zero-pad bank ids to six or seven digits while the accounts
file does not, so every comparison of banks goes through :func:`normalize_bank`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_digit_text(c: Column) -> Column:
    """True for a non-empty string of ASCII digits, false otherwise (null for null)."""
    return c.rlike(r"\A[0-9]+\z")


def normalize_bank(c: Column) -> Column:
    """The bank number without leading zeros, as text; null unless digits.

    ``'0012'`` gives ``'12'`` and ``'000'`` gives ``'0'``. Works on text, so ids
    longer than a long integer never overflow.
    """
    return F.when(is_digit_text(c), F.regexp_replace(c, r"^0+(?=[0-9])", ""))
