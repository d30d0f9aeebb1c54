"""Column expressions: parsing, validation, hashing and text building.

Everything here returns a :class:`pyspark.sql.Column`, so it runs inside the
JVM and inside whole-stage code generation.
"""

from ledgerlens.functions.banks import is_digit_text, normalize_bank
from ledgerlens.functions.hashing import unit_hash
from ledgerlens.functions.validation import (
    CHECKS,
    amount_value,
    failing_check,
    money,
    parse_ledger_time,
    seconds_between,
)

__all__ = [
    "CHECKS",
    "amount_value",
    "failing_check",
    "is_digit_text",
    "money",
    "normalize_bank",
    "parse_ledger_time",
    "seconds_between",
    "unit_hash",
]
