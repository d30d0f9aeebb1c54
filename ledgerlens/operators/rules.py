"""The four rule signals and the rule score.

Each signal is a column expression over account features, in [0, 1]:

* structuring: ``min(near_threshold_count / 3, 1)``, fires above 0;
* fan: ``min(max(in degree, out degree) / 8, 1)``, fires above 0.5;
* rapid: 1 when ``0 < mean gap < 24`` hours and at least 3 sends;
* currency: 1 when two or more currencies were used.

The fan signal counts toward the score even when it does not fire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import RULE_CURRENCY, RULE_FAN, RULE_NAMES, RULE_RAPID, RULE_STRUCTURING

STRUCTURING_SATURATION = 3.0
FAN_SATURATION = 8.0
FAN_FIRES_ABOVE = 0.5
RAPID_MAX_HOURS = 24.0
RAPID_MIN_SENDS = 3
MULTI_CURRENCY_MIN = 2


def _num(name: str) -> Column:
    # Features are never null after account_features; coalesce guards inputs
    # built elsewhere, because least() would otherwise skip a null.
    return F.coalesce(F.col(name), F.lit(0))


def structuring_signal() -> Column:
    return F.least(_num("near_threshold_count") / STRUCTURING_SATURATION, F.lit(1.0))


def fan_signal() -> Column:
    degree = F.greatest(_num("distinct_counterparties_in"), _num("distinct_counterparties_out"))
    return F.least(degree / FAN_SATURATION, F.lit(1.0))


def rapid_signal() -> Column:
    gap = _num("avg_hours_between_txns")
    fires = (gap > 0) & (gap < RAPID_MAX_HOURS) & (_num("transaction_count") >= RAPID_MIN_SENDS)
    return fires.cast("double")


def currency_signal() -> Column:
    return (_num("unique_currencies_used") >= MULTI_CURRENCY_MIN).cast("double")


def rule_signals(features: DataFrame) -> DataFrame:
    """Features plus the four signal columns."""
    return features.select(
        "*",
        structuring_signal().alias("structuring"),
        fan_signal().alias("fan"),
        rapid_signal().alias("rapid"),
        currency_signal().alias("currency"),
    )


def fired_flags() -> list[Column]:
    """One boolean per rule, in rule order, over the signal columns."""
    return [
        F.col("structuring") > 0,
        F.col("fan") > FAN_FIRES_ABOVE,
        F.col("rapid") == 1.0,
        F.col("currency") == 1.0,
    ]


def triggered_rules_column() -> Column:
    """Names of fired rules in rule order; an empty array when none fired."""
    return F.array_compact(
        F.array(*[F.when(flag, F.lit(name)) for flag, name in zip(fired_flags(), RULE_NAMES)])
    )


def rule_score_column() -> Column:
    """The mean of the four signals, added in rule order."""
    return (F.col("structuring") + F.col("fan") + F.col("rapid") + F.col("currency")) / 4.0


def rule_scores(features: DataFrame) -> DataFrame:
    """Features plus signals, ``rule_score`` and ``triggered_rules``."""
    return rule_signals(features).select(
        "*",
        rule_score_column().alias("rule_score"),
        triggered_rules_column().alias("triggered_rules"),
    )


def rule_table(features: DataFrame, rule: str) -> DataFrame:
    """``account_id``, one signal and whether its rule fired."""
    column = {
        RULE_STRUCTURING: "structuring",
        RULE_FAN: "fan",
        RULE_RAPID: "rapid",
        RULE_CURRENCY: "currency",
    }[rule]
    flag = fired_flags()[RULE_NAMES.index(rule)]
    return rule_signals(features).select("account_id", column, flag.alias("fired"))
