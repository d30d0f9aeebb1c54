"""Explanations, alert records, ranking and analyst-facing reports.

Explanations are built with column expressions only (``transform`` over the
fired rules, ``concat``, ``format_number``), so they run inside generated code
with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import ordered_rank
from ledgerlens.plans.storage import materialize
from ledgerlens.schemas import (
    ALERT_COLUMNS,
    LOW,
    RULE_CURRENCY,
    RULE_FAN,
    RULE_RAPID,
    RULE_STRUCTURING,
    UNSPECIFIED,
)

MISSING_EXPLANATION = "No explanation is available for this account."


def _fixed(c: Column, pattern: str) -> Column:
    """Fixed-point text without digit grouping, rounded half-even on the exact value."""
    return F.call_function("format_number", c.cast("double"), F.lit(pattern))


def _count_text(c: Column) -> Column:
    return c.cast("long").cast("string")


def explanation_column(
    account_id: Column,
    score: Column,
    risk_level: Column,
    triggered_rules: Column,
    near_threshold_count: Column,
    degree_in: Column,
    degree_out: Column,
    transaction_count: Column,
    avg_hours: Column,
    currencies: Column,
    model_used: Column | None = None,
) -> Column:
    """The tier, the score and the account, then the evidence of each fired rule.

    Evidence whose feature is missing is left out (a missing degree counts as 0), and
    so are unknown rule names. Without any, the text says that no rule fired, and
    names the anomaly model unless it is known not to have run.
    """
    degree = F.greatest(F.coalesce(degree_in, F.lit(0)), F.coalesce(degree_out, F.lit(0)))
    evidence = {
        RULE_STRUCTURING: ("structuring with ", _count_text(near_threshold_count), " transactions near the limit"),
        RULE_FAN: ("up to ", _count_text(degree), " counterparties in one direction"),
        RULE_RAPID: (_count_text(transaction_count), " transfers at gaps of ", _fixed(avg_hours, "0.0"), " hours"),
        RULE_CURRENCY: (_count_text(currencies), " different currencies"),
    }

    def clause(rule: Column) -> Column:
        return F.coalesce(
            *[
                F.when(rule == name, F.concat(*[F.lit(x) if isinstance(x, str) else x for x in parts]))
                for name, parts in evidence.items()
            ]
        )

    found = F.array_compact(F.transform(F.coalesce(triggered_rules, F.array()), clause))
    credit_model = F.lit(True) if model_used is None else F.coalesce(model_used, F.lit(True))
    nothing = F.when(credit_model, F.lit("no rule fired, scored by the anomaly model")).otherwise(F.lit("no rule fired"))
    return F.concat(
        F.coalesce(F.concat(risk_level, F.lit(" risk, ")), F.lit("Score ")),
        _fixed(score, "0.00"),
        F.lit(", for account "),
        account_id,
        F.lit(": "),
        F.when(F.size(found) > 0, F.array_join(found, ", ")).otherwise(nothing),
        F.lit("."),
    )


def explain(scored: DataFrame, score_col: str = "hybrid_score") -> DataFrame:
    """``scored`` (scores, tiers and feature columns in one row) plus ``explanation``."""
    c = F.col
    model_used = c("ml_model_used") if "ml_model_used" in scored.columns else None
    level = c("risk_level") if "risk_level" in scored.columns else F.lit(None).cast("string")
    return scored.withColumn(
        "explanation",
        explanation_column(
            c("account_id"),
            c(score_col),
            level,
            c("triggered_rules"),
            c("near_threshold_count"),
            c("distinct_counterparties_in"),
            c("distinct_counterparties_out"),
            c("transaction_count"),
            c("avg_hours_between_txns"),
            c("unique_currencies_used"),
            model_used,
        ),
    )


def score_context(scores: DataFrame, features: DataFrame | None, tiers: DataFrame | None) -> DataFrame:
    """Each scored account with its tier and the features explanations cite.

    Left joins on ``account_id``: missing tiers or features give nulls, and no
    scored account is lost or repeated (features and tiers are one row per account).
    """
    out = scores.select("account_id", "hybrid_score", "triggered_rules")
    if tiers is not None:
        out = out.join(tiers.select("account_id", "risk_level"), "account_id", "left")
    else:
        out = out.withColumn("risk_level", F.lit(None).cast("string"))
    feature_cols = [
        "transaction_count",
        "near_threshold_count",
        "distinct_counterparties_in",
        "distinct_counterparties_out",
        "avg_hours_between_txns",
        "unique_currencies_used",
    ]
    if features is not None:
        out = out.join(features.select("account_id", *feature_cols), "account_id", "left")
    else:
        for name in feature_cols:
            out = out.withColumn(name, F.lit(None).cast("double"))
    return out


def flagged_accounts(
    tiers: DataFrame,
    scores: DataFrame | None = None,
    explanations: DataFrame | None = None,
) -> DataFrame:
    """Alert records for every account whose tier is not LOW.

    ``tiers`` needs ``account_id``, ``risk_level`` and ``recommended_action``;
    the score and explanation come from ``tiers`` itself or from the optional
    tables, left-joined, defaulting to 0.0 and a placeholder.
    """
    flagged = tiers.where(F.col("risk_level") != LOW)
    if scores is not None:
        flagged = flagged.drop("hybrid_score").join(
            scores.select("account_id", "hybrid_score"), "account_id", "left"
        )
    if explanations is not None:
        flagged = flagged.drop("explanation").join(
            explanations.select("account_id", "explanation"), "account_id", "left"
        )
    score = F.col("hybrid_score") if "hybrid_score" in flagged.columns else F.lit(None)
    text = F.col("explanation") if "explanation" in flagged.columns else F.lit(None)
    return flagged.select(
        F.col("account_id").alias("entity_id"),
        F.lit("account").alias("entity_type"),
        F.coalesce(score.cast("double"), F.lit(0.0)).alias("risk_score"),
        "risk_level",
        F.lit(UNSPECIFIED).alias("pattern_type"),
        F.coalesce(text.cast("string"), F.lit(MISSING_EXPLANATION)).alias("explanation"),
        "recommended_action",
    )


def rank_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts numbered 1.. by risk score descending, then entity id ascending."""
    ranked = ordered_rank(alerts, [F.desc("risk_score"), F.asc("entity_id")])
    return ranked.select(*ALERT_COLUMNS).orderBy("rank")


def alert_report(ranked_alerts: DataFrame) -> DataFrame:
    """The analyst table: rank, account, tier, score to two places, action, explanation."""
    return ranked_alerts.select(
        "rank",
        F.col("entity_id").alias("account"),
        "risk_level",
        _fixed(F.col("risk_score"), "0.00").cast("double").alias("score"),
        "recommended_action",
        "explanation",
    ).orderBy("rank")


def sender_order() -> list[Column]:
    return [F.desc("transaction_count"), F.asc("from_account")]


def rank_senders(matches: DataFrame) -> DataFrame:
    """Threshold matches numbered 1.. by transfer count descending, then account."""
    ranked = ordered_rank(matches, sender_order())
    return ranked.select("rank", "from_account", "transaction_count", "total_amount").orderBy(
        "rank"
    )


def result_preview(rows: DataFrame, order: list[Column], k: int = 5) -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank, each carrying the number of all rows.

    Every task offers its first ``k`` rows; nothing else is sorted or ranked.
    """
    rows = materialize(rows, "preview")
    first = rows.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("long")
    return first.select(rank.alias("rank"), "*", F.lit(rows.count()).cast("long").alias("total_rows")).orderBy("rank")
