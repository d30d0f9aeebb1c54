"""Hybrid scores and risk tiers.

The hybrid score blends the isolation-forest score, min-max scaled over the
accounts in scope, with the rule score. With fewer than ``min_samples_for_ml``
accounts the model is skipped and the rule score stands alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.iforest import IsolationForest
from ledgerlens.operators.rules import rule_scores
from ledgerlens.plans.storage import materialize
from ledgerlens.schemas import ACTIONS, FEATURE_COLUMNS, HIGH, LOW, MEDIUM

MIN_SAMPLES_FOR_ML = 10
ML_WEIGHT = 0.5
RULE_WEIGHT = 0.5
FLAT_RANGE = 1e-9


def minmax_normalize(df: DataFrame, raw_col: str, out_col: str = "ml_score") -> DataFrame:
    """Rescale ``raw_col`` to [0, 1] over all rows; all 0 when the range is flat.

    The minimum and maximum are one small global aggregate read back as two
    scalars, so the scaling itself is a plain projection.
    """
    stats = df.agg(F.min(raw_col).alias("lo"), F.max(raw_col).alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None or hi is None or (hi - lo) < FLAT_RANGE:
        return df.withColumn(out_col, F.lit(0.0))
    return df.withColumn(out_col, (F.col(raw_col) - F.lit(lo)) / F.lit(hi - lo))


def hybrid_scores(
    features: DataFrame,
    use_model: bool = True,
    min_samples_for_ml: int = MIN_SAMPLES_FOR_ML,
    seed: int = 42,
    num_trees: int = 100,
) -> DataFrame:
    """Per account: ``ml_score``, ``rule_score``, ``hybrid_score``, ``triggered_rules``,
    ``ml_model_used``, with the feature columns carried along for explanations.

    ``use_model=False`` gives the deterministic rule-only scoring.
    """
    scored = rule_scores(features)
    n = 0
    if use_model:
        scored = materialize(scored, "features")
        n = scored.count()
    if use_model and n >= min_samples_for_ml:
        model = IsolationForest(num_trees=num_trees, seed=seed).fit(scored, n=n)
        raw = materialize(model.transform(scored), "raw_scores")
        scored = minmax_normalize(raw, "raw_score").drop("raw_score")
        used = True
    else:
        scored = scored.withColumn("ml_score", F.lit(0.0))
        used = False
    hybrid = (
        ML_WEIGHT * F.col("ml_score") + RULE_WEIGHT * F.col("rule_score")
        if used
        else F.col("rule_score")
    )
    return scored.select(
        "account_id",
        "ml_score",
        "rule_score",
        hybrid.alias("hybrid_score"),
        "triggered_rules",
        F.lit(used).alias("ml_model_used"),
        *FEATURE_COLUMNS,
    )


def check_thresholds(high: float, medium: float) -> None:
    if not (0.0 <= medium < high <= 1.0):
        raise ValueError(f"thresholds must satisfy 0 <= medium < high <= 1, got {medium}, {high}")


def risk_tiers(
    scores: DataFrame, high: float = 0.7, medium: float = 0.4, score_col: str = "hybrid_score"
) -> DataFrame:
    """Scores plus ``risk_level`` and ``recommended_action``; bounds are inclusive."""
    check_thresholds(high, medium)
    s = F.col(score_col)
    level = F.when(s >= high, F.lit(HIGH)).when(s >= medium, F.lit(MEDIUM)).otherwise(F.lit(LOW))
    action = (
        F.when(s >= high, F.lit(ACTIONS[HIGH]))
        .when(s >= medium, F.lit(ACTIONS[MEDIUM]))
        .otherwise(F.lit(ACTIONS[LOW]))
    )
    return scores.withColumn("risk_level", level).withColumn("recommended_action", action)


def tier_distribution(tiers: DataFrame) -> DataFrame:
    """Accounts per tier, always one row for each of HIGH, MEDIUM and LOW."""
    counts = tiers.agg(*[F.count_if(F.col("risk_level") == t).alias(t) for t in (HIGH, MEDIUM, LOW)])
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(t).alias("risk_level"), F.col(t).alias("account_count"))
                    for t in (HIGH, MEDIUM, LOW)
                ]
            )
        )
    )
