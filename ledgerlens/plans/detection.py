"""Detection jobs: scope, features, rules, isolation forest, tiers, explanations
and ranked alerts.

With the model on, features are written to a table before scoring, because the model
reads them several times (row count, sampling, scoring), and so are the raw model
scores, which the min-max scaling reads twice. Everything else is one lazy plan per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.alerts import explain, flagged_accounts, rank_alerts
from ledgerlens.operators.features import account_features
from ledgerlens.operators.rules import rule_scores
from ledgerlens.operators.scope import Scope, filter_scope
from ledgerlens.operators.scoring import hybrid_scores, risk_tiers
from ledgerlens.schemas import LOW


def score_accounts(
    transfers: DataFrame,
    scope: Scope | None = None,
    use_model: bool = True,
    high: float = 0.7,
    medium: float = 0.4,
    seed: int = 42,
) -> DataFrame:
    """Every account in scope with features, scores, tier and action."""
    features = account_features(filter_scope(transfers, scope))
    scores = hybrid_scores(features, use_model=use_model, seed=seed)
    return risk_tiers(scores, high, medium)


def detect_suspicious(
    transfers: DataFrame,
    scope: Scope | None = None,
    use_model: bool = True,
    high: float = 0.7,
    medium: float = 0.4,
    seed: int = 42,
    output_path: str | None = None,
) -> DataFrame:
    """Ranked, explained alerts for every non-LOW account in scope.

    Features are computed on the scoped transfers only, so activity outside
    the scope never affects a score. With ``output_path`` the alerts table is
    written there (replacing it) and returned as read back.
    """
    tiers = score_accounts(transfers, scope, use_model, high, medium, seed)
    flagged = explain(tiers.where(F.col("risk_level") != LOW))
    ranked = rank_alerts(flagged_accounts(flagged))
    if output_path is None:
        return ranked
    ranked.write.mode("overwrite").parquet(output_path)
    return ranked.sparkSession.read.parquet(output_path).orderBy("rank")


def investigate_account(
    transfers: DataFrame, account_id: str, use_model: bool = True, **kwargs
) -> DataFrame:
    """Alerts for one account and its direct counterparties, scored on the
    transfers involving that account only."""
    return detect_suspicious(transfers, Scope(account_id=account_id), use_model=use_model, **kwargs)


def investigate_account_rules_only(
    transfers: DataFrame, account_id: str, high: float = 0.7, medium: float = 0.4
) -> DataFrame:
    """Rule scores, fired rules and tier of every account in the account's transfers."""
    features = account_features(filter_scope(transfers, Scope(account_id=account_id)))
    scored = risk_tiers(rule_scores(features), high, medium, score_col="rule_score")
    return scored.select("account_id", "rule_score", "triggered_rules", "risk_level", "recommended_action")
