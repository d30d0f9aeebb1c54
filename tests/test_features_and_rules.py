import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.alerts import explain, flagged_accounts, rank_alerts
from ledgerlens.operators.features import account_features
from ledgerlens.operators.normalize import normalize_transactions
from ledgerlens.operators.scope import Scope
from ledgerlens.operators.scoring import hybrid_scores, risk_tiers
from ledgerlens.plans.detection import detect_suspicious, investigate_account_rules_only
from tests.helpers import edge_case_ledger

EXPECTED = {
    # account: (sent count, sent, received, deviation, out, in, near, gap, currencies, rule score)
    "SMURF": (5, 47499.98, 0.0, 500.0, 5, 0, 3, 0.25, 2, 0.90625),
    "HUB": (0, 0.0, 9409.99, 0.0, 0, 4, 0, 0.0, 1, 0.125),
    "BURST": (3, 300.0, 0.0, 0.0, 1, 0, 0, 0.0, 1, 0.03125),
    "DAILY": (3, 60.0, 0.0, 10.0, 1, 0, 0, 24.0, 1, 0.03125),
    "R1": (1, 50.0, 9000.0, 0.0, 1, 1, 0, 0.0, 1, 0.03125),
    "R2": (0, 0.0, 9999.99, 0.0, 0, 1, 0, 0.0, 1, 0.03125),
    "R3": (0, 0.0, 9500.0, 0.0, 0, 1, 0, 0.0, 1, 0.03125),
    "R4": (0, 0.0, 10000.0, 0.0, 0, 1, 0, 0.0, 1, 0.03125),
    "SELF": (1, 75.0, 75.0, 0.0, 1, 1, 0, 0.0, 1, 0.03125),
}


@pytest.fixture(scope="module")
def transfers(spark):
    return normalize_transactions(edge_case_ledger(spark))


def test_features_and_rule_scores_on_edge_cases(transfers):
    rows = {r["account_id"]: r for r in hybrid_scores(account_features(transfers), use_model=False).collect()}
    assert set(rows) == set(EXPECTED)
    for account, exp in EXPECTED.items():
        r = rows[account]
        got = (
            r["transaction_count"], r["total_amount_sent"], r["total_amount_received"], r["amount_std_sent"],
            r["distinct_counterparties_out"], r["distinct_counterparties_in"], r["near_threshold_count"],
            r["avg_hours_between_txns"], r["unique_currencies_used"], r["rule_score"],
        )
        assert got == pytest.approx(exp, rel=1e-6, abs=1e-9), account
    assert rows["SMURF"]["triggered_rules"] == [
        "near_threshold_transactions", "high_fan_in_or_out", "rapid_succession_transfers", "multi_currency_activity",
    ]
    assert all(rows[a]["triggered_rules"] == [] for a in EXPECTED if a != "SMURF")
    assert rows["SMURF"]["ml_model_used"] is False and rows["SMURF"]["ml_score"] == 0.0


def test_only_smurf_alerts_and_its_explanation_cites_features(transfers):
    alerts = detect_suspicious(transfers, use_model=False).collect()
    assert [a["entity_id"] for a in alerts] == ["SMURF"]
    text = alerts[0]["explanation"]
    for part in ["SMURF", "HIGH risk", "0.91", "3 transaction", "structuring", "up to 5 counterparties", "0.2 hours",
                 "2 different currencies"]:
        assert part in text
    assert "0.3 hours" not in text
    assert alerts[0]["rank"] == 1 and alerts[0]["recommended_action"] == "report"


def test_scope_to_one_account_scores_counterparties_on_its_transfers(transfers):
    rows = {r["account_id"]: r for r in investigate_account_rules_only(transfers, "R1").collect()}
    assert set(rows) == {"R1", "HUB", "SMURF"}
    assert rows["SMURF"]["rule_score"] == pytest.approx(11 / 96)


def test_empty_scope_gives_empty_results(transfers):
    scope = Scope(start_date="2099-01-01")
    assert detect_suspicious(transfers, scope, use_model=True).count() == 0


def test_explanation_without_rules_and_without_tier(spark):
    row = spark.createDataFrame(
        [("X", 0.75, None, [], 0, 0, 0, 0, 0.0, 1, False), ("Y", 0.75, None, [], 0, 0, 0, 0, 0.0, 1, True),
         ("Z", 0.5, "HIGH", ["near_threshold_transactions", "unknown_rule"], None, 0, 0, 0, 0.0, 1, None)],
        "account_id string, hybrid_score double, risk_level string, triggered_rules array<string>, "
        "near_threshold_count bigint, distinct_counterparties_in bigint, distinct_counterparties_out bigint, "
        "transaction_count bigint, avg_hours_between_txns double, unique_currencies_used bigint, ml_model_used boolean",
    )
    got = {r["account_id"]: r["explanation"] for r in explain(row).collect()}
    assert "Score 0.75, for account X" in got["X"] and "0.75" in got["X"] and "no rule fired" in got["X"]
    assert "scored by the anomaly model" not in got["X"]
    assert "scored by the anomaly model" in got["Y"]
    assert "HIGH risk" in got["Z"] and "Z" in got["Z"]


def test_tiers_are_inclusive_and_thresholds_checked(spark):
    df = spark.createDataFrame([(s,) for s in [0.9, 0.7, 0.5, 0.4, 0.1]], "hybrid_score double")
    levels = [r["risk_level"] for r in risk_tiers(df).orderBy(F.desc("hybrid_score")).collect()]
    assert levels == ["HIGH", "HIGH", "MEDIUM", "MEDIUM", "LOW"]
    with pytest.raises(ValueError):
        risk_tiers(df, high=0.3, medium=0.5)


def test_flagged_defaults_and_rank_ties(spark):
    tiers = spark.createDataFrame(
        [("B", "MEDIUM", "flag_for_review"), ("A", "MEDIUM", "flag_for_review"), ("C", "LOW", "monitor")],
        "account_id string, risk_level string, recommended_action string",
    )
    scores = spark.createDataFrame([("A", 0.5), ("B", 0.5)], "account_id string, hybrid_score double")
    ranked = rank_alerts(flagged_accounts(tiers, scores=scores)).collect()
    assert [(r["rank"], r["entity_id"]) for r in ranked] == [(1, "A"), (2, "B")]
    assert ranked[0]["explanation"] and ranked[0]["pattern_type"] == "UNSPECIFIED"
