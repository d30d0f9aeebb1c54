"""Ready-to-run jobs over a folder of exported tables.

Each function takes a Spark session and the folder holding ``ledger.parquet``,
``bank_accounts.parquet`` and ``pattern_lines.parquet``, and returns the job's
result as a DataFrame. Parameters default to the standard monitoring settings
for the four-week export period that starts on 2026-02-02 (as-of date
2026-03-01); pass others to run a different scope. Jobs that write tables
take ``out_dir``; without one they write to a new folder under the session's
checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import activity, endpoints, exposure, features, flows, graph, labels, quality, rule_weights, rules, typologies
from ledgerlens.operators import alerts as alert_ops
from ledgerlens.operators import normalize as norm
from ledgerlens.operators import scoring
from ledgerlens.operators.iforest import IsolationForest
from ledgerlens.operators.sampling import stratified_sample as sample_lines
from ledgerlens.operators.scope import (
    Scope,
    filter_account as keep_account,
    filter_amount_range as keep_amounts,
    filter_bank as keep_bank,
    filter_date_range as keep_dates,
    filter_lookback as keep_lookback,
    filter_payment_format as keep_format,
    filter_scope as keep_scope,
    lookback_scope,
)
from ledgerlens.plans import detection, ingest, monitoring, preparation, threshold
from ledgerlens.plans.storage import materialize, scratch_path
from ledgerlens.schemas import RULE_CURRENCY, RULE_FAN, RULE_NAMES, RULE_RAPID, RULE_STRUCTURING
from ledgerlens.sources import csv, tables
from ledgerlens.streaming import ledger_stream as streams

AS_OF = dt.date(2026, 3, 1)


def _transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return norm.normalize_transactions(tables.ledger(spark, tables_dir))


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.account_features(_transfers(spark, tables_dir))


def _rule_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-only scoring of every account: hybrid_score = rule_score, with tiers."""
    scored = scoring.hybrid_scores(_features(spark, tables_dir), use_model=False)
    return scoring.risk_tiers(scored)


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    blocks = labels.read_pattern_blocks(tables.pattern_lines(spark, tables_dir))
    return labels.label_transactions(tables.ledger(spark, tables_dir), blocks)


def _first_valid(spark: SparkSession, tables_dir: str, column: str) -> str | None:
    raw = tables.ledger(spark, tables_dir)
    checked = norm.check_lines(raw).where(F.col("reason").isNull())
    row = checked.select("line_no", column).orderBy("line_no").limit(1).collect()
    return row[0][column] if row else None


# Sources and validation


def read_raw_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.ledger(spark, tables_dir)


def normalize_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _transfers(spark, tables_dir)


def invalid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return norm.invalid_lines(tables.ledger(spark, tables_dir))


def normalize_bank_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return norm.bank_id_map(tables.ledger(spark, tables_dir))


def normalize_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return norm.normalize_accounts(tables.bank_accounts(spark, tables_dir))


def read_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return norm.normalize_accounts(tables.bank_accounts(spark, tables_dir))


def ingest_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_path(spark, "ingest")
    written = ingest.ingest_transactions(
        spark, tables.ledger(spark, tables_dir), tables.pattern_lines(spark, tables_dir), out
    )
    return written.drop("day")


def ingest_accounts(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    path = table_path or scratch_path(spark, "accounts")
    return ingest.ingest_accounts(spark, tables.bank_accounts(spark, tables_dir), path)


def write_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_path(spark, "transactions_csv")
    csv.write_transactions(_labelled(spark, tables_dir), out)
    return csv.read_transactions_text(spark, out)


def write_accounts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_path(spark, "accounts_csv")
    kept = endpoints.referenced_accounts(tables.bank_accounts(spark, tables_dir), _transfers(spark, tables_dir))
    csv.write_accounts(kept, out)
    return csv.read_accounts_text(spark, out)


# Labels and preparation


def attempt_numbering(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.attempt_numbering(tables.pattern_lines(spark, tables_dir)).drop("text")


def dedupe_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.dedupe_labels(labels.attempt_numbering(tables.pattern_lines(spark, tables_dir)))


def read_pattern_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.read_pattern_blocks(tables.pattern_lines(spark, tables_dir))


def label_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _labelled(spark, tables_dir)


def typology_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.typology_distribution(_labelled(spark, tables_dir))


def attempt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    numbered = labels.attempt_numbering(tables.pattern_lines(spark, tables_dir))
    return labels.attempt_summary(_labelled(spark, tables_dir), numbered)


def stratified_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_lines(tables.ledger(spark, tables_dir))


def _prepare(spark: SparkSession, tables_dir: str, out_dir: str | None) -> preparation.Prepared:
    return preparation.prepare_dataset(
        spark,
        tables.ledger(spark, tables_dir),
        tables.pattern_lines(spark, tables_dir),
        tables.bank_accounts(spark, tables_dir),
        out_dir or scratch_path(spark, "prepared"),
    )


def prepare_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _prepare(spark, tables_dir, out_dir).sample


def sample_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _prepare(spark, tables_dir, out_dir).audit


# Endpoints and data quality


def distinct_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.distinct_endpoints(_transfers(spark, tables_dir))


def referenced_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.referenced_accounts(tables.bank_accounts(spark, tables_dir), _transfers(spark, tables_dir))


def orphan_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.orphan_endpoints(_transfers(spark, tables_dir), tables.bank_accounts(spark, tables_dir))


def duplicate_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_transfers(tables.ledger(spark, tables_dir))


def ledger_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ledger_quality_report(tables.ledger(spark, tables_dir))


# Scopes


def filter_date_range(spark, tables_dir, start_date="2026-02-09", end_date="2026-02-15") -> DataFrame:
    return keep_dates(_transfers(spark, tables_dir), start_date, end_date)


def filter_amount_range(spark, tables_dir, min_amount=1000.0, max_amount=10000.0) -> DataFrame:
    return keep_amounts(_transfers(spark, tables_dir), min_amount, max_amount)


def filter_account(spark, tables_dir, account_id: str | None = None) -> DataFrame:
    account = account_id or _first_valid(spark, tables_dir, "from_account")
    return keep_account(_transfers(spark, tables_dir), account)


def filter_bank(spark, tables_dir, bank_id: str | None = None) -> DataFrame:
    bank = bank_id or _first_valid(spark, tables_dir, "from_bank")
    return keep_bank(_transfers(spark, tables_dir), bank)


def filter_payment_format(spark, tables_dir, payment_format: str = "ACH") -> DataFrame:
    return keep_format(_transfers(spark, tables_dir), payment_format)


def filter_lookback(spark, tables_dir, as_of=AS_OF, n: int = 1, unit: str = "week") -> DataFrame:
    return keep_lookback(_transfers(spark, tables_dir), as_of, n, unit)


def filter_scope(spark, tables_dir, scope: Scope | None = None) -> DataFrame:
    scope = scope or Scope(
        start_date="2026-02-09",
        end_date="2026-02-22",
        min_amount=100.0,
        max_amount=10000.0,
        payment_format="ACH",
    )
    return keep_scope(_transfers(spark, tables_dir), scope)


# Threshold reports


def sender_count_threshold(spark, tables_dir, min_transaction_count: int | None = 10) -> DataFrame:
    return threshold.sender_count_threshold(_transfers(spark, tables_dir), min_transaction_count)


def rank_senders(spark, tables_dir, min_transaction_count: int | None = 10) -> DataFrame:
    matches = threshold.sender_count_threshold(_transfers(spark, tables_dir), min_transaction_count)
    return alert_ops.rank_senders(matches)


def result_preview(spark, tables_dir, k: int = 5) -> DataFrame:
    matches = threshold.sender_count_threshold(_transfers(spark, tables_dir), 10)
    return alert_ops.result_preview(matches, alert_ops.sender_order(), k)


def threshold_report(spark, tables_dir, min_transaction_count=10, max_amount=10000.0) -> DataFrame:
    return threshold.threshold_report(_transfers(spark, tables_dir), min_transaction_count, max_amount)


def threshold_report_lookback(
    spark, tables_dir, as_of=AS_OF, n: int = 2, unit: str = "week", min_transaction_count=5,
    max_amount=10000.0,
) -> DataFrame:
    scope = lookback_scope(as_of, n, unit)
    return threshold.threshold_report(_transfers(spark, tables_dir), min_transaction_count, max_amount, scope)


# The standing questions of the monitoring desk.
QUESTIONS = [
    threshold.Question(
        "busy_ach",
        Scope(start_date="2026-02-09", end_date="2026-02-22", max_amount=10000, payment_format="ACH", min_transaction_count=10),
    ),
    threshold.Question("near_limit", Scope(min_amount=9000, max_amount=9999.99, min_transaction_count=5), min_transaction_count=3),
    threshold.Question("large", Scope(min_amount=100000)),
]


def threshold_questions(spark, tables_dir, questions: list[threshold.Question] = QUESTIONS) -> DataFrame:
    return threshold.threshold_questions(_transfers(spark, tables_dir), questions)


# Features


def account_features(spark, tables_dir) -> DataFrame:
    return _features(spark, tables_dir)


def outbound_stats(spark, tables_dir) -> DataFrame:
    return features.outbound_stats(_transfers(spark, tables_dir), with_extras=False)


def inbound_stats(spark, tables_dir) -> DataFrame:
    return features.inbound_stats(_transfers(spark, tables_dir), with_extras=False)


def near_threshold_count(spark, tables_dir) -> DataFrame:
    return features.near_threshold_count(_transfers(spark, tables_dir))


def currency_diversity(spark, tables_dir) -> DataFrame:
    return features.currency_diversity(_transfers(spark, tables_dir))


def sender_velocity(spark, tables_dir) -> DataFrame:
    return features.sender_velocity(_transfers(spark, tables_dir))


# Rules and scores


def rule_structuring(spark, tables_dir) -> DataFrame:
    return rules.rule_table(_features(spark, tables_dir), RULE_STRUCTURING)


def rule_fan(spark, tables_dir) -> DataFrame:
    return rules.rule_table(_features(spark, tables_dir), RULE_FAN)


def rule_rapid(spark, tables_dir) -> DataFrame:
    return rules.rule_table(_features(spark, tables_dir), RULE_RAPID)


def rule_multi_currency(spark, tables_dir) -> DataFrame:
    return rules.rule_table(_features(spark, tables_dir), RULE_CURRENCY)


def rule_score(spark, tables_dir) -> DataFrame:
    scored = rules.rule_scores(_features(spark, tables_dir))
    return scored.select("account_id", "structuring", "fan", "rapid", "currency", "rule_score")


def triggered_rules(spark, tables_dir) -> DataFrame:
    return rules.rule_scores(_features(spark, tables_dir)).select("account_id", "triggered_rules")


def risk_tiers(spark, tables_dir, high: float = 0.7, medium: float = 0.4) -> DataFrame:
    scored = scoring.hybrid_scores(_features(spark, tables_dir), use_model=False)
    return scoring.risk_tiers(scored, high, medium).select(
        "account_id", "hybrid_score", "risk_level", "recommended_action"
    )


def tier_distribution(spark, tables_dir) -> DataFrame:
    return scoring.tier_distribution(_rule_tiers(spark, tables_dir))


def explanations(spark, tables_dir) -> DataFrame:
    return alert_ops.explain(_rule_tiers(spark, tables_dir)).select("account_id", "explanation")


def score_context(spark, tables_dir) -> DataFrame:
    feats = _features(spark, tables_dir)
    scores = scoring.hybrid_scores(feats, use_model=False)
    tiers = scoring.risk_tiers(scores).select("account_id", "risk_level")
    return alert_ops.score_context(scores, feats, tiers)


def isolation_forest(spark, tables_dir, seed: int = 42) -> DataFrame:
    feats = materialize(_features(spark, tables_dir), "features")
    model = IsolationForest(seed=seed).fit(feats)
    return model.transform(feats.select("account_id", *IsolationForest().features)).select(
        "account_id", "raw_score"
    )


def hybrid_score(spark, tables_dir, seed: int = 42) -> DataFrame:
    return scoring.hybrid_scores(_features(spark, tables_dir), use_model=True, seed=seed).select(
        "account_id", "ml_score", "rule_score", "hybrid_score", "triggered_rules", "ml_model_used"
    )


def label_rule_agreement(spark, tables_dir) -> DataFrame:
    """Per rule (and 'any'): accounts fired, fired and illicit, illicit but not fired."""
    transfers = _transfers(spark, tables_dir)
    scored = rules.rule_scores(features.account_features(transfers))
    illicit = (
        transfers.where(F.col("is_laundering"))
        .select(F.explode(F.array("from_account", "to_account")).alias("account_id"))
        .distinct()
        .withColumn("_illicit", F.lit(True))
    )
    joined = scored.join(illicit, "account_id", "left").fillna(False, ["_illicit"])
    fired = {name: F.array_contains("triggered_rules", name) for name in RULE_NAMES}
    fired["any"] = F.size("triggered_rules") > 0
    ill = F.col("_illicit")
    counts = joined.agg(
        *[
            agg
            for i, (name, flag) in enumerate(fired.items())
            for agg in (
                F.count_if(flag).alias(f"f{i}"),
                F.count_if(flag & ill).alias(f"fi{i}"),
                F.count_if(~flag & ill).alias(f"ui{i}"),
            )
        ]
    )
    rows = [
        F.struct(
            F.lit(name).alias("rule"),
            F.col(f"f{i}").alias("fired_accounts"),
            F.col(f"fi{i}").alias("fired_illicit"),
            F.col(f"ui{i}").alias("unfired_illicit"),
        )
        for i, name in enumerate(fired)
    ]
    return counts.select(F.inline(F.array(*rows)))


# Alerts and detection


def _rule_alerts(spark, tables_dir) -> DataFrame:
    tiers = _rule_tiers(spark, tables_dir)
    return alert_ops.flagged_accounts(alert_ops.explain(tiers.where(F.col("risk_level") != "LOW")))


def flagged_accounts(spark, tables_dir) -> DataFrame:
    return alert_ops.rank_alerts(_rule_alerts(spark, tables_dir))


def rank_alerts(spark, tables_dir) -> DataFrame:
    return alert_ops.rank_alerts(_rule_alerts(spark, tables_dir))


def alert_report(spark, tables_dir) -> DataFrame:
    return alert_ops.alert_report(alert_ops.rank_alerts(_rule_alerts(spark, tables_dir)))


def _detect(spark, tables_dir, scope, use_model, out_dir, name) -> DataFrame:
    out = out_dir or scratch_path(spark, name)
    return detection.detect_suspicious(
        _transfers(spark, tables_dir), scope, use_model=use_model, output_path=out
    )


def detect_suspicious(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    return _detect(spark, tables_dir, None, True, out_dir, "alerts")


def detect_suspicious_rules_only(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    return _detect(spark, tables_dir, None, False, out_dir, "alerts_rules_only")


def detect_suspicious_lookback(
    spark, tables_dir, as_of=AS_OF, n: int = 30, unit: str = "day", out_dir: str | None = None
) -> DataFrame:
    return _detect(spark, tables_dir, lookback_scope(as_of, n, unit), True, out_dir, "alerts_lookback")


def detect_suspicious_amount_band(
    spark, tables_dir, min_amount=5000.0, max_amount=15000.0, out_dir: str | None = None
) -> DataFrame:
    scope = Scope(min_amount=min_amount, max_amount=max_amount)
    return _detect(spark, tables_dir, scope, True, out_dir, "alerts_amount_band")


def detect_suspicious_scoped_rules_only(spark, tables_dir, scope: Scope | None = None) -> DataFrame:
    scope = scope or Scope(start_date="2026-02-09", end_date="2026-02-22", payment_format="ACH")
    return detection.detect_suspicious(_transfers(spark, tables_dir), scope, use_model=False)


def investigate_account(spark, tables_dir, account_id: str | None = None) -> DataFrame:
    account = account_id or _first_valid(spark, tables_dir, "from_account")
    return detection.investigate_account(_transfers(spark, tables_dir), account)


def investigate_account_rules_only(spark, tables_dir, account_id: str | None = None) -> DataFrame:
    account = account_id or _first_valid(spark, tables_dir, "from_account")
    return detection.investigate_account_rules_only(_transfers(spark, tables_dir), account)


def monitoring_run(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    return monitoring.monitoring_run(
        spark,
        tables.ledger(spark, tables_dir),
        tables.pattern_lines(spark, tables_dir),
        tables.bank_accounts(spark, tables_dir),
        out_dir or scratch_path(spark, "monitoring"),
    )


def weekly_alert_changes(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    return monitoring.weekly_alert_changes(_transfers(spark, tables_dir), out_dir or scratch_path(spark, "weekly_alerts"))


def alert_typology_precision(spark, tables_dir) -> DataFrame:
    labelled = norm.normalize_labelled(_labelled(spark, tables_dir))
    return monitoring.alert_typology_precision(_rule_alerts(spark, tables_dir), labelled)


def typology_detection(spark, tables_dir) -> DataFrame:
    return typologies.label_alerts(_rule_alerts(spark, tables_dir), _transfers(spark, tables_dir))


def fit_rule_weights(spark, tables_dir) -> DataFrame:
    return rule_weights.fit_rule_weights(_transfers(spark, tables_dir))


def backtest_rule_weights(spark, tables_dir, split: str = "2026-02-16") -> DataFrame:
    return rule_weights.backtest_rule_weights(_transfers(spark, tables_dir), split)


# Activity, graph and distributions


def illicit_exposure(spark, tables_dir) -> DataFrame:
    return exposure.illicit_exposure(_transfers(spark, tables_dir))


def money_rest_time(spark, tables_dir) -> DataFrame:
    return flows.money_rest_time(_transfers(spark, tables_dir))


def pass_through_accounts(spark, tables_dir) -> DataFrame:
    return flows.pass_through_accounts(_transfers(spark, tables_dir))


def rolling_sender_volume_alerts(spark, tables_dir, threshold: float = activity.REPORTING_THRESHOLD) -> DataFrame:
    return activity.rolling_sender_volume_alerts(_transfers(spark, tables_dir), threshold)


def unusual_transfers(spark, tables_dir) -> DataFrame:
    return activity.unusual_transfers(_transfers(spark, tables_dir))


def volume_subtotals(spark, tables_dir) -> DataFrame:
    return activity.volume_subtotals(_transfers(spark, tables_dir))


def owner_structuring(spark, tables_dir) -> DataFrame:
    accounts = norm.normalize_accounts(tables.bank_accounts(spark, tables_dir))
    return activity.owner_structuring(_transfers(spark, tables_dir), accounts)


def counterparty_edges(spark, tables_dir) -> DataFrame:
    return activity.counterparty_edges(_transfers(spark, tables_dir))


def bank_activity_summary(spark, tables_dir) -> DataFrame:
    return activity.bank_activity_summary(_transfers(spark, tables_dir))


def daily_volume_by_currency(spark, tables_dir) -> DataFrame:
    return activity.daily_volume_by_currency(_transfers(spark, tables_dir))


def rolling_sender_volume(spark, tables_dir, hours: int = 24) -> DataFrame:
    return activity.rolling_sender_volume(_transfers(spark, tables_dir), hours)


def amount_percentiles_by_format(spark, tables_dir) -> DataFrame:
    return activity.amount_percentiles_by_format(_transfers(spark, tables_dir))


def approx_counterparty_degree(spark, tables_dir) -> DataFrame:
    return activity.approx_counterparty_degree(_transfers(spark, tables_dir))


def illicit_flow_components(spark, tables_dir) -> DataFrame:
    return graph.illicit_flow_components(_transfers(spark, tables_dir))


def counterparty_two_hop(spark, tables_dir, account_id: str | None = None) -> DataFrame:
    account = account_id or _first_valid(spark, tables_dir, "from_account")
    return graph.counterparty_two_hop(_transfers(spark, tables_dir), account)


# Streams over the ledger table, processed to the end


def _ledger_source(spark, tables_dir) -> DataFrame:
    return streams.table_stream(spark, tables.table_path(tables_dir, tables.LEDGER))


def stream_ingest_ledger(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_path(spark, "stream_ingest")
    return streams.stream_ingest_ledger(spark, _ledger_source(spark, tables_dir), out)


def stream_late_rows(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_path(spark, "stream_late")
    return streams.stream_late_rows(spark, _ledger_source(spark, tables_dir), out)


def stream_hourly_sender_volume(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_path(spark, "stream_hourly")
    return streams.stream_hourly_sender_volume(spark, _ledger_source(spark, tables_dir), out)


def stream_sender_sessions(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_path(spark, "stream_sessions")
    return streams.stream_sender_sessions(spark, _ledger_source(spark, tables_dir), out)


def stream_structuring_watch(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_path(spark, "stream_structuring")
    return streams.stream_structuring_watch(spark, _ledger_source(spark, tables_dir), out)


def upsert_account_features(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_path(spark, "feature_upserts")
    return streams.upsert_account_features(spark, _ledger_source(spark, tables_dir), out)


# Reference SQL (DuckDB) stating what many of the jobs above return, over views
# named ledger, bank_accounts and pattern_lines. Each query's file lives in
# ./sql under the job's name; _common.sql holds the shared validation,
# feature and rule steps.

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str | None:
    """DuckDB SQL for job ``name``, or None when its result cannot be stated in SQL."""
    path = _SQL_DIR / f"{name}.sql"
    if not path.exists():
        return None
    common = (_SQL_DIR / "_common.sql").read_text().strip()
    body = path.read_text().strip()
    if body.startswith("WITH RECURSIVE "):
        return f"WITH RECURSIVE {common},\n{body[15:]}"
    if body[:5].upper() == "WITH ":
        return f"WITH {common},\n{body[5:]}"
    return f"WITH {common}\n{body}"


def reference_queries() -> dict[str, str]:
    """Every job name with reference SQL, mapped to that SQL."""
    names = sorted(p.stem for p in _SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
    return {name: reference_sql(name) for name in names}
