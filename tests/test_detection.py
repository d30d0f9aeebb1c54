"""Detection with the anomaly model on, forests over many accounts, and prepared samples."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.iforest import IsolationForest
from ledgerlens.operators.normalize import normalize_transactions
from ledgerlens.operators.sampling import stratified_sample
from ledgerlens.plans.detection import detect_suspicious, score_accounts
from ledgerlens.plans.preparation import prepare_dataset
from ledgerlens.schemas import ACTIONS, FEATURE_COLUMNS
from ledgerlens.sources import csv, tables


def test_tiers_ranks_and_blend_with_the_model(spark, tiny):
    transfers = normalize_transactions(tables.ledger(spark, tiny))
    scored = {r["account_id"]: r for r in score_accounts(transfers, use_model=True).collect()}
    assert len(scored) > 100 and all(r["ml_model_used"] for r in scored.values())
    ml = [r["ml_score"] for r in scored.values()]
    assert min(ml) == 0.0 and max(ml) == 1.0
    for r in scored.values():
        assert r["hybrid_score"] == pytest.approx((r["ml_score"] + r["rule_score"]) / 2)
        tier = "HIGH" if r["hybrid_score"] >= 0.7 else "MEDIUM" if r["hybrid_score"] >= 0.4 else "LOW"
        assert (r["risk_level"], r["recommended_action"]) == (tier, ACTIONS[tier])
    alerts = detect_suspicious(transfers).collect()
    flagged = sorted((-r["hybrid_score"], a) for a, r in scored.items() if r["risk_level"] != "LOW")
    assert [(r["rank"], r["entity_id"]) for r in alerts] == [(i + 1, a) for i, (_, a) in enumerate(flagged)]


def test_trees_draw_from_all_of_many_accounts(spark):
    features = [F.rand(i).alias(name) for i, name in enumerate(FEATURE_COLUMNS)]
    many = spark.range(40_000).select(F.format_string("A%05d", "id").alias("account_id"), *features)
    forest = IsolationForest(num_trees=20)
    rows = many.select("account_id", *FEATURE_COLUMNS)
    drawn = forest._candidates(rows, list(range(20)), 256 / 40_000).select("tree", "account_id").collect()
    # About 256 for each tree, from the whole range of accounts, and hardly any account twice.
    assert 4500 < len(drawn) < 5700 and len({r["account_id"] for r in drawn}) > 0.9 * len(drawn)
    thirds = [sum(int(r["account_id"][1:]) // 13_334 == i for r in drawn) for i in range(3)]
    assert min(thirds) > 0.8 * max(thirds)
    few = many.where("account_id < 'A00100'")
    scores = {r["account_id"]: r["raw_score"] for r in forest.fit(many).transform(few).collect()}
    again = {r["account_id"]: r["raw_score"] for r in forest.fit(many).transform(few.repartition(7)).collect()}
    assert again == scores and len(scores) == 100


def test_prepared_sample_and_its_audit(spark, tiny, workdir):
    raw = tables.ledger(spark, tiny)
    prepared = prepare_dataset(spark, raw, tables.pattern_lines(spark, tiny), tables.bank_accounts(spark, tiny), workdir, rate=0.1)
    kept = {r["line_no"] for r in stratified_sample(raw, 0.1).collect()}
    sample = prepared.sample.collect()
    illicit = {r["line_no"] for r in raw.where("is_laundering = '1'").collect()}
    assert {r["line_no"] for r in sample} == kept and illicit <= kept and 0 < len(kept - illicit) < raw.count() / 5
    audit = prepared.audit.first()
    assert (audit["rows_scanned"], audit["illicit_kept"], audit["normal_kept"]) == (raw.count(), len(illicit), len(kept - illicit))
    written = csv.read_transactions_text(spark, os.path.join(workdir, "transactions"))
    assert written.count() == len(kept)
    accounts = csv.read_accounts_text(spark, os.path.join(workdir, "accounts"))
    assert audit["accounts_kept"] == accounts.count() <= audit["accounts_referenced"] + 2
    used = {r[c] for r in sample for c in ("from_account", "to_account")}
    assert {r["account_number"] for r in accounts.collect()} <= used
    assert audit["labels_loaded"] > 0


def test_large_files_may_be_split(spark, tiny, workdir):
    lines = prepare_dataset(spark, tables.ledger(spark, tiny), tables.pattern_lines(spark, tiny), tables.bank_accounts(spark, tiny), workdir, 1.0)
    path = os.path.join(workdir, "transactions")
    whole, split = csv.read_transactions(spark, path), csv.read_transactions(spark, path, line_breaks=False)
    assert split.exceptAll(whole).count() == 0 and split.count() == whole.count() > 0
    assert lines.sample.count() >= whole.count()
