"""Monitoring runs that stop midway, saved questions, learnt weights and weekly changes."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.compare import diff_frames
from ledgerlens.operators.features import account_features
from ledgerlens.operators.normalize import normalize_transactions
from ledgerlens.operators.rule_weights import PENALTY, fit_rule_weights, illicit_accounts
from ledgerlens.operators.rules import rule_scores
from ledgerlens.operators.scope import Scope
from ledgerlens.plans import ingest, monitoring
from ledgerlens.plans.detection import detect_suspicious
from ledgerlens.plans.threshold import Question, threshold_questions
from ledgerlens.sources import tables
from ledgerlens.streaming import ledger_stream as streams


@pytest.fixture(scope="module")
def transfers(spark, tiny):
    return normalize_transactions(tables.ledger(spark, tiny)).cache()


def _run(spark, tiny, out):
    inputs = [read(spark, tiny) for read in (tables.ledger, tables.pattern_lines, tables.bank_accounts)]
    return monitoring.monitoring_run(spark, *inputs, out)


def test_stopped_run_is_never_seen(spark, tiny, workdir, monkeypatch):
    with pytest.raises(LookupError):
        monitoring.published(spark, workdir, "cases")
    _run(spark, tiny, workdir)
    before = {name: monitoring.published(spark, workdir, name).toPandas() for name in monitoring.TABLES}

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        # Stopped after the alerts were written and before the cases are.
        patch.setattr(monitoring, "open_cases", stop)
        with pytest.raises(KeyboardInterrupt):
            _run(spark, tiny, workdir)
    files = {name: monitoring.published(spark, workdir, name).inputFiles() for name in monitoring.TABLES}
    assert len({path.split("run-")[1][:12] for paths in files.values() for path in paths}) == 1
    _run(spark, tiny, workdir)
    for name, table in before.items():
        assert monitoring.published(spark, workdir, name).inputFiles() != files[name]
        assert diff_frames(monitoring.published(spark, workdir, name).toPandas(), table) is None


def test_later_steps_read_the_loaded_table(spark, tiny, workdir):
    raw = tables.ledger(spark, tiny)
    loaded = ingest.ingest_transactions(spark, raw, tables.pattern_lines(spark, tiny), workdir)
    assert all("/transfers/day=" in path for path in loaded.inputFiles())
    empty = ingest.ingest_transactions(spark, raw.limit(0), tables.pattern_lines(spark, tiny), os.path.join(workdir, "empty"))
    assert empty.schema == loaded.schema and empty.count() == 0


def test_explicit_threshold_wins(spark, transfers):
    scope = Scope(payment_format="ACH", min_transaction_count=10)
    questions = [
        Question("scope", scope),
        Question("smaller", scope, 2),
        Question("larger", scope, 15),
        Question("zero", scope, 0),
        Question("none", Scope(payment_format="ACH")),
        Question("nothing fits", Scope(min_amount=1e15)),
    ]
    result = threshold_questions(transfers, questions)
    assert "Union" not in result._jdf.queryExecution().toString()
    counts = {r["from_account"]: r["count"] for r in transfers.where("payment_format = 'ACH'").groupBy("from_account").count().collect()}
    found = {}
    for r in result.orderBy("question", "rank").collect():
        found.setdefault(r["question"], []).append((r["rank"], r["from_account"], r["transaction_count"]))
    for name, least in {"scope": 10, "smaller": 2, "larger": 15, "zero": 1, "none": 1}.items():
        senders = sorted((-n, a) for a, n in counts.items() if n >= least)
        assert found.get(name, []) == [(i + 1, a, -n) for i, (n, a) in enumerate(senders)]
    assert "nothing fits" not in found
    with pytest.raises(ValueError):
        threshold_questions(transfers, [questions[0], questions[0]])


def test_fitted_weights_are_the_minimum(spark, transfers):
    accounts = rule_scores(account_features(transfers)).select("account_id", "structuring", "fan", "rapid", "currency").toPandas()
    illicit = {r["account_id"] for r in illicit_accounts(transfers).collect()}
    y = accounts["account_id"].isin(illicit).to_numpy(float)
    x = np.column_stack([np.ones(len(y)), accounts.drop(columns="account_id").to_numpy(float)])
    found = {r["term"]: r["weight"] for r in fit_rule_weights(transfers).collect()}
    w = np.array([found[t] for t in ("intercept", "structuring", "fan", "rapid", "currency")])
    # The loss is convex, so a point where its slope is zero is the one minimum.
    slope = x.T @ (1 / (1 + np.exp(-x @ w)) - y) / len(y) + 2 * PENALTY * np.array([0, *w[1:]])
    assert np.abs(slope).max() < 1e-10
    assert fit_rule_weights(transfers.where("not is_laundering")).count() == 0


def test_weekly_changes(spark, transfers, workdir):
    path = os.path.join(workdir, "history")
    first = monitoring.weekly_alert_changes(transfers, path).toPandas()
    changes = monitoring.weekly_alert_changes(transfers, path)
    assert diff_frames(changes.toPandas(), first) is None
    weeks = sorted(r[0] for r in transfers.select(F.date_trunc("week", "timestamp").cast("date")).distinct().collect())
    levels, expected = {}, {}
    for week in weeks:
        before = levels
        alerts = detect_suspicious(transfers.where(F.date_trunc("week", "timestamp").cast("date") == F.lit(week)), use_model=False)
        levels = {r["entity_id"]: r["risk_level"] for r in alerts.collect()}
        for account in before.keys() | levels.keys():
            now, then = levels.get(account), before.get(account)
            change = "new" if then is None else "cleared" if now is None else "same"
            if now and then and now != then:
                change = "raised" if now == "HIGH" else "lowered"
            expected[week, account] = (now, then, change)
    assert {(r["week_start"], r["account_id"]): (r["risk_level"], r["previous_level"], r["change"]) for r in changes.collect()} == expected


def test_accounts_merge_stopped_midway(spark, tiny, workdir):
    accounts = tables.bank_accounts(spark, tiny)
    path = os.path.join(workdir, "accounts")
    before = ingest.ingest_accounts(spark, accounts, path).toPandas()
    # A merge that was stopped while it wrote: some rows of the new batch are there.
    renamed = accounts.withColumn("entity_name", F.lit("renamed"))
    renamed.limit(5).select(accounts.columns).write.parquet(f"{path}/batch=1")
    after = ingest.ingest_accounts(spark, renamed, path).toPandas()
    assert len(after) == len(before) and set(after["entity_name"]) == {"renamed"}
    empty = ingest.ingest_accounts(spark, accounts.limit(0), os.path.join(workdir, "none"))
    assert empty.columns == before.columns.tolist() and empty.count() == 0


def test_features_stream_stopped_midway(spark, tiny, transfers, workdir, monkeypatch):
    source = os.path.join(workdir, "source")
    raw = tables.ledger(spark, tiny)
    raw.repartitionByRange(3, "line_no").write.parquet(source)
    files = streams.ledger_stream(spark, source, pattern="*.parquet")
    out = os.path.join(workdir, "features")
    whole = streams.account_links
    calls = []

    def stop_once(valid):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped between the two tables of the second batch")
        return whole(valid)

    with monkeypatch.context() as patch:
        patch.setattr(streams, "account_links", stop_once)
        with pytest.raises(Exception, match="stopped between"):
            streams.upsert_account_features(spark, files, out)
    found = streams.upsert_account_features(spark, streams.ledger_stream(spark, source, pattern="*.parquet"), out)
    assert diff_frames(found.toPandas(), account_features(transfers).toPandas(), rel=1e-9) is None
