import math
import os

from pyspark.sql import functions as F

from ledgerlens.operators.activity import amount_percentiles_by_format, approx_counterparty_degree
from ledgerlens.operators.features import account_features
from ledgerlens.operators.normalize import normalize_transactions
from ledgerlens.operators.quality import duplicate_transfers, ledger_quality_report
from ledgerlens.operators.sampling import stratified_sample
from ledgerlens.plans.ingest import ingest_accounts
from ledgerlens.schemas import ACCOUNTS_SCHEMA, RAW_FIELDS
from ledgerlens.sources import csv
from ledgerlens.sources.tables import ledger
from tests.helpers import line, raw_rows


def test_transactions_csv_round_trip_keeps_text(spark, workdir):
    rows = [
        line(0, "2026/02/03 07:05", "0012", "A", "000", "B", "10.50", fmt="ACH "),
        line(1, "2026/02/03 07:05", "12", "A,B", "7", None, ""),
    ]
    labelled = raw_rows(spark, rows).withColumn("pattern_type", F.lit(None).cast("string")).withColumn(
        "attempt_id", F.lit(-1).cast("long")
    )
    csv.write_transactions(labelled, workdir)
    header = open([f"{workdir}/{f}" for f in __import__("os").listdir(workdir) if f.endswith(".csv")][0]).readline()
    assert header.strip() == ",".join(
        ["Timestamp", "From Bank", "Account", "To Bank", "Account", "Amount Received", "Receiving Currency",
         "Amount Paid", "Payment Currency", "Payment Format", "Is Laundering", "Pattern Type", "Attempt ID"]
    )
    back = {r["timestamp"] + r["from_bank"]: r for r in csv.read_transactions_text(spark, workdir).collect()}
    assert back["2026/02/03 07:050012"]["payment_format"] == "ACH "
    odd = back["2026/02/03 07:0512"]
    assert odd["from_account"] == "A,B" and odd["to_account"] is None and odd["amount_paid"] == ""
    assert odd["attempt_id"] == "-1" and odd["pattern_type"] is None
    typed = csv.read_transactions(spark, workdir).collect()
    assert len(typed) == 1 and typed[0]["from_bank"] == "12" and typed[0]["attempt_id"] == -1


def test_transactions_csv_is_cut_into_files(spark, workdir, monkeypatch):
    monkeypatch.setattr(csv, "LINES_PER_FILE", 10)
    rows = [line(i, "2026/02/03 07:05", "1", "A", "2", "B\nC", str(i)) for i in range(35)]
    labelled = raw_rows(spark, rows).coalesce(1).selectExpr("*", "'NONE' as pattern_type", "-1L as attempt_id")
    csv.write_transactions(labelled, workdir)
    assert len([f for f in os.listdir(workdir) if f.endswith(".csv")]) == 4
    assert sorted(int(r["amount_paid"]) for r in csv.read_transactions_text(spark, workdir).collect()) == list(range(35))
    assert csv.read_transactions(spark, workdir).count() == 35


def test_accounts_upsert_is_idempotent_and_replaces_keys(spark, workdir):
    first = spark.createDataFrame(
        [("Bank", "0042", "AAA", "E1", "Trust #1"), ("Bank", "42", "AAA", "E1", "Trust #1"), ("Bad", "x", "C", "E", "N")],
        ACCOUNTS_SCHEMA,
    )
    table = f"{workdir}/accounts"
    assert ingest_accounts(spark, first, table).count() == 1
    assert spark.read.parquet(f"{table}_quarantine").count() == 1
    assert ingest_accounts(spark, first, table).count() == 1
    second = spark.createDataFrame([("Bank", "42", "AAA", "E9", "Trust #9"), ("Bank", "7", "BBB", "E2", "Fund #2")], ACCOUNTS_SCHEMA)
    rows = {(r["bank_id"], r["account_number"]): r["entity_id"] for r in ingest_accounts(spark, second, table).collect()}
    assert rows == {("42", "AAA"): "E9", ("7", "BBB"): "E2"}


def test_sample_keeps_illicit_and_is_content_seeded(spark, tiny):
    raw = ledger(spark, tiny)
    a = stratified_sample(raw, rate=0.2)
    b = stratified_sample(raw.repartition(7), rate=0.2)
    assert sorted(r["line_no"] for r in a.collect()) == sorted(r["line_no"] for r in b.collect())
    illicit = raw.where(F.col("is_laundering") == "1").count()
    assert a.where(F.col("is_laundering") == "1").count() == illicit
    normal = raw.where(~F.coalesce(F.col("is_laundering") == "1", F.lit(False)))
    m = normal.select(*RAW_FIELDS).distinct().count()
    kept = a.where(~F.coalesce(F.col("is_laundering") == "1", F.lit(False))).select(*RAW_FIELDS).distinct().count()
    assert abs(kept - 0.2 * m) <= 4 * math.sqrt(0.2 * 0.8 * m) + 1
    dup_groups = raw.groupBy(*RAW_FIELDS).agg(F.count("*").alias("n")).where("n > 1")
    together = a.join(dup_groups, [c for c in RAW_FIELDS], "left_semi").groupBy(*RAW_FIELDS).count()
    assert together.join(dup_groups, RAW_FIELDS).where(F.col("count") != F.col("n")).count() == 0


def test_approximate_degree_and_percentiles_within_bounds(spark, tiny):
    transfers = normalize_transactions(ledger(spark, tiny))
    exact = account_features(transfers).select("account_id", "distinct_counterparties_out", "distinct_counterparties_in")
    approx = approx_counterparty_degree(transfers)
    joined = exact.join(approx, "account_id").collect()
    assert len(joined) == exact.count() == approx.count()
    ok = sum(
        abs(r["out_degree_est"] - r["distinct_counterparties_out"]) <= 0.05 * r["distinct_counterparties_out"] + 1
        and abs(r["in_degree_est"] - r["distinct_counterparties_in"]) <= 0.05 * r["distinct_counterparties_in"] + 1
        for r in joined
    )
    assert ok >= 0.99 * len(joined)
    pcts = {r["payment_format"]: r for r in amount_percentiles_by_format(transfers).collect()}
    amounts = {}
    for r in transfers.select("payment_format", "amount_paid").collect():
        amounts.setdefault(r["payment_format"], []).append(r["amount_paid"])
    for fmt, values in amounts.items():
        values.sort()
        n = len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = pcts[fmt][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_repeated_lines_are_grouped_after_they_are_spread(spark):
    rows = [line(i, "2026/02/03 07:05", "1", "A", "2", None if i % 2 else "B", str(i // 4)) for i in range(12)]
    raw = raw_rows(spark, rows)
    found = duplicate_transfers(raw)
    assert sorted((r["first_line_no"], r["last_line_no"], r["copies"]) for r in found.collect()) == [
        (first, first + 2, 2) for first in (0, 1, 4, 5, 8, 9)
    ]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.rindex("Exchange") :]
    assert {r["measure"]: r["value"] for r in ledger_quality_report(raw).collect()}["repeated"] == 6
