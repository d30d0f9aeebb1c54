"""The monitoring run: load once, detect on the loaded table, open cases, publish together.

A run writes several tables. Readers must never see alerts of today beside cases of
yesterday, so tables are written to a folder of their run, and the last step adds one row to
the manifest, which names that folder. A run that stops earlier has changed nothing
that a reader sees, and is simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.normalize import normalize_accounts
from ledgerlens.plans.detection import detect_suspicious, score_accounts
from ledgerlens.plans.ingest import ingest_transactions
from ledgerlens.plans.storage import read_if_exists
from ledgerlens.schemas import HIGH, LOW

TABLES = ["transfers", "quarantine", "alerts", "cases"]
_MANIFEST_SCHEMA = "version bigint, folder string"


def publish(spark: SparkSession, base: str, folder: str) -> None:
    """Make the tables in ``folder`` the ones that readers of ``base`` see.

    Adds one row, which is one file, so the change is seen whole or not at all.
    """
    manifest = read_if_exists(spark, f"{base}/manifest", _MANIFEST_SCHEMA)
    last = manifest.agg(F.max("version")).first()[0] if manifest is not None else None
    row = spark.createDataFrame([((last or 0) + 1, folder)], _MANIFEST_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{base}/manifest")


def published(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """One of :data:`TABLES` as the last complete run left it."""
    base = out_dir.rstrip("/")
    manifest = read_if_exists(spark, f"{base}/manifest", _MANIFEST_SCHEMA)
    newest = manifest.agg(F.max_by("folder", "version")).first()[0] if manifest is not None else None
    if newest is None:
        raise LookupError(f"no complete run in {base}")
    return spark.read.parquet(f"{base}/{newest}/{table}")


def open_cases(alerts: DataFrame, transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """One case per owner of alerted accounts, with its accounts and its highest alert.

    An alert names an account number. It belongs to every owner of that number at a bank
    where some transfer uses it. Alerts without an owner share one case with a null owner.
    """
    bank_of = F.array(
        F.struct(F.col("from_bank").alias("bank_id"), F.col("from_account").alias("account_number")),
        F.struct(F.col("to_bank").alias("bank_id"), F.col("to_account").alias("account_number")),
    )
    flagged = alerts.select(F.col("entity_id").alias("account_number"), "risk_score", "risk_level", "recommended_action")
    used = transfers.select(F.inline(bank_of)).join(flagged.select("account_number"), "account_number", "left_semi").distinct()
    owners = accounts.select("bank_id", "account_number", "entity_id", "entity_name").join(used, ["bank_id", "account_number"])
    owners = owners.groupBy("account_number", "entity_id").agg(F.min("entity_name").alias("entity_name"))
    highest = F.max(F.struct("risk_score", "risk_level", "recommended_action")).alias("highest")
    cases = (
        flagged.join(owners, "account_number", "left")
        .groupBy("entity_id")
        .agg(F.min("entity_name").alias("entity_name"), F.array_sort(F.collect_set("account_number")).alias("accounts"), highest)
    )
    return cases.select("entity_id", "entity_name", F.size("accounts").cast("long").alias("alert_count"), "accounts", "highest.*").select(
        "entity_id", "entity_name", "alert_count", "accounts", "risk_score", "risk_level", "recommended_action"
    )


def monitoring_run(
    spark: SparkSession, raw_ledger: DataFrame, pattern_lines: DataFrame, bank_accounts: DataFrame, out_dir: str
) -> DataFrame:
    """Load the ledger, detect by rules, open cases and publish all tables; returns the cases.

    Only the load reads raw text. Detection and cases read the transfers table it wrote.
    Running again on the same input publishes equal tables.
    """
    base, folder = out_dir.rstrip("/"), f"run-{uuid.uuid4().hex[:12]}"
    here = f"{base}/{folder}"
    transfers = ingest_transactions(spark, raw_ledger, pattern_lines, here)
    alerts = detect_suspicious(transfers, use_model=False, output_path=f"{here}/alerts")
    open_cases(alerts, transfers, normalize_accounts(bank_accounts)).write.parquet(f"{here}/cases")
    publish(spark, base, folder)
    return published(spark, base, "cases")


def alert_typology_precision(alerts: DataFrame, labelled_transfers: DataFrame) -> DataFrame:
    """Per typology, how many accounts of listed laundering attempts have an alert.

    An account in attempts of several typologies counts once in each.
    """
    attempts = labelled_transfers.where("attempt_id >= 0 and pattern_type is not null")
    members = attempts.select("pattern_type", F.explode(F.array("from_account", "to_account")).alias("account")).distinct()
    flagged = alerts.select(F.col("entity_id").alias("account"), F.lit(1).alias("flagged"))
    found = members.join(flagged, "account", "left").groupBy("pattern_type")
    return found.agg(F.count(F.lit(1)).alias("attempt_accounts"), F.count("flagged").alias("flagged_accounts")).withColumn(
        "flagged_share", F.col("flagged_accounts") / F.col("attempt_accounts")
    )


def weekly_alert_changes(transfers: DataFrame, history_path: str) -> DataFrame:
    """How each account's alert changed from one week, Monday to Sunday, to the next.

    Rule-only detection runs on every week's transfers alone, in one pass: accounts are
    named together with their week, so that each week has accounts of its own. The alerts
    are written to ``history_path`` by week; running a week again replaces its rows.
    """
    monday = F.date_trunc("week", F.col("timestamp")).cast("date")
    dated = [F.concat(F.col("week_start").cast("string"), F.lit(" "), c).alias(c) for c in ("from_account", "to_account")]
    weekly = transfers.withColumn("week_start", monday)
    tiers = score_accounts(weekly.select(*[c for c in transfers.columns if c not in ("from_account", "to_account")], *dated), use_model=False)
    alerts = tiers.where(F.col("risk_level") != LOW).select(
        F.substring("account_id", 1, 10).cast("date").alias("week_start"),
        F.expr("substring(account_id, 12)").alias("account_id"),
        F.col("hybrid_score").alias("risk_score"),
        "risk_level",
    )
    (
        alerts.hint("rebalance", "week_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("week_start")
        .parquet(history_path)
    )
    history = transfers.sparkSession.read.schema("account_id string, risk_score double, risk_level string, week_start date").parquet(history_path)
    before = history.select(F.date_add("week_start", 7).alias("week_start"), "account_id", F.col("risk_level").alias("previous_level"))
    latest = weekly.agg(F.max("week_start")).first()[0]
    now, then = F.col("risk_level"), F.col("previous_level")
    change = (
        F.when(then.isNull(), "new")
        .when(now.isNull(), "cleared")
        .when(now == then, "same")
        .otherwise(F.when(now == HIGH, "raised").otherwise("lowered"))
    )
    both = history.join(before, ["week_start", "account_id"], "full").where(F.col("week_start") <= F.lit(latest).cast("date"))
    return both.select("week_start", "account_id", "risk_score", "risk_level", "previous_level", change.alias("change"))
