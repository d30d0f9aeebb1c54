"""Dataset preparation: a labelled, class-stratified sample of the ledger and
the accounts it references, written as CSV folders, with an audit row."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import normalize_bank
from ledgerlens.operators.endpoints import account_keys
from ledgerlens.operators.labels import label_transactions, read_pattern_blocks
from ledgerlens.operators.sampling import NORMAL_RATE, SAMPLE_SEED, stratified_sample
from ledgerlens.plans.storage import materialize
from ledgerlens.sources.csv import read_accounts_text, write_accounts, write_transactions


@dataclass
class Prepared:
    sample: DataFrame
    accounts: DataFrame
    audit: DataFrame


def sample_endpoints(sample: DataFrame) -> DataFrame:
    """Distinct (bank number, account) endpoints of sampled lines; sides whose
    bank is not digits, or whose account is missing, reference nothing."""
    sides = F.array(
        F.struct(normalize_bank(F.col("from_bank")).alias("bank_id"), F.col("from_account").alias("account_number")),
        F.struct(normalize_bank(F.col("to_bank")).alias("bank_id"), F.col("to_account").alias("account_number")),
    )
    return (
        sample.select(F.inline(sides))
        .where(F.col("bank_id").isNotNull() & F.col("account_number").isNotNull())
        .distinct()
    )


def prepare_dataset(
    spark: SparkSession,
    raw_ledger: DataFrame,
    pattern_lines: DataFrame,
    accounts: DataFrame,
    out_dir: str,
    rate: float = NORMAL_RATE,
    seed: int = SAMPLE_SEED,
) -> Prepared:
    """Sample, label and write the ledger; write the referenced accounts; audit the run.

    Writes ``<out_dir>/transactions`` and ``<out_dir>/accounts``, replacing them.
    """
    base = out_dir.rstrip("/")
    labels = materialize(read_pattern_blocks(pattern_lines), "labels")
    sample = materialize(label_transactions(stratified_sample(raw_ledger, rate, seed), labels), "sample")
    write_transactions(sample, f"{base}/transactions")
    ends = materialize(sample_endpoints(sample), "endpoints")
    keyed = account_keys(accounts)
    kept = keyed.join(
        ends,
        (keyed["_bank"] == ends["bank_id"]) & (keyed["account_number"] == ends["account_number"]),
        "left_semi",
    ).drop("_bank")
    write_accounts(kept, f"{base}/accounts")
    counts = sample.agg(
        F.count_if(F.col("is_laundering") == "1").alias("illicit_kept"),
        F.count_if(~F.coalesce(F.col("is_laundering") == "1", F.lit(False))).alias("normal_kept"),
    ).first()
    audit = spark.createDataFrame(
        [
            (
                labels.count(),
                raw_ledger.count(),
                counts["illicit_kept"],
                counts["normal_kept"],
                ends.count(),
                read_accounts_text(spark, f"{base}/accounts").count(),
            )
        ],
        "labels_loaded bigint, rows_scanned bigint, illicit_kept bigint, normal_kept bigint, "
        "accounts_referenced bigint, accounts_kept bigint",
    )
    return Prepared(sample=sample, accounts=kept, audit=audit)
