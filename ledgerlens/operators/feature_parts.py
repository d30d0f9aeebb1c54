"""Account features in parts that can be merged, for ledgers that arrive in batches.

Counts, totals and times of an account add up over batches. Distinct counterparties and
currencies don't, so those are kept by name. Merging gives the same features as one
aggregation over all transfers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import money, seconds_between
from ledgerlens.operators.features import NEAR_THRESHOLD_HIGH, NEAR_THRESHOLD_LOW
from ledgerlens.schemas import FEATURE_COLUMNS


def account_parts(transfers: DataFrame) -> DataFrame:
    """What ``transfers`` add to the features of each account they touch, one row per account."""
    paid = F.col("amount_paid")
    sent = transfers.groupBy(F.col("from_account").alias("account_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(money(paid)).alias("sent"),
        F.avg(paid).alias("mean"),
        (F.var_pop(paid) * F.count(F.lit(1))).alias("squares"),
        F.max(paid).alias("most"),
        F.count_if(paid.between(NEAR_THRESHOLD_LOW, NEAR_THRESHOLD_HIGH)).alias("near"),
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
    )
    received = transfers.groupBy(F.col("to_account").alias("account_id")).agg(
        F.sum(money(F.col("amount_received"))).alias("received")
    )
    return sent.join(received, "account_id", "full")


def account_links(transfers: DataFrame) -> DataFrame:
    """The distinct receivers, senders and currencies of each account, one row per ``value``."""

    def link(account: str, kind: str, value: str):
        return F.struct(F.col(account).alias("account_id"), F.lit(kind).alias("kind"), F.col(value).alias("value"))

    links = F.array(
        link("from_account", "receiver", "to_account"),
        link("to_account", "sender", "from_account"),
        link("from_account", "paid", "payment_currency"),
        link("to_account", "received", "receiving_currency"),
    )
    return transfers.select(F.inline(links)).where(F.col("value").isNotNull()).distinct()


def merge_parts(parts: DataFrame, links: DataFrame) -> DataFrame:
    """The features of every account from all its parts and links."""
    spread = F.struct(F.col("n").cast("double").alias("n"), "mean", "squares")
    merged = parts.groupBy("account_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("transaction_count"),
        F.coalesce(F.sum("sent").cast("double"), F.lit(0.0)).alias("total_amount_sent"),
        F.coalesce(F.sum("received").cast("double"), F.lit(0.0)).alias("total_amount_received"),
        F.coalesce(F.max("most"), F.lit(0.0)).alias("max_amount"),
        F.coalesce(F.sum("near"), F.lit(0)).alias("near_threshold_count"),
        seconds_between(F.min("first"), F.max("last")).alias("span"),
        # One element per batch in which the account sent.
        F.collect_list(F.when(F.col("n") > 0, spread)).alias("spreads"),
    )

    def add(one, other):
        """Squared deviations of two parts together: those of each, and those of their means."""
        n, apart = one["n"] + other["n"], other["mean"] - one["mean"]
        return F.struct(
            n.alias("n"),
            (one["mean"] + apart * other["n"] / n).alias("mean"),
            (one["squares"] + other["squares"] + apart * apart * one["n"] * other["n"] / n).alias("squares"),
        )

    none = F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))
    squares = F.aggregate("spreads", none, add)["squares"]
    kind, one = F.col("kind"), F.lit(1)
    counts = links.select("account_id", "kind", "value").distinct().groupBy("account_id").agg(
        F.count(F.when(kind == "receiver", one)).alias("distinct_counterparties_out"),
        F.count(F.when(kind == "sender", one)).alias("distinct_counterparties_in"),
        F.greatest(F.count(F.when(kind == "paid", one)), F.count(F.when(kind == "received", one))).alias("unique_currencies_used"),
    )
    n = F.col("transaction_count")
    return (
        merged.join(counts, "account_id")
        .withColumn("avg_amount_sent", F.when(n > 0, F.col("total_amount_sent") / n).otherwise(0.0))
        .withColumn("amount_std_sent", F.when(n > 1, F.sqrt(squares / (n - 1))).otherwise(0.0))
        .withColumn("avg_hours_between_txns", F.when(n > 1, F.col("span") / 3600.0 / (n - 1)).otherwise(0.0))
        .select("account_id", *FEATURE_COLUMNS)
    )
