"""Behavioural features per account.

Accounts are identified by account number alone. The sent side and the
received side are each one grouped aggregation over the transfers; a full
outer join on the account puts them side by side. Both aggregations shuffle
only partial aggregates, and the distinct counterparty counts spread their first
shuffle over (account, counterparty), so a hub account with a large share of
the ledger never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import money, seconds_between
from ledgerlens.schemas import FEATURE_COLUMNS, LONG_FEATURES

# The structuring band: amounts just under the 10,000 reporting threshold.
NEAR_THRESHOLD_LOW = 9000.0
NEAR_THRESHOLD_HIGH = 9999.99


def _near_band(c):
    return c.between(NEAR_THRESHOLD_LOW, NEAR_THRESHOLD_HIGH)


def outbound_stats(transfers: DataFrame, with_extras: bool = True) -> DataFrame:
    """Per sender: count, paid sum, mean, sample deviation, max and distinct receivers.

    With ``with_extras`` it also carries the near-threshold count, the mean gap
    between sends and the number of payment currencies, all from the same
    aggregation.
    """
    paid = F.col("amount_paid")
    n = F.count(F.lit(1))
    total = F.sum(money(paid))
    aggs = [
        n.alias("transaction_count"),
        total.cast("double").alias("total_amount_sent"),
        (total.cast("double") / n).alias("avg_amount_sent"),
        F.coalesce(F.stddev_samp(paid), F.lit(0.0)).alias("amount_std_sent"),
        F.max(paid).alias("max_amount"),
        F.count_distinct("to_account").alias("distinct_counterparties_out"),
    ]
    if with_extras:
        span = seconds_between(F.min("timestamp"), F.max("timestamp"))
        aggs += [
            F.count_if(_near_band(paid)).alias("near_threshold_count"),
            F.when(n > 1, span / 3600.0 / (n - 1)).otherwise(0.0).alias("avg_hours_between_txns"),
            F.size(F.collect_set("payment_currency")).cast("long").alias("currencies_paid"),
        ]
    return transfers.groupBy(F.col("from_account").alias("account_id")).agg(*aggs)


def inbound_stats(transfers: DataFrame, with_extras: bool = True) -> DataFrame:
    """Per receiver: summed received amount and distinct senders."""
    aggs = [
        F.sum(money(F.col("amount_received"))).cast("double").alias("total_amount_received"),
        F.count_distinct("from_account").alias("distinct_counterparties_in"),
    ]
    if with_extras:
        aggs.append(
            F.size(F.collect_set("receiving_currency")).cast("long").alias("currencies_received")
        )
    return transfers.groupBy(F.col("to_account").alias("account_id")).agg(*aggs)


def near_threshold_count(transfers: DataFrame) -> DataFrame:
    """Per sender: transfers paid within the structuring band [9000, 9999.99]."""
    return transfers.groupBy(F.col("from_account").alias("account_id")).agg(
        F.count_if(_near_band(F.col("amount_paid"))).alias("near_threshold_count")
    )


def sender_velocity(transfers: DataFrame) -> DataFrame:
    """Per sender: mean hours between consecutive sends.

    Consecutive gaps telescope, so the mean gap is the span divided by the
    number of gaps; no sort is needed and a hot sender is just a partial
    aggregate per partition.
    """
    n = F.count(F.lit(1))
    span = seconds_between(F.min("timestamp"), F.max("timestamp"))
    return transfers.groupBy(F.col("from_account").alias("account_id")).agg(
        n.alias("transaction_count"),
        F.when(n > 1, span / 3600.0 / (n - 1)).otherwise(0.0).alias("avg_hours_between_txns"),
    )


def currency_diversity(transfers: DataFrame) -> DataFrame:
    """Per account: currencies paid, currencies received, and the larger of the two."""
    paid = transfers.groupBy(F.col("from_account").alias("account_id")).agg(
        F.size(F.collect_set("payment_currency")).cast("long").alias("currencies_paid")
    )
    received = transfers.groupBy(F.col("to_account").alias("account_id")).agg(
        F.size(F.collect_set("receiving_currency")).cast("long").alias("currencies_received")
    )
    joined = paid.join(received, "account_id", "full").fillna(
        0, subset=["currencies_paid", "currencies_received"]
    )
    return joined.withColumn(
        "unique_currencies_used", F.greatest("currencies_paid", "currencies_received")
    )


def account_features(transfers: DataFrame) -> DataFrame:
    """The eleven behavioural features of every account that sends or receives.

    Columns of a side without transfers are 0. Repeated lines count each time
    and a self-transfer counts on both sides.
    """
    sent = outbound_stats(transfers)
    received = inbound_stats(transfers)
    joined = sent.join(received, "account_id", "full")
    zero_filled = {
        name: (0 if name in LONG_FEATURES else 0.0)
        for name in FEATURE_COLUMNS + ["currencies_paid", "currencies_received"]
        if name != "unique_currencies_used"
    }
    joined = joined.fillna(zero_filled)
    return joined.select(
        "account_id",
        *[
            F.greatest("currencies_paid", "currencies_received").alias(name)
            if name == "unique_currencies_used"
            else F.col(name)
            for name in FEATURE_COLUMNS
        ],
    )
