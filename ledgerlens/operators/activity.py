"""Ledger-wide activity summaries: banks, days, edges, distributions, and
per-sender time windows.

Per-sender time computations (trailing 24 hours, sessions) first collapse the
sender's transfers to one row per distinct timestamp. Timestamps have minute
precision, so even a clearing account sending a third of the ledger has at
most one row per minute of the period; the ordered window then runs on that
bounded series instead of on the raw transfers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import money, seconds_between
from ledgerlens.operators.features import NEAR_THRESHOLD_HIGH, NEAR_THRESHOLD_LOW
from ledgerlens.operators.scan import Running, running_before

REPORTING_THRESHOLD = 10_000

def _epoch_seconds(c):
    return seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def bank_activity_summary(transfers: DataFrame) -> DataFrame:
    """Per bank: sent and received counts and amounts, illicit transfers, distinct accounts.

    Each transfer becomes two side rows in one pass; an illicit transfer
    within one bank counts once for it.
    """
    sides = F.array(
        F.struct(
            F.col("from_bank").alias("bank_id"),
            F.col("from_account").alias("account"),
            F.lit(True).alias("sent"),
            F.col("is_laundering").alias("illicit"),
        ),
        F.struct(
            F.col("to_bank").alias("bank_id"),
            F.col("to_account").alias("account"),
            F.lit(False).alias("sent"),
            (F.col("is_laundering") & (F.col("to_bank") != F.col("from_bank"))).alias("illicit"),
        ),
    )
    rows = transfers.select(
        F.inline(sides), money(F.col("amount_paid")).alias("paid"),
        money(F.col("amount_received")).alias("received"),
    )
    return rows.groupBy("bank_id").agg(
        F.count_if(F.col("sent")).alias("sent_count"),
        F.coalesce(F.sum(F.when(F.col("sent"), F.col("paid"))), F.lit(0)).cast("double").alias("sent_amount"),
        F.count_if(~F.col("sent")).alias("received_count"),
        F.coalesce(F.sum(F.when(~F.col("sent"), F.col("received"))), F.lit(0))
        .cast("double")
        .alias("received_amount"),
        F.count_if(F.col("illicit")).alias("illicit_count"),
        F.count_distinct("account").alias("distinct_accounts"),
    )


def daily_volume_by_currency(transfers: DataFrame) -> DataFrame:
    """Per calendar day and payment currency: transfers, paid total, illicit transfers."""
    return transfers.groupBy(F.to_date("timestamp").alias("day"), "payment_currency").agg(
        F.count(F.lit(1)).alias("transfer_count"),
        F.sum(money(F.col("amount_paid"))).cast("double").alias("total_amount_paid"),
        F.count_if(F.col("is_laundering")).alias("illicit_count"),
    )


def counterparty_edges(transfers: DataFrame) -> DataFrame:
    """The weighted edge list: one row per (sender, receiver) account pair."""
    return transfers.groupBy("from_account", "to_account").agg(
        F.count(F.lit(1)).alias("transfer_count"),
        F.sum(money(F.col("amount_paid"))).cast("double").alias("total_amount_paid"),
        F.count_if(F.col("is_laundering")).alias("illicit_count"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def amount_percentiles_by_format(transfers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile paid amount per payment format.

    Uses mergeable quantile sketches (rank error about 1 / ``accuracy``),
    so each format costs one small sketch per partition, never a sort.
    """
    q = F.percentile_approx("amount_paid", [0.5, 0.9, 0.99], accuracy)
    return (
        transfers.groupBy("payment_format")
        .agg(F.count(F.lit(1)).alias("transfer_count"), q.alias("_q"))
        .select(
            "payment_format",
            "transfer_count",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_counterparty_degree(transfers: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct receivers and senders per account (HyperLogLog).

    A sketch starts as a short list and grows to ``2 ** log_size`` registers at most, so
    the many small accounts cost little and hub accounts have a bound. The standard
    error is about 1 / sqrt(2 ** log_size), under one percent.
    """

    def distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(log_size)))

    out = transfers.groupBy(F.col("from_account").alias("account_id")).agg(
        distinct("to_account").alias("out_degree_est")
    )
    inn = transfers.groupBy(F.col("to_account").alias("account_id")).agg(
        distinct("from_account").alias("in_degree_est")
    )
    return out.join(inn, "account_id", "full").fillna(0, ["out_degree_est", "in_degree_est"])


def per_sender_minutes(transfers: DataFrame, where=None) -> DataFrame:
    """One row per (sender, timestamp): transfer count and exact paid total."""
    rows = transfers if where is None else transfers.where(where)
    return rows.groupBy("from_account", "timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.sum(money(F.col("amount_paid"))).alias("paid")
    )


def _trailing(transfers: DataFrame, hours: int) -> DataFrame:
    """Per (sender, timestamp): transfers and exact paid total over (t - hours, t]."""
    per_ts = per_sender_minutes(transfers).withColumn("_s", _epoch_seconds(F.col("timestamp")))
    trailing = Window.partitionBy("from_account").orderBy("_s").rangeBetween(-(hours * 3600 - 1), 0)
    return per_ts.select(
        "from_account", "timestamp", F.sum("n").over(trailing).alias("count"), F.sum("paid").over(trailing).alias("amount")
    )


def rolling_sender_volume_alerts(transfers: DataFrame, threshold: float = REPORTING_THRESHOLD, hours: int = 24) -> DataFrame:
    """Senders whose paid total over the trailing ``hours`` reaches ``threshold``, with the first time it does.

    Totals are exact, in any currency and without conversion.
    """
    reached = _trailing(transfers, hours).where(F.col("amount") >= F.lit(str(threshold)).cast("decimal(30,10)"))
    first = reached.groupBy("from_account").agg(F.min(F.struct("timestamp", "amount", "count")).alias("first"))
    return first.select(
        "from_account",
        F.col("first.timestamp").alias("first_crossing_time"),
        F.col("first.amount").cast("double").alias("amount_24h"),
        F.col("first.count").alias("count_24h"),
    )


def unusual_transfers(transfers: DataFrame, min_history: int = 10, times: int = 10) -> DataFrame:
    """Transfers at least ``times`` the mean of what their sender paid before in the same currency.

    The history is every transfer at a strictly earlier time; it must hold ``min_history`` of
    them. A null currency is a currency of its own. Totals come from one row per minute, so
    a busy sender costs no more than its minutes.
    """
    keys = ["from_account", "payment_currency"]
    paid = money(F.col("amount_paid"))
    minutes = transfers.groupBy(*keys, "timestamp").agg(F.count(F.lit(1)).alias("n"), F.sum(paid).alias("paid"), F.max(paid).alias("most"))
    history = running_before(
        minutes, keys, "timestamp", [Running("history_count", "sum", F.col("n")), Running("total", "sum", F.col("paid"))]
    )
    # Amount >= times * total / count, without dividing. Few minutes are left to join.
    far = (F.col("most") > 0) & (F.col("most") * F.col("history_count") >= F.col("total") * times)
    history = history.where((F.col("history_count") >= min_history) & far).alias("h")
    same = [F.col(f"t.{k}").eqNullSafe(F.col(f"h.{k}")) for k in [*keys, "timestamp"]]
    mean = F.col("total").cast("double") / F.col("history_count")
    return (
        transfers.alias("t")
        .join(history, same)
        .where((F.col("amount_paid") > 0) & (money(F.col("amount_paid")) * F.col("history_count") >= F.col("total") * times))
        .select(
            "line_no",
            "t.from_account",
            "t.timestamp",
            "t.payment_currency",
            "amount_paid",
            "history_count",
            mean.alias("history_mean"),
            F.when(F.col("total") != 0, F.col("amount_paid") / mean).alias("times_usual"),
        )
    )


def volume_subtotals(transfers: DataFrame) -> DataFrame:
    """Volume by sending bank, payment currency and format, with every subtotal and the grand total.

    ``bank_total``, ``currency_total`` and ``format_total`` tell which columns a row sums
    over, so a null currency in the data is not mistaken for a total. The ledger is
    aggregated once; subtotals add up its groups.
    """
    keys = {"from_bank": "bank_total", "payment_currency": "currency_total", "payment_format": "format_total"}
    groups = transfers.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(money(F.col("amount_paid"))).alias("paid"), F.count_if("is_laundering").alias("illicit")
    )
    totals = groups.cube(*keys).agg(
        *[F.grouping(key).cast("boolean").alias(flag) for key, flag in keys.items()],
        F.sum("n").alias("transfer_count"),
        F.sum("paid").cast("double").alias("total_amount_paid"),
        F.sum("illicit").alias("illicit_count"),
    )
    return totals.select(*keys, *keys.values(), "transfer_count", "total_amount_paid", "illicit_count")


def owner_structuring(transfers: DataFrame, accounts: DataFrame, threshold: float = REPORTING_THRESHOLD) -> DataFrame:
    """Owners who pay ``threshold`` or more within one day in smaller transfers, over all their accounts.

    ``accounts`` are normalized; a transfer counts for every owner of its sending account.
    Transfers are summed per account and day before owners are joined.
    """
    limit = F.lit(str(threshold)).cast("decimal(30,10)")
    small = transfers.where(money(F.col("amount_paid")) < limit)
    daily = small.groupBy("from_bank", "from_account", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(money(F.col("amount_paid"))).alias("paid")
    )
    owners = accounts.select(F.col("bank_id").alias("from_bank"), F.col("account_number").alias("from_account"), "entity_id").distinct()
    return (
        daily.join(owners, ["from_bank", "from_account"])
        .groupBy("entity_id", "day")
        .agg(
            F.count(F.lit(1)).alias("account_count"),
            F.sum("n").alias("transfer_count"),
            F.sum("paid").alias("total"),
        )
        .where(F.col("total") >= limit)
        .select("entity_id", "day", "account_count", "transfer_count", F.col("total").cast("double").alias("total_amount"))
    )


def rolling_sender_volume(transfers: DataFrame, hours: int = 24) -> DataFrame:
    """Per transfer: the sender's count and paid total over (t - hours, t]."""
    rolled = _trailing(transfers, hours).select(
        "from_account", "timestamp", F.col("count").alias("count_24h"), F.col("amount").cast("double").alias("amount_24h")
    )
    return transfers.select("line_no", "from_account", "timestamp").join(
        rolled, ["from_account", "timestamp"]
    ).select("line_no", "from_account", "timestamp", "count_24h", "amount_24h")


def sessions_from_minutes(per_ts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions from a (from_account, timestamp, n, paid) series: a gap of more
    than ``gap_minutes`` between consecutive timestamps starts a new session."""
    per_ts = per_ts.withColumn("_s", _epoch_seconds(F.col("timestamp")))
    ordered = Window.partitionBy("from_account").orderBy("_s")
    previous = F.lag("_s").over(ordered)
    starts = per_ts.withColumn(
        "_start",
        F.when(previous.isNull() | (F.col("_s") - previous > gap_minutes * 60), F.col("timestamp")),
    )
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    tagged = starts.withColumn("session_start", F.max("_start").over(running))
    return tagged.groupBy("from_account", "session_start").agg(
        F.max("timestamp").alias("session_end"),
        F.sum("n").cast("long").alias("transfer_count"),
        F.sum("paid").cast("double").alias("total_amount_paid"),
    )


def sender_sessions(transfers: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per sender, runs of transfers with gaps of at most ``gap_minutes`` between them.

    One row per session: first and last timestamp, transfers and paid total.
    """
    return sessions_from_minutes(per_sender_minutes(transfers), gap_minutes)


def daily_structuring(transfers: DataFrame, min_count: int = 3) -> DataFrame:
    """Senders with ``min_count`` or more near-threshold transfers in one calendar day."""
    band = F.col("amount_paid").between(NEAR_THRESHOLD_LOW, NEAR_THRESHOLD_HIGH)
    return (
        transfers.where(band)
        .groupBy("from_account", F.to_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("near_count"),
            F.sum(money(F.col("amount_paid"))).cast("double").alias("near_amount"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .where(F.col("near_count") >= min_count)
    )


def hourly_sender_volume(transfers: DataFrame) -> DataFrame:
    """Per sender and hour-aligned window: transfers and paid total."""
    hour = F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz")
    return transfers.groupBy("from_account", hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("transfer_count"),
        F.sum(money(F.col("amount_paid"))).cast("double").alias("total_amount_paid"),
    )
