"""Structured Streaming jobs over ledger files as they arrive.

Ledger files land in a folder in line order; each micro-batch is validated and
processed in ``foreachBatch``. Every write of batch ``N`` goes to its own
``batch=N`` folder in overwrite mode, and Spark's checkpoint records which
batches committed, so a query stopped at any point and started again replays
only the unfinished batch and rewrites exactly its folders: nothing is lost or
counted twice.

Results that depend on line order (the latest event time seen so far) carry a
one-row state per batch; batch ``N`` folds the states of batches before it
into its own block-parallel running maximum.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import money, seconds_between
from ledgerlens.operators.activity import sessions_from_minutes
from ledgerlens.operators.feature_parts import account_links, account_parts, merge_parts
from ledgerlens.operators.features import NEAR_THRESHOLD_HIGH, NEAR_THRESHOLD_LOW
from ledgerlens.operators.normalize import check_lines, type_lines
from ledgerlens.operators.scan import Running, running_in_order
from ledgerlens.plans.storage import read_if_exists, write_batch as _write_batch
from ledgerlens.schemas import RAW_FIELDS, RAW_LEDGER_SCHEMA, TRANSFER_COLUMNS

TOO_LATE_HOURS = 96
LATE_AFTER_MINUTES = 60
SESSION_GAP_MINUTES = 30


def ledger_stream(
    spark: SparkSession, source_dir: str, pattern: str = "ledger*.parquet", files_per_batch: int = 1
) -> DataFrame:
    """A streaming DataFrame of raw ledger lines from Parquet files in ``source_dir``."""
    return (
        spark.readStream.schema(RAW_LEDGER_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """A streaming DataFrame of the ledger table at ``path``: one Parquet file or a folder of them.

    The files of a table are in no order, so all that are there at the start form one batch,
    in which ``line_no`` gives the order.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    # Spark streams a single file only when it is named by a pattern.
    return spark.readStream.schema(RAW_LEDGER_SCHEMA).parquet(f"{folder}/{{{name}}}")


def run_to_end(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Process every available file, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_batches(spark: SparkSession, folder: str, upto: int | None = None) -> DataFrame | None:
    df = read_if_exists(spark, folder)
    if df is None:
        return None
    return df if upto is None else df.where(F.col("batch") <= upto)


def _valid(batch: DataFrame) -> DataFrame:
    checked = check_lines(batch)
    return type_lines(checked.where(F.col("reason").isNull()))


def _prior_max(spark: SparkSession, state_dir: str, batch_id: int):
    state = _read_batches(spark, state_dir, batch_id - 1)
    if state is None:
        return None
    return state.agg(F.max("max_time")).first()[0]


def _with_max_seen(spark: SparkSession, valid: DataFrame, state_dir: str, batch_id: int) -> DataFrame:
    """Valid lines plus ``max_seen`` across all earlier lines; records this batch's state."""
    prior = _prior_max(spark, state_dir, batch_id)
    seen = running_in_order(
        valid, "line_no", [Running("_inside", "max", F.col("timestamp"), inclusive=False)]
    )
    prior_col = F.lit(prior).cast("timestamp_ntz")
    seen = seen.withColumn("max_seen", F.greatest(prior_col, F.col("_inside"))).drop("_inside")
    state = valid.agg(F.greatest(prior_col, F.max("timestamp")).alias("max_time"))
    _write_batch(state, state_dir, batch_id)
    return seen


def stream_ingest_ledger(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Append valid typed lines to ``transfers`` and invalid ones, with a reason,
    to ``quarantine``. Returns the transfers table."""
    base = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = check_lines(batch).persist()
        _write_batch(type_lines(checked.where(F.col("reason").isNull())), f"{base}/transfers", batch_id)
        _write_batch(
            checked.where(F.col("reason").isNotNull()).select("line_no", *RAW_FIELDS, "reason"),
            f"{base}/quarantine",
            batch_id,
        )
        checked.unpersist()

    run_to_end(source, f"{base}/_checkpoint", handle)
    return _finished(spark, f"{base}/transfers", TRANSFER_COLUMNS)


def _finished(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    df = _read_batches(spark, folder)
    if df is None:
        raise RuntimeError(f"no batch was written to {folder}")
    return df.select(*columns)


def stream_late_rows(
    spark: SparkSession, source: DataFrame, out_dir: str, minutes: int = LATE_AFTER_MINUTES
) -> DataFrame:
    """Valid lines stamped more than ``minutes`` before the latest time seen before them."""
    base = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = _with_max_seen(spark, _valid(batch), f"{base}/_state", batch_id)
        gap = seconds_between(F.col("timestamp"), F.col("max_seen"))
        late = seen.where(gap > minutes * 60).select(
            "line_no", "timestamp", "max_seen", F.floor(gap / 60).cast("long").alias("lateness_minutes")
        )
        _write_batch(late, f"{base}/late", batch_id)

    run_to_end(source, f"{base}/_checkpoint", handle)
    return _finished(spark, f"{base}/late", ["line_no", "timestamp", "max_seen", "lateness_minutes"])


def stream_hourly_sender_volume(
    spark: SparkSession, source: DataFrame, out_dir: str, too_late_hours: int = TOO_LATE_HOURS
) -> DataFrame:
    """Per sender and hour window: transfers and paid total, dropping lines more
    than ``too_late_hours`` behind the latest time seen before them."""
    base = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = _with_max_seen(spark, _valid(batch), f"{base}/_state", batch_id)
        behind = seconds_between(F.col("timestamp"), F.col("max_seen"))
        kept = seen.where(F.col("max_seen").isNull() | (behind <= too_late_hours * 3600))
        hour = F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz")
        partial = kept.groupBy("from_account", hour.alias("window_start")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(money(F.col("amount_paid"))).alias("paid")
        )
        _write_batch(partial, f"{base}/partials", batch_id)

    run_to_end(source, f"{base}/_checkpoint", handle)
    partials = _read_batches(spark, f"{base}/partials")
    return partials.groupBy("from_account", "window_start").agg(
        F.sum("n").cast("long").alias("transfer_count"),
        F.sum("paid").cast("double").alias("total_amount_paid"),
    )


def stream_sender_sessions(
    spark: SparkSession, source: DataFrame, out_dir: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Per sender activity sessions over every line seen, late lines included.

    Each batch contributes per (sender, timestamp) counts and totals; sessions
    are cut from their union, so a late line can still join or merge sessions.
    """
    base = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = _valid(batch).groupBy("from_account", "timestamp").agg(
            F.count(F.lit(1)).alias("n"), F.sum(money(F.col("amount_paid"))).alias("paid")
        )
        _write_batch(partial, f"{base}/partials", batch_id)

    run_to_end(source, f"{base}/_checkpoint", handle)
    partials = _read_batches(spark, f"{base}/partials")
    per_ts = partials.groupBy("from_account", "timestamp").agg(
        F.sum("n").alias("n"), F.sum("paid").alias("paid")
    )
    return sessions_from_minutes(per_ts, gap_minutes).select(
        "from_account", "session_start", "session_end", "transfer_count", "total_amount_paid"
    )


def stream_structuring_watch(
    spark: SparkSession, source: DataFrame, out_dir: str, min_count: int = 3
) -> DataFrame:
    """Senders with ``min_count`` or more near-threshold transfers in one calendar day."""
    base = out_dir.rstrip("/")
    band = F.col("amount_paid").between(NEAR_THRESHOLD_LOW, NEAR_THRESHOLD_HIGH)

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = (
            _valid(batch)
            .where(band)
            .groupBy("from_account", F.to_date("timestamp").alias("day"))
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.sum(money(F.col("amount_paid"))).alias("paid"),
                F.min("timestamp").alias("first_time"),
                F.max("timestamp").alias("last_time"),
            )
        )
        _write_batch(partial, f"{base}/partials", batch_id)

    run_to_end(source, f"{base}/_checkpoint", handle)
    partials = _read_batches(spark, f"{base}/partials")
    return (
        partials.groupBy("from_account", "day")
        .agg(
            F.sum("n").cast("long").alias("near_count"),
            F.sum("paid").cast("double").alias("near_amount"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        .where(F.col("near_count") >= min_count)
    )


def upsert_account_features(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Keep an account-features table current as ledger files arrive.

    Each batch writes what it adds to the accounts it touches: counts, totals and times, and
    the counterparties and currencies it saw. No batch reads earlier lines. Returns the
    features table, in which the parts of every account are merged.
    """
    base = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = _valid(batch)
        _write_batch(account_parts(valid), f"{base}/parts", batch_id)
        _write_batch(account_links(valid), f"{base}/links", batch_id)

    run_to_end(source, f"{base}/_checkpoint", handle)
    return merge_parts(_read_batches(spark, f"{base}/parts"), _read_batches(spark, f"{base}/links"))
