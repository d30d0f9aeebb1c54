"""Data quality of the raw ledger: invalid lines, repeats, late lines, self-transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgerlens.functions import CHECKS, normalize_bank, seconds_between
from ledgerlens.operators.normalize import check_lines
from ledgerlens.operators.scan import Running, running_in_order
from ledgerlens.plans.storage import materialize
from ledgerlens.schemas import RAW_FIELDS

LATE_AFTER_MINUTES = 60


def by_content(raw_ledger: DataFrame) -> GroupedData:
    """Ledger lines grouped by their eleven raw fields.

    Hardly any line repeats, so grouping where lines are read would only fill memory. Equal
    lines are brought together by a hash first, and each task then groups a small share.
    """
    placed = raw_ledger.withColumn("_content", F.xxhash64(*RAW_FIELDS)).repartition("_content")
    return placed.groupBy("_content", *RAW_FIELDS)


def duplicate_transfers(raw_ledger: DataFrame) -> DataFrame:
    """Contents of the eleven raw fields exported on two or more lines.

    Grouping treats two nulls as equal, as the export does.
    """
    return (
        by_content(raw_ledger)
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "first_line_no",
            "last_line_no",
            "copies",
            "timestamp",
            "from_account",
            "to_account",
            "amount_paid",
        )
    )


def with_max_seen(transfers: DataFrame) -> DataFrame:
    """Valid transfers plus ``max_seen``: the latest time among valid lines before each line."""
    return running_in_order(
        transfers, "line_no", [Running("max_seen", "max", F.col("timestamp"), inclusive=False)]
    )


def late_rows(transfers: DataFrame, minutes: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Valid lines stamped more than ``minutes`` before the latest time already seen."""
    seen = with_max_seen(transfers)
    lag_minutes = F.floor(seconds_between(F.col("timestamp"), F.col("max_seen")) / 60)
    return seen.where(
        seconds_between(F.col("timestamp"), F.col("max_seen")) > minutes * 60
    ).select("line_no", "timestamp", "max_seen", lag_minutes.cast("long").alias("lateness_minutes"))


def ledger_quality_report(raw_ledger: DataFrame) -> DataFrame:
    """One row per measure: lines, valid, invalid by check, repeated, late, self-transfers."""
    is_self = (normalize_bank(F.col("from_bank")) == normalize_bank(F.col("to_bank"))) & (F.col("from_account") == F.col("to_account"))
    # All but the repeats needs four narrow columns, so the ledger is parsed once for them.
    checked = materialize(
        check_lines(raw_ledger).select("line_no", F.col("_time").alias("timestamp"), "reason", is_self.alias("is_self")), "checked"
    )
    is_valid = F.col("reason").isNull()
    counts = checked.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_valid).alias("valid"),
        *[F.count_if(F.col("reason") == check).alias(f"invalid_{check}") for check in CHECKS],
        F.count_if(is_valid & F.col("is_self")).alias("self_transfers"),
    )
    repeated = (
        by_content(raw_ledger)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated"))
    )
    late = late_rows(checked.where(is_valid)).agg(F.count(F.lit(1)).alias("late"))

    def measures(df: DataFrame) -> DataFrame:
        rows = [F.struct(F.lit(n).alias("measure"), F.col(n).cast("long").alias("value")) for n in df.columns]
        return df.select(F.inline(F.array(*rows)))

    return measures(counts).unionByName(measures(repeated)).unionByName(measures(late))
