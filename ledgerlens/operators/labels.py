"""Laundering labels from the block-structured attempt file.

The file lists known laundering transfers in blocks::

    BEGIN LAUNDERING ATTEMPT - <TYPE>[: detail]
    <eleven raw ledger fields joined by commas>
    ...
    END LAUNDERING ATTEMPT - <TYPE>

Attempts are numbered from 0 in file order. Line order is recovered from
``line_no`` with the block-parallel running aggregates of
:mod:`ledgerlens.operators.scan`, so reading the file in any number of pieces
gives the same labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.normalize import normalize_labelled
from ledgerlens.operators.scan import Running, running_in_order
from ledgerlens.plans.storage import materialize
from ledgerlens.schemas import NO_PATTERN, RAW_FIELDS, UNSPECIFIED

BEGIN_MARK = "BEGIN LAUNDERING ATTEMPT"
END_MARK = "END LAUNDERING ATTEMPT"


def _trim_space(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def attempt_numbering(pattern_lines: DataFrame) -> DataFrame:
    """Per non-blank line: ``kind`` (begin, end or row), ``attempt_id`` and ``pattern_type``.

    ``attempt_id`` counts begin lines up to and including the line, minus one.
    A begin line carries its typology (text after the first `` - `` up to any
    colon, trimmed); a row line carries the typology of the latest begin line
    unless an end line came after it.
    """
    text = _trim_space(F.col("line"))
    lines = pattern_lines.select("line_no", text.alias("text")).where(F.col("text") != "")
    kind = (
        F.when(F.col("text").startswith(BEGIN_MARK), F.lit("begin"))
        .when(F.col("text").startswith(END_MARK), F.lit("end"))
        .otherwise(F.lit("row"))
    )
    dash = F.instr(F.col("text"), " - ")
    begin_type = F.when(
        dash > 0,
        _trim_space(F.substring_index(F.expr("substr(text, instr(text, ' - ') + 3)"), ":", 1)),
    )
    lines = lines.select("line_no", "text", kind.alias("kind"))
    lines = lines.withColumn(
        "own_type", F.when(F.col("kind") == "begin", begin_type)
    )
    marker = F.when(
        F.col("kind") != "row", F.struct(F.col("line_no").alias("at"), F.col("own_type").alias("t"))
    )
    scanned = running_in_order(
        lines,
        "line_no",
        [
            Running("_begins", "sum", (F.col("kind") == "begin").cast("long")),
            Running("_marker", "max", marker),
        ],
    )
    pattern_type = (
        F.when(F.col("kind") == "begin", F.col("own_type"))
        .when(F.col("kind") == "row", F.col("_marker.t"))
    )
    return scanned.select(
        "line_no",
        "kind",
        (F.col("_begins") - 1).alias("attempt_id"),
        pattern_type.alias("pattern_type"),
        "text",
    )


def dedupe_labels(numbered: DataFrame) -> DataFrame:
    """One row per distinct row text: the label of its last listing and how often it is listed."""
    rows = numbered.where(F.col("kind") == "row")
    return rows.groupBy(F.col("text").alias("row_text")).agg(
        F.max_by(F.struct("pattern_type", "attempt_id"), F.col("line_no")).alias("_last"),
        F.count(F.lit(1)).alias("times_listed"),
    ).select("row_text", "_last.pattern_type", "_last.attempt_id", "times_listed")


def read_pattern_blocks(pattern_lines: DataFrame) -> DataFrame:
    """Labelled raw rows: ``row_text``, ``pattern_type`` and ``attempt_id`` (last listing wins)."""
    return dedupe_labels(attempt_numbering(pattern_lines)).drop("times_listed")


def label_transactions(raw_ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Every ledger line with ``pattern_type`` and ``attempt_id``.

    An illicit line (``is_laundering`` is ``'1'``) whose eleven fields joined
    by commas equal a labelled row text takes that label; an unmatched illicit
    line gets ``UNSPECIFIED`` and -1; every other line gets ``NONE`` and -1.
    Only illicit lines go through the join; the two kinds are told apart by
    ``is_laundering`` alone, which the Parquet reader filters. The label table is small relative to the ledger and adaptive
    execution broadcasts it once its measured size allows.
    """
    complete = F.lit(True)
    for name in RAW_FIELDS:
        complete = complete & F.col(name).isNotNull()
    key = F.when(complete, F.concat_ws(",", *[F.col(n) for n in RAW_FIELDS]))
    illicit = F.col("is_laundering") == "1"
    lab = labels.select(
        F.col("row_text").alias("_key"),
        F.col("pattern_type").alias("_type"),
        F.col("attempt_id").alias("_attempt"),
    )
    matched_side = raw_ledger.where(illicit).withColumn("_key", key).join(lab, "_key", "left")
    matched = F.col("_attempt").isNotNull()
    labelled = matched_side.select(
        "line_no",
        *RAW_FIELDS,
        F.when(matched, F.col("_type")).otherwise(F.lit(UNSPECIFIED)).alias("pattern_type"),
        F.when(matched, F.col("_attempt")).otherwise(F.lit(-1)).cast("long").alias("attempt_id"),
    )
    others = raw_ledger.where((F.col("is_laundering") != "1") | F.col("is_laundering").isNull()).select(
        "line_no",
        *RAW_FIELDS,
        F.lit(NO_PATTERN).alias("pattern_type"),
        F.lit(-1).cast("long").alias("attempt_id"),
    )
    return labelled.unionByName(others)


def typology_distribution(labelled: DataFrame) -> DataFrame:
    """Illicit ledger lines per typology (null typology as its own row)."""
    return (
        labelled.where(F.col("is_laundering") == "1")
        .groupBy("pattern_type")
        .agg(F.count(F.lit(1)).alias("transfer_count"))
    )


def attempt_summary(labelled_raw: DataFrame, numbered: DataFrame) -> DataFrame:
    """Per labelled attempt: typology, valid transfers, accounts, time span, amount, currencies."""
    # Few transfers belong to attempts; they are stored, since three aggregates read them.
    transfers = materialize(normalize_labelled(labelled_raw.where(F.col("attempt_id") >= 0)), "attempts")
    base = transfers.groupBy("attempt_id").agg(
        F.count(F.lit(1)).alias("transfer_count"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.sum(F.col("amount_paid").cast("decimal(30,10)")).cast("double").alias("total_amount_paid"),
    )
    accounts = (
        transfers.select("attempt_id", F.explode(F.array("from_account", "to_account")).alias("a"))
        .groupBy("attempt_id")
        .agg(F.count_distinct("a").alias("account_count"))
    )
    currencies = (
        transfers.select(
            "attempt_id", F.explode(F.array("payment_currency", "receiving_currency")).alias("c")
        )
        .groupBy("attempt_id")
        .agg(F.count_distinct("c").alias("currency_count"))
    )
    types = numbered.where(F.col("kind") == "begin").select("attempt_id", "pattern_type")
    return (
        base.join(accounts, "attempt_id")
        .join(currencies, "attempt_id")
        .join(types, "attempt_id", "left")
        .select(
            "attempt_id",
            "pattern_type",
            "transfer_count",
            "account_count",
            "first_time",
            "last_time",
            "total_amount_paid",
            "currency_count",
        )
    )
