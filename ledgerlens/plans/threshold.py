"""Threshold reports: which senders made at least N transfers of at most X each."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import money
from ledgerlens.operators.alerts import rank_senders
from ledgerlens.operators.ranking import ordered_rank
from ledgerlens.operators.scope import Scope, filter_scope


def sender_count_threshold(transfers: DataFrame, min_transaction_count: int | None = None) -> DataFrame:
    """Per sender: transfers and paid total, keeping senders at or above the threshold.

    A null or 0 threshold means 1. Senders are account numbers alone; repeated
    lines each count; amounts are summed exactly, without currency conversion.
    """
    threshold = min_transaction_count or 1
    return (
        transfers.groupBy("from_account")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum(money(F.col("amount_paid"))).cast("double").alias("total_amount"),
        )
        .where(F.col("transaction_count") >= threshold)
    )


def threshold_report(
    transfers: DataFrame,
    min_transaction_count: int | None = 10,
    max_amount: float | None = 10000.0,
    scope: Scope | None = None,
) -> DataFrame:
    """Ranked senders with at least ``min_transaction_count`` transfers of at most
    ``max_amount`` each (inclusive), within an optional scope."""
    scoped = filter_scope(transfers, scope)
    if max_amount is not None:
        scoped = scoped.where(F.col("amount_paid") <= F.lit(float(max_amount)))
    return rank_senders(sender_count_threshold(scoped, min_transaction_count))


@dataclass(frozen=True)
class Question:
    """A saved question: which senders made at least so many transfers inside a scope?

    ``min_transaction_count`` beats the scope's own threshold, even when it is smaller.
    """

    name: str
    scope: Scope = field(default_factory=Scope)
    min_transaction_count: int | None = None

    def threshold(self) -> int:
        own = self.min_transaction_count
        return (self.scope.min_transaction_count if own is None else own) or 1


def threshold_questions(transfers: DataFrame, questions: list[Question]) -> DataFrame:
    """The ranked senders of every question, from one scan of the transfers.

    Each transfer is tagged with the questions whose scope it fits, then counted per
    question and sender. ``rank`` runs from 1 within each question, by number of
    transfers, then account. Questions don't affect each other; names must differ.
    """
    if len({q.name for q in questions}) < len(questions):
        raise ValueError("questions must have different names")
    fits = [q.scope.predicate() for q in questions]
    tags = F.array_compact(F.array(*[F.when(fit, F.lit(q.name)) for q, fit in zip(questions, fits)]))
    tagged = transfers.where(reduce(lambda x, y: x | y, fits, F.lit(False))).select(
        F.explode(tags).alias("question"), "from_account", money(F.col("amount_paid")).alias("paid")
    )
    counts = tagged.groupBy("question", "from_account").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("paid").cast("double").alias("total_amount")
    )
    enough = [(F.col("question") == q.name) & (F.col("transaction_count") >= q.threshold()) for q in questions]
    matches = counts.where(reduce(lambda x, y: x | y, enough, F.lit(False)))
    order = [F.desc("transaction_count"), F.asc("from_account")]
    ranked = ordered_rank(matches, order, within="question")
    return ranked.select("question", "rank", "from_account", "transaction_count", "total_amount")
