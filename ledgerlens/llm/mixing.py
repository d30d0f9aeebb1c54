"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the corpus over its
present share. Every document draws a whole number of copies from a Poisson
distribution with that mean, by inverting the distribution at a uniform number
hashed from the seed and the document's id. The copies are then dealt out over
all partitions in an order that depends on nothing but hashes.

Draws depend only on seed, id and rate, so a recomputed partition gives the same
rows. A source that holds a third of all rows needs no special care: rates are
looked up, and copies are spread by document.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.hashing import unit_hash
from ledgerlens.llm.common import documents, free_name

# A mean above this is drawn as a sum of equal Poisson parts, which has the same
# distribution and keeps exp(-mean) far from zero.
_LARGEST_PART = 16.0
# P(X > 80) is below 1e-29 for a mean of 16.
_STEPS = 80
# Rates are broadcast only if the table of sources is at most this large.
_BROADCAST_BYTES = 8 << 20


def repetition_rates(
    docs: DataFrame, weights: Mapping[str, float] | None = None, temper: float = 0.5, source: str = "source"
) -> DataFrame:
    """One row per source: characters, target share and mean repetition ``rate``.

    ``weights`` gives target weights by source name; sources it does not name get
    none of the mix. Without it, a source's weight is its size to the power
    ``temper``, which raises small sources. The mix keeps the size of the corpus.
    Documents without a source form a source of their own; empty texts count as
    one character, so a source of nothing but empty texts still has a rate.
    """
    size = F.sum(F.greatest(F.char_length(F.coalesce("text", F.lit(""))), F.lit(1)).cast("double"))
    sizes = docs.groupBy(F.col(source).alias("source")).agg(size.alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(temper))
    else:
        if any(w < 0 for w in weights.values()) or not any(weights.values()):
            raise ValueError("target weights must not be negative, and one must be positive")
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    sizes = sizes.withColumn("weight", weight)
    total = sizes.agg(F.sum("size").alias("total_size"), F.sum("weight").alias("total_weight")).first()
    share = F.col("weight") / F.lit(total["total_weight"] or 1.0)
    return sizes.select(
        "source", "size", share.alias("share"), (share * F.lit(total["total_size"] or 0.0) / F.col("size")).alias("rate")
    )


def _distribution(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable, as an array."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), first.alias("sum"), F.array(first).alias("sums"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        total = acc["sum"] + p
        return F.struct(p.alias("p"), total.alias("sum"), F.concat(acc["sums"], F.array(total)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), start, step)["sums"]


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0, source: str = "source") -> DataFrame:
    """Each document as often as it draws, all copies in one global random order.

    The result has the columns of ``docs`` and ``copy`` (from 1; underscores are
    added to the name if ``docs`` has it). A source without a rate, or with rate 0,
    gives no rows. Rows that repeat a ``doc_id`` draw the same number.
    """
    parts = F.greatest(F.ceil(F.col("rate") / _LARGEST_PART), F.lit(1)).cast("int")
    plan = rates.where("rate > 0").select(
        F.struct("source", parts.alias("parts"), _distribution(F.col("rate") / parts).alias("sums")).alias("_draw")
    )
    held = plan.agg(F.sum(F.octet_length("_draw.source") + F.lit(8 * _STEPS + 64))).first()[0] or 0
    if held <= _BROADCAST_BYTES:
        plan = F.broadcast(plan)
    own = F.struct(*[F.col(c) for c in docs.columns]).alias("_doc")
    drawn = docs.select(own).join(plan, F.col(f"_doc.{source}").eqNullSafe(F.col("_draw.source")))

    def draw(part: Column) -> Column:
        u = unit_hash(seed, F.col("_doc.doc_id"), part)
        return F.size(F.filter(F.col("_draw.sums"), lambda reached: reached <= u))

    count = F.aggregate(
        F.sequence(F.lit(1), F.col("_draw.parts")), F.lit(0), lambda total, part: total + draw(part)
    )
    copies = (
        drawn.withColumn("_count", count)
        .where("_count > 0")
        .select("_doc", F.explode(F.sequence(F.lit(1), F.col("_count"))).alias("_copy"))
        .withColumn("_order", F.xxhash64(F.lit(seed), F.lit("order"), "_doc.doc_id", "_copy"))
    )
    return (
        copies.repartition("_order")
        .sortWithinPartitions("_order")
        .select("_doc.*", F.col("_copy").alias(free_name(docs, "copy")))
    )


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, temper: float = 0.5, seed: int = 0) -> DataFrame:
    """``docs`` mixed to target weights; see :func:`repetition_rates` and :func:`replicate`."""
    return replicate(docs, repetition_rates(docs, weights, temper), seed)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mix(documents(spark, tables_dir))
