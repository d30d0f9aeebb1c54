"""Running aggregates in file order, computed in parallel.

File order matters for the attempt file (block structure) and for the ledger
as a stream (event time seen so far). A window over the whole file would run
as one task, so lines are cut into fixed blocks of consecutive line numbers:

1. each block is aggregated on its own (sum or max);
2. an exclusive prefix over the small per-block table gives what every block
   inherits from the blocks before it;
3. a window partitioned by block finishes the running value inside the block
   and folds in the inherited value.

Steps 1 and 3 are ordinary parallel stages; step 2 touches one row per block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_LINES = 1 << 20


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is ``"sum"`` or ``"max"`` (any orderable type)."""

    name: str
    kind: str
    value: Column
    inclusive: bool = True


def _agg(kind: str, c: Column) -> Column:
    if kind == "sum":
        return F.sum(c)
    if kind == "max":
        return F.max(c)
    raise ValueError(f"unsupported running aggregate {kind!r}")


def _combine(kind: str, before: Column, inside: Column) -> Column:
    if kind == "sum":
        return F.coalesce(before, F.lit(0)) + F.coalesce(inside, F.lit(0))
    return F.greatest(before, inside)


def running_in_order(
    df: DataFrame,
    order_col: str,
    specs: list[Running],
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> DataFrame:
    """``df`` plus one column per spec: its aggregate over rows up to this one
    (or strictly before it when not inclusive), in ``order_col`` order.

    ``order_col`` must be a unique integer position, such as a line number.
    """
    order = F.col(order_col)
    values = [F.col(f"_v{i}") for i in range(len(specs))]
    staged = df.select(
        "*",
        F.floor(order / F.lit(block_lines)).alias("_blk"),
        *[s.value.alias(f"_v{i}") for i, s in enumerate(specs)],
    )
    per_block = staged.groupBy("_blk").agg(
        *[_agg(s.kind, values[i]).alias(f"_b{i}") for i, s in enumerate(specs)]
    )
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    inherited = per_block.select(
        "_blk",
        *[_agg(s.kind, F.col(f"_b{i}")).over(earlier).alias(f"_p{i}") for i, s in enumerate(specs)],
    )
    inside = Window.partitionBy("_blk").orderBy(order_col)
    cols = []
    for i, s in enumerate(specs):
        frame = inside.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        cols.append(
            _combine(s.kind, F.col(f"_p{i}"), _agg(s.kind, values[i]).over(frame)).alias(s.name)
        )
    out = staged.join(inherited, "_blk", "left").select(*df.columns, *cols)
    return out


def running_before(df: DataFrame, keys: list[str], time: str, specs: list[Running]) -> DataFrame:
    """``df`` plus one column per spec: its aggregate over strictly earlier rows of the same key.

    ``df`` has one row per key and ``time``, a timestamp. Days are the blocks here, so a
    key that holds a third of all rows is spread over as many tasks as it has days.
    Null keys are keys of their own. Sums start at 0, maxima are null without earlier rows.
    """
    values = [F.col(f"_v{i}") for i in range(len(specs))]
    staged = df.select("*", F.to_date(time).alias("_day"), *[s.value.alias(f"_v{i}") for i, s in enumerate(specs)])
    days = staged.groupBy(*keys, "_day").agg(*[_agg(s.kind, v).alias(f"_d{i}") for i, (s, v) in enumerate(zip(specs, values))])
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    inherited = days.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col("_day").alias("_on"),
        *[_agg(s.kind, F.col(f"_d{i}")).over(earlier).alias(f"_p{i}") for i, s in enumerate(specs)],
    )
    same = F.col("_day") == F.col("_on")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    inside = Window.partitionBy(*keys, "_day").orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    cols = [
        _combine(s.kind, F.col(f"_p{i}"), _agg(s.kind, values[i]).over(inside)).alias(s.name) for i, s in enumerate(specs)
    ]
    return staged.join(inherited, same).select(*df.columns, *cols)
