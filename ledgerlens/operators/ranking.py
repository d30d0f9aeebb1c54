"""Dense, gap-free row numbers over a global order, without a single-task window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Here the rows are range-partitioned and sorted by the order (a distributed
sort) and numbered within each partition. The number of rows per partition,
one small row each, gives every partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.plans.storage import materialize


def ordered_rank(df: DataFrame, order: list[Column], name: str = "rank", within: str | None = None) -> DataFrame:
    """``df`` plus a 1-based ``name`` column numbering rows in ``order``.

    With ``within``, a column without nulls, each of its values is numbered on its
    own, however many rows it has. The order must be total (end it with a unique
    key) for ranks to be stable.
    """
    group = F.lit(0) if within is None else F.col(within)
    # Stored, so that the counts and the numbering read the same sorted partitions.
    placed = materialize(
        df.withColumn("_group", group)
        .orderBy("_group", *order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")),
        "ranked",
    )
    stretches = placed.groupBy("_group", "_part").agg(F.min("_at").alias("_from"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stretches.select(
        "_group", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_from") + 1).alias("_offset")
    )
    ranked = placed.join(offsets, ["_group", "_part"]).withColumn(name, F.col("_at") + F.col("_offset"))
    return ranked.select(*df.columns, name)
