"""The transfer graph: accounts as nodes, transfers as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.storage import materialize


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("src"), F.col("dst")).unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id`` and ``component``: the smallest id of its connected component.

    Label propagation with pointer jumping: every round each node takes the
    smallest label among itself and its neighbours, then the label of its
    label. Rounds repeat until no label changes, which takes a number of rounds
    logarithmic in the component diameter in practice. Each round's labels are
    checkpointed, so lineage stays one round deep and a lost executor only
    recomputes the current round.
    """
    links = materialize(_undirected(edges), "links")
    labels = materialize(nodes.select("id").distinct().withColumn("label", F.col("id")), "labels")
    while True:
        offered = links.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("_own")
        )
        # Each node's own label rides along, so convergence needs no extra join.
        best = (
            labels.select("id", "label", F.col("label").alias("_own"))
            .unionByName(offered)
            .groupBy("id")
            .agg(F.min("label").alias("label"), F.max("_own").alias("_old"))
        )
        hop = best.select(F.col("id").alias("label"), F.col("label").alias("_via"))
        jumped = best.join(hop, "label", "left").select(
            "id",
            F.least(F.col("label"), F.coalesce(F.col("_via"), F.col("label"))).alias("label"),
            "_old",
        )
        # Written out every round: that cuts both lineage and the query plan,
        # which would otherwise grow by one join per round.
        jumped = materialize(jumped, "labels")
        changed = jumped.agg(F.count_if(F.col("label") != F.col("_old"))).first()[0]
        labels = jumped.drop("_old")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def illicit_flow_components(transfers: DataFrame) -> DataFrame:
    """Accounts linked by illicit transfers, grouped into connected networks.

    One row per account in an illicit transfer: ``component_id`` (the smallest
    account number of its network) and ``component_size``.
    """
    illicit = transfers.where(F.col("is_laundering")).select(
        F.col("from_account").alias("src"), F.col("to_account").alias("dst")
    )
    nodes = illicit.select(F.explode(F.array("src", "dst")).alias("id"))
    comps = connected_components(nodes, illicit)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias("account_id"), F.col("component").alias("component_id"), "component_size"
    )


def first_sender(transfers: DataFrame) -> str | None:
    """The sender of the valid transfer with the smallest line number."""
    row = transfers.select("line_no", "from_account").orderBy("line_no").limit(1).collect()
    return row[0]["from_account"] if row else None


def counterparty_two_hop(transfers: DataFrame, account_id: str) -> DataFrame:
    """Accounts at undirected distance 1 or 2 from ``account_id``.

    ``transfer_count`` counts the transfers joining each account to the
    accounts one step closer. Every step is a join against the previous
    frontier, so a hub in the neighbourhood is handled by the join, not by
    one task.
    """
    sides = transfers.select(
        F.col("from_account").alias("a"), F.col("to_account").alias("b")
    ).where(F.col("a") != F.col("b"))
    hops = sides.unionByName(sides.select(F.col("b").alias("a"), F.col("a").alias("b")))
    target = F.lit(account_id)
    first = (
        hops.where(F.col("a") == target)
        .groupBy(F.col("b").alias("account_id"))
        .agg(F.count(F.lit(1)).alias("transfer_count"))
    )
    first = materialize(first, "neighbours")
    ring = first.select(F.col("account_id").alias("a"))
    second = (
        hops.join(ring, "a", "left_semi")
        .where(F.col("b") != target)
        .join(first.select(F.col("account_id").alias("b")), "b", "left_anti")
        .groupBy(F.col("b").alias("account_id"))
        .agg(F.count(F.lit(1)).alias("transfer_count"))
    )
    return first.select("account_id", F.lit(1).alias("distance"), "transfer_count").unionByName(
        second.select("account_id", F.lit(2).alias("distance"), "transfer_count")
    )
