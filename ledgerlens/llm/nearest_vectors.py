"""Approximate nearest neighbours by cosine, with balanced posting lists.

1. A bounded sample is split again and again until every cluster is small. The
   clusters' centres, at most ``MAX_LISTS``, are joined to a small-world graph that
   fits into every task.
2. Every vector is put on the list of its nearest centre. One that lies near a
   border is replicated to the other lists that are about as close.
3. A query reads the lists around it, nearest first, and then as many again each time,
   until these no longer change its nearest rows or no list is left. So it reads few
   inside a dense cluster and many where all centres are far away.
4. Lists are dealt out in parts of bounded size, so a vector that a third of all
   rows share fills many small parts. Each part returns its nearest rows for each
   query, with cosines computed from the original numbers in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table, store

SAMPLE = 50_000
MAX_LISTS = 4096
# Vectors on a list, on average, and in a part of a list, at most on average.
LIST_ROWS = 200
PART_ROWS = 400


def usable(vector: Column) -> Column:
    """True for a vector that has a direction: no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(rows: np.ndarray) -> np.ndarray:
    largest = np.abs(rows).max(axis=1, keepdims=True)
    rows = rows / largest
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def balanced_centres(rows: np.ndarray, lists: int, seed: int = 0) -> np.ndarray:
    """Centres of clusters that hold about ``len(rows) / lists`` unit vectors each.

    The largest cluster is split in two until there are enough; equal vectors stay
    together, and lists of many equal vectors are dealt out in parts later.
    """
    random = np.random.default_rng(seed)
    largest, waiting, done = max(1, len(rows) // lists), [np.arange(len(rows))], []
    while waiting:
        own = waiting.pop()
        x = rows[own]
        if len(own) <= largest or np.ptp(x, axis=0).max() < 1e-9:
            done.append(own)
            continue
        a, b = x[random.choice(len(x), 2, replace=False)]
        for _ in range(6):
            lean = x @ (a - b)
            side = lean > np.median(lean) if lean.min() < lean.max() else np.arange(len(x)) % 2 == 0
            if not side.any() or side.all():
                side = lean >= lean.max()
            a, b = x[side].mean(axis=0), x[~side].mean(axis=0)
        waiting += [own[side], own[~side]]
    return np.stack([rows[own].mean(axis=0) for own in done])


class CentreGraph:
    """Centres linked to their nearest ones and to a few random ones, searched best first."""

    def __init__(self, centres: np.ndarray, near: int = 16, far: int = 4, seed: int = 0):
        self.centres = centres
        self.squares = (centres * centres).sum(axis=1)
        count = len(centres)
        distance = self.squares[None, :] - 2 * centres @ centres.T
        nearest = np.argsort(distance, axis=1, kind="stable")[:, : min(near + 1, count)]
        random = np.random.default_rng(seed).integers(0, count, (count, far))
        self.links = np.concatenate([nearest, random], axis=1)
        self.doors = np.unique(np.linspace(0, count - 1, int(np.sqrt(count)) + 1).astype(int))

    def search(self, x: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centres found for each row and their distances, nearest first."""
        wanted, everyone = min(wanted, len(self.centres)), np.arange(len(x))[:, None]
        seen = np.zeros((len(x), len(self.centres)), bool)
        seen[:, self.doors] = True
        ids = np.tile(self.doors, (len(x), 1))
        distance = 1 + self.squares[ids] - 2 * x @ self.centres[self.doors].T
        left = np.ones(ids.shape, bool)
        while True:
            best = np.argsort(distance, axis=1, kind="stable")[:, :wanted]
            ids, distance, left = ids[everyone, best], distance[everyone, best], left[everyone, best]
            open_rows = np.flatnonzero((left & np.isfinite(distance)).any(axis=1))
            if not len(open_rows):
                return ids, np.sqrt(np.maximum(distance, 0))
            # Each open row follows the links of its nearest centre not yet left.
            pick = np.argmax(left[open_rows], axis=1)
            left[open_rows, pick] = False
            links = np.sort(self.links[ids[open_rows, pick]], axis=1)
            fresh = ~seen[open_rows[:, None], links]
            fresh[:, 1:] &= links[:, 1:] != links[:, :-1]
            seen[open_rows[:, None], links] = True
            found = np.full((len(x), links.shape[1]), np.inf)
            reach = 1 + self.squares[links] - 2 * np.einsum("bd,bmd->bm", x[open_rows], self.centres[links])
            found[open_rows] = np.where(fresh, reach, np.inf)
            new_ids = np.zeros(found.shape, ids.dtype)
            new_ids[open_rows] = links
            ids = np.concatenate([ids, new_ids], axis=1)
            distance = np.concatenate([distance, found], axis=1)
            left = np.concatenate([left, np.isfinite(found)], axis=1)


class PostingLists:
    """An index over ``vectors`` (``vec_id``, ``embedding``); see the module's description.

    Vectors without a direction, and those of another length than most, take no part.
    """

    def __init__(self, vectors: DataFrame, replicas: int = 4, border: float = 1.05):
        spark = vectors.sparkSession
        vectors = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        lengths = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
        self.length = lengths[0]["n"] if lengths else 0
        self.vectors = vectors.where(F.size("embedding") == self.length)
        rows = lengths[0]["count"] if lengths else 0
        lists = int(min(MAX_LISTS, max(1, rows // LIST_ROWS)))

        def cluster(sample: pd.DataFrame) -> pd.DataFrame:
            centres = balanced_centres(_unit(_matrix(sample.sort_values("vec_id")["embedding"])), lists)
            return pd.DataFrame({"centre": list(centres)})

        sample = self.vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE)
        centres = sample.groupBy().applyInPandas(cluster, "centre array<double>").toPandas()["centre"]
        self.lists = len(centres)
        self.graph = spark.sparkContext.broadcast(CentreGraph(_matrix(centres)) if len(centres) else None)
        self.postings = store(self._near_lists(self.vectors, replicas, border), "postings")
        # One row per list at most, so these counts are as bounded as the centres.
        counts = self.postings.groupBy("list").count().collect()
        self.parts = {row["list"]: -(-row["count"] // PART_ROWS) for row in counts}

    def _near_lists(self, vectors: DataFrame, wanted: int, ratio: float) -> DataFrame:
        """Each vector once for each of the ``wanted`` nearest lists within ``ratio`` times the smallest distance."""
        graph = self.graph

        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), 512):
                    some = batch.iloc[start : start + 512]
                    # A wide search finds the true nearest lists, of which few are used.
                    ids, distance = graph.value.search(_unit(_matrix(some["embedding"])), max(wanted, 24))
                    ids, distance = ids[:, :wanted], distance[:, :wanted]
                    near = distance <= distance[:, :1] * ratio + 1e-9
                    near[:, 0] = True
                    row, rank = np.nonzero(near)
                    yield pd.DataFrame(
                        {
                            "vec_id": some["vec_id"].to_numpy()[row],
                            "embedding": some["embedding"].to_numpy()[row],
                            "list": ids[row, rank],
                        }
                    )

        return vectors.mapInPandas(place, "vec_id long, embedding array<double>, list int")

    def _next_lists(self, queries: DataFrame, start: int, stop: int) -> DataFrame:
        """Each query once for each of its lists from place ``start`` to ``stop``, nearest first."""
        graph = self.graph

        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for first in range(0, len(batch), 128):
                    some = batch.iloc[first : first + 128]
                    distance = graph.value.squares - 2 * _unit(_matrix(some["embedding"])) @ graph.value.centres.T
                    lists = np.argsort(distance, axis=1, kind="stable")[:, start:stop]
                    yield some.loc[some.index.repeat(lists.shape[1])].assign(list=lists.ravel())

        return queries.mapInPandas(place, "vec_id long, embedding array<double>, least double, list int")

    def search(self, queries: DataFrame, nearest: int = 5, lists: int = 64) -> DataFrame:
        """``query_id``, ``rank``, ``vec_id``, ``score``: the nearest other rows found for each query.

        ``lists`` are read at first; see the module's description for how the search widens.
        """
        queries = queries.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")) & (F.size("embedding") == self.length))
        queries = queries.select("vec_id", "embedding")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        waiting, found, start, stop = queries.withColumn("least", F.lit(-2.0)), None, 0, lists
        while True:
            new = self._compared(self._next_lists(waiting, start, stop), nearest).withColumn("since", F.lit(start))
            found = new if found is None else found.unionByName(new)
            # A row on several lists counts from where it was found first.
            found = found.groupBy("query_id", "vec_id", "score").agg(F.min("since").alias("since"))
            ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
            ranked = store(ranked, "nearest")
            found = ranked.drop("rank")
            state = ranked.groupBy(F.col("query_id").alias("vec_id")).agg(
                F.min("score").alias("least"), F.max("since").alias("since"), F.count("*").alias("held")
            )
            full = F.coalesce(F.col("held") == nearest, F.lit(False))
            waiting = queries.join(state, "vec_id", "left").where(~full | (F.col("since") == start))
            waiting = waiting.select("vec_id", "embedding", F.when(full, F.col("least")).otherwise(-2.0).alias("least"))
            start, stop = stop, 2 * stop
            if start >= self.lists or waiting.isEmpty():
                return ranked.select("query_id", "rank", "vec_id", "score")

    def _compared(self, asked: DataFrame, nearest: int) -> DataFrame:
        """The nearest rows on each part of the lists, without those below a query's ``least`` score."""
        shared = asked.sparkSession.sparkContext.broadcast(self.parts)

        @F.pandas_udf("int")
        def parts_of(numbers: pd.Series) -> pd.Series:
            return numbers.map(lambda number: shared.value.get(number, 0))

        asked = asked.withColumn("parts", parts_of("list")).where("parts > 0")
        asked = asked.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        part = F.pmod(F.xxhash64("vec_id"), parts_of("list")).cast("int")
        held = self.postings.withColumn("part", part)

        def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            if asked.empty or held.empty:
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
            ids, x = held["vec_id"].to_numpy(), _matrix(held["embedding"])
            queries, y = asked["vec_id"].to_numpy(), _matrix(asked["embedding"])
            norms = np.sqrt((x * x).sum(axis=1))
            rough = _unit(y) @ _unit(x).T
            rough[queries[:, None] == ids] = -np.inf
            least = np.partition(rough, -nearest, axis=1)[:, -nearest] if len(ids) > nearest else np.full(len(y), -2.0)
            row, some = np.nonzero(rough >= np.maximum(least, asked["least"].to_numpy())[:, None] - 1e-9)
            # Summed row by row, so equal vectors get equal scores in every part.
            score = (x[some] * y[row]).sum(axis=1) / (norms[some] * np.sqrt((y * y).sum(axis=1))[row])
            order = np.lexsort((ids[some], -score, row))
            row, some, score = row[order], some[order], score[order]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < nearest
            return pd.DataFrame({"query_id": queries[row[kept]], "vec_id": ids[some[kept]], "score": score[kept]})

        keys = ["list", "part"]
        return (
            asked.groupBy(*keys)
            .cogroup(held.groupBy(*keys))
            .applyInPandas(compare, "query_id long, vec_id long, score double")
            .distinct()
        )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return PostingLists(vectors).search(vectors.where("vec_id % 50 = 0"))
