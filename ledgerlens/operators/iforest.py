"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) fitted and applied on Spark.

Fitting:

1. Tree ``t`` is grown on the ``m = min(sample_size, n)`` accounts with the smallest
   hash of (seed, t, account), out of all accounts.
2. A threshold on that hash, with ample margin, leaves few candidates for each tree;
   a tree left short is drawn again with twice the margin.
3. ``groupBy("tree").applyInPandas`` grows the trees on executors. A node
   splits a random non-constant feature at a uniform point between its
   minimum and maximum; growth stops at depth ``ceil(log2 m)``, at one row, or
   when every feature is constant.

The model is at most ``num_trees * (2m - 1)`` nodes whatever the ledger size,
so it is collected and shipped to the scoring tasks, which walk all trees for
a whole Arrow batch at once with NumPy.

The score of a row is ``2 ** (-mean(h) / c(m))`` where ``h`` is the depth of
its leaf plus ``c(leaf size)`` and
``c(k) = 2 (ln(k - 1) + 0.5772156649) - 2 (k - 1) / k``, ``c(2) = 1``,
``c(k <= 1) = 0``. Higher means more anomalous. Draws depend only on the seed
and the data, never on partitioning.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schemas import FEATURE_COLUMNS

EULER_GAMMA = 0.5772156649
# Oversampling of per-tree candidates before the exact smallest-m cut.
_CANDIDATE_MARGIN = 2.0

_NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.LongType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("sample_size", T.LongType()),
    ]
)


def average_path_length(k: np.ndarray | float) -> np.ndarray:
    """c(k): mean path length of an unsuccessful search in a binary search tree of k rows."""
    k = np.asarray(k, dtype=np.float64)
    out = np.zeros_like(k)
    two = k == 2
    big = k > 2
    out[two] = 1.0
    kb = k[big]
    out[big] = 2.0 * (np.log(kb - 1.0) + EULER_GAMMA) - 2.0 * (kb - 1.0) / kb
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree on rows ``x``; nodes as (node, feature, threshold, left, right, size, depth)."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, -1, False)]
    while stack:
        rows, depth, parent, is_right = stack.pop()
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, len(rows), depth])
        if parent >= 0:
            nodes[parent][4 if is_right else 3] = node_id
        if depth >= max_depth or len(rows) <= 1:
            continue
        sub = x[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if varying.size == 0:
            continue
        feature = int(varying[rng.integers(varying.size)])
        threshold = float(rng.uniform(lo[feature], hi[feature]))
        go_left = sub[:, feature] < threshold
        nodes[node_id][1] = feature
        nodes[node_id][2] = threshold
        # Push right first so the left child is numbered first.
        stack.append((rows[~go_left], depth + 1, node_id, True))
        stack.append((rows[go_left], depth + 1, node_id, False))
    return [tuple(n) for n in nodes]


def _fit_group(seed: int, sample_size: int, features: list[str]):
    def fit(key, pdf):
        tree = int(key[0])
        pdf = pdf.sort_values(["_h", "account_id"]).head(sample_size)
        pdf = pdf.sort_values("account_id")
        x = pdf[features].to_numpy(dtype=np.float64)
        m = len(pdf)
        max_depth = int(math.ceil(math.log2(max(m, 2))))
        rng = np.random.default_rng([seed, tree])
        nodes = grow_tree(x, rng, max_depth)
        out = pd.DataFrame(
            nodes, columns=["node", "feature", "threshold", "left", "right", "size", "depth"]
        )
        out.insert(0, "tree", tree)
        out["sample_size"] = m
        return out.astype(
            {
                "tree": "int32",
                "node": "int32",
                "feature": "int32",
                "left": "int32",
                "right": "int32",
                "size": "int64",
                "depth": "int32",
                "sample_size": "int64",
            }
        )

    return fit


class IsolationForestModel:
    """Fitted trees as flat node arrays, indexed [tree, node]."""

    def __init__(self, nodes: pd.DataFrame, sample_size: int, features: list[str]):
        self.features = list(features)
        self.sample_size = int(sample_size)
        nodes = nodes.sort_values(["tree", "node"])
        trees = sorted(nodes["tree"].unique())
        width = int(nodes.groupby("tree")["node"].max().max()) + 1 if len(nodes) else 1
        shape = (len(trees), width)
        self.feature = np.full(shape, -1, dtype=np.int64)
        self.threshold = np.zeros(shape, dtype=np.float64)
        self.left = np.zeros(shape, dtype=np.int64)
        self.right = np.zeros(shape, dtype=np.int64)
        self.leaf_length = np.zeros(shape, dtype=np.float64)
        index = {t: i for i, t in enumerate(trees)}
        t_idx = nodes["tree"].map(index).to_numpy()
        n_idx = nodes["node"].to_numpy()
        self.feature[t_idx, n_idx] = nodes["feature"].to_numpy()
        self.threshold[t_idx, n_idx] = nodes["threshold"].to_numpy()
        self.left[t_idx, n_idx] = nodes["left"].to_numpy()
        self.right[t_idx, n_idx] = nodes["right"].to_numpy()
        self.leaf_length[t_idx, n_idx] = nodes["depth"].to_numpy() + average_path_length(
            nodes["size"].to_numpy()
        )
        self.max_depth = int(nodes["depth"].max()) if len(nodes) else 0
        self.norm = float(average_path_length(np.array([self.sample_size]))[0]) or 1.0

    def score_matrix(self, x: np.ndarray) -> np.ndarray:
        """Raw anomaly scores for the rows of ``x`` (features in model order)."""
        n_rows = x.shape[0]
        total = np.zeros(n_rows, dtype=np.float64)
        rows = np.arange(n_rows)
        for t in range(self.feature.shape[0]):
            node = np.zeros(n_rows, dtype=np.int64)
            for _ in range(self.max_depth):
                f = self.feature[t, node]
                inner = f >= 0
                if not inner.any():
                    break
                value = x[rows, np.where(inner, f, 0)]
                nxt = np.where(value < self.threshold[t, node], self.left[t, node], self.right[t, node])
                node = np.where(inner, nxt, node)
            total += self.leaf_length[t, node]
        mean_h = total / max(self.feature.shape[0], 1)
        return np.power(2.0, -mean_h / self.norm)

    def transform(self, df: DataFrame, out_col: str = "raw_score") -> DataFrame:
        """``df`` plus ``out_col``. Only the features are sent to Python, in batches."""

        @F.pandas_udf("double")
        def score(*features: pd.Series) -> pd.Series:
            return pd.Series(self.score_matrix(np.column_stack(features).astype(np.float64)))

        return df.withColumn(out_col, score(*self.features))


class IsolationForest:
    """Estimator: ``fit(df)`` returns an :class:`IsolationForestModel`."""

    def __init__(
        self,
        num_trees: int = 100,
        sample_size: int = 256,
        seed: int = 42,
        features: list[str] | None = None,
    ):
        if num_trees < 1 or sample_size < 1:
            raise ValueError("num_trees and sample_size must be positive")
        self.num_trees = num_trees
        self.sample_size = sample_size
        self.seed = seed
        self.features = list(features or FEATURE_COLUMNS)

    def _candidates(self, rows: DataFrame, trees: list[int], share: float) -> DataFrame:
        """For each tree, the accounts whose hash lies in the lowest ``share``.

        Trees are filtered before they are exploded, so an account gives as many rows
        as there are trees that may use it: nearly always none.
        """
        drawn = F.transform(
            F.array(*[F.lit(t) for t in trees]),
            lambda tree: F.struct(tree.alias("tree"), F.xxhash64(F.lit(self.seed), tree, F.col("account_id")).alias("_h")),
        )
        if share < 1.0:
            cut = -(2**63) + int(share * 2**64)
            drawn = F.filter(drawn, lambda draw: draw["_h"] < F.lit(cut))
        return rows.select("*", F.explode(drawn).alias("_draw")).select("*", "_draw.tree", "_draw._h").drop("_draw")

    def _grow(self, candidates: DataFrame, m: int) -> pd.DataFrame:
        fit = _fit_group(self.seed, m, self.features)
        cols = ["tree", "account_id", "_h", *self.features]
        return (
            candidates.select(*cols)
            .groupBy("tree")
            .applyInPandas(fit, _NODE_SCHEMA)
            .toPandas()
        )

    def fit(self, df: DataFrame, n: int | None = None) -> IsolationForestModel:
        n = df.count() if n is None else n
        if n == 0:
            raise ValueError("cannot fit an isolation forest on no rows")
        m = min(self.sample_size, n)
        rows = df.select("account_id", *[F.col(c).cast("double").alias(c) for c in self.features])
        short, grown, margin = list(range(self.num_trees)), [], _CANDIDATE_MARGIN
        while short:
            share = (margin * m + 32.0) / n
            nodes = self._grow(self._candidates(rows, short, share), m)
            full = set(nodes.loc[nodes["sample_size"] >= m, "tree"])
            grown.append(nodes[nodes["tree"].isin(full)])
            short = [tree for tree in short if tree not in full]
            margin *= 2
        nodes = pd.concat(grown, ignore_index=True)
        return IsolationForestModel(nodes, m, self.features)
