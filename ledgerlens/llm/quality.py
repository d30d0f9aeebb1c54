"""Quality grades: ordinal regression with cumulative links.

One weight per hashed text feature gives a document's position on a scale, and
ordered thresholds cut the scale into grades: the probability of a grade above k is
logistic(position - threshold k). All grades share the weights, so a rare grade
needs only its threshold. The model gives the expected grade and, for selection,
the probability of reaching a grade.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents, read_table, text_bytes
from ledgerlens.llm.hashed_text import FEATURES, labelled_sample, style_features


def _above(position: float, thresholds: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(position - thresholds, -30, 30)))


def fit_ordinal(
    rows: list[tuple[np.ndarray, np.ndarray]], grades: list[int], levels: int, rate: float = 0.5, passes: int = 6
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the likelihood of the grades."""
    w, squares = np.zeros(FEATURES), np.full(FEATURES, 1e-6)
    thresholds, seen = np.linspace(-1.0, 1.0, levels - 1) if levels > 2 else np.zeros(1), np.full(levels - 1, 1e-6)
    for _ in range(passes):
        for (slots, values), grade in zip(rows, grades):
            above = np.concatenate([[1.0], _above(w[slots] @ values, thresholds), [0.0]])
            slope = above * (1 - above)
            chance = max(above[grade] - above[grade + 1], 1e-9)
            push = (slope[grade] - slope[grade + 1]) / chance
            gradient = -push * values
            squares[slots] += gradient * gradient
            w[slots] -= rate * gradient / np.sqrt(squares[slots])
            cut = np.zeros(levels - 1)
            if grade > 0:
                cut[grade - 1] += slope[grade] / chance
            if grade < levels - 1:
                cut[grade] -= slope[grade + 1] / chance
            seen += cut * cut
            thresholds = np.maximum.accumulate(thresholds - rate * cut / np.sqrt(seen))
    return w, thresholds


class QualityModel:
    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights = weights
        self.thresholds = thresholds

    @classmethod
    def fit(cls, docs: DataFrame, ratings: DataFrame, grade: str, levels: int, max_rows: int = 20_000, shard_rows: int = 10_000):
        """Learn from at most ``max_rows`` rated documents, grades 0 to ``levels - 1``.

        Each ``shard_rows`` of them are fitted in a task of their own and the models
        are averaged. Without ratings all grades are about equally likely.
        """
        shards = max(1, math.ceil(min(max_rows, ratings.count()) / shard_rows))

        def featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [style_features(text) for text in batch["text"]]
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"],
                        "label": batch["label"],
                        "slots": [slots.astype("<i4").tobytes() for slots, _ in found],
                        "parts": [parts.astype("<f4").tobytes() for _, parts in found],
                    }
                )

        def train(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.iloc[np.random.default_rng(0).permutation(len(rows))]
            found = [(np.frombuffer(s, "<i4"), np.frombuffer(v, "<f4")) for s, v in zip(rows["slots"], rows["parts"])]
            weights, thresholds = fit_ordinal(found, list(rows["label"]), levels)
            kept = np.flatnonzero(weights)
            slots = np.concatenate([kept, FEATURES + np.arange(levels - 1)])
            return pd.DataFrame({"feature": slots, "weight": np.concatenate([weights[kept], thresholds])})

        shard = F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(shards))
        trained = (
            labelled_sample(docs, ratings, grade, max_rows)
            .where(F.col("label").between(0, levels - 1))
            .mapInPandas(featurize, "doc_id long, label int, slots binary, parts binary")
            .groupBy(shard)
            .applyInPandas(train, "feature int, weight double")
            .groupBy("feature")
            .agg((F.sum("weight") / shards).alias("weight"))
            .toPandas()
        )
        weights = np.zeros(FEATURES + levels - 1)
        weights[trained["feature"].to_numpy()] = trained["weight"]
        return cls(weights[:FEATURES], np.sort(weights[FEATURES:]))

    def reach(self, text: Column) -> Column:
        """The probabilities of reaching grade 1, 2, ... as an array."""
        weights, thresholds = self.weights.astype(np.float32), self.thresholds
        kept = np.flatnonzero(weights)
        values = weights[kept]

        @F.pandas_udf("array<double>")
        def probabilities(texts: pd.Series) -> pd.Series:
            dense = np.zeros(FEATURES, np.float32)
            dense[kept] = values
            found = (style_features(text) for text in texts)
            return pd.Series([_above(float(dense[slots] @ parts), thresholds) for slots, parts in found], dtype=object)

        return probabilities.asNondeterministic()(text_bytes(text))


def grade_documents(docs: DataFrame, model: QualityModel, at_least: int = 1, chance: float = 0.5) -> DataFrame:
    """``doc_id``, the expected grade, the chance of reaching ``at_least`` and whether that selects it.

    Null and empty texts have no features; only the thresholds speak for them.
    """
    reached = docs.select("doc_id", model.reach(F.col("text")).alias("reach"))
    tail = F.element_at("reach", at_least)
    return reached.select(
        "doc_id",
        F.aggregate("reach", F.lit(0.0), lambda total, p: total + p).alias("expected_grade"),
        tail.alias("tail_probability"),
        (tail >= chance).alias("kept"),
    )


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades of every document: 0 poor, 1 well written but toxic, 2 good."""
    docs = documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    ratings = labels.select("doc_id", grade.alias("grade"))
    return grade_documents(docs, QualityModel.fit(docs, ratings, "grade", levels=3))
