"""Toxicity scores: logistic regression trained by FTRL-proximal.

Features are hashed words, word pairs and skip-grams of the whole text. FTRL keeps
two numbers per feature: the sum of squared gradients sets the feature's own
learning rate, and the L1 penalty holds a weight at exactly zero until there is
enough evidence for it. The weights that remain are few and are sent to every
task.

Training reads a bounded sample of labelled documents. The sample is dealt to a
few shards, each shard is one stream of updates in its own task, and the shards'
weights are averaged. Scoring covers every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import TEXTS, documents, fold, read_table, send_in_batches, text_bytes
from ledgerlens.llm.hashed_text import FEATURES, gram_features, labelled_sample

THRESHOLD = 0.3


def ftrl(
    rows: list[np.ndarray],
    labels: list[int],
    rate: float = 1.0,
    l1: float = 8.0,
    passes: int = 8,
) -> np.ndarray:
    """Weights of FTRL-proximal over ``rows`` of active features; the last one is the intercept.

    A row moves a feature by less than 1 in each pass, so with ``l1`` equal to
    ``passes`` no single text can give a feature a weight.
    """
    z, n, w = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for _ in range(passes):
        for active, label in zip(rows, labels):
            active = np.append(active, FEATURES)
            zi, ni = z[active], n[active]
            wi = -(zi - np.sign(zi) * l1) * rate / (1.0 + np.sqrt(ni))
            wi[np.abs(zi) <= l1] = 0.0
            gradient = 1.0 / (1.0 + np.exp(-np.clip(wi.sum(), -30, 30))) - label
            step = (np.sqrt(ni + gradient * gradient) - np.sqrt(ni)) / rate
            z[active] += gradient - step * wi
            n[active] += gradient * gradient
    kept = np.abs(z) > l1
    w[kept] = -(z[kept] - np.sign(z[kept]) * l1) * rate / (1.0 + np.sqrt(n[kept]))
    return w


class ToxicityModel:
    """Weights by feature number, at most one per hash slot."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 20_000, shard_rows: int = 10_000):
        """Learn from at most ``max_rows`` labelled documents.

        ``labels`` has ``doc_id`` and the 0/1 column ``label``. Without labelled
        documents every score is 0.5. Each ``shard_rows`` of them are one stream.
        """
        shards = max(1, math.ceil(min(max_rows, labels.count()) / shard_rows))

        def featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"],
                        "label": batch["label"],
                        "active": [gram_features(text).astype("<i4").tobytes() for text in batch["text"]],
                    }
                )

        def train(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.iloc[np.random.default_rng(0).permutation(len(rows))] if len(rows) else rows
            weights = ftrl([np.frombuffer(x, "<i4") for x in rows["active"]], list(rows["label"]))
            kept = np.flatnonzero(weights)
            return pd.DataFrame({"feature": kept, "weight": weights[kept]})

        shard = F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(shards))
        trained = (
            labelled_sample(docs, labels, label, max_rows)
            .mapInPandas(featurize, "doc_id long, label int, active binary")
            .groupBy(shard)
            .applyInPandas(train, "feature int, weight double")
            .groupBy("feature")
            .agg((F.sum("weight") / shards).alias("weight"))
            .toPandas()
        )
        weights = np.zeros(FEATURES + 1)
        weights[trained["feature"].to_numpy()] = trained["weight"]
        return cls(weights)

    def score(self, text: Column) -> Column:
        """The probability that a text is toxic; empty and null texts get the intercept's."""
        kept = np.flatnonzero(self.weights)
        values = self.weights[kept]

        @F.pandas_udf("double")
        def probability(texts: pd.Series) -> pd.Series:
            weights = np.zeros(FEATURES + 1)
            weights[kept] = values
            sums = [weights[gram_features(text)].sum() + weights[FEATURES] for text in texts]
            return pd.Series(1.0 / (1.0 + np.exp(-np.clip(np.array(sums, dtype=float), -500, 500))))

        return probability.asNondeterministic()(text_bytes(text))


def _learn(spark: SparkSession, docs: DataFrame, tables_dir: str) -> ToxicityModel:
    """A model of every labelled document outside the held-out fold."""
    labels = read_table(spark, tables_dir, "labels").where(fold(F.col("doc_id"), 4) != 2)
    return ToxicityModel.fit(docs, labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score, from a model that never saw the held-out fold."""
    docs = documents(spark, tables_dir)
    scored = docs.select("doc_id", _learn(spark, docs, tables_dir).score(F.col("text")).alias("score"))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` whose score is below ``threshold``."""
    return docs.where(model.score(F.col("text")) < threshold)


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` that a model of their own labelled documents does not reject."""
    send_in_batches(spark, TEXTS)
    return drop_toxic(docs, _learn(spark, docs, tables_dir))
