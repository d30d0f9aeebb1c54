"""How much each rule should weigh, learnt from the illicit labels.

The four signals take few values: thirds, eighths, and yes or no. So all accounts fall into
at most 4 x 9 x 2 x 2 = 144 combinations, and the number of illicit and other accounts in
each is all that a fit or a ranking needs. Spark counts them over the whole ledger; what is
left is arithmetic on a table of that size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.features import account_features
from ledgerlens.operators.rules import rule_scores

SIGNALS = ["structuring", "fan", "rapid", "currency"]
PENALTY = 0.0005


def illicit_accounts(transfers: DataFrame) -> DataFrame:
    """Every account that sends or receives an illicit transfer."""
    ends = F.explode(F.array("from_account", "to_account")).alias("account_id")
    return transfers.where("is_laundering").select(ends).distinct()


def signal_counts(transfers: DataFrame) -> np.ndarray:
    """One row per combination of signals: the four signals, the equal-weight score, and the
    number of illicit and of other accounts."""
    scored = rule_scores(account_features(transfers)).select("account_id", *SIGNALS, "rule_score")
    labelled = scored.join(illicit_accounts(transfers).withColumn("illicit", F.lit(True)), "account_id", "left")
    counts = labelled.groupBy(*SIGNALS).agg(
        F.first("rule_score"), F.count("illicit"), F.count(F.lit(1)) - F.count("illicit")
    )
    return np.array([tuple(row) for row in counts.orderBy(*SIGNALS).collect()], dtype=float).reshape(-1, 7)


def fit_weights(counts: np.ndarray, penalty: float = PENALTY) -> np.ndarray | None:
    """The intercept and four weights of a logistic model, or None if all accounts are alike.

    Minimises the mean loss over accounts plus ``penalty`` times the squared weights, by
    Newton's method. Steps are halved until they improve, so it ends at the one minimum.
    """
    signals, illicit, other = counts[:, :4], counts[:, 5], counts[:, 6]
    total = illicit.sum() + other.sum()
    if not illicit.sum() or not other.sum():
        return None
    x = np.column_stack([np.ones(len(signals)), signals])
    ridge = np.array([0.0, *[penalty] * 4])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return (illicit @ np.logaddexp(0, -z) + other @ np.logaddexp(0, z)) / total + ridge @ (w * w)

    w = np.zeros(5)
    for _ in range(200):
        p = 1 / (1 + np.exp(-(x @ w)))
        slope = x.T @ ((illicit + other) * p - illicit) / total + 2 * ridge * w
        curve = (x * ((illicit + other) * p * (1 - p) / total)[:, None]).T @ x + np.diag(2 * ridge)
        step = np.linalg.solve(curve, slope)
        size = 1.0
        while size > 1e-10 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-13 or size <= 1e-10:
            break
    return w


def fit_rule_weights(transfers: DataFrame) -> DataFrame:
    """The fitted ``weight`` of each ``term``: the intercept and the four signals.

    No rows when all accounts are illicit or none is, because nothing can be learnt then.
    """
    weights = fit_weights(signal_counts(transfers))
    rows = [] if weights is None else list(zip(["intercept", *SIGNALS], weights.tolist()))
    return transfers.sparkSession.createDataFrame(rows, "term string, weight double")


def ranking_quality(scores: np.ndarray, counts: np.ndarray) -> float:
    """The share of pairs of an illicit and another account that ``scores`` puts in order; ties count half."""
    _, place = np.unique(scores, return_inverse=True)
    illicit, other = np.bincount(place, counts[:, 5]), np.bincount(place, counts[:, 6])
    below = np.cumsum(other) - other
    return float(illicit @ (below + other / 2) / (illicit.sum() * other.sum()))


def backtest_rule_weights(transfers: DataFrame, split: str = "2026-02-16") -> DataFrame:
    """Whether weights learnt before ``split`` rank later accounts better than equal ones.

    Signals and labels of each part come from its own transfers. One row per weighting,
    ``equal`` and ``fitted``, with the share of pairs in order. Without both kinds of accounts
    before the split there is no fitted row; without both after it there are no rows.
    """
    start = F.lit(split).cast("date").cast("timestamp_ntz")
    test = signal_counts(transfers.where(F.col("timestamp") >= start))
    illicit, other = int(test[:, 5].sum()), int(test[:, 6].sum())
    rows = []
    if illicit and other:
        rows.append(("equal", ranking_quality(test[:, 4], test), illicit, other))
        weights = fit_weights(signal_counts(transfers.where(F.col("timestamp") < start)))
        if weights is not None:
            # Rounded far below any real difference, so that equal sums tie.
            rows.append(("fitted", ranking_quality(np.round(test[:, :4] @ weights[1:], 12), test), illicit, other))
    return transfers.sparkSession.createDataFrame(
        rows, "weighting string, auc double, illicit_accounts bigint, other_accounts bigint"
    )
