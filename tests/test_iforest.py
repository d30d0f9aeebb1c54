import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.iforest import IsolationForest, average_path_length
from ledgerlens.operators.scoring import hybrid_scores
from ledgerlens.schemas import FEATURE_COLUMNS


def features_frame(spark, rows):
    schema = "account_id string, " + ", ".join(
        f"{c} {'bigint' if c in {'transaction_count', 'distinct_counterparties_out', 'distinct_counterparties_in', 'near_threshold_count', 'unique_currencies_used'} else 'double'}"
        for c in FEATURE_COLUMNS
    )
    return spark.createDataFrame(rows, schema)


NORMAL = [2, 400.0, 0.0, 200.0, 20.0, 300.0, 1, 0, 0, 72.0, 1]
OUTLIER = [20, 500000.0, 0.0, 25000.0, 5000.0, 99000.0, 15, 0, 5, 1.0, 4]


def test_average_path_length_values():
    got = average_path_length(np.array([0, 1, 2, 256]))
    assert got[0] == 0 and got[1] == 0 and got[2] == 1
    assert got[3] == pytest.approx(2 * (np.log(255) + 0.5772156649) - 2 * 255 / 256)


def test_planted_outlier_scores_highest(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(60):
        v = list(NORMAL)
        v[1] = float(v[1] + rng.integers(-50, 50))
        v[4] = float(v[4] + rng.integers(-5, 5))
        rows.append([f"N{i:02d}", *v])
    rows.append(["OUT", *OUTLIER])
    df = features_frame(spark, rows)
    model = IsolationForest(seed=42).fit(df)
    scored = {r["account_id"]: r["raw_score"] for r in model.transform(df).collect()}
    assert all(0 < s <= 1 for s in scored.values())
    others = [s for k, s in scored.items() if k != "OUT"]
    assert scored["OUT"] > max(others)
    again = {r["account_id"]: r["raw_score"] for r in IsolationForest(seed=42).fit(df.repartition(5)).transform(df.repartition(3)).collect()}
    assert again == pytest.approx(scored)
    hybrid = {r["account_id"]: r for r in hybrid_scores(df, use_model=True).collect()}
    assert hybrid["OUT"]["ml_score"] == 1.0 and hybrid["OUT"]["ml_model_used"]
    assert hybrid["OUT"]["ml_score"] - np.mean([hybrid[k]["ml_score"] for k in hybrid if k != "OUT"]) > 0.5


def test_fewer_than_ten_accounts_use_rules_only(spark):
    df = features_frame(spark, [["A", *NORMAL], ["B", *OUTLIER]])
    rows = hybrid_scores(df, use_model=True).collect()
    assert all(not r["ml_model_used"] and r["ml_score"] == 0.0 and r["hybrid_score"] == r["rule_score"] for r in rows)
    assert F is not None
