"""Class-stratified sampling of the raw ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import unit_hash
from ledgerlens.schemas import RAW_FIELDS

NORMAL_RATE = 0.001
SAMPLE_SEED = 42


def stratified_sample(
    raw_ledger: DataFrame, rate: float = NORMAL_RATE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Every illicit line plus each other line with probability ``rate``.

    The draw hashes the seed with the eleven raw fields, so it is a plain
    filter: no shuffle, the same rows on every run and every partitioning, and
    lines with equal fields kept or dropped together.
    """
    if not 0.0 <= rate <= 1.0:
        raise ValueError("rate must lie in [0, 1]")
    draw = unit_hash(seed, *[F.col(n) for n in RAW_FIELDS])
    illicit = F.coalesce(F.col("is_laundering") == "1", F.lit(False))
    return raw_ledger.where(illicit | (draw < F.lit(rate)))
