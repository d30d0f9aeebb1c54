"""Where illicit money can have gone: reachability in time order.

Money that leaves an account at some minute can only be money that arrived before. So a
chain of transfers counts only if each one is later than the one before it, and an account
is best described by the earliest moment at which tainted money can have reached it: if
any later transfer can pass the money on, then so can money that came earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.storage import materialize

# Bits that tell which accounts may be wanted; 4 MiB in all, however many accounts there are.
_PLACES, _WORD = 1 << 25, 64


def sent_by(transfers: DataFrame, senders: DataFrame) -> DataFrame:
    """Transfers whose ``from_account`` is among ``senders``, and a few others.

    Bits of hashed accounts go to all tasks, so the other transfers are left out before a join moves them.
    """
    place = F.pmod(F.xxhash64("from_account"), F.lit(_PLACES))
    word, bit = F.floor(place / _WORD).alias("_word"), (place % _WORD).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    words = senders.groupBy(word).agg(F.bit_or(mark).alias("_bits"))
    marked = transfers.withColumn("_word", word).join(F.broadcast(words), "_word")
    return marked.where(F.getbit("_bits", bit) == 1).select(*transfers.columns)


def illicit_exposure(transfers: DataFrame) -> DataFrame:
    """Accounts that money of confirmed illicit transfers can have reached.

    ``first_exposed`` is the earliest arrival over any chain that starts with an illicit
    transfer; ``min_hops`` the fewest transfers of any such chain, 1 for direct receivers.

    Round ``k`` holds every account's earliest arrival within ``k`` transfers. Only accounts
    that improved in the last round pass money on, and each offers a receiver one time, the
    first transfer after the arrival. Rounds end when nothing improves, whatever the
    length of the chains; cycles end too, because they only arrive later.
    """
    hops = F.col("hops")
    seeds = transfers.where("is_laundering").groupBy(F.col("to_account").alias("account_id"))
    reached = materialize(
        seeds.agg(F.min("timestamp").alias("arrival")).select("account_id", "arrival", F.lit(1).alias("hops"), F.lit(True).alias("improved")),
        "exposed",
    )
    start = reached.agg(F.min("arrival")).first()[0]
    # Nothing before the first illicit transfer matters; lines that repeat are one.
    later = transfers.where((F.col("timestamp") > F.lit(start).cast("timestamp_ntz")) & (F.col("from_account") != F.col("to_account")))
    edges = materialize(later.select("from_account", "to_account", "timestamp").distinct(), "later_transfers")
    round_no = 1
    while not reached.where("improved").isEmpty():
        round_no += 1
        senders = reached.where("improved").select(F.col("account_id").alias("from_account"), "arrival")
        offered = (
            sent_by(edges, senders).join(senders, "from_account")
            .where(F.col("timestamp") > F.col("arrival"))
            .groupBy(F.col("to_account").alias("account_id"))
            .agg(F.min("timestamp").alias("offer"))
        )
        merged = reached.join(offered, "account_id", "full")
        better = F.col("offer").isNotNull() & (F.col("arrival").isNull() | (F.col("offer") < F.col("arrival")))
        reached = materialize(
            merged.select(
                "account_id",
                F.least("arrival", "offer").alias("arrival"),
                F.coalesce(hops, F.lit(round_no)).alias("hops"),
                better.alias("improved"),
            ),
            "exposed",
        )
    return reached.select("account_id", F.col("arrival").alias("first_exposed"), hops.cast("int").alias("min_hops"))
