"""Similarity join of documents on word 5-grams, by PartEnum signatures.

Two texts link when the Jaccard similarity of their 5-gram sets is at least 0.75. Such
sets of about the same size differ in few elements, so if the domain of all 5-grams is
dealt into many partitions, the sets agree completely on some of them. A signature is
the content of a few partitions; similar sets share one, and unrelated sets do not.

1. Sizes are put into bands that double. A band fixes the number of partitions and
   which subsets of them are enumerated (:func:`scheme`). A set near the upper end of
   its band also gets the signatures of the next one, where larger partners are.
2. Texts with equal sets become one node, represented by the smallest id.
3. Signatures are sorted across the cluster, so that equal ones are neighbours. The rows
   of a signature that few share all meet each other. In a crowded one each row first
   meets the one before it, which links most of a large group at little cost.
4. Candidates pass a bitmap that bounds how many 5-grams two sets differ in and never
   rejects a similar pair. What is left is checked exactly on the 5-grams of the whole
   texts: first the closest candidate of every node, then all that still join different
   groups. Connected components of the links give the groups.
5. In crowded signatures, all rows that are still in different groups are then compared,
   block by block. Rows of one group need no comparison, so a signature that a third of
   all documents share costs little once they are linked.

Signatures are random in nature: a pair exactly at the threshold shares none with a
chance below one in a million, a closer pair far less. Nothing else is left to chance.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import NUMBERS, TEXTS, documents, send_in_batches, store, text_bytes
from ledgerlens.operators.graph import connected_components

WORDS = 5
# Similarity in hundredths, so that the comparison is exact.
SIMILAR = 75
_MISS = 1e-6
# Sets below this size are compared on every single element.
_SMALL = 64
# Rows of a signature that all meet each other, and earlier rows that later ones meet.
_ALL_MEET = 32
_LATER_MEET = 1
# Rows on either side of one comparison of blocks.
_BLOCK = 1000
# Bits that tell which texts may be wanted, in bitmaps of Spark's fixed size: 8 MiB in all.
_PLACES, _BITMAP = 1 << 26, 1 << 15
_STEP = np.uint64(0x9E3779B97F4A7C15)
# The lowest bit of a signature tells single elements from partitions.
_ONE = np.uint64(1)


def shingles(text: bytes) -> np.ndarray:
    """The distinct 5-grams of a lower-cased text, hashed and sorted.

    A text with fewer words has one element, its whole sequence; one without words none.
    """
    words = text.lower().split()
    length = min(WORDS, len(words))
    if not length:
        return np.zeros(0, np.uint64)
    numbers = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    count = len(words) - length + 1
    out = np.full(count, length, np.uint64)
    for i in range(length):
        out = (out ^ numbers[i : i + count]) * _STEP
        out ^= out >> np.uint64(31)
    return np.unique(out)


def _at_least(mean: float, least: int) -> float:
    """The chance that a partition with ``mean`` elements on average has ``least`` or more."""
    return 1 - sum(math.exp(-mean) * mean**n / math.factorial(n) for n in range(least))


def _miss(size: float, groups: int, of: int, take: int, least: int) -> float:
    """The chance that two sets of ``size`` elements, at the threshold, share no signature."""
    shared = 2 * size * SIMILAR / (100 + SIMILAR)
    differing = 2 * (size - shared)
    partitions = groups * of
    same = math.exp(-differing / partitions) * _at_least(shared / partitions, least)
    return sum(math.comb(of, n) * same**n * (1 - same) ** (of - n) for n in range(take)) ** groups


@cache
def scheme(band: int) -> tuple[int, int, int, int]:
    """How sets of up to ``2 ** (band + 1)`` elements get signatures.

    Returns the groups, the partitions in each, how many of them a subset takes, and the
    elements that each must have. Two sets of the band at the threshold miss each other
    with a chance of ``_MISS`` at most. Partitions with fewer elements give no signature:
    one common passage can fill them, and then unrelated texts would meet. Small sets have
    few elements in any partition, so they take two partitions of six.
    """
    upper = 2 ** (band + 1)
    # The smaller set of a pair may be from the band below.
    sizes = [upper * (SIMILAR + 100) / 400, upper * 0.6, upper * 0.8, upper]
    of, take = (6, 2) if upper <= 128 else (1, 1)
    found = []
    for least in range(1, 2 if take > 1 else 9):
        groups = 4
        while max(_miss(size, groups, of, take, least) for size in sizes) > _MISS:
            groups += 1 + groups // 32
            if groups > upper:
                break
        else:
            usual = groups * _at_least(0.7 * upper / (groups * of), least) ** take
            found.append((usual, groups, of, take, least))
    return min(found)[1:]


def _band_signatures(elements: np.ndarray, band: int) -> np.ndarray:
    groups, of, take, least = scheme(band)
    mixed = (elements ^ (elements >> np.uint64(32))) * _STEP
    partition = ((mixed >> np.uint64(33)) % np.uint64(groups * of)).astype(np.int64)
    content = np.zeros(groups * of, np.uint64)
    np.add.at(content, partition, (mixed ^ np.uint64(band + 1)) * _STEP)
    content = content.reshape(groups, of)
    enough = (np.bincount(partition, minlength=groups * of) >= least).reshape(groups, of)
    out = []
    for subset in itertools.combinations(range(of), take):
        signature = np.full(groups, 1 + sum(1 << n for n in subset), np.uint64) + np.arange(groups, dtype=np.uint64) * _STEP
        for column in content[:, subset].T:
            signature = (signature ^ column) * _STEP
            signature ^= signature >> np.uint64(29)
        out.append(signature[enough[:, subset].all(axis=1)])
    return np.concatenate(out)


def signatures(elements: np.ndarray) -> np.ndarray:
    """The PartEnum signatures of a set, in its own band and, if a larger partner may be there, the next."""
    if len(elements) == 0:
        return elements
    band = int(math.log2(len(elements)))
    upper = 2 ** (band + 1)
    bands = [band, band + 1] if 100 * len(elements) >= SIMILAR * upper else [band]
    found = [_band_signatures(elements, b) for b in bands if 2**b >= _SMALL]
    if any(2**b < _SMALL for b in bands):
        return np.concatenate([*(f & ~_ONE for f in found), elements | _ONE])
    return np.concatenate(found) & ~_ONE


def bitmap(elements: np.ndarray) -> bytes:
    """One bit for each of two to four times as many places as elements: whether an odd number fall there.

    Two bitmaps differ in at most as many bits as their sets differ in elements.
    """
    width = max(64, 4 << int(math.log2(max(1, len(elements)))))
    places = ((elements * _STEP) >> np.uint64(20)) & np.uint64(width - 1)
    odd = np.bincount(places.astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _narrowed(bits: np.ndarray, words: int) -> np.ndarray:
    """Bitmaps, one a row, folded to fewer words."""
    while bits.shape[1] > words:
        half = bits.shape[1] // 2
        bits = bits[:, :half] ^ bits[:, half:]
    return bits


def _may_be_similar(apart: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets with ``sizes`` elements together can be similar if they differ in ``apart`` or more."""
    return (100 + SIMILAR) * apart.astype(np.int64) <= (100 - SIMILAR) * sizes


def sketch(elements: np.ndarray) -> int:
    """The bitmap of a small set folded to 64 bits; 0 for others, for which it would tell nothing."""
    if len(elements) >= _SMALL:
        return 0
    return int(_narrowed(np.frombuffer(bitmap(elements), np.uint64)[None], 1).view(np.int64)[0, 0])


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            elements = shingles(text)
            digest = xxhash.xxh128_digest(elements.tobytes())
            out.append((doc_id, len(elements), digest, bitmap(elements), sketch(elements), signatures(elements).view(np.int64)))
        yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "digest", "bits", "sketch", "signatures"])


def _meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of neighbouring rows with equal signatures, and single rows with ``a`` = ``b``.

    Single rows are those at the partition's edges and, with a negative ``n``, all rows
    of crowded signatures, in which not every row has met every other.
    """

    def edge(rows: pd.DataFrame, sign: int = 1) -> pd.DataFrame:
        return pd.DataFrame({"a": rows["id"], "b": rows["id"], "signature": rows["signature"], "n": sign * rows["n"], "sketch": rows["sketch"]})

    before = None
    for batch in batches:
        if not len(batch):
            continue
        if before is None:
            first = batch.iloc[: _ALL_MEET + 1]
            yield edge(first[first["signature"] == first["signature"].iloc[0]])
            before = batch.iloc[:0].assign(place=0)
        rows = pd.concat([before, batch], ignore_index=True)
        signature, ids, n, sketches = (rows[c].to_numpy() for c in ("signature", "id", "n", "sketch"))
        starts = np.flatnonzero(np.diff(signature, prepend=signature[:1] + 1))
        run = np.repeat(starts, np.diff(np.append(starts, len(rows))))
        place = np.arange(len(rows)) - run
        if len(before):
            # The first run goes on from the previous batch.
            place[run == 0] += int(before["place"].iloc[0])
        out = []
        for back in range(1, _ALL_MEET + 1):
            late = np.arange(max(back, len(before)), len(rows))
            late = late[(signature[late] == signature[late - back]) & ((place[late] <= _ALL_MEET) | (back <= _LATER_MEET))]
            small, large = np.minimum(n[late], n[late - back]), np.maximum(n[late], n[late - back])
            late = late[100 * small >= SIMILAR * large]
            # Sketches of small sets rule out most that share one frequent element by chance.
            apart = np.bitwise_count((sketches[late] ^ sketches[late - back]).view(np.uint64))
            both = (n[late] < _SMALL) & (n[late - back] < _SMALL)
            late = late[~both | _may_be_similar(apart, n[late] + n[late - back])]
            out.append(np.stack([ids[late], ids[late - back], signature[late], n[late]]))
        found = np.concatenate(out, axis=1)
        found = found[:, found[0] != found[1]]
        yield pd.DataFrame(
            {"a": found[:2].min(axis=0), "b": found[:2].max(axis=0), "signature": found[2], "n": found[3], "sketch": 0}
        )
        new = np.arange(len(rows)) >= len(before)
        crowded = new & (place > _ALL_MEET)
        # The first row too many shows that those before it are in a crowded signature as well.
        turns = np.flatnonzero(new & (place == _ALL_MEET + 1))
        crowded[(turns[:, None] - np.arange(1, _ALL_MEET + 2)).ravel()] = True
        yield edge(rows[crowded], -1)
        before = rows.assign(place=place).iloc[-_ALL_MEET - 1 :]
    if before is not None:
        yield edge(before[before["signature"] == before["signature"].iloc[-1]])


_MET = "a long, b long, signature long, n long, sketch long"


def _candidates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a`` < ``b`` that met, and the rows of crowded signatures, from ``id``, ``n``, ``sketch`` and ``signature``."""
    # One order for all signatures: similar texts share many, and so meet the same few each time.
    order = F.xxhash64("id")
    dealt = rows.repartitionByRange("signature", order).sortWithinPartitions("signature", order)
    met = store(dealt.mapInPandas(_meet, _MET), "candidates")
    edges = met.where("a = b and n > 0").select("signature", F.col("a").alias("id"), "n", "sketch").distinct()
    across = store(edges.repartition("signature").sortWithinPartitions("signature", order).mapInPandas(_meet, _MET), "candidates")
    met = met.unionByName(across)
    crowded = met.where("n < 0").select("signature", F.col("a").alias("id"), (-F.col("n")).alias("n")).distinct()
    return met.where("a < b").select("a", "b").distinct(), crowded


def _possible(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs that their bitmaps do not rule out, with the bits in which they differ as ``apart``."""

    @F.pandas_udf("long")
    def apart(left: pd.Series, right: pd.Series, sizes: pd.Series) -> pd.Series:
        out = np.zeros(len(left), np.int64)
        for i, (x, y) in enumerate(zip(left, right)):
            x, y = np.frombuffer(x, np.uint64)[None], np.frombuffer(y, np.uint64)[None]
            words = min(x.shape[1], y.shape[1])
            out[i] = np.bitwise_count(_narrowed(x, words) ^ _narrowed(y, words)).sum()
        return pd.Series(np.where(_may_be_similar(out, sizes.to_numpy()), out, -1))

    left, right = (nodes.select(F.col("doc_id").alias(c), F.col("bits").alias(f"{c}_bits"), F.col("n_shingles").alias(f"{c}_n")) for c in "ab")
    both = pairs.join(left, "a").join(right, "b")
    return both.select("a", "b", apart("a_bits", "b_bits", F.col("a_n") + F.col("b_n")).alias("apart")).where("apart >= 0")


def _selective(crowded: DataFrame) -> DataFrame:
    """Rows of crowded signatures without single elements at which no new similar pair can be found.

    Similar sets share an element among the first ones of each, whatever the order, if
    these are more than may be missing in the other. Elements that few sets have come
    first in the order, and their sets have all met.
    """
    single = F.col("signature").bitwiseAND(F.lit(1)) == 1
    order = Window.partitionBy("id").orderBy("signature")
    held = Window.partitionBy("id")
    first = F.col("n") - F.ceil(F.col("n") * SIMILAR / 100) + 1
    elements = crowded.where(single).withColumn("place", F.col("n") - F.count("*").over(held) + F.row_number().over(order))
    return crowded.where(~single).unionByName(elements.where(F.col("place") <= first).drop("place"))


def _compare_blocks(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Pairs of different groups that their bitmaps do not rule out."""
    found = [np.zeros((3, 0), np.int64)]
    sides = [[(len(bits[0]) // 8, rows) for _, rows in side.groupby(side["bits"].str.len()) for bits in [rows["bits"].to_numpy()]] for side in (left, right)]
    for (x_words, xs), (y_words, ys) in itertools.product(*sides):
        words = min(x_words, y_words)
        x, y = (_narrowed(np.frombuffer(b"".join(r["bits"]), np.uint64).reshape(len(r), -1), words) for r in (xs, ys))
        ids, n, group = (ys[c].to_numpy() for c in ("id", "n", "group"))
        for bits, own, size, own_group in zip(x, xs["id"], xs["n"], xs["group"]):
            fits = np.flatnonzero((group != own_group) & (100 * np.minimum(n, size) >= SIMILAR * np.maximum(n, size)))
            apart = np.bitwise_count(y[fits] ^ bits).sum(axis=1, dtype=np.int64)
            near = _may_be_similar(apart, n[fits] + size)
            other = ids[fits[near]]
            found.append(np.stack([np.minimum(other, own), np.maximum(other, own), apart[near]]))
    return pd.DataFrame(dict(zip(("a", "b", "apart"), np.concatenate(found, axis=1))))


def _looked_up(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``table``, where every ``id`` is looked up once, however many rows it has."""
    own = F.collect_list(F.struct(*(c for c in rows.columns if c != "id"))).alias("own")
    found = rows.groupBy("id").agg(own).join(table, "id")
    return found.select("id", F.explode("own").alias("own"), *(c for c in table.columns if c != "id")).select(
        "id", "own.*", *(c for c in table.columns if c != "id")
    )


def _unmet(crowded: DataFrame, groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Possible pairs of different groups among all rows that share a crowded signature."""
    rows = store(_looked_up(_selective(crowded), groups), "crowded")
    sizes = rows.groupBy("signature", "group").agg(F.count("*").alias("rows"))
    sizes = sizes.groupBy("signature").agg(F.max(F.struct("rows", "group")).alias("top"), F.sum("rows").alias("rows"))
    # Only rows outside a signature's largest group have anything to meet.
    mixed = sizes.where("rows > top.rows").select(
        "signature",
        F.col("top.group").alias("largest"),
        F.ceil((F.col("rows") - F.col("top.rows")) / _BLOCK).alias("left_blocks"),
        F.ceil(F.col("rows") / _BLOCK).alias("right_blocks"),
    )
    bits = nodes.select(F.col("doc_id").alias("id"), "bits")
    rows = _looked_up(rows.join(mixed, "signature"), bits)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).alias(own)
        others = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other)
        side = side.select("signature", "id", "n", "group", "bits", block, others)
        # New columns, so that both sides can come from the same rows.
        return side.toDF(*side.columns)

    keys = ["signature", "left", "right"]
    left, right = dealt(rows.where("group != largest"), "left", "right"), dealt(rows, "right", "left")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_compare_blocks, "a long, b long, apart long")
    return found.distinct()


def _with_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``wanted``, without shuffling most others.

    A bitmap of hashed ids, of the same size for every corpus, goes to all tasks and rules
    out rows before the join, which decides.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_PLACES))
    bit = place % _BITMAP
    number = F.floor(place / _BITMAP).alias("bitmap_number")
    bitmaps = wanted.groupBy(number).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    possible = docs.withColumn("bitmap_number", number).join(F.broadcast(bitmaps), "bitmap_number").where(is_set)
    return possible.select(docs.columns).join(wanted, "doc_id", "left_semi")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs that are similar, decided on the 5-grams of their whole texts."""

    @F.pandas_udf("binary")
    def grams(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(text).tobytes() for text in texts], dtype=object)

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= SIMILAR * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = _with_ids(docs, wanted).dropDuplicates(["doc_id"])
    send_in_batches(docs.sparkSession, TEXTS)
    sets = store(texts.select("doc_id", grams.asNondeterministic()("text").alias("grams")), "grams")
    left, right = (sets.select(F.col("doc_id").alias(c), F.col("grams").alias(f"{c}_grams")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").where(similar("a_grams", "b_grams")).select(pairs.columns)


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Null texts count as empty; a text without words links with nothing. Rows without a
    ``doc_id`` are their own group. Rows that share a ``doc_id`` must share their text.
    """
    send_in_batches(docs.sparkSession, TEXTS)
    texts = docs.select("doc_id", text_bytes(F.col("text")).alias("text"))
    named = texts.where("doc_id is not null")
    described = store(
        named.mapInPandas(_describe, "doc_id long, n_shingles long, digest binary, bits binary, sketch long, signatures array<long>"), "signatures"
    )
    equal = described.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"), F.count("*").alias("n"))
    copies = store(
        described.select("doc_id", "digest").join(equal.where("n > 1"), "digest").where("doc_id != node").select("doc_id", "node"),
        "copies",
    )
    nodes = described.join(copies, "doc_id", "left_anti")
    rows = nodes.select(F.explode("signatures").alias("signature"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "sketch")
    send_in_batches(docs.sparkSession, NUMBERS)
    met, crowded = _candidates(rows)
    pairs = store(_possible(met, nodes), "pairs")

    groups = nodes.select(F.col("doc_id").alias("id"), F.col("doc_id").alias("group"))
    closest = pairs.groupBy("b").agg(F.min(F.struct("apart", "a")).alias("best")).select("best.a", "b")
    groups = _linked(groups, _between(closest, groups), named)
    groups = _linked(groups, _between(pairs, groups), named)

    send_in_batches(docs.sparkSession, NUMBERS)
    unmet = store(_unmet(crowded, groups, nodes), "pairs")
    if not unmet.isEmpty():
        # Many pairs may join the same two groups; the closest one mostly settles it.
        between = _between(unmet, groups).groupBy("a_group", "b_group")
        closest = between.agg(F.min(F.struct("apart", "a", "b")).alias("best")).select("best.a", "best.b", "a_group", "b_group")
        groups = _linked(groups, closest, named)
        groups = _linked(groups, _between(unmet, groups), named)

    grouped = (
        described.select("doc_id", "n_shingles")
        .join(copies, "doc_id", "left")
        .withColumn("id", F.coalesce("node", "doc_id"))
        .join(groups, "id")
        .select("doc_id", "n_shingles", F.col("group").alias("component_id"))
    )
    unnamed = texts.where("doc_id is null").select("doc_id", F.lit(None).cast("long"), F.lit(None).cast("long"))
    return grouped.union(unnamed)


def _between(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose ends are in different groups, with ``a_group`` and ``b_group``."""
    ends = [groups.select(F.col("id").alias(c), F.col("group").alias(f"{c}_group")) for c in "ab"]
    return pairs.join(ends[0], "a").join(ends[1], "b").where("a_group != b_group")


def _linked(groups: DataFrame, pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``groups`` (``id``, ``group``) after the similar ones of ``pairs`` have joined theirs."""
    pairs = store(pairs.select("a", "b", "a_group", "b_group"), "open_pairs")
    if pairs.isEmpty():
        return groups
    # One edge between two groups is enough.
    links = store(_verified(pairs, docs).select(F.col("a_group").alias("src"), F.col("b_group").alias("dst")).distinct(), "links")
    merged = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links).withColumnRenamed("id", "group")
    return store(groups.join(merged, "group", "left").select("id", F.coalesce("component", "group").alias("group")), "groups")


def drop_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones, that with the smallest id."""
    dropped = similar_groups(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_groups(documents(spark, tables_dir))
