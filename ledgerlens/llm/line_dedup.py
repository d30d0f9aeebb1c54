"""Reversible removal of repeated lines.

The exact state is a table of references: one row for each line key and document
that holds it. Inserting documents adds rows and deleting documents takes them
away, so removing a batch restores what was there before it. Keys that enough
documents hold are *repeated*: such a line stays only in the document with the
largest id.

Beside the references stand cuckoo filters, one per shard of the key space, with a
16-bit fingerprint of every repeated key. Unlike a Bloom filter a cuckoo filter can
forget a key. When texts are cleaned, a line that its filter does not know is kept
without looking at the references; the few others are joined with the exact
counts, so a false positive costs a row and never a line. If the filters together
outgrow their size bound, every long line takes the exact way.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import SPACES, documents, store

_SLOTS = 4
_KICKS = 500
_FILTER_SCHEMA = "shard int, slots binary"


class CuckooFilter:
    """Set membership with deletion: no false negatives, few false positives.

    Keys are 16-byte digests. A key's fingerprint lies in one of two buckets of
    four slots; either bucket and the fingerprint give the other one.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots  # buckets x 4, 0 is free

    @classmethod
    def empty(cls, keys: int) -> CuckooFilter:
        """Room for ``keys`` keys at no more than 80 % load."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(keys, 1) / (_SLOTS * 0.8)))))
        return cls(np.zeros((buckets, _SLOTS), "<u2"))

    def _other(self, bucket, fingerprint):
        return (bucket ^ (fingerprint * np.int64(0x5BD1E995))) & (len(self.slots) - 1)

    def _places(self, keys: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = np.frombuffer(b"".join(keys), "<u4").reshape(-1, 4).astype(np.int64)
        fingerprint = parts[:, 0] % 65535 + 1
        bucket = parts[:, 1] & (len(self.slots) - 1)
        return fingerprint, bucket, self._other(bucket, fingerprint)

    def contains(self, keys: Iterable[bytes]) -> np.ndarray:
        fingerprint, one, two = self._places(keys)
        wanted = fingerprint[:, None]
        return (self.slots[one] == wanted).any(axis=1) | (self.slots[two] == wanted).any(axis=1)

    def insert(self, keys: Iterable[bytes]) -> bool:
        """Add keys; False if there was no room, and then the filter must be built anew."""
        for fingerprint, one, two in zip(*(x.tolist() for x in self._places(keys))):
            for bucket in (one, two):
                free = np.flatnonzero(self.slots[bucket] == 0)
                if free.size:
                    self.slots[bucket, free[0]] = fingerprint
                    break
            else:
                bucket = two
                for kick in range(_KICKS):
                    slot = (fingerprint + kick) % _SLOTS
                    fingerprint, self.slots[bucket, slot] = int(self.slots[bucket, slot]), fingerprint
                    bucket = int(self._other(bucket, fingerprint))
                    free = np.flatnonzero(self.slots[bucket] == 0)
                    if free.size:
                        self.slots[bucket, free[0]] = fingerprint
                        break
                else:
                    return False
        return True

    def delete(self, keys: Iterable[bytes]) -> None:
        """Forget keys that were inserted before."""
        for fingerprint, one, two in zip(*(x.tolist() for x in self._places(keys))):
            for bucket in (one, two):
                held = np.flatnonzero(self.slots[bucket] == fingerprint)
                if held.size:
                    self.slots[bucket, held[0]] = 0
                    break


def line_text(line: Column) -> Column:
    """What makes two lines equal: no outer white space, ASCII letters in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.trim(line, F.lit(SPACES)), upper, upper.lower())


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _digest(line: Column) -> Column:
    return F.unhex(F.md5(line_text(line).cast("binary")))


@dataclass(frozen=True)
class LineIndex:
    """References and filters of the documents inserted so far.

    Every change returns a new index whose tables are stored in the shared folder;
    the old one stays valid, so a job that stops midway loses nothing.
    """

    references: DataFrame
    filters: DataFrame
    min_documents: int
    min_chars: int
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, min_documents: int = 5, min_chars: int = 40, shards: int = 64) -> LineIndex:
        references = spark.createDataFrame([], "key binary, doc_id long")
        return cls(references, spark.createDataFrame([], _FILTER_SCHEMA), min_documents, min_chars, shards)

    def _long_lines(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``key`` of every line that is long enough, once per document."""
        long_enough = F.char_length(F.trim("line", F.lit(SPACES))) >= self.min_chars
        lines = docs.select("doc_id", F.explode(_lines(F.col("text"))).alias("line")).where(long_enough)
        return lines.select(_digest(F.col("line")).alias("key"), "doc_id").distinct()

    def repeated(self) -> DataFrame:
        """Keys that enough documents hold, with the one document that keeps the line."""
        counts = self.references.groupBy("key").agg(F.count("doc_id").alias("held"), F.max("doc_id").alias("keeper"))
        return counts.where(F.col("held") >= self.min_documents).select("key", "keeper")

    def _changed(self, references: DataFrame) -> LineIndex:
        """This index with other references, and filters that follow them."""
        new = replace(self, references=references)
        before, after = self.repeated().select("key"), new.repeated().select("key")
        signed = after.withColumn("change", F.lit(1)).unionByName(before.withColumn("change", F.lit(-1)))
        changes = signed.groupBy("key").agg(F.sum("change").alias("change")).where("change != 0")
        shard = F.pmod(F.crc32("key"), F.lit(self.shards)).cast("int")
        changes = changes.select(shard.alias("shard"), "key", "change")

        def update(rows: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            found = [CuckooFilter(np.frombuffer(x, "<u2").reshape(-1, _SLOTS).copy()) for x in old["slots"]]
            added, removed = (list(rows.loc[rows["change"] == sign, "key"]) for sign in (1, -1))
            for held in found:
                # A key lies in the one filter that knows it; a twin's equal fingerprint will do.
                known = held.contains(removed) if removed else np.zeros(0, bool)
                held.delete([key for key, here in zip(removed, known) if here])
                removed = [key for key, here in zip(removed, known) if not here]
            # New keys get a filter of their own, so no table is ever too small.
            room = max(len(added), 1)
            while added:
                fresh = CuckooFilter.empty(room)
                if fresh.insert(added):
                    found.append(fresh)
                    break
                room *= 2
            kept = [x.slots.tobytes() for x in found if x.slots.any()]
            shard = (rows if len(rows) else old)["shard"].iloc[0]
            return pd.DataFrame({"shard": np.full(len(kept), shard, "int32"), "slots": pd.Series(kept, dtype=object)})

        filters = changes.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInPandas(update, _FILTER_SCHEMA)
        return replace(new, filters=store(filters, "line_filters"))

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index after adding documents (``doc_id``, ``text``) that it does not hold yet."""
        added = self._long_lines(docs.where("doc_id is not null"))
        return self._changed(store(self.references.unionByName(added), "line_references"))

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """The index as if the documents in ``doc_ids`` had never been inserted."""
        left = self.references.join(doc_ids.select("doc_id"), "doc_id", "left_anti").select("key", "doc_id")
        return self._changed(store(left, "line_references"))

    def _suspects(self, docs: DataFrame, filter_bytes: int) -> DataFrame:
        """The long lines that may be repeated."""
        lines = self._long_lines(docs)
        size = self.filters.agg(F.sum(F.octet_length("slots"))).first()[0] or 0
        if size > filter_bytes:
            return lines
        shards, by_shard = self.shards, {}
        for row in self.filters.toLocalIterator():
            by_shard.setdefault(row["shard"], []).append(bytes(row["slots"]))
        shared = docs.sparkSession.sparkContext.broadcast(by_shard)

        @F.pandas_udf("boolean")
        def known(keys: pd.Series) -> pd.Series:
            keys = keys.map(bytes)
            shard = keys.map(zlib.crc32) % shards
            found = pd.Series(False, index=keys.index)
            for number, own in keys.groupby(shard):
                held = [CuckooFilter(np.frombuffer(x, "<u2").reshape(-1, _SLOTS)) for x in shared.value.get(number, [])]
                found[own.index] = reduce(np.logical_or, (x.contains(own) for x in held), np.zeros(len(own), bool))
            return found

        return lines.where(known("key"))

    def clean(self, docs: DataFrame, filter_bytes: int = 16 << 20) -> DataFrame:
        """``doc_id``, ``n_lines``, ``n_dropped`` and the ``kept`` text of each document.

        A null text counts as one empty line. Rows that share a ``doc_id`` are cleaned
        alike. ``filter_bytes`` bounds what is sent to every task.
        """
        dropped = (
            self._suspects(docs, filter_bytes)
            .join(self.repeated(), "key")
            .where(F.col("doc_id") != F.col("keeper"))
            .groupBy("doc_id")
            .agg(F.collect_list("key").alias("dropped"))
        )
        lines = docs.select("doc_id", "text").join(dropped, "doc_id", "left")
        all_lines = _lines(F.col("text"))

        def stays(line: Column) -> Column:
            return (F.char_length(F.trim(line, F.lit(SPACES))) < self.min_chars) | ~F.array_contains(
                F.col("dropped"), _digest(line)
            )

        kept = F.when(F.col("dropped").isNull(), all_lines).otherwise(F.filter(all_lines, stays))
        return lines.select("doc_id", F.size(all_lines).cast("long").alias("n_lines"), kept.alias("lines")).select(
            "doc_id",
            "n_lines",
            (F.col("n_lines") - F.size("lines")).alias("n_dropped"),
            F.array_join("lines", "\n").alias("kept"),
        )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the long lines that five or more documents share."""
    docs = documents(spark, tables_dir)
    cleaned = LineIndex.empty(spark).insert(docs).clean(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
