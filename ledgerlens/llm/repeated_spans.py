"""Removal of long word sequences that documents repeat, by De Bruijn compaction.

All windows of ``WINDOW`` words form a De Bruijn graph: a window is an edge between
the words without its last and without its first. Storing every edge would take many
times the size of the corpus, so the graph is compacted before it is built:

1. Each window is represented by its *anchor*, the k-mer of ``KMER`` words with the
   smallest hash in it. Neighbouring windows mostly share an anchor, and equal
   windows have equal anchors, so a whole path of edges hangs on one k-mer.
2. Counting anchors finds those that occur once. Paths through them cannot repeat and
   drop out; in ordinary text that is nearly everything.
3. The windows on the remaining paths are compared exactly, by a hash of all their
   words. Each keeps the coordinates of its source, the smallest document id.
4. Every word under a window that has an earlier source is removed. Overlapping and
   neighbouring windows thereby join into spans of any length.

Grouping always starts inside each task, so a passage that a third of all documents
share reaches the shuffle as one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents, text_bytes

WINDOW = 20
KMER = 6
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _rolled(numbers: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` numbers."""
    count = max(0, len(numbers) - length + 1)
    out = np.zeros(count, np.uint64)
    for i in range(length):
        out = (out ^ numbers[i : i + count]) * _STEP
        out ^= out >> np.uint64(29)
    return out


def windows(words: list[bytes], length: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every window of a text, its anchor and where the anchor starts."""
    if len(words) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    numbers = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    kmers = _rolled(numbers, KMER)
    places = np.lib.stride_tricks.sliding_window_view(kmers, length - KMER + 1).argmin(axis=1)
    places += np.arange(len(places))
    return _rolled(numbers, length).view(np.int64), kmers[places].view(np.int64), places


def _candidates(text: bytes, single: np.ndarray | None, length: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """A text's words and the hashes and starts of its windows whose anchor is not single."""
    words = text.split()
    hashes, anchors, _ = windows(words, length)
    if single is not None and len(single):
        starts = np.flatnonzero(~np.isin(anchors, single))
    else:
        starts = np.arange(len(hashes))
    return words, hashes[starts], starts


def _count_anchors(length: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                some, found = batch.iloc[start : start + 1000], []
                for text in some["text"]:
                    _, anchors, places = windows(text.split(), length)
                    # Neighbouring windows share one occurrence of their anchor.
                    own = anchors[np.flatnonzero(np.diff(places, prepend=-1))]
                    found.append(np.unique(own, return_counts=True))
                sizes = [len(kmers) for kmers, _ in found]
                yield pd.DataFrame(
                    {
                        "anchor": np.concatenate([kmers for kmers, _ in found]),
                        "doc_id": np.repeat(some["doc_id"].to_numpy(), sizes),
                        "n": np.concatenate([counts for _, counts in found]),
                    }
                )

    return count


def _list_windows(length: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                some = batch.iloc[start : start + 1000]
                found = [np.unique(_candidates(t, s, length)[1]) for t, s in zip(some["text"], some["single"])]
                ids = np.repeat(some["doc_id"].to_numpy(), [len(x) for x in found])
                yield pd.DataFrame({"window": np.concatenate(found), "doc_id": ids})

    return find


def remove_repeats(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words of each document.

    A word goes if some window over it, ``length`` words of the same document, also
    starts earlier: in a document with a smaller id, or before in the same one. Windows
    are judged on the input, so every passage stays where it is first. Kept words are
    joined by one space. Null and short texts lose nothing, nor do rows without a
    ``doc_id``; rows that share a ``doc_id`` do not count as repeats of each other.
    """
    if length <= KMER:
        raise ValueError(f"windows must be longer than {KMER} words")
    # A row without an id counts as an empty text wherever texts are compared.
    texts = docs.select("doc_id", text_bytes(F.col("text")).alias("text"))
    compared = F.when(F.col("doc_id").isNotNull(), F.col("text")).otherwise(F.lit(b"")).alias("text")
    number = F.coalesce("doc_id", F.lit(0)).alias("doc_id")
    # An anchor seen once belongs to the only document that holds it.
    single = (
        texts.select(number, compared).mapInPandas(_count_anchors(length), "anchor long, doc_id long, n long")
        .groupBy("anchor")
        .agg(F.sum("n").alias("n"), F.max("doc_id").alias("doc_id"))
        .where("n = 1")
        .groupBy("doc_id")
        .agg(F.collect_list("anchor").alias("single"))
    )
    # Both joins read the texts dealt out by id, which Spark shuffles once.
    marked = texts.join(single, "doc_id", "left")
    sources = (
        marked.select(number, compared, "single")
        .mapInPandas(_list_windows(length), "window long, doc_id long")
        .groupBy("window")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_list("window").alias("first"))
    )

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, single, first, named in zip(batch["text"], batch["single"], batch["first"], batch["named"]):
                words, hashes, starts = _candidates(text, single, length)
                removed = np.zeros(len(words) + 1, np.int64)
                if len(hashes) and named:
                    earlier = np.ones(len(hashes), bool)
                    earlier[np.unique(hashes, return_index=True)[1]] = False
                    earlier |= ~np.isin(hashes, first) if first is not None else True
                    np.add.at(removed, starts[earlier], 1)
                    np.add.at(removed, starts[earlier] + length, -1)
                stays = np.cumsum(removed)[: len(words)] == 0
                kept = b" ".join(word for word, here in zip(words, stays) if here)
                out.append((len(words), int(len(words) - stays.sum()), kept))
            frame = pd.DataFrame(out, columns=["n_words", "n_removed", "kept"], index=batch.index)
            frame.insert(0, "doc_id", batch["doc_id"].astype("Int64").where(batch["named"]))
            yield frame

    return (
        marked.join(sources, "doc_id", "left")
        .select(number, "text", "single", "first", F.col("doc_id").isNotNull().alias("named"))
        .mapInPandas(keep, "doc_id long, n_words long, n_removed long, kept binary")
        .withColumn("kept", F.col("kept").cast("string"))
    )


def without_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 20 words or more that start earlier elsewhere."""
    kept = remove_repeats(documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
