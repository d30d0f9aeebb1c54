"""Runs of repeated words inside a text: loops of a crawler, a form or a model.

A run is a stretch of words that repeats with some period: words that far apart are
equal. It is at least twice as long as its smallest period, and at least twelve words.
Runs are found by seeds and extension, on the diagonals of a text compared with itself:

1. At lag ``q`` a run matches itself over at least ``max(12 - q, q)`` words. Lags are put
   into classes, and a class is searched with word k-grams of the length that all its
   runs are sure to match. Longer k-grams are pairs of shorter ones, so words that never
   repeat leave the search at once.
2. A k-gram seeds the lag to its next occurrence in the same text, no nearer than the
   class begins. Lags of a class differ by less than half of the k-gram, and then every
   run has a position whose next occurrence is exactly one period away: were each one
   nearer, the whole run would have a smaller period.
3. A seed is extended both ways while the words match. How far each lag is covered is kept,
   and seeds inside the covered part are passed over, so a run is extended once.

Many texts are searched together, with arrays over all their words. Memory follows the
bytes of one batch, or of the longest text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 12
BATCH_BYTES = 1 << 20


def _repeated(keys: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Numbers for the keys that occur more than once, by place; -1 everywhere else."""
    _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
    grams = np.full(size, -1, dtype=np.int64)
    again = count[number] > 1
    grams[places[again]] = number[again]
    return grams


def _lengthen(grams: np.ndarray, by: int) -> np.ndarray:
    """Numbers of the grams ``by`` words longer; ``by`` is at most the present length."""
    if by == 0:
        return grams
    first, second = grams[:-by], grams[by:]
    places = np.flatnonzero((first >= 0) & (second >= 0))
    return _repeated(first[places] * len(grams) + second[places], places, len(grams))


def _seeds(grams: np.ndarray, lowest: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags at which a gram occurs next, for lags from ``lowest`` up to ``end``."""
    places = np.flatnonzero(grams >= 0)
    keys = grams[places] * (2 * len(grams)) + places
    keys.sort()
    following = np.searchsorted(keys, keys + lowest)
    found = following < len(keys)
    lags = keys[following[found]] - keys[found]
    # A key of another gram is at least the length of all words away.
    near = lags < end
    return keys[found][near] % (2 * len(grams)), lags[near]


def _matching(words: np.ndarray, place: int, lag: int) -> tuple[int, int]:
    """The stretch around ``place`` in which each word equals the one ``lag`` later."""
    start, end, step = place, place, 16
    while True:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + lag : start + lag])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, step * 2
        if low == 0:
            break
    step = 16
    while True:
        high = min(len(words) - lag, end + step)
        differ = np.flatnonzero(words[end:high] != words[end + lag : high + lag])
        if len(differ):
            return start, end + int(differ[0])
        end, step = high, step * 2
        if high == len(words) - lag:
            return start, end


def _has_smaller_period(block: np.ndarray) -> bool:
    """Whether a block of words is itself a shorter one repeated."""
    n = len(block)
    return any(n % p == 0 and np.array_equal(block[p:], block[:-p]) for p in range(1, n // 2 + 1) if n % p == 0)


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), in order, in an array of word numbers.

    Texts are separated by numbers below 0, each used once. ``longest`` is the number
    of words of the longest text.
    """
    places = np.flatnonzero(words >= 0)
    grams, length = _repeated(words[places], places, len(words)), 1
    runs, lowest = set(), 1
    while 2 * lowest <= longest:
        needed = max(MIN_LENGTH // 2, lowest)
        while length < needed:
            by = min(length, needed - length)
            grams, length = _lengthen(grams, by), length + by
        end = lowest + max(1, (lowest + 1) // 2 if lowest >= MIN_LENGTH // 2 else 1)
        starts, lags = _seeds(grams, lowest, end)
        order = np.lexsort((starts, lags))
        starts, lags = starts[order], lags[order]
        # A seed next to one of the same lag lies in the same stretch.
        fresh = np.ones(len(starts), dtype=bool)
        fresh[1:] = (lags[1:] != lags[:-1]) | (starts[1:] != starts[:-1] + 1)
        covered: dict[int, int] = {}
        for place, lag in zip(starts[fresh].tolist(), lags[fresh].tolist()):
            if place < covered.get(lag, 0):
                continue
            start, stop = _matching(words, place, lag)
            covered[lag] = stop
            size = stop - start + lag
            if size >= max(MIN_LENGTH, 2 * lag) and not _has_smaller_period(words[start : start + lag]):
                runs.add((start, size, lag))
        if not (grams >= 0).any():
            break
        lowest = end
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _describe(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Per text its runs and the text without repetitions."""
    split = [text.split() for text in texts]
    sizes = np.array([len(words) + 1 for words in split])
    ends = np.cumsum(sizes)
    numbers: dict[bytes, int] = {}
    coded = np.empty(ends[-1], dtype=np.int64)
    for i, (words, end) in enumerate(zip(split, ends.tolist())):
        # The same word in two texts has two numbers, so texts never match each other.
        numbers.clear()
        first = end - len(words) - 1
        coded[first : end - 1] = [numbers.setdefault(word, first + len(numbers)) for word in words]
        coded[end - 1] = -1 - i
    by_text: dict[int, list] = {}
    for start, length, period in find_runs(coded, int(sizes.max()) - 1):
        text = int(np.searchsorted(ends, start, side="right"))
        by_text.setdefault(text, []).append((start - int(ends[text] - sizes[text]), length, period))
    for i, words in enumerate(split):
        runs = by_text.get(i, [])
        if runs:
            change = np.zeros(len(words) + 1, dtype=np.int64)
            for start, length, period in runs:
                change[start + period] += 1
                change[start + length] -= 1
            words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
        yield runs, b" ".join(words)


def _batches(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of record batches whose texts together have about ``BATCH_BYTES``."""
    for record in records:
        texts = record.column("text")
        sizes = np.cumsum(np.diff(np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)))
        start = 0
        while start < len(texts):
            reached = (sizes[start - 1] if start else 0) + BATCH_BYTES
            end = max(start + 1, int(np.searchsorted(sizes, reached, side="right")))
            yield record.slice(start, end - start)
            start = end


def _search(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for record in _batches(records):
        runs, collapsed = zip(*_describe([text or b"" for text in record.column("text").to_pylist()]))
        named = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
        kept = [record.column(i) for i in range(record.num_columns - 1)]
        names = record.schema.names[:-1] + ["runs", "collapsed"]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(named, run), pa.array(collapsed, pa.binary())], names=names)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row of ``docs``.

    ``runs`` is an array of start (a word number), length and period, by start and then
    period. ``collapsed`` is the text with one space between words and only the first
    period of every run; words are separated by ASCII white space. Reads ``doc_id`` and
    ``text``; each row stands for itself, so repeated and null ids need no care. Null,
    empty and blank texts have no words and no runs.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _search, f"doc_id {doc_id}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary"
    )
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of runs of equal length, the first counts, then the one with the smallest period.
    """
    # Arrays of structs compare field by field, so the least one is the longest run.
    ranked = F.transform(
        "runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("start"), r["period"].alias("period"))
    )
    found = periodic_runs(docs).withColumn("longest", F.array_min(ranked))
    length, period = -F.col("longest.n"), F.col("longest.period")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
