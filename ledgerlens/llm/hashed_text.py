"""Hashed text features and the labelled sample that text classifiers learn from."""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import text_bytes

# Weights are one array of this many numbers, whatever the corpus: 1 MB or less.
FEATURES = 1 << 18

# ASCII punctuation becomes white space, so that "word," and "word" are one.
_LETTERS_ONLY = bytes(32 if 33 <= b <= 47 or 58 <= b <= 64 or 91 <= b <= 96 or 123 <= b <= 126 else b for b in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHAPE = bytes(65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 97 if 97 <= b <= 122 or b >= 128 else b for b in range(256))


class Hashes(dict):
    """Numbers of words met before; emptied when it is full."""

    def __init__(self, number, max_words: int = 300_000):
        super().__init__()
        self.number = number
        self.max_words = max_words

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.max_words:
            self.clear()
        value = self[word] = self.number(word)
        return value


_words = Hashes(zlib.crc32)
_shapes = Hashes(lambda word: zlib.crc32(b"shape " + re.sub(rb"(.)\1+", rb"\1\1", word.translate(_SHAPE))))


def _numbers(words: list[bytes], hashes: Hashes) -> np.ndarray:
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def _slots(numbers: np.ndarray) -> np.ndarray:
    return ((numbers * _STEP) >> np.uint64(64 - 18)).astype(np.int64)


def gram_features(text: bytes) -> np.ndarray:
    """Distinct feature numbers of a text: words, neighbouring pairs, pairs with a gap of one."""
    h = _numbers(text.lower().translate(_LETTERS_ONLY).split(), _words)
    pairs = h[:-1] * _STEP + h[1:]
    skips = (h[:-2] ^ np.uint64(0x5BD1E995)) * _STEP + h[2:]
    return np.unique(_slots(np.concatenate([h, pairs, skips])))


def style_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text: shares of words, of word shapes and of repeats.

    A shape keeps punctuation and replaces letters and digits by their kind. The
    values have length 1, so long and short texts weigh alike.
    """
    words = text.split()
    if not words:
        return np.zeros(0, np.int64), np.zeros(0)
    shapes = _numbers(words, _shapes)
    h = _numbers(text.lower().translate(_LETTERS_ONLY).split(), _words)
    repeats = np.full(int((h[1:] == h[:-1]).sum()), 7, np.uint64)
    slots, counts = np.unique(_slots(np.concatenate([shapes, shapes, h, repeats])), return_counts=True)
    return slots, counts / np.sqrt((counts * counts).sum())


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled documents: ``doc_id``, ``label`` and the text's bytes.

    The rows with the smallest hash of their id are taken, so the sample is the
    same on every run. Rows without an id or label are left out.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where("doc_id is not null and label is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", text_bytes(F.col("text")).alias("text")).join(F.broadcast(chosen), "doc_id")
