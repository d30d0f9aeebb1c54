"""Byte-level BPE encoding and decoding with a lazily built transducer.

A text is cut by the tokenizer's split pattern and each piece is encoded alone.
Byte-pair merging has a property that replaces its repeated scans: a sequence of
tokens is the encoding of a piece exactly when every two neighbours are the
encoding of their own joined bytes. So for every prefix of a piece one token can
be last, and which one depends only on the tokens that are still unfinished there
and on what precedes each of them.

:class:`Transducer` is that machine. A state is the set of unfinished tokens with
their predecessors; reading a byte leads to the next state and names the last
token of the prefix. Which token ends where is certain once no older unfinished
token is alive, at most the longest token later; a piece's tokens are read off by
stepping back from its end. States and arcs are built when a text first needs
them, serve all later pieces, and are dropped when there are too many. Time is
linear in the length of a piece, however long it is.

Token ids are stored as packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import codecs
import math
import os
import struct
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import TEXTS, documents, free_name, send_in_batches

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def pack(ids: Iterable[int]) -> bytes:
    ids = tuple(ids)
    return struct.pack(f"<{len(ids)}I", *ids)


class Transducer:
    """Encodes the bytes of one piece; see the module's description.

    An unfinished token is a pair: its node in the trie of all tokens, and the
    token before it (None at the start of the piece).
    """

    _START = ((0, None),)

    def __init__(self, ranks: dict[bytes, int], max_states: int = 200_000):
        self.ranks = ranks
        self.max_states = max_states
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.children: dict[int, int] = {}
        self.complete: list[int | None] = [None]
        self.inner = {0}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self.inner.add(node)
                node = self.children.setdefault(node << 8 | byte, len(self.complete))
                if node == len(self.complete):
                    self.complete.append(None)
            self.complete[node] = rank
        self.edges: dict[int, tuple[list, list]] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.states: list[tuple] = []
        self.arcs: dict[int, tuple[int, int]] = {}
        self.numbers: dict[tuple, int] = {}
        self._number(self._START)

    def _edge_parts(self, token: int) -> tuple[list, list]:
        """How the token's first and last part grow as its bytes are merged.

        Each list holds (part, rank of the merge that absorbs it), oldest first.
        """
        if token not in self.edges:
            data = self.tokens[token]
            parts = [data[i : i + 1] for i in range(len(data))]
            first, last = [], []
            while len(parts) > 1:
                rank, i = min(
                    (self.ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                )
                if rank == math.inf:
                    break
                if i == 0:
                    first.append((parts[0], rank))
                if i == len(parts) - 2:
                    last.append((parts[-1], rank))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            # A token that merging never builds fits nowhere.
            whole = math.inf if len(parts) == 1 else -1
            self.edges[token] = ([*first, (parts[0], whole)], [*last, (parts[-1], whole)])
        return self.edges[token]

    def _fits(self, before: int | None, token: int) -> bool:
        """Whether merging the bytes of both tokens leaves them side by side.

        It does unless some merge across their border comes first, so the parts
        that meet at the border are followed as both tokens are built.
        """
        if before is None:
            return self._edge_parts(token)[0][-1][1] == math.inf
        fits = self.neighbours.get((before, token))
        if fits is None:
            left, right = self._edge_parts(before)[1], self._edge_parts(token)[0]
            i = j = 0
            fits = left[-1][1] == right[-1][1] == math.inf
            while fits:
                (a, a_absorbed), (b, b_absorbed) = left[i], right[j]
                across = self.ranks.get(a + b, math.inf)
                # Of equal ranks the leftmost pair merges first.
                if across < a_absorbed and across <= b_absorbed and across < math.inf:
                    fits = False
                elif a_absorbed == b_absorbed == math.inf:
                    break
                elif a_absorbed <= b_absorbed:
                    i += 1
                else:
                    j += 1
            if len(self.neighbours) > 2 * self.max_states:
                self.neighbours.clear()
            self.neighbours[before, token] = fits
        return fits

    def _number(self, state: tuple) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        return number

    def _arc(self, number: int, byte: int) -> tuple[int, int]:
        """Build the arc for a byte: the next state and the token that may end here."""
        state = self.states[number]
        if len(self.states) > self.max_states:
            for kept in (self.states, self.arcs, self.numbers):
                kept.clear()
            self._number(self._START)
            number = self._number(state)
        unfinished, last = [], None
        for node, before in state:
            node = self.children.get(node << 8 | byte)
            if node is None:
                continue
            token = self.complete[node]
            if last is None and token is not None and self._fits(before, token):
                last = token
            if node in self.inner:
                unfinished.append((node, before))
        arc = self.arcs[number << 8 | byte] = (self._number((*unfinished, (0, last))), last)
        return arc

    def encode(self, piece: bytes) -> bytes:
        """The packed token ids of a piece."""
        if piece in self.ranks:
            return pack([self.ranks[piece]])
        state, last, arcs = 0, [], self.arcs
        for byte in piece:
            state, token = arcs.get(state << 8 | byte) or self._arc(state, byte)
            last.append(token)
        ids, end = [], len(last)
        while end:
            token = last[end - 1]
            ids.append(token)
            end -= self.lengths[token]
        return pack(reversed(ids))


class Pieces(dict):
    """Packed ids by piece, for pieces met lately.

    When it is full, its entries are set aside; those met again return, and the others
    are dropped the next time. So frequent pieces stay, and memory has a bound.
    """

    def __init__(self, transducer: Transducer, max_pieces: int = 150_000):
        super().__init__()
        self.transducer = transducer
        self.max_pieces = max_pieces
        self.aside: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.aside.get(piece) or self.transducer.encode(piece.encode("utf-8", "replace"))
        if len(piece) <= 64:
            if len(self) >= self.max_pieces:
                self.aside = dict(self)
                self.clear()
            self[piece] = ids
        return ids


def decode_stream(chunks: Iterable[bytes]) -> Iterator[str]:
    """Text of byte chunks that may end inside a character.

    The incremental decoder holds back an unfinished character until its last
    byte arrives; bytes that are no UTF-8 become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        yield decoder.decode(chunk)
    yield decoder.decode(b"", final=True)


# One encoder for each rank table and Python worker; rank tables are few.
_ENCODERS: dict[tuple[int, int], Pieces] = {}


def encode_text(text: str, pieces: Pieces, find=regex.compile(SPLIT_PATTERN).findall) -> bytes:
    return b"".join(map(pieces.__getitem__, find(text)))


def decode_ids(ids: bytes, tokens: dict[int, bytes], at_once: int = 4096) -> str:
    numbers = struct.unpack(f"<{len(ids) // 4}I", ids)
    chunks = (b"".join(map(tokens.__getitem__, numbers[i : i + at_once])) for i in range(0, len(numbers), at_once))
    return "".join(decode_stream(chunks))


class ByteBpe:
    """A tokenizer whose rank table is sent to the executors once.

    The table has a fixed size (about 50,000 tokens), whatever the corpus.
    """

    def __init__(self, spark: SparkSession, rank_path: str):
        ranks = read_ranks(rank_path)
        shared = spark.sparkContext.broadcast(ranks)
        key = (len(ranks), hash(frozenset(ranks.items())))

        def encoder() -> Pieces:
            if key not in _ENCODERS:
                _ENCODERS[key] = Pieces(Transducer(shared.value))
            return _ENCODERS[key]

        @F.pandas_udf("binary")
        def encode(texts: pd.Series) -> pd.Series:
            pieces = encoder()
            return pd.Series([encode_text(text or "", pieces) for text in texts], dtype=object)

        @F.pandas_udf("string")
        def decode(ids: pd.Series) -> pd.Series:
            tokens = encoder().transducer.tokens
            return pd.Series([decode_ids(x or b"", tokens) for x in ids], dtype=object)

        @F.pandas_udf("token_ids binary, decoded string")
        def round_trip(texts: pd.Series) -> pd.DataFrame:
            pieces = encoder()
            ids = [encode_text(text or "", pieces) for text in texts]
            decoded = [decode_ids(x, pieces.transducer.tokens) for x in ids]
            return pd.DataFrame({"token_ids": pd.Series(ids, dtype=object), "decoded": pd.Series(decoded, dtype=object)})

        # Marked so that the planner computes ids once, however many columns use them.
        self._encode, self._decode, self._round_trip = encode.asNondeterministic(), decode, round_trip.asNondeterministic()

    def encode(self, text: Column) -> Column:
        """Packed token ids of a text; null and empty texts have none."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The text of packed token ids; null gives the empty text."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of ``token_ids`` and their text, ``decoded``.

        Each task then needs one Python worker with the tokenizer's tables, where
        :meth:`encode` followed by :meth:`decode` takes two.
        """
        return self._round_trip(text)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def tokenize(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """``docs`` plus ``token_ids`` (packed) and ``n_tokens``.

    Underscores are added to either name if ``docs`` has such a column.
    """
    send_in_batches(docs.sparkSession, TEXTS)
    bpe = ByteBpe(docs.sparkSession, rank_path or default_ranks())
    ids, count = free_name(docs, "token_ids"), free_name(docs, "n_tokens")
    encoded = docs.withColumn(ids, bpe.encode(F.col("text")))
    return encoded.withColumn(count, (F.octet_length(ids) / 4).cast("long"))


def token_digests(spark: SparkSession, tables_dir: str, rank_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests.

    ``decoded_sha256`` equals the digest of the text itself when the round trip is
    exact. Null texts count as empty.
    """
    bpe = ByteBpe(spark, rank_path or default_ranks())
    trips = documents(spark, tables_dir).select("doc_id", bpe.round_trip(F.col("text")).alias("trip"))
    return trips.select(
        "doc_id",
        (F.octet_length("trip.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("trip.token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("trip.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
