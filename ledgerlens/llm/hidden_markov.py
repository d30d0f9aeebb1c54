"""A hidden Markov language model whose likelihood is a true probability.

Words have no bound, so the model works in two steps. Every word belongs to one of
a fixed number of classes: each of the most frequent words is a class of its own,
the others are put together by their last three bytes. The hidden Markov chain
emits classes, and a class emits its words in proportion to their corpus counts:

    P(text) = P(classes by the chain) * product of P(word) / P(class of the word)

with P(word) and P(class) from the counts of all training documents.

1. Words of all training documents are counted, first in each task, then by a
   shuffle. Counting is exact.
2. A pass over the texts stores each one's class numbers (two bytes a token). The
   most frequent words are known to every task; the rest are joined with the counts.
3. Baum-Welch: each round, tasks run the forward and backward recursions over their
   part of the training documents and return expected counts, which Spark adds up.
   The first guess comes from a bounded sample; all later rounds read everything.
   Both recursions run through whole texts. Long ones are worked on in parts of
   ``_PART`` tokens side by side: the product of a part's steps is a small matrix, and
   the chain of these tells each part what comes before and after it.
4. The scaled forward recursion gives the exact likelihood of every whole text.

The model has ``states * (states + classes)`` numbers, whatever the corpus. Words of more
than ``LONG_WORD`` bytes, as in text without spaces, are known by a 128-bit digest, which
bounds the size of every table of words.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import NUMBERS, TEXTS, documents, fold, send_in_batches, store, text_bytes

# Words every task knows; a bounded table of some MB.
FREQUENT_WORDS = 100_000
# Classes: the end of a text, frequent words, and groups of the other words.
OWN_CLASSES = 4096
GROUPS = 4096
CLASSES = 1 + OWN_CLASSES + GROUPS
# No word holds white space, so this stands for the end of a text.
END = b"\n"
# Counters are passed on when they hold this many words.
_COUNTER_WORDS = 400_000
# Longer words are replaced by a digest.
LONG_WORD = 64
# Tokens in a part of a long text, and in all parts that go through the recursions at once.
_PART = 1024
_ABREAST = 1 << 19


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words; long ones as a digest that no word equals, with their last three bytes."""
    words = text.lower().split()
    if words and len(max(words, key=len)) > LONG_WORD:
        return [w if len(w) <= LONG_WORD else END + xxhash.xxh128_digest(w) + w[-3:] for w in words]
    return words


def _group(word: bytes) -> int:
    return 1 + OWN_CLASSES + zlib.crc32(word[-3:]) % GROUPS


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``count`` over the lower-cased ``text`` bytes, with one end for each text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter: Counter = Counter()

        def rows() -> pd.DataFrame:
            out = pd.DataFrame({"word": list(counter.keys()), "count": list(counter.values())})
            counter.clear()
            return out

        for batch in batches:
            for text in batch["text"]:
                counter.update(words_of(text))
                counter[END] += 1
                if len(counter) > _COUNTER_WORDS:
                    yield rows()
        yield rows()

    return texts.select("text").mapInPandas(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


@dataclass
class Parts:
    """Parts of texts: their classes, the text each is from, and the states around them."""

    classes: list[np.ndarray]
    text: np.ndarray
    # Chances of the first state, given the text before.
    before: np.ndarray
    # Chance of the text that follows, up to a factor, by the state it starts in.
    after: np.ndarray


@dataclass
class Chain:
    """Start, transition and emission probabilities of the hidden states."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def guess(cls, states: int, mass: np.ndarray, seed: int) -> Chain:
        """States that mostly stay, each with its own random tilt of the class frequencies."""
        tilt = np.exp(np.random.default_rng(seed).normal(0.0, 1.0, (states, len(mass)))) * mass
        move = np.full((states, states), 0.05 / max(states - 1, 1))
        np.fill_diagonal(move, 0.95 if states > 1 else 1.0)
        return cls(np.full(states, 1 / states), move, tilt / tilt.sum(axis=1, keepdims=True))

    def _parts(self, texts: list[np.ndarray]) -> Parts:
        """The texts in parts, each with what the rest of its text says about its first and last state."""
        cut = [[text[i : i + _PART] for i in range(0, len(text), _PART)] for text in texts]
        numbers = np.array([len(parts) for parts in cut])
        parts = [part for of_text in cut for part in of_text]
        before, after = np.tile(self.start, (len(parts), 1)), np.ones((len(parts), len(self.start)))
        first = np.cumsum(numbers) - numbers
        places = np.flatnonzero(np.repeat(numbers > 1, numbers))
        steps = dict(zip(places, self._products([parts[i] for i in places])))
        for start, end in zip(first[numbers > 1], (first + numbers)[numbers > 1]):
            for i in range(start + 1, end):
                state = before[i - 1] @ steps[i - 1]
                before[i] = state / state.sum()
            for i in range(end - 1, start, -1):
                state = steps[i] @ after[i]
                after[i - 1] = state / state.sum()
        return Parts(parts, np.repeat(np.arange(len(texts)), numbers), before, after)

    def _products(self, parts: list[np.ndarray]) -> np.ndarray:
        """For each part, up to a factor, the chance of its classes and of the next state, given its first state."""
        out = np.tile(np.eye(len(self.start)), (len(parts), 1, 1))
        emit = np.ascontiguousarray(self.emit.T)
        for some in _abreast(parts):
            order, classes, starts, alive = _side_by_side([parts[i] for i in some])
            steps = out[some[order]]
            for t, n in enumerate(alive):
                now = steps[:n] * emit[classes[starts[:n] + t]][:, None]
                steps[:n] = (now / now.sum(axis=(1, 2), keepdims=True)) @ self.move
            out[some[order]] = steps
        return out

    def log10_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of each sequence of classes, by the scaled forward recursion."""
        cut = self._parts(texts)
        total = np.zeros(len(cut.classes))
        emit = np.ascontiguousarray(self.emit.T)
        for some in _abreast(cut.classes):
            order, classes, starts, alive = _side_by_side([cut.classes[i] for i in some])
            some = some[order]
            ahead = cut.before[some]
            for t, n in enumerate(alive):
                now = ahead[:n] * emit[classes[starts[:n] + t]]
                scale = now.sum(axis=1)
                total[some[:n]] += np.log10(scale)
                ahead = (now / scale[:, None]) @ self.move
        return np.bincount(cut.text, total, len(texts))

    def expected_counts(self, texts: list[np.ndarray]) -> Chain:
        """Expected starts, moves and emissions over the texts (forward and backward recursion)."""
        states = len(self.start)
        cut = self._parts(texts)
        opens = np.diff(cut.text, prepend=-1) > 0
        goes_on = np.diff(cut.text, append=len(texts)) == 0
        emit = np.ascontiguousarray(self.emit.T)
        begins, moves, emissions = np.zeros(states), np.zeros((states, states)), np.zeros(self.emit.shape)
        for some in _abreast(cut.classes):
            order, classes, starts, alive = _side_by_side([cut.classes[i] for i in some])
            some = some[order]
            forward, scales, ahead = [], [], cut.before[some]
            for t, n in enumerate(alive):
                now = ahead[:n] * emit[classes[starts[:n] + t]]
                scales.append(now.sum(axis=1, keepdims=True))
                forward.append(now / scales[-1])
                ahead = forward[-1] @ self.move
            behind, seen, places = np.zeros((0, states)), [], []
            for t in range(len(alive) - 1, -1, -1):
                n = alive[t]
                # Parts that end here learn what follows, and count the move to it.
                ending = some[len(behind) : n]
                last, after = forward[t][len(behind) :], cut.after[ending]
                chance = after @ self.move.T
                total = (last * chance).sum(axis=1, keepdims=True)
                moves += (last / total * goes_on[ending, None]).T @ after
                behind = np.concatenate([behind, chance / total])
                seen.append(forward[t] * behind)
                places.append(classes[starts[:n] + t])
                if t:
                    back = emit[places[-1]] * behind / scales[t]
                    moves += forward[t - 1][:n].T @ back
                    behind = back @ self.move.T
            begins += seen[-1][opens[some]].sum(axis=0)
            weights, places = np.concatenate(seen), np.concatenate(places)
            for k in range(states):
                emissions[k] += np.bincount(places, weights[:, k], emissions.shape[1])
        return Chain(begins, moves * self.move, emissions)

    def flat(self) -> np.ndarray:
        return np.concatenate([self.start, self.move.ravel(), self.emit.ravel()])

    def plus(self, other: Chain) -> Chain:
        return Chain(self.start + other.start, self.move + other.move, self.emit + other.emit)

    def fitted(self, mass: np.ndarray) -> Chain:
        """Probabilities from expected counts; the class frequencies smooth the emissions."""
        start, move = self.start + 0.1, self.move + 0.1
        emit = self.emit + mass * 100.0
        return Chain(
            start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True)
        )


def _side_by_side(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The order of the texts, longest first; all their classes in a row; where each starts; texts alive by step."""
    lengths = np.array([len(x) for x in texts])
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    return order, np.concatenate([texts[i] for i in order]), np.cumsum(lengths) - lengths, alive


def _abreast(parts: list[np.ndarray]) -> list[np.ndarray]:
    """Places of parts of about the same length, ``_ABREAST`` tokens or little more together."""
    if not parts:
        return []
    lengths = np.array([len(x) for x in parts])
    order = np.argsort(lengths, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(np.cumsum(lengths[order]) // _ABREAST)) + 1)


def _classes(rows: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u2") for x in rows]


class HiddenMarkovModel:
    """Word counts, classes and the chain; see the module's description."""

    def __init__(self, counts: DataFrame, states: int):
        self.counts = counts
        self.states = states
        totals = counts.agg(F.sum("count").alias("n"), F.count("word").alias("v")).first()
        self.tokens = totals["n"] or 0
        self.scale = self.tokens + 0.5 * (totals["v"] + 1)
        top = counts.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).toPandas()
        self.frequent = {bytes(word): int(count) for word, count in zip(top["word"], top["count"])}
        own = [word for word in self.frequent if word != END][:OWN_CLASSES]
        self.own = {END: 0} | {word: 1 + i for i, word in enumerate(own)}
        self.mass = self._class_mass()
        self.chain = Chain.guess(states, self.mass / self.mass.sum(), seed=0)

    def word_log10(self, count: int) -> float:
        return math.log10((count + 0.5) / self.scale)

    def _class_mass(self) -> np.ndarray:
        """The probability of each class: its words, and for a group one unknown word."""
        mass = np.full(CLASSES, 0.5 / self.scale)
        for word, number in self.own.items():
            mass[number] = (self.frequent.get(word, 0) + 0.5) / self.scale
        group = F.crc32(F.substring("word", -3, 3)) % GROUPS
        sums = self.counts.groupBy(group.alias("g")).agg((F.sum("count") + 0.5 * F.count("word")).alias("sum"))
        for row in sums.toLocalIterator():
            mass[1 + OWN_CLASSES + row["g"]] += row["sum"] / self.scale
        # Words with a class of their own were summed with their group.
        for word in self.own:
            if word in self.frequent:
                mass[_group(word)] -= (self.frequent[word] + 0.5) / self.scale
        return np.maximum(mass, 0.5 / self.scale)

    def encode(self, texts: DataFrame, keep: list[str]) -> DataFrame:
        """The columns ``keep`` plus token counts, class numbers and word probabilities.

        ``rare`` holds the words that tasks do not know; their probabilities come
        from a join with the counts. ``text_row`` numbers the rows. It holds once the
        result is stored, which :meth:`train` and :meth:`score` expect.
        """
        frequent, own = self.frequent, self.own
        table = {word: (own.get(word) or _group(word), self.word_log10(count)) for word, count in frequent.items()}
        table[END] = (0, self.word_log10(frequent.get(END, 0)))
        shared = texts.sparkSession.sparkContext.broadcast((table, END in frequent))

        def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known, end_known = shared.value
            for batch in batches:
                out = []
                for text in batch["text"]:
                    words = words_of(text)
                    words.append(END)
                    found = list(map(known.get, words))
                    rare = [word for word, entry in zip(words, found) if entry is None]
                    entries = [entry or (_group(word), 0.0) for word, entry in zip(words, found)] if rare else found
                    classes, logs = zip(*entries)
                    number_known = len(words) - len(rare) - (not end_known)
                    out.append((len(words), number_known, math.fsum(logs), np.array(classes, "<u2").tobytes(), rare))
                columns = ["n_tokens", "frequent_known", "frequent_log10", "classes", "rare"]
                yield pd.concat([batch[keep], pd.DataFrame(out, columns=columns, index=batch.index)], axis=1)

        own_types = ", ".join(f"`{name}` {kind}" for name, kind in texts.select(keep).dtypes)
        added = "n_tokens long, frequent_known long, frequent_log10 double, classes binary, rare array<binary>"
        encoded = texts.select(*keep, "text").mapInPandas(encode, f"{own_types}, {added}")
        return encoded.withColumn("text_row", F.monotonically_increasing_id())

    def train(self, encoded: DataFrame, rounds: int = 3, sample: int = 2000, sample_rounds: int = 12) -> None:
        """Baum-Welch over all rows of ``encoded``, from a guess fitted to about ``sample`` different texts.

        A hash of the text draws the sample, so it does not depend on the order of rows.
        """
        mass = self.mass / self.mass.sum()

        def first_guess(chain: Chain):
            def fit(rows: pd.DataFrame) -> pd.DataFrame:
                texts = _classes(sorted(rows["classes"]))
                fitted = chain
                for _ in range(sample_rounds):
                    fitted = fitted.expected_counts(texts).fitted(mass)
                return pd.DataFrame({"numbers": [fitted.flat()]})

            return fit

        classes = encoded.select("classes")
        drawn = F.pmod(F.xxhash64("classes"), F.lit(max(classes.count(), 1))) < sample
        few = classes.where(drawn).distinct().groupBy().applyInPandas(first_guess(self.chain), "numbers array<double>")
        for row in few.collect():
            self.chain = self._chain(np.array(row["numbers"]))
        for _ in range(rounds):
            shared = encoded.sparkSession.sparkContext.broadcast(self.chain)

            def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                total = None
                for batch in batches:
                    if len(batch):
                        found = shared.value.expected_counts(_classes(batch["classes"]))
                        total = found if total is None else total.plus(found)
                if total is not None:
                    numbers = total.flat()
                    used = np.flatnonzero(numbers)
                    yield pd.DataFrame({"place": used, "value": numbers[used]})

            sums = classes.mapInPandas(expect, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
            found = sums.toPandas()
            if len(found):
                numbers = np.zeros(self.states * (1 + self.states + CLASSES))
                numbers[found["place"].to_numpy()] = found["value"]
                self.chain = self._chain(numbers).fitted(mass)

    def _chain(self, numbers: np.ndarray) -> Chain:
        k = self.states
        return Chain(numbers[:k], numbers[k : k + k * k].reshape(k, k), numbers[k + k * k :].reshape(k, CLASSES))

    def score(self, encoded: DataFrame) -> DataFrame:
        """``encoded`` with ``base_score``, ``n_known`` and the model's ``score``."""
        scale = F.lit(float(self.scale))
        words = encoded.select("text_row", F.explode("rare").alias("word"))
        count = F.coalesce("count", F.lit(0))
        rare = (
            words.join(self.counts, "word", "left")
            .groupBy("text_row")
            .agg(
                F.sum(F.log10((count + 0.5) / scale)).alias("rare_log10"),
                F.sum((count > 0).cast("long")).alias("rare_known"),
            )
        )
        shared = encoded.sparkSession.sparkContext.broadcast((self.chain, np.log10(self.mass)))

        @F.pandas_udf("double")
        def chain_log10(rows: pd.Series) -> pd.Series:
            chain, mass = shared.value
            texts = _classes(rows)
            return pd.Series(chain.log10_likelihood(texts) - [mass[text].sum() for text in texts])

        scored = encoded.drop("rare").withColumn("chain_log10", chain_log10("classes")).drop("classes")
        base = F.col("frequent_log10") + F.coalesce("rare_log10", F.lit(0.0))
        return (
            scored.join(rare, "text_row", "left")
            .withColumn("n_known", F.col("frequent_known") + F.coalesce("rare_known", F.lit(0)))
            .withColumn("base_score", base)
            .withColumn("score", base + F.col("chain_log10"))
        )


def likelihoods(docs: DataFrame, states: int = 8) -> DataFrame:
    """The log10 probability of every row of ``docs`` under a model of four fifths of them.

    Null and empty texts are a single end. ``base_score`` is the same text's score
    when words are drawn one by one from the smoothed counts. Rows are scored one by
    one, whether or not they share a ``doc_id``; those without one are learned from.
    Without rows there is no result.
    """
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 1, F.lit(False))
    texts = docs.select("doc_id", held_out.alias("held_out"), text_bytes(F.col("text")).alias("text"))
    send_in_batches(docs.sparkSession, TEXTS)
    model = HiddenMarkovModel(store(count_words(texts.where(~F.col("held_out"))), "word_counts"), states)
    encoded = store(model.encode(texts, ["doc_id", "held_out"]), "word_classes")
    send_in_batches(docs.sparkSession, NUMBERS)
    model.train(encoded.where(~F.col("held_out")))
    return model.score(encoded).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a language model trained on the others."""
    return likelihoods(documents(spark, tables_dir))
