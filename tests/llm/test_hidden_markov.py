"""The hidden Markov language model against plain sums over small made-up texts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import hidden_markov

SCHEMA = "doc_id long, text string, count long, word string"


def small_chain(states=3, classes=5):
    rng = np.random.default_rng(4)
    return hidden_markov.Chain(rng.dirichlet(np.ones(states)), rng.dirichlet(np.ones(states), states), rng.dirichlet(np.ones(classes), states))


def plain_counts(chain, text):
    """Forward and backward recursion over one text, every step in memory."""
    forward, scales = [], []
    for t, c in enumerate(text):
        now = (forward[-1] @ chain.move if t else chain.start) * chain.emit[:, c]
        scales.append(now.sum())
        forward.append(now / now.sum())
    behind, moves, emit = np.ones(len(chain.start)), np.zeros_like(chain.move), np.zeros_like(chain.emit)
    for t in range(len(text) - 1, -1, -1):
        emit[:, text[t]] += forward[t] * behind
        start = forward[t] * behind
        if t:
            back = chain.emit[:, text[t]] * behind / scales[t]
            moves += np.outer(forward[t - 1], back) * chain.move
            behind = chain.move @ back
    return start, moves, emit, np.log10(scales).sum()


@pytest.mark.parametrize("lengths", [[1], [8], [9, 3], [70, 16, 15, 1, 1, 9]])
def test_counts_carry_over_parts(lengths, monkeypatch):
    monkeypatch.setattr(hidden_markov, "_PART", 8)
    monkeypatch.setattr(hidden_markov, "_ABREAST", 30)
    chain, rng = small_chain(), np.random.default_rng(5)
    texts = [rng.integers(0, 5, n) for n in lengths]
    single = [plain_counts(chain, text) for text in texts]
    found = chain.expected_counts(texts)
    for have, want in zip((found.start, found.move, found.emit), zip(*(x[:3] for x in single))):
        np.testing.assert_allclose(have, sum(want), rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose(chain.log10_likelihood(texts), [x[3] for x in single], rtol=1e-9)


def test_a_very_long_text_among_short_ones():
    chain, rng = small_chain(), np.random.default_rng(6)
    texts = [rng.integers(0, 5, n).astype("<u2") for n in [1_000_000] + [5] * 2000]
    assert np.isfinite(chain.log10_likelihood(texts)).all()
    assert abs(chain.expected_counts(texts).emit.sum() - 1_010_000) < 1e-3


def test_base_scores_of_odd_rows(spark):
    # Made-up texts: repeated and missing ids, no text, and text without spaces.
    rng = np.random.default_rng(7)
    texts = [" ".join(rng.choice(["a", "B", "cc", "dog", "élan"], 12)) for _ in range(40)]
    rows = [(i, text) for i, text in enumerate(texts)]
    rows += [(3, "only here"), (3, "only here"), (None, "no id"), (None, None), (50, ""), (51, "x" * 300_000), (52, "x" * 300_000 + " dog")]
    docs = spark.createDataFrame([(i, text, 1, "w") for i, text in rows], SCHEMA)

    def tokens(text):
        return "".join(c.lower() if c.isascii() else c for c in text or "").split() + [None]

    held_out = [i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows]
    counts = Counter(w for (_, text), out in zip(rows, held_out) if not out for w in tokens(text))
    total = sum(counts.values())
    scale = total + 0.5 * (len(counts) + 1)
    wanted = sorted(
        (-1 if i is None else i, out, len(tokens(text)), sum(w in counts for w in tokens(text)), round(sum(math.log10((counts[w] + 0.5) / scale) for w in tokens(text)), 6))
        for (i, text), out in zip(rows, held_out)
    )
    found = hidden_markov.likelihoods(docs, states=2).collect()
    assert wanted == sorted((-1 if r.doc_id is None else r.doc_id, r.held_out, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found)
    assert {r.train_tokens for r in found} == {total}
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)
    # Rows that are equal have equal scores.
    assert len({round(r.score, 9) for r in found if r.doc_id == 3 and r.n_tokens == 3}) == 1


def test_rare_words_come_from_the_counts(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "FREQUENT_WORDS", 2)
    docs = spark.createDataFrame([(i, "a a a b c", 1, "w") for i in range(10)], SCHEMA)
    held_out = sum(zlib.crc32(str(i).encode()) % 5 == 1 for i in range(10))
    n = 10 - held_out
    scale = 6 * n + 0.5 * 5
    wanted = 3 * math.log10((3 * n + 0.5) / scale) + 3 * math.log10((n + 0.5) / scale)
    assert all(abs(r.base_score - wanted) < 1e-9 and r.n_known == 6 for r in hidden_markov.likelihoods(docs).collect())


def test_no_rows(spark):
    assert hidden_markov.likelihoods(spark.createDataFrame([], SCHEMA)).count() == 0
