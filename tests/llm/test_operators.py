"""Text operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
import tiktoken

from ledgerlens.llm import bpe, exact_dedup, hidden_markov, line_dedup, mixing, nearest_vectors, ngram_join, repeated_spans
from ledgerlens.llm.toxicity import ToxicityModel

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll larch mesa north ochre pine".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 60)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a shared line and passage, and null, empty, blank, short and long texts."""
    base, line, passage = _text(1, 200), "A line that many of these documents carry, word for word", _text(2, 30)
    texts = [base, base, base.replace(" ", "\n"), base + " tail one two", None, "", " \t", "one", "One two", _text(3, 9000)]
    texts += [f"{_text(10 + i, 40)}\n  {line.upper() if i % 2 else line}\t\n{passage} {_text(30 + i, 25)}" for i in range(8)]
    texts += ["again " * 60, "naïve \U0001f600 text\x00 end"]
    return [(i, text, None if i % 5 == 0 else "en", f"s{i % 3}" if i else None, None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, empty):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault("".join((text or "").split()) if text != rows[-1][1] else text, []).append((-len(text or ""), doc_id))
    found = {r["doc_id"]: r for r in exact_dedup.duplicate_groups(docs, fan_in=2).collect()}
    for members in groups.values():
        for _, doc_id in members:
            assert found[doc_id]["keep_id"] == min(members)[1]
            assert found[doc_id]["group_size"] == len(members)
    assert exact_dedup.drop_duplicates(docs).count() == len(groups)
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_encoding_equals_tiktoken_and_decodes(docs, rows):
    ranks = bpe.read_ranks(bpe.default_ranks())
    known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = bpe.ByteBpe(docs.sparkSession, bpe.default_ranks())
    out = bpe.tokenize(docs).withColumn("back", tokenizer.decode("token_ids"))
    out = out.withColumn("trip", tokenizer.round_trip("text"))
    for row in out.collect():
        assert bytes(row["token_ids"]) == bpe.pack(known.encode_ordinary(row["text"] or ""))
        assert row["back"] == (row["text"] or "")
        assert tuple(row["trip"]) == (row["token_ids"], row["back"])
    assert list(bpe.decode_stream([b"\xf0\x9f", b"\x98", b"\x80"]))[-2:] == ["\U0001f600", ""]


def test_mixing_follows_weights_and_repeats(spark, empty):
    many = spark.range(6000).selectExpr("id as doc_id", "'x' as text", "if(id % 3 = 0, 'b', 'a') as source", "1 as copy")
    mixed = mixing.mix(many, {"a": 1.0, "b": 3.0})
    assert mixed.columns == [*many.columns, "copy_"]
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["b"] / 4500 - 1) < 0.1 and abs(counts["a"] / 1500 - 1) < 0.1
    assert mixing.mix(many, {"a": 1.0, "b": 3.0}).exceptAll(mixed).count() == 0
    assert mixing.mix(empty).count() == 0


def test_repeated_spans(docs, rows, empty):
    seen, expected = set(), {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        expected[doc_id] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    found = {r["doc_id"]: tuple(r)[1:] for r in repeated_spans.remove_repeats(docs).collect()}
    assert found == expected
    assert repeated_spans.remove_repeats(empty).count() == 0


def test_similar_groups(docs, rows, empty):
    sets = {doc_id: set(ngram_join.shingles((text or "").encode()).tolist()) for doc_id, text, *_ in rows}
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_groups(docs).collect()}
    assert found == {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}
    assert ngram_join.similar_groups(empty).count() == 0


def test_similar_groups_in_crowds(spark):
    """Hundreds of texts around one long text and one notice, each similar to a few others only."""
    rng, texts = random.Random(5), []
    for size, count, most in ((300, 500, 12), (40, 500, 3)):
        base = _text(size, size).split()
        for i in range(count):
            words = list(base)
            for place in rng.sample(range(size), rng.randint(1, most)):
                words[place] = f"own{i}"
            texts.append(" ".join(words))
    sets = [set(ngram_join.shingles(text.encode()).tolist()) for text in texts]
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = ngram_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(group))


def test_sets_that_meet_once_are_candidates(spark):
    rows = spark.createDataFrame([(7, 1, 100, 0), (7, 2, 90, 0), (9, 3, 100, 0)], "signature long, id long, n long, sketch long")
    pairs, crowded = ngram_join._candidates(rows)
    assert [tuple(r) for r in pairs.collect()] == [(1, 2)] and crowded.count() == 0


def test_signatures_tell_a_common_passage_from_similar_texts():
    """Texts around one passage seldom share a signature; sets at the threshold always do."""
    rng = np.random.default_rng(3)
    passage = rng.integers(0, 2**63, 16, dtype=np.uint64)
    found = [set(ngram_join.signatures(np.unique(np.append(rng.integers(0, 2**63, 130, dtype=np.uint64), passage)))) for _ in range(150)]
    met = sum(not a.isdisjoint(b) for a, b in itertools.combinations(found, 2))
    assert met < 0.05 * 150 * 149 / 2
    for shared in (51, 60, 96, 150, 192, 420, 900, 3000):
        for _ in range(50):
            own = shared // 6
            elements = rng.integers(0, 2**63, shared + 2 * own, dtype=np.uint64)
            a, b = np.unique(elements[: shared + own]), np.unique(np.append(elements[:shared], elements[shared + own :]))
            assert np.intersect1d(ngram_join.signatures(a), ngram_join.signatures(b)).size


def test_line_index_is_reversible(spark, docs, rows):
    index = line_dedup.LineIndex.empty(spark).insert(docs)
    cleaned = {r["doc_id"]: r for r in index.clean(docs).collect()}
    assert [cleaned[i]["n_dropped"] for i in range(10, 18)] == [1] * 7 + [0]
    assert cleaned[4]["n_lines"] == 1 and cleaned[4]["kept"] == ""
    # Without four of the eight holders the line is no longer common.
    fewer = index.delete(spark.createDataFrame([(i,) for i in range(10, 14)], "doc_id long"))
    assert fewer.repeated().count() == 0 and fewer.filters.count() == 0
    again = fewer.insert(docs.where("doc_id between 10 and 13"))
    assert again.clean(docs).exceptAll(index.clean(docs)).count() == 0
    assert index.clean(docs, filter_bytes=0).exceptAll(index.clean(docs)).count() == 0


def test_cuckoo_filter_forgets():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(3000)]
    held = line_dedup.CuckooFilter.empty(len(keys))
    assert held.insert(keys) and held.contains(keys).all()
    held.delete(keys[:1500])
    assert held.contains(keys[1500:]).all() and held.contains(keys[:1500]).mean() < 0.01


def test_nearest_vectors_against_brute_force(spark):
    x = np.random.default_rng(0).normal(size=(600, 8))
    x[100:140] = x[100]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors.PostingLists(table).search(table.where("vec_id % 50 = 0"))
    got = {}
    for row in found.orderBy("query_id", "rank").collect():
        got.setdefault(row["query_id"], []).append(row["vec_id"])
    unit, hits = x / np.linalg.norm(x, axis=1, keepdims=True), 0
    for query in range(0, 600, 50):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        hits += len(set(np.lexsort((np.arange(600), -score))[:5]) & set(got[query]))
    assert set(got) == set(range(0, 600, 50)) and hits >= 0.9 * 60
    assert got[100] == [101, 102, 103, 104, 105]


def test_search_widens_over_many_lists(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "LIST_ROWS", 2)
    x = np.random.default_rng(3).normal(size=(2000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_vectors.PostingLists(table).search(table.where("vec_id % 20 = 0")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    score = unit[::20] @ unit.T
    score[np.arange(100), np.arange(0, 2000, 20)] = -2
    true = {(20 * i, int(j)) for i, row in enumerate(score) for j in np.argsort(-row)[:5]}
    assert len(true & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(true)


def test_chain_likelihood_sums_over_all_paths():
    rng = np.random.default_rng(1)
    start, move, emit = (rng.dirichlet(np.ones(n), k) for n, k in ((2, 1), (2, 2), (3, 2)))
    chain, text = hidden_markov.Chain(start[0], move, emit), [0, 2, 1, 1]
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        p = start[0][path[0]] * emit[path[0], text[0]]
        for i in range(1, 4):
            p *= move[path[i - 1], path[i]] * emit[path[i], text[i]]
        total += p
    assert abs(chain.log10_likelihood([np.array(text), np.array([1])])[0] - np.log10(total)) < 1e-12
    assert abs(chain.expected_counts([np.array(text)]).emit.sum() - 4) < 1e-9


def test_toxicity_on_held_out_labels(spark, tiny):
    small = os.path.join(os.path.dirname(tiny), "sf0.01")
    docs, labels = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("documents", "labels"))
    model = ToxicityModel.fit(docs, labels.where("doc_id % 4 != 2"))
    scored = docs.select("doc_id", model.score(docs["text"]).alias("score")).join(labels, "doc_id").where("doc_id % 4 = 2")
    clean = scored.where("toxic = 0")
    assert clean.where("score < 0.3").count() >= 0.95 * clean.count()
    assert scored.where("toxic = 1").agg({"score": "avg"}).first()[0] > 5 * clean.agg({"score": "avg"}).first()[0]


def test_rows_found_by_id(spark):
    docs = spark.range(-500, 1500).selectExpr("id AS doc_id", "'made up' AS text")
    docs = docs.unionByName(docs.where("doc_id < 0"))
    wanted = spark.range(-100, 5000, 7).withColumnRenamed("id", "doc_id")
    found = sorted(r.doc_id for r in ngram_join._with_ids(docs, wanted).collect())
    assert found == sorted([i for i in range(-100, 1500, 7)] + [i for i in range(-100, 0, 7)])
    assert ngram_join._with_ids(docs, wanted.limit(0)).count() == 0
