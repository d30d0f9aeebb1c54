"""Run detection against a search of every lag, on made-up words."""

import random

from pyspark.sql import functions as F

from ledgerlens.llm.periodic_runs import periodic_runs, run_digests
from tests.llm.rows import SCHEMA, prose


def every_run(words):
    found = []
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            stretch = words[start : start + length]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if at > start and length >= max(12, 2 * period) and not smaller:
                found.append((start, length, period))
            at += at == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating_words(seed):
    rng = random.Random(seed)
    words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(100))]
    for _ in range(rng.randrange(3)):
        at = rng.randrange(len(words) + 1)
        words[at:at] = words[at : at + rng.randrange(1, 30)] * rng.randrange(1, 4)
    return words


def test_all_runs_are_found(spark):
    texts = [" ".join(repeating_words(seed)) for seed in range(400)]
    # A block in which every group of six words occurs twice, so that the next occurrence misleads.
    texts += [" ".join("a a a a a a a b a a".split() * 3), "x " * 5000, prose(1, 3000) + " " + prose(1, 3000)]
    docs = spark.createDataFrame([(i, text, None, None, None) for i, text in enumerate(texts)], SCHEMA).repartition(4)
    for row in periodic_runs(docs).collect():
        words = texts[row["doc_id"]].split()
        runs = [tuple(r) for r in row["runs"]]
        if len(words) < 1000:
            assert runs == every_run(words), words
        covered = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"].split() == [w for i, w in enumerate(words) if i not in covered]
    long = {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in periodic_runs(docs.where("doc_id > 400")).collect()}
    assert long == {401: [(0, 5000, 1)], 402: [(0, 6000, 3000)]}


def test_rows_without_runs_and_repeated_ids(spark):
    loop = "one two three\n" * 4
    rows = [(None, None), (None, ""), (1, " \t\x0b"), (1, "A  b\nc"), (1, loop), (1, loop), (2, "naïve \U0001f600 \x00")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash"))
    found = run_digests(docs).collect()
    assert sorted(r["n_runs"] for r in found) == [0, 0, 0, 0, 0, 1, 1]
    looped = [r for r in found if r["n_runs"]]
    assert {(r["start"], r["length"], r["period"], r["exponent_milli"]) for r in looped} == {(0, 12, 3, 4000)}
    assert all(r["start"] is None and r["exponent_milli"] is None for r in found if not r["n_runs"])
    kept = {r["collapsed"] for r in periodic_runs(docs).collect()}
    assert kept == {"", "A b c", "one two three", "naïve \U0001f600 \x00"}
    assert run_digests(docs.where("false")).count() == 0
