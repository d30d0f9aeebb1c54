"""Proofs against a tree that is built step by step, on made-up documents."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.merkle_manifest import build_manifest, check_copies
from tests.llm.rows import SCHEMA


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return digest("".join(fields))


def climb(nodes, proofs):
    """The root of ``nodes``, pairs of a digest and the leaves below it; siblings go into ``proofs``."""
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for i, (_, below) in enumerate(run):
                for key in below:
                    proofs[key].append([[d for d, _ in run[:i]], [d for d, _ in run[i + 1 :]]])
        nodes = [(digest("".join(d for d, _ in run)), [k for _, below in run for k in below]) for run in runs]
    return nodes[0]


@pytest.fixture(scope="module")
def docs(spark):
    """5,000 documents in one language, so that two partitions are needed, and some in ten others."""
    rng = random.Random(3)
    langs = ["en"] * 5000 + [None] * 9 + ["", "de", "é", "zz", "*", "=", "fr", "x", "y"] + ["pt"] * 70
    rows = [(i, f"Text {i}" if i % 7 else None, lang, "web" if i % 2 else None, i if i % 3 else None) for i, lang in enumerate(langs)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_proofs_and_tampered_copies(docs):
    rows = docs.collect()
    leaves = {r["doc_id"]: leaf(r["doc_id"], r["source"], r["lang"], r["n_chars"], r["text"]) for r in rows}
    proofs, subroots = {key: [] for key in leaves}, {}
    tops = []
    for lang in sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        ids = sorted(r["doc_id"] for r in rows if r["lang"] == lang)
        tops.append(climb([(leaves[i], [i]) for i in ids], proofs))
        subroots.update(dict.fromkeys(ids, tops[-1][0]))
    root = climb(tops, proofs)[0]

    # Every fifth copy is altered, some of them from or to null.
    altered = F.when(F.col("doc_id") % 5 == 0, F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise("new"))
    manifest = build_manifest(docs.withColumn("copy", F.coalesce(altered, "text")), "copy")
    assert manifest.root == root
    checked = {r["doc_id"]: r for r in check_copies(manifest).collect()}
    assert checked.keys() == leaves.keys()
    for row in rows:
        found, key = checked[row["doc_id"]], row["doc_id"]
        assert (found["leaf"], found["subroot"], found["root"]) == (leaves[key], subroots[key], root)
        assert found["proof"] == "".join("".join(before + after) for before, after in proofs[key])
        text = row["text"]
        if key % 5 == 0:
            text = "new" if key % 2 else text and text.upper()
        node = leaf(key, row["source"], row["lang"], row["n_chars"], text)
        for before, after in proofs[key]:
            node = digest("".join([*before, node, *after]))
        assert found["folded_root"] == node
        assert found["verified"] == (text == row["text"])


def test_small_and_odd_tables(spark):
    one = spark.createDataFrame([(7, "only", "en", None, 4)], SCHEMA)
    row = check_copies(build_manifest(one)).first()
    assert row["root"] == row["subroot"] == row["leaf"] == row["folded_root"] and row["proof"] == "" and row["verified"]
    assert check_copies(build_manifest(one.where("false"))).count() == 0
    # Null and repeated ids, repeated rows and columns with names that are used inside.
    odd = spark.createDataFrame([(None, "a", None, None, 1), (None, None, None, None, None), (5, "b", None, "s", 1), (5, "b", None, "s", 1)], SCHEMA)
    odd = odd.withColumn("tree", F.lit(1)).withColumn("digest", F.lit(2)).withColumn("place", F.lit(3))
    found = check_copies(build_manifest(odd)).collect()
    assert sorted((r["doc_id"] is None, r["verified"]) for r in found) == [(False, True)] * 2 + [(True, True)] * 2
    assert build_manifest(odd.repartition(3)).root == build_manifest(odd.coalesce(1)).root
