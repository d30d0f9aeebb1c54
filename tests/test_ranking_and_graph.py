import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.graph import connected_components, counterparty_two_hop
from ledgerlens.operators.ranking import ordered_rank


def test_ordered_rank_matches_row_number(spark):
    rng = random.Random(3)
    rows = [(f"k{i:04d}", float(rng.randint(0, 20))) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, score double").repartition(7)
    ranked = ordered_rank(df, [F.desc("score"), F.asc("k")])
    brute = df.withColumn("expected", F.row_number().over(Window.orderBy(F.desc("score"), F.asc("k"))))
    bad = ranked.join(brute, ["k", "score"]).where(F.col("rank") != F.col("expected")).count()
    assert bad == 0 and ranked.count() == 500
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, 501))


def test_ordered_rank_on_empty_input(spark):
    df = spark.createDataFrame([], "k string, score double")
    assert ordered_rank(df, [F.desc("score")]).count() == 0


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(30)]
    all_nodes = sorted({x for e in edges for x in e})
    e = spark.createDataFrame(edges, "src string, dst string")
    n = spark.createDataFrame([(x,) for x in all_nodes], "id string")
    got = {r["id"]: r["component"] for r in connected_components(n, e).collect()}
    assert got == _union_find(edges, all_nodes)


def test_two_hop_matches_breadth_first_search(spark):
    rng = random.Random(5)
    accounts = [f"a{i:02d}" for i in range(40)]
    pairs = [(rng.choice(accounts), rng.choice(accounts)) for _ in range(120)]
    transfers = spark.createDataFrame(pairs, "from_account string, to_account string")
    target = pairs[0][0]
    got = {r["account_id"]: (r["distance"], r["transfer_count"]) for r in counterparty_two_hop(transfers, target).collect()}
    near = {b if a == target else a for a, b in pairs if target in (a, b) and a != b}
    far = {y for a, b in pairs if a != b for x, y in ((a, b), (b, a)) if x in near} - near - {target}
    assert {k for k, v in got.items() if v[0] == 1} == near
    assert {k for k, v in got.items() if v[0] == 2} == far
    for k in near:
        assert got[k][1] == sum(1 for a, b in pairs if {a, b} == {k, target} and a != b)
    for k in far:
        assert got[k][1] == sum(1 for a, b in pairs if a != b and ((a == k and b in near) or (b == k and a in near)))
