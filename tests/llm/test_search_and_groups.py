"""Vector search and near-duplicate groups against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.llm import components, simhash, vector_search


def brute_force(vectors, queries, k):
    expected = set()
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return expected


@pytest.mark.parametrize("largest", [1, 300, 2**28])
def test_top_scores(spark, largest):
    chosen = random.Random(largest)
    vectors = {i: [chosen.randint(-largest, largest) for _ in range(4)] for i in range(400)}
    vectors |= {i: vectors[0] for i in range(400, 600)}  # one vector many times: ties
    vectors |= {700: [1, 2], 701: [3, 4], 702: [5]}
    rows = [*vectors.items(), (700, [1, 2]), (800, None), (None, [1, 2, 3, 4])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = vector_search.top_scores(table.where("id % 50 = 0 or id > 600"), table, k=5)
    asked = [i for i in vectors if i % 50 == 0 or i > 600]
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(vectors, asked, 5))


def test_vectors_are_not_shuffled_for_each_block_they_meet(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 10)
    table = spark.range(100).select("id", F.array("id", F.lit(1).cast("long")).alias("vector"))
    found = vector_search.top_scores(table.where("id % 50 = 0"), table, k=2)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 1), (0, 2, 2, 1), (50, 1, 99, 4951), (50, 2, 98, 4901)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "CartesianProduct" in plan and "BroadcastExchange" not in plan and plan.count("Exchange hash") == 1


def test_no_queries_or_candidates(spark):
    none = spark.createDataFrame([], "id long, vector array<long>")
    one = spark.createDataFrame([(1, [1, 2])], "id long, vector array<long>")
    for queries, candidates in ((none, none), (none, one), (one, none), (one, one)):
        assert vector_search.top_scores(queries, candidates).count() == 0


def test_fixed_point_rounds_down_and_drops_odd_vectors(spark):
    rows = [(1, [0.5, -0.001]), (2, [float("nan"), 1.0]), (3, [float("inf")]), (4, [None, 1.0]), (5, None), (6, [])]
    table = spark.createDataFrame(rows, "id long, v array<float>")
    got = dict(map(tuple, table.select("id", vector_search.fixed_point("v")).collect()))
    assert got == {1: [128, -1], 2: None, 3: None, 4: None, 5: None, 6: []}


def groups_by_hand(values, most_bits):
    """Smallest id of every connected group, by comparing all pairs."""
    group = {i: i for i in values}
    for i in values:
        for j in values:
            if (values[i] ^ values[j]).bit_count() <= most_bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_fingerprints_are_grouped(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 64)
    chosen = random.Random(5)
    values = {i: chosen.getrandbits(64) for i in range(150)}
    for i in range(150, 400):  # chains of near values, and a dense group around one of them
        base = values[chosen.randrange(i)] if i < 250 else values[7]
        values[i] = base ^ sum(1 << b for b in chosen.sample(range(64), chosen.randint(0, 5)))
    signed = [(i, int(np.uint64(v).astype(np.int64)), "x") for i, v in values.items()]
    table = spark.createDataFrame(signed, "doc_id long, fingerprint long, component_id string")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(table).collect()}
    assert got == groups_by_hand(values, 4)


def test_many_fingerprints_with_a_common_block(spark):
    # 5,000 values that agree on their lower 13 bits, some of them near each other, and a dense ball of 1,000.
    chosen = np.random.default_rng(3)
    values = chosen.integers(0, 2**51, 5000, dtype=np.uint64) << np.uint64(13) | np.uint64(77)
    for i in range(4000, 5000):
        values[i] = values[i % 700]
        for bit in chosen.integers(0, 64, 4):
            values[i] ^= np.uint64(1) << np.uint64(bit)
    centre = values[0]
    ball = np.array([centre ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for a, b in chosen.integers(0, 64, (1000, 2))])
    values = np.concatenate([values, ball])
    table = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values.view(np.int64))], "doc_id long, fingerprint long")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(table).collect()}
    group = np.arange(len(values))
    for i, value in enumerate(values):
        for other in np.unique(group[np.bitwise_count(values ^ value) <= 4]):
            low, high = sorted((other, group[i]))
            group[group == high] = low
    assert got == dict(enumerate(group.tolist()))


def test_fingerprints(spark):
    rows = [(1, "One two  THREE\nfour five"), (2, "one two three four five"), (3, "Éa"), (4, ""), (5, None), (6, " \t"), (7, "w " * 100_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.fingerprint for r in simhash.with_fingerprint(table).collect()}
    hashes = [r[0] for r in spark.sql("select xxhash64(s) from values ('one two three four'), ('two three four five') t(s)").collect()]
    assert got[1] == got[2] == hashes[0] & hashes[1]
    assert got[3] == spark.sql("select xxhash64('Éa')").first()[0]
    assert got[4] == got[5] == got[6] == 0
    same = {r.doc_id: r.component_id for r in simhash.near_duplicates(simhash.with_fingerprint(table)).collect()}
    assert same[2] == 1 and same[4] == same[5] == same[6] == 4 and same[7] == 7
    assert simhash.near_duplicates(simhash.with_fingerprint(table.limit(0))).count() == 0


@pytest.mark.parametrize("links_a_task", [500_000, 40])
def test_long_chain_is_one_component(spark, monkeypatch, links_a_task):
    monkeypatch.setattr(components, "LINKS_A_TASK", links_a_task)
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(900, 901), (901, 901)], "a long, b long"))
    got = dict(map(tuple, components.connected_components(links).collect()))
    assert got == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900}
