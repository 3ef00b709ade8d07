"""Segments with a raised rate, against the rule applied to every combination."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from churnscope.operators.hotspots import hotspots

def _found(df):
    return hotspots(df, {c: F.col(c) for c in "abcd"}, F.col("hit") == 1)


def _expected(rows, least_share=0.01, least_lift=1.5):
    counts = {}
    for *values, hit in rows:
        held = [f"{c}={v}" for c, v in zip("abcd", values) if v is not None]
        for size in (1, 2, 3):
            for segment in combinations(held, size):
                n, hits = counts.get(segment, (0, 0))
                counts[segment] = n + 1, hits + hit
    overall = sum(r[-1] for r in rows) / len(rows)
    rate = {s: hits / n for s, (n, hits) in counts.items() if n / len(rows) >= least_share}
    return {(" AND ".join(s), *counts[s]) for s, r in rate.items() if r / overall >= least_lift
            and all(rate[w] < r for w in combinations(s, len(s) - 1) if w)}


def test_hotspots_match_all_combinations_and_survive_repeats(spark):
    rng, rows = random.Random(11), []
    for _ in range(700):
        a, b, c, d = rng.choice("xyz"), rng.choice(["p", "q", None]), rng.choice(["", " AND ", "k"]), rng.randrange(40)
        rows.append((a, b, c, d, int(rng.random() < 0.1 + 0.3 * (a == "x") + 0.4 * (b == "p" and c == "k"))))
    schema = "a string, b string, c string, d long, hit long"
    for repeats in (1, 2):
        df = spark.createDataFrame(rows * repeats, schema)
        got = {(r.segment, r.n, r.n_churn) for r in _found(df).collect()}
        assert got == _expected(rows * repeats) and len(got) > 5


def test_no_hotspots_without_rows_or_positives(spark):
    df = spark.createDataFrame([("x", None, None, 1, 0)] * 3, "a string, b string, c string, d long, hit long")
    assert _found(df).count() == 0
    assert _found(df.limit(0)).count() == 0
