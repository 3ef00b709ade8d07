"""Boosted trees fitted from histograms, and scoring with large ensembles."""

import math
import random
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F
from churnscope.operators.reachable_leaves import ensemble_margin
from churnscope.operators.scoring import Node, TreeEnsemble


def walked(ensemble, row):
    """Margin of a row (a dict) by following every tree from its root."""
    total = ensemble.base_margin
    for nodes in ensemble.trees.values():
        node = nodes.get(0)
        while node is not None and node.feature is not None:
            x = row[node.feature]
            node = nodes.get(node.missing if x is None else node.yes if node.threshold is not None and x < node.threshold else node.no)
        total += node.leaf if node is not None else 0.0
    return total


def random_tree(rng, names, leaves):
    """A tree of random shape with the given number of leaves; some nodes have a third branch, some no threshold."""
    nodes, ends, free = {0: None}, [0], 1
    while len(ends) < leaves:
        at = ends.pop(rng.randrange(len(ends)))
        yes, no, free = free, free + 1, free + 2
        missing = rng.choice([yes, no])
        if rng.random() < 0.05 and len(ends) + 3 <= leaves:
            missing, free = free, free + 1
        nodes[at] = Node(rng.choice(names), None if rng.random() < 0.02 else rng.randrange(-8, 9) / 4, yes, no, missing, None)
        ends += sorted({yes, no, missing})
    return nodes | {i: Node(None, None, None, None, None, rng.randrange(-64, 65) / 64) for i in ends}


def test_thousand_large_trees_score_as_walked(spark):
    rng = random.Random(5)
    names = [f"f{i}" for i in range(12)]
    trees = {t: random_tree(rng, names, 64 if t % 50 else 150) for t in range(1000)}
    trees[7] = {0: Node("f1", 0.5, 1, 99, 1, None), 1: Node(None, None, None, None, None, 2.0)}  # a pointer to no node
    ensemble = TreeEnsemble(0.25, trees)
    rows = [tuple(rng.choice([None, math.nan, math.inf, *[i / 4 for i in range(-9, 10)]]) for _ in names) for _ in range(60)]
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)).coalesce(1)
    scored = df.withColumn("margin", ensemble_margin(ensemble, {n: F.col(n) for n in names}))
    assert len(scored._jdf.queryExecution().toString()) < 5_000
    got = scored.collect()
    assert len(got) == 60
    for row in got:
        assert math.isclose(row.margin, walked(ensemble, row.asDict()), abs_tol=1e-9)


def made_up_rows(n, seed):
    """Labels that follow one feature, and another one's being missing."""
    rng = np.random.default_rng(seed)
    a, b, noise = rng.random(n), rng.random(n), rng.random(n)
    absent = rng.random(n) < 0.3
    y = (np.where(absent, 0.8, 0.1) + 0.1 * (a > 0.5) > noise).astype(int)
    return [(float(x), None if gone else float(z), int(label), i % 5 == 0) for i, (x, z, gone, label) in enumerate(zip(a, b, absent, y))]
