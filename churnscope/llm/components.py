"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from churnscope.llm.storing import stored

#: Links that one task joins on its own before tasks exchange any.
LINKS_A_TASK = 500_000


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces a task's links by one from every node to the smallest that they lead it to."""
    held = [np.column_stack([np.asarray(batch["a"]), np.asarray(batch["b"])]) for batch in batches]
    if not sum(map(len, held)):
        return
    nodes, places = np.unique(np.concatenate(held), return_inverse=True)
    above = list(range(len(nodes)))

    def top(node: int) -> int:
        while above[node] != node:
            above[node] = node = above[above[node]]
        return node

    for a, b in places.reshape(-1, 2).tolist():
        a, b = top(a), top(b)
        above[max(a, b)] = min(a, b)
    tops = np.fromiter(map(top, range(len(nodes))), np.int64, len(nodes))
    below = tops != np.arange(len(nodes))
    yield pa.record_batch([nodes[below], nodes[tops[below]]], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for links (``a``, ``b``) of longs.

    Each task first joins its own links, a bounded number, into stars; one task's stars are the
    components.  Of several tasks' stars, every round hangs each node's larger neighbours on its
    smallest one, then does the same for the smaller neighbours.  The links shrink to stars in a
    number of rounds that grows with the logarithm of the longest chain.  Rounds are written to
    the checkpoint folder.
    """
    links = stored(links.where("a <> b").select("a", "b"))
    tasks = max(1, -(-links.count() // LINKS_A_TASK))
    current = stored(links.coalesce(tasks).mapInArrow(_local_stars, "a long, b long"))
    state = None
    while tasks > 1:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = larger.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        smaller = large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = stored(smaller.union(least.select("a", F.col("least").alias("b"))).distinct())
        # The set of links only stays the same once every component is a star.
        seen = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
