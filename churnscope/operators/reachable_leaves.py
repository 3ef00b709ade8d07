"""Scoring with ensembles of any size, by the leaves that a row's values leave reachable.

The trees' thresholds are sorted by feature.  Each place between two thresholds has a bit mask
for every tree: the leaves still reachable by a row whose value lies there.  The masks of all
features together leave one leaf in each tree.  The plan holds one function call, however many
nodes the trees have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

#: Trees whose masks are held in one set of tables; it keeps the tables within the processor's cache.
TREES_A_TABLE = 64


def _leaves_and_tests(nodes: dict) -> tuple[list[float], list[tuple]]:
    """A tree's leaf values, and its tests as (node, first leaf, leaves of yes, no and missing as ranges)."""
    leaves: list[float] = []
    tests: list[tuple] = []

    def visit(node_id: int | None, above: frozenset) -> range:
        if node_id in above:
            raise ValueError(f"node {node_id} of a tree leads back to itself")
        start, node = len(leaves), nodes.get(node_id)
        if node is None or node.feature is None:  # a pointer to no node adds nothing
            leaves.append(float(node.leaf or 0.0) if node else 0.0)
            return range(start, start + 1)
        above = above | {node_id}
        yes, no = visit(node.yes, above), visit(node.no, above)
        missing = yes if node.missing == node.yes else no if node.missing == node.no else visit(node.missing, above)
        tests.append((node, range(start, len(leaves)), yes, no, missing))
        return range(start, len(leaves))

    visit(0, frozenset())
    return leaves, tests


def _mask(below: range, kept: range, words: int) -> np.ndarray:
    """All bits but those of the leaves ``below`` a node that are not ``kept``."""
    lost = sum(1 << leaf for leaf in below if leaf not in kept)
    return np.array([~(lost >> 64 * w) & (2 ** 64 - 1) for w in range(words)], np.uint64)


class _Table:
    """Thresholds and masks of some trees."""

    def __init__(self, trees: list[dict], features: list[str]):
        parsed = [_leaves_and_tests(nodes) for nodes in trees]
        words = -(-max(len(leaves) for leaves, _ in parsed) // 64)
        self.leaves = np.zeros((len(trees), words * 64))
        unknown = {test[0].feature for _, tests in parsed for test in tests} - set(features)
        if unknown:
            raise ValueError(f"trees use unknown features {sorted(unknown)}")
        wanted = {name: sorted({t[0].threshold for _, tests in parsed for t in tests
                                if t[0].feature == name and t[0].threshold is not None}) for name in features}
        self.cuts = [np.array(wanted[name], float) for name in features]
        # One row of masks for each place among the cuts, and a last one for missing values.
        self.masks = [np.full((len(cuts) + 2, len(trees), words), 2 ** 64 - 1, np.uint64) for cuts in self.cuts]
        place = {name: i for i, name in enumerate(features)}
        for tree, (leaves, tests) in enumerate(parsed):
            self.leaves[tree, :len(leaves)] = leaves
            for node, below, yes, no, missing in tests:
                masks, cuts = self.masks[place[node.feature]], self.cuts[place[node.feature]]
                # Without a threshold every present value takes the no branch.
                first_no = 0 if node.threshold is None else int(np.searchsorted(cuts, node.threshold)) + 1
                masks[:first_no, tree] &= _mask(below, yes, words)
                masks[first_no:-1, tree] &= _mask(below, no, words)
                masks[-1, tree] &= _mask(below, missing, words)

    def margins(self, values: np.ndarray, missing: np.ndarray) -> np.ndarray:
        """Sum of the reached leaves; ``values`` and ``missing`` hold one row for each feature."""
        reachable = np.full((values.shape[1], *self.leaves.shape[:1], self.leaves.shape[1] // 64), 2 ** 64 - 1, np.uint64)
        for cuts, masks, column, absent in zip(self.cuts, self.masks, values, missing):
            if len(masks) > 2 or (masks != 2 ** 64 - 1).any():
                reachable &= masks[np.where(absent, len(cuts) + 1, np.searchsorted(cuts, column, side="right"))]
        # Bits past a tree's last leaf stand for leaves of value zero; the lowest reachable bit is the leaf.
        lowest = reachable & (~reachable + np.uint64(1))
        bit = np.log2(np.maximum(lowest, 1).astype(float)).astype(np.int64)
        word = np.argmax(reachable != 0, axis=2)
        leaf = word * 64 + np.take_along_axis(bit, word[:, :, None], 2)[:, :, 0]
        return self.leaves[np.arange(len(self.leaves)), leaf].sum(1)


def ensemble_margin(ensemble, features: dict[str, Column]) -> Column:
    """Base margin and one leaf of every tree, for features given as expressions."""
    used = sorted({node.feature for nodes in ensemble.trees.values() for node in nodes.values() if node.feature is not None})
    if not used:
        return F.lit(float(ensemble.base_margin + sum(_leaves_and_tests(nodes)[0][0] for nodes in ensemble.trees.values())))
    trees, base = [nodes for _, nodes in sorted(ensemble.trees.items())], float(ensemble.base_margin)

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = [_Table(trees[i:i + TREES_A_TABLE], used) for i in range(0, len(trees), TREES_A_TABLE)]
        for batch in batches:
            flat = batch.flatten()
            missing = flat.is_null().to_numpy(zero_copy_only=False).reshape(-1, len(used)).T
            values = flat.fill_null(0.0).to_numpy(zero_copy_only=False).reshape(-1, len(used)).T
            yield pa.array(base + sum(table.margins(values, missing) for table in tables))

    return run(F.array(*[features[name].cast("double") for name in used]))
