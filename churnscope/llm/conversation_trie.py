"""A trie of the turns that conversations begin with, and what sharing them saves.

Conversations that open alike share the work done for their common turns.  Every distinct
opening is a node.  Its name is the combined hash of its turns and their places, so openings
are matched by grouping, however long they are.

Subtrees are measured on the paths to the leaves, one for each distinct conversation that no
other one extends.  Sorted by path, they are cut into shards.  Each shard holds its part of
the trie as balanced parentheses: a node is an open and a close bracket around its subtree.
Least depths of blocks of brackets lead from an open bracket to its close one, the number of
``()`` between the two counts leaves, and cumulative sums give savings.  Nodes that several
shards share are merged by adding up their parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from churnscope.llm.storing import join_frequent, stored

#: Brackets of one block, and about as many nodes as a shard's paths may have.
BLOCK, SHARD_NODES = 256, 1_000_000
#: Ids of this many low bits are written into one piece of a list of ids.
ID_BITS = 12
_NODE = ["n1", "n2"]


class Parentheses:
    """Balanced parentheses (1 opens, 0 closes) with the least depth of every block, and of blocks of blocks."""

    def __init__(self, brackets: np.ndarray):
        self.depths = np.cumsum(2 * brackets.astype(np.int32) - 1, dtype=np.int32)
        leaf_pairs = np.zeros(len(brackets), bool)
        leaf_pairs[:-1] = (brackets[:-1] == 1) & (brackets[1:] == 0)
        self.pairs = np.cumsum(leaf_pairs)
        self.least = [self.depths]
        while len(self.least[-1]) > BLOCK:
            self.least.append(np.minimum.reduceat(self.least[-1], np.arange(0, len(self.least[-1]), BLOCK)))

    def find_close(self, at: int) -> int:
        """The close bracket of the open one at ``at``: the next place where the depth is below its own."""
        wanted, level, place = self.depths[at] - 1, 0, at + 1
        while True:
            end = (place // BLOCK + 1) * BLOCK
            below = np.flatnonzero(self.least[level][place:end] <= wanted)
            if len(below):
                place += int(below[0])
                if level == 0:
                    return place
                level, place = level - 1, place * BLOCK
            else:
                level, place = level + 1, end // BLOCK

    def leaves(self, at: int, close: int) -> int:
        """How many ``()`` lie between two brackets, these included."""
        return int(self.pairs[close - 1] - (self.pairs[at - 1] if at else 0))


def measure_shard(paths: list[list[tuple[int, int, int]]], own: list[int]) -> list[tuple[int, int, int, int]]:
    """Leaves and savings below every node of sorted leaf paths, as (n1, n2, leaves, saved); the root is (0, 0).

    A path lists its nodes as (n1, n2, savings), from below the root; ``own`` has what its leaf saves.
    """
    brackets, savings, nodes, places = [1], [0], [(0, 0)], [0]
    names: list[tuple[int, int]] = []  # nodes of the path before, and where they were opened
    opened: list[int] = []
    for path, leaf in zip(paths, own):
        following = [(a, b) for a, b, _ in path]
        shared = next((i for i, (x, y) in enumerate(zip(following, names)) if x != y), min(len(following), len(names)))
        brackets += [0] * (len(names) - shared)
        savings += [0] * (len(names) - shared)
        names, opened = following, opened[:shared]
        for node in following[shared:]:
            opened.append(len(brackets))
            nodes.append(node)
            brackets.append(1)
            savings.append(0)
        for at, (_, _, saved) in zip(opened, path):
            savings[at] += saved
        places += opened[shared:]
        brackets += [1, 0]
        savings += [leaf, 0]
    brackets += [0] * (len(names) + 1)
    savings += [0] * (len(names) + 1)
    tree, total = Parentheses(np.array(brackets, np.uint8)), np.cumsum(savings)
    closes = [tree.find_close(at) for at in places]
    return [(*node, tree.leaves(at, close), int(total[close] - (total[at - 1] if at else 0)))
            for node, at, close in zip(nodes, places, closes)]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts sorted leaf paths into shards and yields the nodes of each."""
    paths, own, held = [], [], 0

    def shard() -> pa.RecordBatch:
        columns = zip(*measure_shard(paths, own))
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["n1", "n2", "leaves", "saved"])

    for batch in batches:
        for path, leaf in zip(batch["path"], batch["own"]):
            path = [(node["n1"].as_py(), node["n2"].as_py(), node["saved"].as_py()) for node in path]
            paths.append(path)
            own.append(leaf.as_py())
            held += len(path) + 1
            if held >= SHARD_NODES:
                yield shard()
                paths, own, held = [], [], 0
    if paths:
        yield shard()


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node's pieces, which come together and in order; only one piece is held at a time."""
    node = digest = None
    for batch in batches:
        done = []
        for n1, n2, piece in zip(*(batch[c].to_pylist() for c in ("n1", "n2", "piece"))):
            if (n1, n2) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (n1, n2), sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.string())
    return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["n1", "n2", "ends_sha256"])


def turn_paths(turns: DataFrame) -> DataFrame:
    """Every turn with the node (``n1``, ``n2``) that it leads to, that node's parent, and whether it is the last.

    A node's name combines the hashes of its turns, each hashed with its place.  Turns follow
    ``turn``, nulls first; equal ones follow their content.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    narrow = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.octet_length(text).cast("long").alias("n_bytes"),
        F.xxhash64(F.lit(1), role, text).alias("h1"), F.xxhash64(F.lit(2), role, text).alias("h2"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "h1", "h2")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = narrow.withColumn("depth", F.row_number().over(order).cast("long")).withColumns(
        {h: F.xxhash64(h, "depth") for h in ("h1", "h2")})
    named = placed.select("conv_id", "depth", "n_bytes", "h1", "h2", F.bit_xor("h1").over(so_far).alias("n1"),
                          F.bit_xor("h2").over(so_far).alias("n2"), F.lead("depth").over(order).isNull().alias("is_last"))
    return named.select("conv_id", "depth", "n_bytes", "n1", "n2", F.col("n1").bitwiseXOR(F.col("h1")).alias("p1"),
                        F.col("n2").bitwiseXOR(F.col("h2")).alias("p2"), "is_last")


def subtree_figures(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """``leaves`` and ``saved`` of nodes (``n1``, ``n2``); nodes of a single, unrepeated conversation are left out."""
    leaves = nodes.where("n_children = 0 and depth > 0").select("conv_id", F.col("n_convs").alias("copies"))
    # Only one conversation of each leaf walks its path; the nodes that only its copies pass are its tail.
    walked = stored(paths.select("conv_id", "depth", "n_bytes", *_NODE).join(leaves, "conv_id"))
    walkers = walked.groupBy(_NODE).agg(F.min("conv_id").alias("carrier"))
    facts = nodes.where("n_convs > 1").select(*_NODE, "n_convs").join(walkers, _NODE)
    met = join_frequent(walked, facts.withColumn("met", F.col("n_convs")), _NODE, "met")
    met = met.withColumn("n_convs", F.coalesce("n_convs", F.lit(1))).withColumn("is_tail", F.col("n_convs") == F.col("copies"))
    saved = (F.col("n_convs") - 1) * F.col("n_bytes")
    node = F.struct("depth", *_NODE, F.when(F.col("carrier") == F.col("conv_id"), saved).otherwise(0).alias("saved"))
    met = stored(met.select("conv_id", "depth", *_NODE, "is_tail", saved.alias("own"), node.alias("node")))
    by_leaf = met.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.when(~F.col("is_tail"), F.col("node")))).alias("path"),
                                         F.sum(F.when(F.col("is_tail"), F.col("own")).otherwise(0)).alias("own"))
    in_order = by_leaf.withColumn("_order", F.transform("path", lambda n: F.struct(n["n1"], n["n2"])))
    measured = (in_order.repartitionByRange("_order", "conv_id").sortWithinPartitions("_order", "conv_id")
                .select("path", "own").mapInArrow(_measure, "n1 long, n2 long, leaves long, saved long"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tails = met.where("is_tail and own > 0").select(*_NODE, F.lit(1).cast("long").alias("leaves"), F.sum("own").over(below).alias("saved"))
    return measured.groupBy(_NODE).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).unionByName(tails)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node stands for all conversations that begin with the same turns; the root, at depth 0,
    for all.  ``conv_id`` is the smallest of them, ``parent_conv_id`` its parent's (null for the
    root), ``n_convs`` their number, ``n_children`` that of longer openings by one turn and
    ``n_leaves`` that of openings below that none continues, itself included.  ``saved_tokens``
    counts the text bytes that need no second processing from this node on, and ``ends_sha256``
    is the digest of the sorted, comma-joined ids of the conversations that end here.

    ``conversations`` may name further ids (``conv_id``), which have no turns and end at the
    root.  Null roles and texts count as empty; turns without a conversation are left out; no
    conversations give no rows.  Repeated rows are turns of their own.
    """
    paths = stored(turn_paths(turns))
    ends = paths.where("is_last").select(*_NODE, "conv_id")
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select(*[F.lit(0).cast("long").alias(n) for n in _NODE], "conv_id"))
    ends = stored(ends)
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[F.lit(0).cast("long").alias(n) for n in _NODE], *[F.lit(None).cast("long").alias(p) for p in ("p1", "p2")],
        F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs")
    grouped = paths.groupBy(_NODE).agg(*[F.min(c).alias(c) for c in ("p1", "p2", "depth", "conv_id")], F.count("*").alias("n_convs"))
    found = stored(root.unionByName(grouped))
    children = found.where("p1 is not null").groupBy(F.col("p1").alias("n1"), F.col("p2").alias("n2")).agg(F.count("*").alias("n_children"))
    nodes = stored(found.join(children, _NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    pieces = ends.groupBy(*_NODE, F.shiftright("conv_id", ID_BITS).alias("ids")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("piece"))
    hashed = (pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "ids").select(*_NODE, "piece")
              .mapInArrow(_hash_lists, "n1 long, n2 long, ends_sha256 string"))
    parents = nodes.where("n_children > 0").select(F.col("n1").alias("p1"), F.col("n2").alias("p2"),
                                                   F.col("conv_id").alias("parent_conv_id"), "n_children")
    whole = nodes.join(subtree_figures(paths, nodes), _NODE, "left").join(hashed, _NODE, "left")
    return join_frequent(whole, parents.withColumnRenamed("n_children", "met"), ["p1", "p2"], "met").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
