"""Groups of documents that share most of their word shingles.

The k smallest hashes of a document's shingles are its sketch; one hash function serves all
documents.  The smallest hashes are retained in inverted lists, where near duplicates meet.
The lists give overlaps of sketches, and the k smallest hashes of two documents' union
estimate their similarity.  Pairs that pass are compared by all their shingles.

Groups need links that hold them together, not all pairs.  First every document is compared
with the one that leads most of its lists.  Documents outside the main group of a list then
meet the others there, block by block, and estimates join groups into clusters that no near
pair crosses.  Within a cluster, documents outside its main group are compared with all others
by all their shingles.  Blocks only give the links that join two groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from churnscope.llm.components import connected_components
from churnscope.llm.storing import MOST_ROWS_SENT, join_frequent, stored

SHINGLE_WORDS = 5
#: Percent of two documents' shingles that are common to both, at least.
SIMILARITY = 80
#: Hashes of a sketch.
SKETCH = 64
#: A near pair is passed over with about this probability where only sketches decide.
MISSED = 1e-6
#: About as many documents, and shingles of them, are on either side of a block of comparisons at most.
PART, PART_SHINGLES = 2048, 1_000_000


def shingle_set(text: str, words: int = SHINGLE_WORDS) -> set[bytes]:
    """Distinct runs of words, A-Z lower-cased and set apart by ASCII white space; a shorter text is one run."""
    found = text.encode().lower().split()
    if len(found) <= words:
        return {b" ".join(found)} if found else set()
    return set(map(b" ".join, zip(*(found[i:] for i in range(words)))))


def lists_joined(percent: int) -> int:
    """In how many lists a document is entered: near pairs share one of their so many smallest hashes."""
    return max(1, ceil(log(MISSED) / log(max(1 - percent / 100, 1e-9))))


@lru_cache
def least_common(size: int, percent: int) -> int:
    """How many of the ``size`` smallest hashes of their union two near documents have in common, at least."""
    share, below, n = percent / 100, 0.0, 0
    while n <= size and (below := below + comb(size, n) * share**n * (1 - share)**(size - n)) < MISSED:
        n += 1
    return n


def with_sketches(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """``key``, ``row_key``, ``n_shingles``, ``digest`` of all shingles, ``sketch`` and ``entries`` of ``key`` and ``text``."""
    listed = lists_joined(percent)

    @F.arrow_udf("n_shingles long, digest binary, sketch binary, entries array<long>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for value in batch:
                hashes = _hashes(value.as_py() or "", words)
                rows.append((len(hashes), xxh3_128_digest(hashes.tobytes()), _short(hashes).tobytes(), hashes[:listed].view(np.int64)))
            types = (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
            yield pa.StructArray.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                             ["n_shingles", "digest", "sketch", "entries"])

    return docs.select("key", _row_key().alias("row_key"), run.asNondeterministic()("text").alias("s")).select("key", "row_key", "s.*")


def _row_key() -> Column:
    return F.xxhash64("key", "text")


def _hashes(text: str, words: int) -> np.ndarray:
    found = shingle_set(text, words)
    return np.sort(np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found)))


def _short(hashes: np.ndarray) -> np.ndarray:
    """A sketch of sorted hashes: the upper halves of the smallest ones, which have the same order."""
    return (hashes[:SKETCH] >> np.uint64(32)).astype(np.uint32)


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many hashes each left sketch has in common with each right one."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    rows, columns = (np.repeat(np.arange(len(s)), s) for s in sizes)
    _, ids = np.unique(np.concatenate(left + right), return_inverse=True)
    a, b = ids[:len(rows)], ids[len(rows):]
    in_left, in_right = (np.bincount(x, minlength=ids.max() + 1) for x in (a, b))
    met = in_left * in_right
    # Common hashes are counted for all pairs at once, rare ones pair by pair.
    common = np.flatnonzero(met > max(len(left) * len(right) // 64, 64))
    column = np.full(len(met), -1)
    column[common] = np.arange(len(common))
    found = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), 2048):
        x, y = (np.zeros((len(s), min(2048, len(common) - start)), np.float32) for s in sizes)
        for matrix, places, owners in ((x, column[a] - start, rows), (y, column[b] - start, columns)):
            here = (places >= 0) & (places < matrix.shape[1])
            matrix[owners[here], places[here]] = 1
        found += x @ y.T
    rare = (column[a] < 0) & (in_right[a] > 0)
    a, rows = a[rare], rows[rare]
    order = np.argsort(b, kind="stable")
    starts, counts = np.searchsorted(b[order], a), in_right[a]
    ends = np.cumsum(counts)
    first = 0
    while first < len(a):  # a few million pairs at a time
        last = max(int(np.searchsorted(ends, (ends[first - 1] if first else 0) + 4_000_000)), first + 1)
        n = counts[first:last]
        at = np.repeat(starts[first:last] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        np.add.at(found, (np.repeat(rows[first:last], n), columns[order[at]]), 1)
        first = last
    return found


def joining_pairs(near: np.ndarray, groups: tuple[np.ndarray, np.ndarray]) -> list[tuple[int, int]]:
    """Near pairs (row, column) that join all groups which hang together, and no more than that takes."""
    above: dict[int, int] = {}

    def top(group: int) -> int:
        while (upper := above.get(group, group)) != group:
            above[group] = group = above.get(upper, upper)
        return group

    found = []
    for i in np.flatnonzero(near.any(axis=1)).tolist():
        columns = np.flatnonzero(near[i])
        others, first = np.unique(groups[1][columns], return_index=True)
        for other, j in zip(others.tolist(), columns[first].tolist()):
            if (a := top(int(groups[0][i]))) != (b := top(other)):
                above[b] = a
                found.append((i, j))
    return found


def _search_blocks(percent: int, by_sketch: bool):
    """Reads blocks sorted by key and yields links between groups, by estimate or by all shingles."""
    least = np.array([max(least_common(size, percent), 1) for size in range(SKETCH + 1)])

    def search(block: pa.Table) -> pa.RecordBatch:
        is_left = np.asarray(block["is_left"])
        sides = [block.filter(pa.array(is_left)), block.filter(pa.array(~is_left))]
        if not all(map(len, sides)):
            return _links([], [])
        node, group, n = ([np.asarray(side[c]) for side in sides] for c in ("node", "component", "n_shingles"))
        hashes = [[np.frombuffer(s.as_py(), np.uint32 if by_sketch else np.uint64) for s in side["hashes"]] for side in sides]
        common = overlaps(*hashes)
        smaller, larger = (f(n[0][:, None], n[1]) for f in (np.minimum, np.maximum))
        near = (group[0][:, None] != group[1]) & (100 * smaller >= percent * larger)
        if by_sketch:
            near &= common >= least[np.minimum(larger, SKETCH)]
        else:
            near &= 100 * common >= percent * (smaller + larger - common)
        pairs = joining_pairs(near, group)
        return _links([node[0][i] for i, _ in pairs], [node[1][j] for _, j in pairs])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            keys = np.column_stack([np.asarray(batch[c]) for c in ("place", "i", "j")])
            borders = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
            for start, end in zip([0, *borders], [*borders, len(keys)]):
                if held and tuple(keys[start]) != current:
                    yield search(pa.Table.from_batches(held))
                    held = []
                current = tuple(keys[start])
                held.append(batch.slice(start, end - start))
        if held:
            yield search(pa.Table.from_batches(held))

    return run


def _links(a: list, b: list) -> pa.RecordBatch:
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def outsiders_in_blocks(members: DataFrame, most_hashes: int | None = None) -> DataFrame:
    """Deals ``members`` (``place``, ``node``, ``component``, ``n_shingles``) into blocks ``i``, ``j`` of their places.

    Left ones are outside the largest group of their place; they meet all its members.  Places
    with one group are left out.  Documents come with all their hashes, or at most ``most_hashes``.
    """
    hashes = F.col("n_shingles") if most_hashes is None else F.least("n_shingles", F.lit(most_hashes))
    shares = members.groupBy("place", "component").agg(F.count("*").alias("n"), F.sum(hashes).alias("size"))
    main = shares.groupBy("place").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.max(F.struct("n", "size")).alias("most"),
                                       F.sum("n").alias("n"), F.sum("size").alias("size")).where("most.n < n")
    parts = [F.greatest(F.ceil((F.col("n") - n) / PART), F.ceil((F.col("size") - size) / PART_SHINGLES), F.lit(1)).cast("int").alias(name)
             for name, n, size in (("p", F.col("most.n"), F.col("most.size")), ("q", F.lit(0), F.lit(0)))]
    met = join_frequent(members, main.select("place", "main", *parts, F.col("n").alias("met")), ["place"], "met").where("main is not null")

    def dealt(rows: DataFrame, own: str, own_parts: str, other: str, other_parts: str, is_left: bool) -> DataFrame:
        return rows.select("place", F.pmod(F.xxhash64("node"), own_parts).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.col(other_parts) - 1)).alias(other), F.lit(is_left).alias("is_left"),
                           "node", "component", "n_shingles").select("place", "i", "j", "is_left", "node", "component", "n_shingles")

    return dealt(met.where("component <> main"), "i", "p", "j", "q", True).unionByName(dealt(met, "j", "q", "i", "p", False))


def links_in_blocks(blocks: DataFrame, hashes: DataFrame, percent: int, by_sketch: bool) -> DataFrame:
    """Links (``a``, ``b``) between groups that the blocks' documents give, with each one's ``hashes``."""
    keys = ["place", "i", "j"]
    return (blocks.join(hashes, "node").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(_search_blocks(percent, by_sketch), "a long, b long"))


def leading_partners(lists: DataFrame) -> DataFrame:
    """Each document (``a``) with the one (``b``) that leads most of the lists it is in.

    A list is led by the entry whose lists are the longest: what most near copies resemble.
    """
    weights = lists.groupBy("node").agg(F.sum("n_list").alias("weight"))
    leaders = lists.join(weights, "node").groupBy("value").agg(
        F.max_by("node", F.struct("weight", -F.col("node"))).alias("leader"), F.count("*").alias("met"))
    led = join_frequent(lists, leaders, ["value"], "met").where("leader <> node").groupBy("node", "leader").agg(F.count("*").alias("n"))
    return led.groupBy(F.col("node").alias("a")).agg(F.max_by("leader", F.struct("n", "leader")).alias("b"))


def chosen_texts(docs: DataFrame, classes: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and the text of one document of each class in ``nodes``."""
    rows = stored(classes.select("node", "row_key").join(nodes, "node", "leftsemi"))
    rows = F.broadcast(rows) if rows.count() <= MOST_ROWS_SENT else rows
    return docs.select(_row_key().alias("row_key"), "text").join(rows, "row_key").drop("row_key").dropDuplicates(["node"])


def compare(pairs: DataFrame, classes: DataFrame, docs: DataFrame, percent: int, words: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) that are near: first by their sketches' union, then by all their shingles."""

    @F.arrow_udf("boolean")
    def may_be_near(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for lefts, rights in batches:
            found = []
            for a, b in zip(lefts, rights):
                a, b = (np.frombuffer(s.as_py(), np.uint32) for s in (a, b))
                union = np.union1d(a, b)[:SKETCH]
                common = np.intersect1d(a, b)
                found.append(int(np.searchsorted(common, union[-1], "right")) >= least_common(len(union), percent))
            yield pa.array(found, pa.bool_())

    @F.arrow_udf("boolean")
    def is_near(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shingles = lru_cache(8)(shingle_set)
        for lefts, rights in batches:
            found = []
            for a, b in zip(lefts, rights):
                a, b = (shingles(t.as_py() or "", words) for t in (a, b))
                both = len(a & b)
                found.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.array(found, pa.bool_())

    sides = [classes.select(F.col("node").alias(s), F.col("sketch").alias(f"sketch_{s}"), F.col("n_shingles").alias(f"n_{s}")) for s in "ab"]
    sized = pairs.join(sides[0], "a").join(sides[1], "b").where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    likely = stored(sized.where(may_be_near.asNondeterministic()("sketch_a", "sketch_b")).select("a", "b"))
    texts = stored(chosen_texts(docs, classes, likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()))
    for s in "ab":
        likely = likely.join(texts.select(F.col("node").alias(s), F.col("text").alias(f"text_{s}")), s)
    return stored(likely.where(is_near.asNondeterministic()("text_a", "text_b")).select("a", "b"))


def followers(links: DataFrame) -> DataFrame:
    """``component`` of each ``node`` in links that lead every ``a`` to one ``b``: the document it follows, or itself if others follow it."""
    led = links.select(F.col("b").alias("node"), F.col("b").alias("component"), F.lit(True).alias("leads"))
    both = led.unionByName(links.select(F.col("a").alias("node"), F.col("b").alias("component"), F.lit(False).alias("leads")))
    return both.groupBy("node").agg(F.max_by("component", "leads").alias("component"))


def with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Adds each row's ``component`` by its ``node``; a node without a group is one of its own."""
    return rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY, words: int = SHINGLE_WORDS, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_shingles`` and ``component_id``, the smallest key that near documents lead to.

    Two documents are near if at least ``percent`` of all their distinct shingles are common to
    both.  Texts without words, null ones too, are near nothing, and stand alone under their own
    key.  Null keys are passed over when the smallest is chosen; a group of only such has a null id.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sets = stored(with_sketches(docs, percent, words))
    classes = stored(sets.where("n_shingles > 0").groupBy("digest").agg(
        F.min("key").alias("least"), F.count("*").alias("copies"), *[F.min(c).alias(c) for c in ("row_key", "n_shingles", "sketch", "entries")])
        .withColumn("node", F.monotonically_increasing_id()))
    entries = classes.select("node", "n_shingles", F.explode("entries").alias("value"))
    sizes = entries.groupBy("value").agg(F.count("*").alias("n_list")).where("n_list > 1")
    lists = stored(join_frequent(entries, sizes.withColumn("met", F.col("n_list")), ["value"], "met").where("n_list is not null"))
    links = compare(leading_partners(lists), classes, docs, percent, words)
    groups = stored(followers(links))

    sketches = classes.select("node", F.col("sketch").alias("hashes"))
    grouped = with_groups(lists.select(F.col("value").alias("place"), "node", "n_shingles"), groups)
    likely = stored(links_in_blocks(outsiders_in_blocks(grouped, SKETCH), sketches, percent, by_sketch=True))

    # What estimates join is compared by all shingles; other documents are done.
    clusters = connected_components(links.unionByName(likely)).withColumnRenamed("component", "place")
    blocks = stored(outsiders_in_blocks(with_groups(clusters.join(classes.select("node", "n_shingles"), "node"), groups)))
    hashed = F.arrow_udf(lambda texts: pa.array([_hashes(t.as_py() or "", words).tobytes() for t in texts], pa.binary()), "binary")
    shingles = stored(chosen_texts(docs, classes, blocks.select("node").distinct()).select("node", hashed("text").alias("hashes")))
    links = links.unionByName(stored(links_in_blocks(blocks, shingles, percent, by_sketch=False)))

    named = with_groups(classes, connected_components(links))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"), F.sum("copies").alias("members")).where("members > 1")
    found = named.join(least, "component").select("digest", "component_id", F.col("copies").alias("met"))
    return join_frequent(sets.select("key", "n_shingles", "digest"), found, ["digest"], "met").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))
