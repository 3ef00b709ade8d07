"""SimHash fingerprints of documents, and groups of documents whose fingerprints nearly agree.

Fingerprints within d bits of each other agree wholly on at least one of d + 1 blocks of
bits.  This is the top of the index: each block's value leads to the fingerprints that have
it, and where too many do, blocks of the remaining bits tell them apart further.  Below it
they are sorted by Gray rank, so that neighbours share most bits, and runs of them form the
leaves of a tree whose nodes hold the bits all their members share.  The bits in which two
nodes' shared patterns differ add to the difference of all their members, so two nodes that
already differ in more than d bits are dropped as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh64_intdigest

from churnscope.llm.components import connected_components
from churnscope.llm.storing import stored

SHINGLE_WORDS = 4
MOST_BITS = 4
#: Fingerprints of a leaf of the tree, and children of its other nodes.
NODE, FAN = 32, 4
#: Most fingerprints that are searched as one, and how often the keys of crowded ones are refined.
PART, KEY_LEVELS = 4096, 3


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """Bit i is set if it is set in more than half of the shingles' hashes, repeats included.

    Words are set apart by ASCII white space and A-Z are lower-cased.  A shorter text is one
    shingle; a text without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxh64_intdigest(b" ".join(words), seed)
    shifted = [words[i:] for i in range(shingle_words)]
    hashes = np.array([xxh64_intdigest(s, seed) for s in map(b" ".join, zip(*shifted))], ">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Adds ``fingerprint``, the 64 bits as a signed long; a null text has no words."""

    @F.arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = [fingerprint(value.as_py() or "", shingle_words) for value in batch]
            yield pa.array(np.array(values, np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", run(F.col(text)))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Positions in the reflected Gray code, where neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of nodes over sorted values, from the leaves of NODE values up to a single node.

    A node is held as the bits that all values below it share, and their pattern.
    """
    starts = np.arange(0, len(values), NODE)
    every, some = np.bitwise_and.reduceat(values, starts), np.bitwise_or.reduceat(values, starts)
    levels = [(every | ~some, every)]
    while len(every) > 1:
        starts = np.arange(0, len(every), FAN)
        every, some = np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)
        levels.append((every | ~some, every))
    return levels


def _near_leaves(left: np.ndarray, right: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of leaves that may hold near values, found from the top down.

    The bits in which the patterns of two nodes differ count for all values below them, so a
    pair that differs in more than ``most_bits`` bits is dropped with everything below it.
    """
    ups, downs = _levels(left), _levels(right)
    a = b = np.zeros(1, np.int64)
    while True:
        (amask, abits), (bmask, bbits) = ups[-1], downs[-1]
        near = np.bitwise_count((abits[a] ^ bbits[b]) & amask[a] & bmask[b]) <= most_bits
        a, b = a[near], b[near]
        if len(ups) == len(downs) == 1:
            return a, b
        deeper_left, deeper_right = len(ups) >= len(downs), len(downs) >= len(ups)
        if deeper_left:
            ups.pop()
            a, b = _children(a, b, len(ups[-1][0]))
        if deeper_right:
            downs.pop()
            b, a = _children(b, a, len(downs[-1][0]))


def _children(opened: np.ndarray, other: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Every node of ``opened`` replaced by its children, each beside the same node as before."""
    below = (opened[:, None] * FAN + np.arange(FAN)).ravel()
    there = below < count
    return below[there], np.repeat(other, FAN)[there]


def near_links(left: np.ndarray, right: np.ndarray | None, most_bits: int) -> tuple[list[int], list[int]]:
    """A forest that joins all values within ``most_bits`` bits of each other, within ``left`` or between both.

    Values that hang together already are not joined again, so a dense group gives no more
    links than it has values.
    """
    left = left[np.argsort(gray_rank(left))]
    other = left if right is None else right[np.argsort(gray_rank(right))]
    a, b = _near_leaves(left, other, most_bits)
    if right is None:
        a, b = a[a <= b], b[a <= b]
    near_first = np.argsort(np.abs(b - a), kind="stable")
    tree = np.arange(len(left) + (0 if right is None else len(other)))
    shift = 0 if right is None else len(left)
    found: tuple[list[int], list[int]] = ([], [])
    for i, j in zip((a[near_first] * NODE).tolist(), (b[near_first] * NODE).tolist()):
        x, y = left[i:i + NODE], other[j:j + NODE]
        tx, ty = tree[i:i + len(x)], tree[shift + j:shift + j + len(y)]
        near = (np.bitwise_count(x[:, None] ^ y) <= most_bits) & (tx[:, None] != ty)
        if near.any():
            for p, q in zip(*map(np.ndarray.tolist, np.nonzero(near))):
                if tx[p] != ty[q]:
                    tree[tree == ty[q]] = tx[p]
                    found[0].append(int(x[p]))
                    found[1].append(int(y[q]))
    return found


def _search_entries(most_bits: int):
    """Reads index entries sorted by key and yields the links within each."""

    def links(values: np.ndarray, side: np.ndarray) -> tuple[list[int], list[int]]:
        if not side.any():
            return near_links(values, None, most_bits)
        left, right = values[side == 1], values[side == 2]
        return near_links(left, right, most_bits) if len(left) and len(right) else ([], [])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            columns = [np.asarray(c) for c in batch.columns]
            if rest is not None:
                columns = [np.concatenate(x) for x in zip(rest, columns)]
            yield from search(columns, last := int(np.flatnonzero(_borders(columns))[-1]))
            rest = [c[last:] for c in columns]
        if rest is not None:
            yield from search(rest, len(rest[0]))

    def _borders(columns: list[np.ndarray]) -> np.ndarray:
        new = np.ones(len(columns[0]), bool)
        new[1:] = np.any([c[1:] != c[:-1] for c in columns[:-2]], axis=0)
        return new

    def search(columns: list[np.ndarray], end: int) -> Iterator[pa.RecordBatch]:
        if not end:
            return
        starts = np.flatnonzero(_borders(columns)[:end])
        sizes = np.diff([*starts, end])
        found = ([], [])
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            a, b = links(columns[-2][start:start + size].view(np.uint64), columns[-1][start:start + size])
            found[0].extend(a)
            found[1].extend(b)
        if found[0]:
            yield pa.record_batch([np.array(x, np.uint64).view(np.int64) for x in found], ["a", "b"])

    return run


def finer_masks(shared: int, most_bits: int) -> list[int]:
    """The bits of ``shared`` with each of ``most_bits`` + 1 blocks of the other bits.

    Two near values that agree on ``shared`` agree on at least one of these as well.
    """
    free = [bit for bit in range(64) if not shared >> bit & 1]
    cuts = [round(i * len(free) / (most_bits + 1)) for i in range(most_bits + 2)]
    return [shared | sum(1 << bit for bit in free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _keyed(values: DataFrame, masks: dict[int | None, list[int]]) -> DataFrame:
    """Each fingerprint under the bits that every finer mask of its present one leaves of it."""
    def under(mask: int) -> Column:
        signed = F.lit(mask - (mask >> 63 << 64)).cast("long")
        return F.struct(signed.alias("mask"), F.col("fingerprint").bitwiseAND(signed).alias("value"))

    present = F.col("mask") if "mask" in values.columns else F.lit(None).cast("long")
    finer = reduce(lambda rest, mask: F.when(present.eqNullSafe(F.lit(mask and mask - (mask >> 63 << 64)).cast("long")),
                                             F.array(*map(under, masks[mask]))).otherwise(rest),
                   masks, F.lit(None))
    return values.select("fingerprint", F.explode(finer).alias("at")).select("at.mask", "at.value", "fingerprint")


def fingerprint_links(fingerprints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct values of ``fingerprint`` within ``most_bits`` bits.

    Not every near pair is a row, but any two near fingerprints are joined by a chain of rows.
    Keys that lead to more than PART fingerprints are replaced by keys of more bits, so each
    fingerprint has a fixed number of entries, however large the table is.  What is still
    crowded under the finest keys is a dense group, and is searched part against part.
    """
    masks: dict[int | None, list[int]] = {None: finer_masks(0, most_bits)}
    entries, found = _keyed(fingerprints, masks), []
    for level in range(1, KEY_LEVELS + 1):
        # Entries alone under their key have no partner there.
        sizes = stored(entries.groupBy("mask", "value").agg(F.count("*").alias("n")).where("n > 1"))
        counted = entries.join(sizes, ["mask", "value"])
        crowded = not sizes.where(F.col("n") > PART).isEmpty()
        if level == KEY_LEVELS or not crowded:
            found.append(counted)
            break
        found.append(counted.where(F.col("n") <= PART))
        masks = {mask: finer_masks(mask, most_bits) for finer in masks.values() for mask in finer}
        entries = _keyed(counted.where(F.col("n") > PART), masks)
    parts = F.ceil(F.col("n") / PART).cast("int")
    dealt = reduce(DataFrame.unionByName, found).withColumn("own", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))
    # An entry of several parts is searched once for each pair of them, each pair in a place of its own.
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    keyed = dealt.select("mask", "value", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
                         "fingerprint", side.cast("int").alias("side"))
    keys = ["mask", "value", "first", "second"]
    return keyed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_search_entries(most_bits), "a long, b long")


def near_duplicates(docs: DataFrame, most_bits: int = MOST_BITS, key: str = "doc_id", fingerprints: str = "fingerprint") -> DataFrame:
    """Adds ``component_id``: the smallest key that chains of near fingerprints lead to.

    Documents without near ones stand alone under their own key.  Null keys are passed over
    when the smallest is chosen; a group of only such has a null id.  Copies count once in
    the search, however many there are.
    """
    distinct = docs.groupBy(F.col(fingerprints).alias("fingerprint")).agg(F.min(key).alias("_least"))
    distinct = stored(distinct)
    members = connected_components(fingerprint_links(distinct.select("fingerprint"), most_bits))
    named = (distinct.join(members, distinct["fingerprint"] == members["node"], "left")
             .select("fingerprint", "_least", F.coalesce("component", "fingerprint").alias("_group")))
    groups = named.groupBy("_group").agg(F.min("_least").alias("component_id"))
    found = named.join(groups, "_group").select(F.col("fingerprint").alias("_fingerprint"), "component_id")
    return docs.drop("component_id").join(found, F.col(fingerprints) == F.col("_fingerprint")).drop("_fingerprint")
