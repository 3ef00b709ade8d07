"""Exact search for the k highest inner products, by narrowing histograms of all scores.

Every query is scored against every candidate, block against block.  Blocks are stored, and
tasks read them from there, so that vectors are not shuffled once for each block they meet;
nor is anything sent to all tasks that grows with the queries.  A first pass counts
each query's scores in wide bins over the possible range.  The bin that holds the kth highest
score is cut into narrower bins and counted again, until a bin is one score wide.  Then the
kth score is known, and a last pass returns what lies above it, and of the candidates that
have just that score those with the smallest ids.  Neither all scores nor a query's whole
list are ever held or moved.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, functions as F

from churnscope.llm.storing import stored

#: Bins that each pass cuts an interval into, as a power of two.
BIN_BITS = 10
#: Vectors in a block of queries and of candidates (on average).
QUERY_BLOCK, CANDIDATE_BLOCK = 512, 2048
#: Blocks that a task reads of each side (on average), and the parts that candidates are dealt into as far as that allows.
TASK_BLOCKS, CANDIDATE_PARTS = 32, 16


def fixed_point(vector: str | Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down, as longs; null if the vector or a component is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    fit = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(fit, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _packed(vectors: DataFrame, blocks: int, parts: int, names: tuple[str, str, str, str, str]) -> DataFrame:
    """Rows (id, vector, and for queries low and wanted) as stored blocks of vectors of one length, dealt into ``parts``.

    Repeated ids count once; of different vectors under one id the smallest is taken.
    """
    number, size, ids, packed, bounds = names
    schema = pa.schema([(number, pa.int32()), (size, pa.int32()), (ids, pa.binary()), (packed, pa.binary()), (bounds, pa.binary())])

    def pack(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        width = group["width"][0].as_py()
        own = group["id"].to_numpy()
        rows = group["vector"].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(len(own), width)
        order = np.lexsort((*rows.T[::-1], own)) if len(np.unique(own)) < len(own) else np.argsort(own)
        order = order[np.unique(own[order], return_index=True)[1]]
        extra = np.stack([group["low"].to_numpy(), group["wanted"].to_numpy()])[:, order]
        columns = [[group["number"][0].as_py()], [width], *([x.astype(np.int64).tobytes()] for x in (own[order], rows[order], extra))]
        return pa.table([pa.array(c, t.type) for c, t in zip(columns, schema)], schema=schema)

    return stored(vectors.select("id", "vector", "low", "wanted", F.size("vector").alias("width"),
                                 F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("number"))
                  .repartition(parts, "number").groupBy("number", "width")
                  .applyInArrow(pack, f"{number} int, {size} int, {ids} binary, {packed} binary, {bounds} binary"))


def _each_pair(new_work, names: list[str]):
    """Works through pairs of blocks; ``new_work`` gives each block of queries its own object.

    That gets all scores of one block of candidates after the other, and gives its result at the end.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = work = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                read = lambda name: np.frombuffer(row[name], np.int64)
                if (row["query_block"], row["query_width"]) != current:
                    if work:
                        yield pa.record_batch(work.result(), names)
                    current = row["query_block"], row["query_width"]
                    work = new_work(read("query_ids"), *read("query_bounds").reshape(2, -1))
                if row["width"] != row["query_width"]:
                    continue
                ids, others = read("query_ids"), read("ids")
                q, c = (read(v).reshape(len(i), row["width"]) for v, i in (("query_vectors", ids), ("vectors", others)))
                largest = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * row["width"]
                # Doubles are exact, and much faster, as long as no sum reaches 2**53.
                scores = (q.astype(float) @ c.astype(float).T).astype(np.int64) if largest < 2**53 else q @ c.T
                # Ids are in order: a query's own place among the candidates, if it has one.
                own = np.minimum(np.searchsorted(others, ids), len(others) - 1)
                rows = np.flatnonzero(others[own] == ids)
                work.add(others, scores, (rows, own[rows]))
        if work:
            yield pa.record_batch(work.result(), names)

    return run


class _Bins:
    """Filled bins from the top of each query's interval down, as far as the wanted score can lie."""

    def __init__(self, bits: int, step: int, ids: np.ndarray, low: np.ndarray, wanted: np.ndarray):
        self.bits, self.ids, self.first, self.wanted = bits, ids, low >> bits, wanted
        self.counts = np.zeros((len(ids), 1 << step), np.int64)

    def add(self, others: np.ndarray, scores: np.ndarray, own: tuple[np.ndarray, np.ndarray]) -> None:
        bins = (scores >> self.bits) - self.first[:, None]
        inside = (bins >= 0) & (bins < self.counts.shape[1])
        inside[own] = False
        places = (bins + np.arange(len(bins))[:, None] * self.counts.shape[1])[inside]
        self.counts += np.bincount(places, minlength=self.counts.size).reshape(self.counts.shape)

    def result(self) -> list[np.ndarray]:
        above = np.cumsum(self.counts[:, ::-1], axis=1)[:, ::-1] - self.counts
        query, place = np.nonzero((self.counts > 0) & (above < self.wanted[:, None]))
        return [self.ids[query], self.first[query] + place, self.counts[query, place], self.wanted[query]]


class _Best:
    """The k best candidates of each query at or above its kth score."""

    def __init__(self, k: int, ids: np.ndarray, low: np.ndarray, wanted: np.ndarray):
        self.k, self.ids, self.low = k, ids, low
        self.found = [np.empty(0, np.int64)] * 3

    def add(self, others: np.ndarray, scores: np.ndarray, own: tuple[np.ndarray, np.ndarray]) -> None:
        high = scores >= self.low[:, None]
        high[own] = False
        query, place = np.nonzero(high)
        query, ids, scores = (np.concatenate(x) for x in zip(self.found, (query, others[place], scores[query, place])))
        order = np.lexsort((ids, -scores, query))
        order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < self.k]
        self.found = [query[order], ids[order], scores[order]]

    def result(self) -> list[np.ndarray]:
        return [self.ids[self.found[0]], *self.found[1:]]


def top_scores(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k highest inner products.

    Both inputs have a long ``id`` and a ``vector`` of longs whose sums of products fit a long.
    Rows with a null id or vector take no part, a candidate is never matched with a query of
    its own id, and vectors of different lengths have no score.  Equal scores go by smaller
    id.  Queries with fewer candidates get all of them; without any they get no row.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))

    def sized(df: DataFrame) -> tuple[DataFrame, int, float]:
        df = df.where("id is not null and vector is not null").select("id", "vector")
        n, longest = df.agg(F.count("*"), F.max(norm)).first()
        return df, n, longest or 0.0

    (queries, asked, query_norm), (candidates, there, norm_there) = sized(queries), sized(candidates)
    blocks, query_blocks = max(1, -(-there // CANDIDATE_BLOCK)), max(1, -(-asked // QUERY_BLOCK))
    packed = _packed(candidates.withColumns({"low": F.lit(0), "wanted": F.lit(0)}), blocks, max(min(blocks, CANDIDATE_PARTS), -(-blocks // TASK_BLOCKS)),
                     ("block", "width", "ids", "vectors", "bounds")).drop("block", "bounds")

    def scored(bounded: DataFrame, new_work, names: list[str]) -> DataFrame:
        sides = _packed(bounded, query_blocks, -(-query_blocks // TASK_BLOCKS), ("query_block", "query_width", "query_ids", "query_vectors", "query_bounds"))
        # Every pair of parts is a task that reads both from where they are stored.
        pairs = sides.crossJoin(packed.hint("shuffle_replicate_nl"))
        return pairs.mapInArrow(_each_pair(new_work, names), ", ".join(f"{n} long" for n in names))

    # All scores lie within the product of the longest norms; a bit more allows for rounding.
    bits = min(63, int(query_norm * norm_there).bit_length() + 2)
    bounded = queries.withColumns({"low": F.lit(-(1 << bits - 1)), "wanted": F.lit(k)})
    while bits:
        step = min(BIN_BITS, bits)
        bits -= step
        bins = scored(bounded, partial(_Bins, bits, step), ["id", "bin", "n", "wanted"]).groupBy("id", "bin").agg(
            F.sum("n").alias("n"), F.max("wanted").alias("wanted"))
        above = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("bin"))) - F.col("n")
        chosen = (bins.withColumn("above", above).where("above < wanted")
                  .groupBy("id").agg(F.min("bin").alias("bin"), F.min(F.col("wanted") - F.col("above")).alias("wanted")))
        # One row for each query: too many to be sent to every task.
        bounded = queries.join(stored(chosen).hint("merge"), "id").select("id", "vector", (F.col("bin") * (1 << bits)).alias("low"), "wanted")
    found = scored(bounded, partial(_Best, k), ["query_id", "vec_id", "score"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


# Functions of this module run inside executor tasks; ship them by value so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
