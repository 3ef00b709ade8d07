"""Text chunking, corpus assembly, embedding and nearest-neighbour search.

Chunking and rendering are array expressions on each document, so they stay narrow.
Nearest-neighbour search never materialises query x entry pairs: blocks of queries meet
blocks of entries, each task keeps only the k best entries of a query (vectorised with
NumPy), and a per-query top-k merges the partial lists.  The exact search stores the blocks
once and lets tasks read them from there, so vectors are shuffled once only.
The approximate search deals both sides into cells around sampled entries first and lets a
query meet only the entries of its nearest cells, unless it lies far from all of them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import FloatType

from churnscope.session import checkpoint_root

CHUNK_SIZE = 800
CHUNK_OVERLAP = 150
# Whitespace as Python's str.isspace sees it: Unicode white space plus the separators 0x1c-0x1f.
NON_BLANK = r"(?U)[^\s\x{1c}-\x{1f}]"
# Vectors that a block of queries or entries holds on average.
BLOCK_ROWS = 4096
# Blocks of queries and of entries that a task of the exact search reads at most, and the tasks that it is dealt into if there are enough blocks.
QUERY_BLOCKS, ENTRY_BLOCKS, TASKS = 4, 64, 32
# Cells of the approximate search: their centers are sent to all tasks, so there are at most this many.
MOST_CELLS = 1024
EMBED_DIM = 64


def normalize_newlines(text: Column) -> Column:
    return F.regexp_replace(text, "\r\n", "\n")


def kept_windows(text: Column, chunk_size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> Column:
    """Array of (start, text) windows of a document that hold a non-whitespace character.

    One pass over the text: each match looks ahead for its window and moves on by one step.
    """
    if overlap >= chunk_size:
        raise ValueError("overlap must be smaller than chunk_size")
    step = chunk_size - overlap
    found = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{1,{chunk_size}}})).{{1,{step}}}"), F.lit(1))
    windows = F.transform(found, lambda w, i: F.struct((i.cast("long") * step).alias("start"), w.alias("text")))
    return F.filter(windows, lambda w: w["text"].rlike(NON_BLANK))


def chunk_documents(docs: DataFrame, key: str, text: str, chunk_size: int = CHUNK_SIZE,
                    overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """One row per kept window: key, start, chunk_id (position among kept windows), text."""
    return docs.select(F.col(key), F.posexplode(kept_windows(F.col(text), chunk_size, overlap))
                       .alias("chunk_id", "w")).select(key, "w.start", F.col("chunk_id").cast("int"), "w.text")


def customer_sentence(df: DataFrame) -> Column:
    """The corpus sentence for one customer row; null values are shown as empty text."""
    def s(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))
    return F.concat(F.lit("Customer ID "), s("id"), F.lit(", Gender: "), s("gender"),
                    F.lit(", Service: "), s("InternetService"), F.lit(", Contract: "), s("Contract"),
                    F.lit(", Monthly Charges: "), s("MonthlyCharges"), F.lit(", Churn Status: "), s("Churn"))


def embed_texts(df: DataFrame, text: str = "text", out: str = "embedding", dim: int = EMBED_DIM) -> DataFrame:
    """Adds a deterministic lexical embedding of ``text``: hashed token counts, L2-normalised.

    Tokens are lower-cased runs of letters and digits (MLlib ``RegexTokenizer``), hashed
    into ``dim`` slots (``HashingTF``) and scaled to unit length (``Normalizer``); a text
    without tokens gives the zero vector.  Equal texts give equal vectors, and the same
    encoder serves corpus entries and questions.
    """
    from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
    from pyspark.ml.functions import vector_to_array

    tok = RegexTokenizer(inputCol=text, outputCol="_tok", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=dim)
    norm = Normalizer(inputCol="_tf", outputCol="_vec", p=2.0)
    staged = df.withColumn(text, F.coalesce(F.col(text), F.lit("")))
    vec = norm.transform(tf.transform(tok.transform(staged)))
    return vec.withColumn(out, vector_to_array("_vec", "float32")).drop("_tok", "_tf", "_vec")


# ---------------------------------------------------------------- nearest entries


def _first_of_each(rows: np.ndarray, distances: np.ndarray, names: np.ndarray, k: int):
    """The k smallest (distance, name) of every row number, in order."""
    order = np.lexsort((names.astype(str), distances, rows))
    rows, distances, names = rows[order], distances[order], names[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[first], distances[first], names[first]


def _kth_distances(rows: np.ndarray, distances: np.ndarray, n: int, k: int) -> np.ndarray:
    """The kth distance found for each of n rows, infinity if there are fewer."""
    known = np.bincount(rows, minlength=n)
    kth = np.full(n, np.inf)
    kth[known == k] = distances[(np.cumsum(known) - 1)[known == k]]
    return np.where(np.isnan(kth), np.inf, kth)


def _nearest_of_block(queries: np.ndarray, entries: np.ndarray, names: np.ndarray, k: int, slice_rows: int, found: tuple | None = None):
    """(query number, distance, entry name) of the k nearest entries of every query, in order.

    ``found``: what other entries gave before.  A matrix product gives all distances but for
    rounding.  Entries that it places within the k nearest, or as near as its error allows, are
    measured exactly.  Vectors with NaN come last.
    """
    found = found or (np.empty(0, dtype=np.int64), np.empty(0), np.empty(0, dtype=str))
    lengths = (queries ** 2).sum(axis=1)
    for lo in range(0, len(entries), slice_rows):
        part = entries[lo:lo + slice_rows]
        others = (part ** 2).sum(axis=1)
        most = lengths + 2 * np.fmax.reduce(others)
        # Single precision is twice as fast and lets a few more entries through.
        kind, unit = (np.float32, 2e-7) if np.fmax.reduce(most, initial=0) < 1e30 else (np.float64, 1e-15)
        error = (queries.shape[1] + 8) * unit * most + 1e-30
        # Squared distances less the query's own length.
        rough = np.column_stack([queries, np.ones(len(queries))]).astype(kind) @ np.vstack([-2 * part.T, others]).astype(kind)
        # No entry further away can be among the k nearest.
        limit = _kth_distances(*found[:2], len(queries), k) - lengths + error
        near = rough <= limit[:, None].astype(kind)
        if len(part) >= k and np.count_nonzero(near) > 4 * k * len(queries):
            limit = np.fmin(limit, np.partition(rough, k - 1, axis=1)[:, k - 1] + 2 * error)
            near = rough <= limit[:, None].astype(kind)
        near[~np.isfinite(limit)] = True
        rows, columns = np.nonzero(near)
        if not len(rows):
            continue
        # Squared differences summed dimension by dimension, in the order Spark's array
        # aggregate uses, so distances match the column expression exactly.
        distances = np.zeros(len(rows))
        for j in range(queries.shape[1]):
            distances += (queries[rows, j] - part[columns, j]) ** 2
        changed = np.zeros(len(queries), dtype=bool)
        changed[rows] = True
        again = changed[found[0]]
        new = rows, distances, names[lo + columns].astype(str)
        better = _first_of_each(*(np.concatenate((old[again], more)) for old, more in zip(found, new)), k)
        found = tuple(np.concatenate((old[~again], more)) for old, more in zip(found, better))
        order = np.argsort(found[0], kind="stable")
        found = tuple(values[order] for values in found)
    return found


def _block_topk(k: int, slice_rows: int = 1024):
    """The k nearest entries of one block for every query of another."""
    def run(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for size, alike in queries.groupby(queries["embedding"].map(len)):
            fitting = entries[entries["embedding"].map(len) == size]
            if fitting.empty:
                continue
            rows, distances, names = _nearest_of_block(
                np.stack(alike["embedding"].to_numpy()).astype(np.float64),
                np.stack(fitting["embedding"].to_numpy()).astype(np.float64),
                fitting["entry_id"].to_numpy(dtype=object), k, slice_rows)
            parts.append(pd.DataFrame({"qid": alike["qid"].to_numpy()[rows], "entry_id": names, "distance": distances}))
        return pd.concat(parts) if parts else pd.DataFrame({"qid": [], "entry_id": [], "distance": []})
    return run


def _nearest_in_cells(queries: DataFrame, entries: DataFrame, k: int, query_key: str, block: int) -> DataFrame:
    """The k nearest entries per query among those that share a cell with it.

    ``queries``: (qid, embedding, cell), one row for each cell a query looks into;
    ``entries``: (entry_id, embedding, cell).  Large cells are cut into blocks on both sides,
    so a cell that holds most of the corpus is shared by many tasks.
    """
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias(name))

    # One row for each cell, of which there are at most MOST_CELLS.
    sizes = F.broadcast(blocks(queries, "n_q").join(blocks(entries, "n_e"), "cell"))

    def dealt(df: DataFrame, key: str, own: str, n_own: str, other: str, n_other: str) -> DataFrame:
        return df.join(sizes, "cell").select(
            "cell", key, "embedding", F.pmod(F.xxhash64(key), F.col(n_own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(n_other) - 1)).alias(other))

    keys = ["cell", "q_block", "e_block"]
    found = (dealt(queries, "qid", "q_block", "n_q", "e_block", "n_e").groupBy(*keys)
             .cogroup(dealt(entries, "entry_id", "e_block", "n_e", "q_block", "n_q").groupBy(*keys))
             .applyInPandas(_block_topk(k), "qid long, entry_id string, distance double"))
    return _k_best(found, k, query_key)


def _k_best(found: DataFrame, k: int, query_key: str) -> DataFrame:
    best = Window.partitionBy("qid").orderBy("distance", "entry_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("qid").alias(query_key), F.col("rank").cast("int"), "entry_id", "distance"))


def _with_vectors(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.where(F.col("embedding").isNotNull()).select(F.col(key).alias(name), "embedding")


def _stored_blocks(df: DataFrame, key: str, kind: str, parts: int, block: int) -> DataFrame:
    """Rows (key, embedding) as stored blocks of vectors of one length, dealt into ``parts``.

    Components keep their precision, so single ones take half the room.
    """
    single = df.schema["embedding"].dataType.elementType == FloatType()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths()
            for width in lengths.unique().to_pylist():
                alike = batch.filter(pc.equal(lengths, width))
                for lo in range(0, alike.num_rows, block):
                    part = alike.slice(lo, block)
                    values = part["embedding"].flatten().to_numpy(zero_copy_only=False)
                    yield pa.record_batch([pa.array([width], pa.int32()), pa.array([part[key].to_pylist()], pa.list_(part[key].type)),
                                           pa.array([values.astype(np.float32 if single else np.float64).tobytes()], pa.binary())], ["width", "keys", "vectors"])

    checkpoint_root(df.sparkSession)
    dealt = df.select(key, F.col("embedding").cast("array<float>" if single else "array<double>")).repartition(parts, key)
    return dealt.mapInArrow(pack, f"width int, keys array<{kind}>, vectors binary").checkpoint()


def _nearest_of_pairs(k: int, slice_rows: int = 1024):
    """The k nearest entries for the queries of each block, over all blocks of entries that follow each other with it."""
    def matrix(row: dict, name: str, keys: str) -> np.ndarray:
        components = len(row[keys]) * row["width"]
        if not components:
            return np.zeros((len(row[keys]), 0))
        kind = np.float32 if len(row[name]) == 4 * components else np.float64
        return np.frombuffer(row[name], kind).reshape(-1, row["width"]).astype(np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            rows, distances, names = found
            return pa.record_batch([pa.array(qids[rows], pa.int64()), pa.array(names.tolist(), pa.string()), pa.array(distances)],
                                   ["qid", "entry_id", "distance"])

        number = found = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["number"] != number:
                    if found:
                        yield result()
                    number, found, qids = row["number"], None, np.array(row["qids"], np.int64)
                if row["width"] == row["entry_width"]:
                    # Without components all distances are zero.
                    queries, entries = matrix(row, "queries", "qids"), matrix(row, "entries", "names")
                    found = _nearest_of_block(queries, entries, np.array(row["names"], dtype=str), k, slice_rows, found)
        if found:
            yield result()

    return run


def knn_join(queries: DataFrame, corpus: DataFrame, k: int = 3, query_key: str = "question_id",
             block: int = BLOCK_ROWS) -> DataFrame:
    """Exact k nearest entries per query by squared Euclidean distance (ties by entry_id).

    ``queries``: (query_key, embedding); ``corpus``: (entry_id, embedding).  Null
    embeddings are skipped.  Returns query_key, rank (1..k), entry_id, distance.
    """
    q, e = _with_vectors(queries, query_key, "qid"), _with_vectors(corpus, "entry_id", "entry_id")
    asked, there = (-(-df.count() // block) for df in (q, e))
    # Each part of the entries gives k rows for every query, so there are only as many as their size or the number of tasks asks for.
    q_parts = max(1, min(asked, TASKS), -(-asked // QUERY_BLOCKS))
    e_parts = max(1, min(there, -(-TASKS // q_parts)), -(-there // ENTRY_BLOCKS))
    q = _stored_blocks(q, "qid", "long", q_parts, block).select(
        F.monotonically_increasing_id().alias("number"), "width", F.col("keys").alias("qids"), F.col("vectors").alias("queries"))
    e = _stored_blocks(e, "entry_id", "string", e_parts, block).select(
        F.col("width").alias("entry_width"), F.col("keys").alias("names"), F.col("vectors").alias("entries"))
    # Every pair of parts is a task that reads both from where they are stored.
    found = q.crossJoin(e.hint("shuffle_replicate_nl")).mapInArrow(_nearest_of_pairs(k), "qid long, entry_id string, distance double")
    return _k_best(found, k, query_key)


def _nearest_cells(centers: np.ndarray, probes: int, within: float = np.inf):
    """Column function: the centers nearest to a vector, or none if all are further than ``within`` (squared)."""
    @F.pandas_udf("array<int>")
    def run(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype=object)
        vecs = np.stack(vectors.to_numpy()).astype(np.float64)
        far = _squared_distances(vecs, centers)
        nearest = np.argsort(far, axis=1, kind="stable")[:, :probes].astype(np.int32)
        return pd.Series([cells if near else cells[:0] for cells, near in zip(nearest, far.min(axis=1) <= within)])
    return run


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ** 2).sum(axis=1)[:, None] - 2 * a @ b.T + (b ** 2).sum(axis=1)


def approx_knn_join(queries: DataFrame, corpus: DataFrame, k: int = 3, query_key: str = "question_id",
                    cells: int | None = None, probes: int = 8, block: int = BLOCK_ROWS) -> DataFrame:
    """k nearest entries, looked for only in the ``probes`` cells nearest to each query.

    Centers are ``cells`` entries taken by a hash of their id (the square root of the corpus
    size unless given, at most MOST_CELLS), and every entry belongs to the nearest center.
    A query that is further from all centers than three quarters of them are from their own
    neighbours lies outside the corpus's topics: its nearest entries may be anywhere, so it is
    compared with all of them.  Distances are exact; an entry in a cell further away can be
    missed.  All vectors must have the same length.
    """
    q, c = _with_vectors(queries, query_key, "qid"), _with_vectors(corpus, "entry_id", "entry_id")
    cells = min(cells or round(c.count() ** 0.5), MOST_CELLS)
    sample = [r["embedding"] for r in c.orderBy(F.xxhash64("entry_id"), "entry_id").limit(cells).collect()]
    if len(sample) < 2:
        return knn_join(queries, corpus, k, query_key, block)
    centers = np.array(sample, dtype=np.float64)
    apart = _squared_distances(centers, centers)
    np.fill_diagonal(apart, np.inf)
    probed = q.withColumn("cells", _nearest_cells(centers, probes, float(np.quantile(apart.min(axis=1), 0.75)))("embedding"))
    homes = c.select("*", F.explode(_nearest_cells(centers, 1)("embedding")).alias("cell"))
    near = _nearest_in_cells(probed.select("qid", "embedding", F.explode("cells").alias("cell")), homes, k, query_key, block)
    outside = probed.where(F.size("cells") == 0).select(F.col("qid").alias(query_key), "embedding")
    return near.unionByName(knn_join(outside, corpus, k, query_key, block))


# Functions of this module run inside executor tasks; ship them by value so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
