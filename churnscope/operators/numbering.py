"""Consecutive row numbers without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.  Here rows
are tagged with their partition and their position inside it, rows are counted per
partition (a table with one row per partition), the counts are prefix-summed, and each
row adds its partition's offset.  For an ordered numbering the data is range-sorted
first and checkpointed to the shared checkpoint folder, so the counting job and the
numbering job see exactly the same partitions even if executors are lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from churnscope.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the lower 33 bits


def _tag(df: DataFrame) -> DataFrame:
    return df.select("*", F.spark_partition_id().alias("_pid"),
                     F.monotonically_increasing_id().alias("_mid"))


def _number_tagged(tagged: DataFrame, name: str, start: int) -> DataFrame:
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: prefix sums over a table whose size is the partition count.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local + F.lit(start)).cast("long"))
            .drop("_pid", "_mid", "_off"))


def index_rows(df: DataFrame, name: str = "row_index", start: int = 0) -> DataFrame:
    """Distinct consecutive numbers start..start+N-1 following the input's partition order.

    The input should be a deterministic scan (for example Parquet files), since numbers
    are computed by two passes over it.
    """
    return _number_tagged(_tag(df), name, start)


def number_rows(df: DataFrame, order: list[Column], name: str = "rank", start: int = 1,
                checkpoint: bool = True) -> DataFrame:
    """1-based position of each row in a total order given by ``order`` (add tie-breakers)."""
    tagged = _tag(df.orderBy(*order))
    if checkpoint:
        checkpoint_root(df.sparkSession)
        tagged = tagged.checkpoint(eager=True)
    return _number_tagged(tagged, name, start)


def prefix_sums(df: DataFrame, order: list[Column], values: list[str]) -> DataFrame:
    """Adds ``<v>_before``: the sum of ``v`` over all rows earlier in ``order`` (exclusive).

    Rows are range-sorted and checkpointed; per-partition totals are prefix-summed on a
    table with one row per partition, and running sums inside a partition use a window
    partitioned by that partition, so no task ever holds more than its own partition.
    """
    checkpoint_root(df.sparkSession)
    tagged = _tag(df.orderBy(*order)).checkpoint(eager=True)
    totals = tagged.groupBy("_pid").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}")
                                      for v in values])
    inside = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.join(F.broadcast(offsets), "_pid")
    for v in values:
        out = out.withColumn(f"{v}_before", F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(inside), F.lit(0)))
    return out.drop("_pid", "_mid", *[f"_o_{v}" for v in values])
