"""Serving tables: the latest row of every key, kept by a stream and read without ranking its history.

Rows lie in buckets by a hash of their key.  A batch of changed rows rewrites only the buckets
that it touches; a manifest, written last, names the folder that holds each bucket now.  A batch
counts once its manifest is complete, so readers see the table before or after it, and a batch
that is replayed after a failure changes nothing.  The number of buckets is the session's
number of shuffle partitions when the table begins.  Delete a table and its checkpoint together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope.operators.growing_index import latest_version


def _manifest(spark: SparkSession, table: str, version: str | None) -> tuple[dict[int, str], int]:
    """The folder of every bucket that holds rows, and the number of buckets."""
    held = spark.read.parquet(f"{table}/{version}/manifest").collect() if version else []  # a row for each bucket
    buckets = held[0].n_buckets if held else int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {row.bucket: row.folder for row in held}, buckets


def _read(spark: SparkSession, table: str, folders: dict[int, str], schema) -> DataFrame:
    paths = [f"{table}/{folder}/_bucket={bucket}" for bucket, folder in folders.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def upsert(changes: DataFrame, table: str, keys: list[str], batch_id: int) -> None:
    """Puts the rows of a batch, one for each key, in place of the table's rows with equal keys.

    Null keys are keys like any other.
    """
    spark, version = changes.sparkSession, f"{batch_id:012d}"
    current = latest_version(spark, table)
    if current is not None and current >= version:
        return
    held, buckets = _manifest(spark, table, current)

    def store(rows: DataFrame, name: str) -> None:
        (rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).repartition("_bucket")
         .write.mode("overwrite").partitionBy("_bucket").parquet(f"{table}/{version}/{name}"))

    # Stored first: the stream's state must not be computed once for every use of the batch.
    store(changes, "changes")
    new = spark.read.schema(f"{changes.schema.toDDL()}, _bucket int").parquet(f"{table}/{version}/changes")
    touched = [row["_bucket"] for row in new.select("_bucket").distinct().collect()]
    old = {bucket: held[bucket] for bucket in touched if bucket in held}
    if old:
        changed = new.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys])
        store(_read(spark, table, old, changes.schema).join(changed, same, "left_anti").unionByName(new.drop("_bucket")), "rows")
    held |= {bucket: f"{version}/{'rows' if old else 'changes'}" for bucket in touched}
    rows = [(bucket, folder, buckets) for bucket, folder in held.items()]
    (spark.createDataFrame(rows, "bucket int, folder string, n_buckets int").coalesce(1)
     .write.mode("overwrite").parquet(f"{table}/{version}/manifest"))


def read_serving_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The latest row of every key; no rows before the first batch."""
    return _read(spark, table, _manifest(spark, table, latest_version(spark, table))[0], schema)
