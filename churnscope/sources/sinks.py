"""Writers for scored tables: CSV with a header, JSON arrays of records, Parquet.

Every writer refuses to overwrite: each export goes to a new folder, and Spark's commit
protocol makes a folder visible only when complete (``_SUCCESS``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Records per JSON array document; one document per output file.
JSON_ARRAY_ROWS = 100_000


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Writes Parquet and returns a DataFrame reading it back (lineage cut at the write)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("header", True).option("escape", '"') \
        .option("nullValue", "").option("emptyValue", '""').csv(path)


def write_json_array(df: DataFrame, path: str, rows_per_file: int = JSON_ARRAY_ROWS) -> None:
    """Each output file is one JSON array of records (nulls kept as null).

    Rows are dealt into shards of at most about ``rows_per_file`` records by a hash of the
    whole row, so no task ever assembles more than one bounded shard.
    """
    n = df.count()
    shards = max(1, -(-n // rows_per_file))
    record = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})
    keyed = df.select(F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(shards)).alias("_shard"),
                      record.alias("_r"))
    docs = keyed.groupBy("_shard").agg(F.concat(F.lit("["), F.array_join(F.collect_list("_r"), ","),
                                                F.lit("]")).alias("value"))
    docs.repartition(shards, "_shard").select("value").write.mode("errorifexists").text(path)
