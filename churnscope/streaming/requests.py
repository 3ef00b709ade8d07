"""Structured Streaming over the scoring-request feed.

* The feed is a folder of Parquet files read with a declared schema.
* Stateless outputs (scored and rejected requests) go to a sink each.  A batch has a folder of
  its own in every sink, and a batch replayed after a failure writes that folder again, so a
  restart neither loses nor repeats rows.
* Running aggregations keep their state in the state store (update mode, no watermark,
  so late rows still count).  Each micro-batch puts its changed rows into a serving table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from churnscope.streaming.serving import upsert

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("client", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("body", T.StringType()),
])


def read_request_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``folder`` (optionally name-filtered)."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(df: DataFrame, mode: str, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool):
    """Hands every batch to ``write``; waits when processing what is available."""
    writer = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_to_sinks(df: DataFrame, sinks: dict[str, Column], checkpoint: str, available_now: bool = True):
    """Writes the rows that meet a condition to its sink, a Parquet folder; each row is computed once for all sinks."""
    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            for sink, condition in sinks.items():
                kept.where(condition).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        finally:
            kept.unpersist()

    return _run(df, "append", write, checkpoint, available_now)


def run_upserts(df: DataFrame, table: str, checkpoint: str, keys: list[str], available_now: bool = True):
    """Keeps the current rows of a streaming aggregation in a serving table."""
    return _run(df, "update", lambda batch, batch_id: upsert(batch, table, keys, batch_id), checkpoint, available_now)


def is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isDirectory()
