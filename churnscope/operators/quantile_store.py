"""Quantile sketches kept for every group and day, so that any span of days is summed up without its rows."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Size of a sketch: its rank error is about a third of one percent.
SKETCH_SIZE = 1000
_SUMMARY = "day date, sketch binary, n long"


def stored_summaries(spark: SparkSession, root: str, group: str) -> DataFrame:
    """All stored summaries (``group``, ``day``, ``sketch``, ``n``); none before the first were added."""
    try:
        return spark.read.schema(f"{group} string, {_SUMMARY}").parquet(f"{root}/*/")
    except AnalysisException:
        return spark.createDataFrame([], f"{group} string, {_SUMMARY}")


def add_new_days(rows: DataFrame, root: str, group: str, day: str, value) -> None:
    """Sketches the rows of all days that have no summary yet; ``value`` turns those rows into ones with ``value``.

    Days are stored once they are over: rows that come later for a stored day are not added.
    """
    spark = rows.sparkSession
    known = [r.day for r in stored_summaries(spark, root, group).select("day").distinct().collect()]  # one short row a day
    new = value(rows.where(~F.col(day).cast("date").isin(known)) if known else rows)
    summaries = new.groupBy(group, F.col(day).cast("date").alias("day")).agg(
        F.expr(f"kll_sketch_agg_double(value, {SKETCH_SIZE})").alias("sketch"), F.count("value").alias("n"))
    summaries.where("n > 0").write.mode("errorifexists").parquet(f"{root}/{uuid.uuid4().hex}")


def rolling_quantiles(summaries: DataFrame, group: str, days: int, ranks: dict[str, float]) -> DataFrame:
    """Count and quantiles over each day with a summary and the days before it, ``days`` in all."""
    present = summaries.select(group, "day").distinct()
    spread = summaries.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    merged = spread.join(present, [group, "day"]).groupBy(group, "day").agg(
        F.sum("n").alias("n"), F.expr("kll_merge_agg_double(sketch)").alias("sketch"))
    return merged.select(group, "day", "n", *[F.expr(f"kll_sketch_get_quantile_double(sketch, {r}D)").alias(q) for q, r in ranks.items()])
