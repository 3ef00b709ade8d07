"""Changes of a value from one row of a key to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def value_changes(rows: DataFrame, key: str, time: str, tie: str, value: str, old: str) -> DataFrame:
    """Rows whose ``value`` differs from that of the key's row just before, which is added as ``old``.

    Rows follow each other by ``time``, then ``tie``; neither they nor ``value`` may be null.  Each
    day of a key is ordered on its own and takes over the value that the day before ended with,
    so a key with a large share of all rows is spread over many tasks.
    """
    dated = rows.withColumn("_day", F.to_date(time))
    ends = dated.groupBy(key, "_day").agg(F.max_by(value, F.struct(time, tie)).alias("_end"))
    before = ends.withColumn("_before", F.lag("_end").over(Window.partitionBy(key).orderBy("_day"))).drop("_end")
    within = F.lag(value).over(Window.partitionBy(key, "_day").orderBy(time, tie))
    return (dated.withColumn(old, within).join(before, [key, "_day"])
            .withColumn(old, F.coalesce(old, "_before")).where(F.col(old) != F.col(value)).drop("_day", "_before"))
