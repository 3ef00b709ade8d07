"""Combinations of up to three traits with a raised rate of a label.

Rows are first counted by the traits that are common enough to matter, so the combinations are
spelled out once for each distinct profile and not for every row.  Combinations are numbers,
and they are summed within tasks before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Bits of a trait's number; three numbers fit a long.
_BITS = 20
_TRAITS = 1 << _BITS


def _combinations(traits: Column) -> Column:
    """Numbers of all one to three elements of an array, their order kept: the digits in base ``_TRAITS``."""
    def later(place: Column) -> Column:
        return F.slice(traits, place + 2, F.size(traits))

    def with_second(x: Column, i: Column) -> Column:
        return F.flatten(F.transform(later(i), lambda y, j: F.concat(
            F.array(x * _TRAITS + y), F.transform(later(i + j + 1), lambda z: (x * _TRAITS + y) * _TRAITS + z))))

    return F.concat(traits, F.flatten(F.transform(traits, with_second)))


def hotspots(rows: DataFrame, traits: dict[str, Column], positive: Column, least_share: float = 0.01,
             least_lift: float = 1.5) -> DataFrame:
    """Segments of one to three traits whose rate of ``positive`` is at least ``least_lift`` times that of all rows.

    A segment holds at least ``least_share`` of the rows, and its rate is greater than that of
    every segment got by leaving out one of its traits.  A null trait belongs to no segment.
    Without any positive row there are no segments.
    Returns segment, n, n_churn, churn_rate, lift; the session needs a checkpoint folder.
    """
    named = F.array_compact(F.array(*[F.concat(F.lit(f"{name}="), value.cast("string")) for name, value in traits.items()]))
    profiles = rows.select(named.alias("traits"), positive.cast("long").alias("hit")).groupBy("traits").agg(
        F.count("*").alias("n"), F.sum("hit").alias("n_churn")).checkpoint()
    total = profiles.agg(F.sum("n").alias("n"), F.sum("n_churn").alias("n_churn")).first()
    overall = (total.n_churn or 0) / (total.n or 1)
    enough = F.col("n") / F.lit(total.n or 1) >= least_share
    # At most 1 / least_share values of a column are as common as this.
    common = [r.trait for r in profiles.select(F.explode("traits").alias("trait"), "n").groupBy("trait")
              .agg(F.sum("n").alias("n")).where(enough).orderBy("trait").collect()] if overall else []
    names = F.array(*map(F.lit, common)).cast("array<string>")
    numbers = F.filter(F.transform("traits", lambda t: F.array_position(names, t)), lambda number: number > 0)
    counted = profiles.select(numbers.alias("traits"), "n", "n_churn").groupBy("traits").agg(
        F.sum("n").alias("n"), F.sum("n_churn").alias("n_churn"))
    segments = (counted.select(F.explode(_combinations(F.col("traits"))).alias("key"), "n", "n_churn")
                .groupBy("key").agg(F.sum("n").alias("n"), F.sum("n_churn").alias("n_churn")).where(enough)
                .withColumn("churn_rate", F.col("n_churn") / F.col("n")).checkpoint())

    key = F.col("key")
    digits = F.filter(F.array(*[F.shiftright(key, places * _BITS) % _TRAITS for places in (2, 1, 0)]), lambda d: d > 0)
    raised = segments.withColumn("lift", F.col("churn_rate") / F.lit(overall or None).cast("double")).where(
        F.col("lift") >= least_lift).withColumn("digits", digits)
    shorter = F.transform("digits", lambda _, i: F.aggregate(
        F.filter("digits", lambda _d, j: j != i), F.lit(0).cast("long"), lambda number, d: number * _TRAITS + d))
    wider = segments.select(F.col("key").alias("wider"), F.col("churn_rate").alias("wider_rate"))
    explained = raised.select("key", "churn_rate", F.explode(shorter).alias("wider")).join(wider, "wider").where(
        "wider_rate >= churn_rate").select("key")
    text = F.concat_ws(" AND ", F.transform("digits", lambda d: F.get(names, d.cast("int") - 1)))
    return raised.join(explained, "key", "left_anti").select(text.alias("segment"), "n", "n_churn", "churn_rate", "lift")
