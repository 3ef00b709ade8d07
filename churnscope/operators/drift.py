"""How far the values of groups of rows have moved from those of a reference table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from churnscope.operators.numbering import prefix_sums
from churnscope.session import checkpoint_root


def _value_counts(df: DataFrame, levels: list[str], numbers: list[str], keys: list[str]) -> DataFrame:
    """Rows per key, feature and non-null value (``level`` as text or ``number``), from one scan."""
    cells = [F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").cast("string").alias("level"), F.lit(None).cast("double").alias("number"))
             for c in levels]
    cells += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("level"), F.col(f"`{c}`").cast("double").alias("number"))
              for c in numbers]
    long = df.select(*keys, F.explode(F.array(*cells)).alias("c")).select(*keys, "c.*")
    # Values are counted instead of filtered: a filter would move below and prepare every row again.
    counted = long.groupBy(*keys, "feature", "level", "number").agg(F.count(F.coalesce("level", F.col("number").cast("string"))).alias("n"))
    checkpoint_root(df.sparkSession)
    return counted.where("n > 0").checkpoint()


def _share_up_to(counts: DataFrame, keys: list[str], n: str, name: str) -> DataFrame:
    """Adds the share of ``n`` up to each number (``<name>``) and below it (``<name>_below``) within its keys."""
    summed = prefix_sums(counts, [*[F.asc(k) for k in keys], F.asc("number")], [n])
    totals = summed.groupBy(*keys).agg(F.min(f"{n}_before").alias("_start"), F.sum(n).alias("_total"))
    below = F.col(f"{n}_before") - F.col("_start")
    return summed.join(totals, keys).withColumns({
        name: F.try_divide(below + F.col(n), "_total"), f"{name}_below": F.try_divide(below, "_total")}).drop("_start", "_total", f"{n}_before")


def distances(df: DataFrame, reference: DataFrame, levels: list[str], numbers: list[str], group: str) -> DataFrame:
    """Distance of each group's values from the reference's, per feature: (group, feature, n, n_reference, distance).

    For ``levels`` it is half the sum of the differences between the values' shares; for
    ``numbers`` the largest difference between the shares of values up to any number.  Both lie
    between 0 and 1.  Nulls are skipped; ``distance`` is null if the reference has no value.
    Values are counted before anything else, and running shares come from prefix sums over the
    sorted counts, so no task holds all values of a group.
    """
    own = _value_counts(df, levels, numbers, [group])
    base = _value_counts(reference, levels, numbers, []).withColumnRenamed("n", "n_base")
    totals = own.groupBy(group, "feature").agg(F.sum("n").alias("n_own"))
    base_totals = base.groupBy("feature").agg(F.sum("n_base").alias("n_reference"))  # one row per feature
    sized = totals.join(F.broadcast(base_totals), "feature", "left").withColumn("n_reference", F.coalesce("n_reference", F.lit(0)))

    # What the group lacks adds the rest of the reference's shares.
    shares = own.where("level is not null").join(base.where("level is not null").drop("number"), ["feature", "level"], "left").join(sized, [group, "feature"])
    p, q = F.col("n") / F.col("n_own"), F.coalesce(F.try_divide("n_base", "n_reference"), F.lit(0.0))
    of_levels = shares.groupBy(group, "feature").agg(((F.sum(F.abs(p - q)) + 1 - F.sum(q)) / 2).alias("distance"))

    # Between two of a group's numbers its own share stands still, so the largest difference is at one of them or just below it.
    places = own.where("number is not null").select("feature", "number", F.lit(0).cast("long").alias("n_base"))
    known = base.where("number is not null").select("feature", "number", "n_base").unionByName(places)
    known = _share_up_to(known.groupBy("feature", "number").agg(F.sum("n_base").alias("n_base")), ["feature"], "n_base", "base")
    running = _share_up_to(own.where("number is not null").select(group, "feature", "number", "n"), [group, "feature"], "n", "own")
    gap = F.greatest(F.abs(F.col("own") - F.col("base")), F.abs(F.col("own_below") - F.col("base_below")))
    of_numbers = running.join(known, ["feature", "number"]).groupBy(group, "feature").agg(F.max(gap).alias("distance"))

    distance: Column = F.when(F.col("n_reference") > 0, F.least(F.greatest("distance", F.lit(0.0)), F.lit(1.0)))
    return sized.join(of_levels.unionByName(of_numbers), [group, "feature"]).select(
        group, "feature", F.col("n_own").alias("n"), "n_reference", distance.alias("distance"))
