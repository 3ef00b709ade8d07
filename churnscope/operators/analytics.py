"""Descriptive analytics over a customer table: counts, rates, moments, correlations.

Every operator is a single declarative plan: filters and projections reach the Parquet
scan, grouped results use partial (map-side) aggregation so a hot group is combined
before the shuffle, and one-row totals are scalar subqueries rather than joins.
Group keys that are null are left out of groups but still count in totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

from churnscope.functions.buckets import bin_edges, equal_width_bin, tenure_bucket
from churnscope.functions.labels import SENIOR_NAMES, is_churned, recode
from churnscope.operators.numbering import prefix_sums

QUARTILES = (0.25, 0.5, 0.75)


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _require_numeric(df: DataFrame, column: str) -> None:
    field = df.schema[column]
    if not isinstance(field.dataType, T.NumericType):
        raise ValueError(f"column {column!r} is not numeric ({field.dataType.simpleString()})")


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null values of several columns as text, in one scan."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _c(c).cast("string").alias("value"))
        for c in columns]))
    return (df.select(cells.alias("cell")).select("cell.*")
            .where(F.col("value").isNotNull()).distinct())


def segment_predicate(selections: dict[str, list]) -> Column:
    """AND of exact IN-lists on the text form of each column; an empty list matches nothing."""
    pred = F.lit(True)
    for column, values in selections.items():
        if not values:
            return F.lit(False)
        pred = pred & _c(column).cast("string").isin([str(v) for v in values])
    return pred


def filter_segments(df: DataFrame, selections: dict[str, list]) -> DataFrame:
    return df.where(segment_predicate(selections))


def filter_equals(df: DataFrame, column: str | None, value: str | None) -> DataFrame:
    """Rows whose column, as text, equals the value. No-op for an empty or unknown column."""
    if not column or value is None or value == "" or column not in df.columns:
        return df
    return df.where(_c(column).cast("string") == F.lit(str(value)))


def filter_coverage(df: DataFrame, predicate: Column) -> DataFrame:
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias("n_match"),
                  F.count(F.lit(1)).alias("n_total"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value, its share of non-null rows, and the all-rows total."""
    grouped = df.groupBy(_c(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    totals = grouped.agg(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("non_null"),
                         F.sum("n").alias("total"))
    non_null = totals.select("non_null").scalar()
    total = totals.select("total").scalar()
    return (grouped.where(F.col("value").isNotNull())
            .select(F.col("value").cast("string").alias("value"), "n",
                    (F.col("n") / non_null).alias("share"),
                    total.cast("bigint").alias("total_records")))


def _rate_aggs(label: str, positive: str = "Yes") -> list[Column]:
    return [F.count(F.lit(1)).alias("n"),
            F.count_if(is_churned(_c(label), positive)).alias("churned")]


def churn_rate_by(df: DataFrame, column: str | Column, label: str = "Churn",
                  positive: str = "Yes", value_type: str = "string") -> DataFrame:
    """Share of the positive label per non-null group; null or other labels count as not churned."""
    key = _c(column) if isinstance(column, str) else column
    return (df.where(key.isNotNull())
            .groupBy(key.cast(value_type).alias("value"))
            .agg(*_rate_aggs(label, positive))
            .withColumn("churn_rate", F.col("churned") / F.col("n")))


def churn_rate_report(df: DataFrame, column: str, label: str = "Churn",
                      positive: str = "Yes") -> DataFrame:
    """Group rates plus one total row (value null, is_total true) over all rows, null groups included."""
    grouped = df.groupBy(_c(column).cast("string").alias("value")).agg(*_rate_aggs(label, positive))
    groups = grouped.where(F.col("value").isNotNull()).select(
        "value", F.lit(False).alias("is_total"), "n", "churned")
    total = grouped.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
                        F.coalesce(F.sum("churned"), F.lit(0)).cast("bigint").alias("churned")).select(
        F.lit(None).cast("string").alias("value"), F.lit(True).alias("is_total"), "n", "churned")
    return groups.unionByName(total).withColumn(
        "churn_rate", F.coalesce(F.try_divide(F.col("churned"), F.col("n")), F.lit(0.0)))


def exact_quartiles(rows: DataFrame, group: str, value: str) -> DataFrame:
    """(group, n, q) with the exact quartiles of each group's non-null values."""
    counts = (rows.where(_c(value).isNotNull()).groupBy(_c(group).alias("g"), _c(value).alias("v"))
              .agg(F.count(F.lit(1)).alias("n")))
    return quartiles_of_counts(counts).withColumnRenamed("g", group)


def quartiles_of_counts(counts: DataFrame) -> DataFrame:
    """(g, n, q) with the quartiles of each group ``g`` from its distinct values ``v`` and their counts ``n``.

    Values between two ranks are interpolated at p * (n - 1).  Ranks come from prefix sums over
    the sorted counts, so no task holds all distinct values of a group.
    """
    ranked = prefix_sums(counts, [F.asc("g"), F.asc("v")], ["n"])
    groups = ranked.groupBy("g").agg(F.min("n_before").alias("start"), F.sum("n").alias("total"))
    first = F.col("n_before") - F.col("start")

    def at(rank: Column) -> Column:
        return F.max(F.when((first <= rank) & (rank < first + F.col("n")), F.col("v")))

    places = [F.lit(p) * (F.col("total") - 1) for p in QUARTILES]
    ends = [at(end(place)).alias(f"{name}{i}") for i, place in enumerate(places)
            for name, end in (("lo", F.floor), ("hi", F.ceil))]
    found = ranked.join(groups, "g").groupBy("g", "total").agg(*ends)
    return found.select("g", F.col("total").alias("n"), F.array(*[
        F.when(F.col(f"lo{i}") == F.col(f"hi{i}"), F.col(f"lo{i}")).otherwise(
            (F.ceil(place) - place) * F.col(f"lo{i}") + (place - F.floor(place)) * F.col(f"hi{i}"))
        for i, place in enumerate(places)]).alias("q"))


def describe_columns(df: DataFrame, columns: list[str], label: str = "Churn", decimals: int | None = 2,
                     approx_accuracy: int | None = None) -> DataFrame:
    """One row per numeric column: count, mean, sample std, min, quartiles, max and per-class means.

    Quartiles are exact unless ``approx_accuracy`` is given; then ``percentile_approx`` spares
    the sort of the distinct values.
    """
    for column in columns:
        _require_numeric(df, column)
    values = {c: _c(c).cast("double") for c in columns}
    if approx_accuracy is None:
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), x.alias("x")) for c, x in values.items()]))
        quartiles = exact_quartiles(df.select(cells.alias("e")).select("e.*"), "c", "x")
        # One entry for each described column.
        by_column = quartiles.agg(F.map_from_entries(F.collect_list(F.struct("c", "q")))).scalar()
        q = {c: F.try_element_at(by_column, F.lit(c)) for c in columns}
    else:
        q = {c: F.percentile_approx(x, F.array(*map(F.lit, QUARTILES)), approx_accuracy) for c, x in values.items()}
    row = df.agg(*[part.alias(f"{name}{i}") for i, (c, x) in enumerate(values.items()) for name, part in {
        "count": F.count(x), "mean": F.avg(x), "std": F.stddev_samp(x), "min": F.min(x), "max": F.max(x),
        "yes": F.coalesce(F.avg(F.when(_c(label) == "Yes", x)), F.lit(0.0)),
        "no": F.coalesce(F.avg(F.when(_c(label) == "No", x)), F.lit(0.0)),
        **({} if approx_accuracy is None else {"q": q[c]})}.items()])
    shown = (lambda x: x) if decimals is None else (lambda x: F.bround(x, decimals))

    def described(i: int, column: str) -> Column:
        quartile = q[column] if approx_accuracy is None else F.col(f"q{i}")
        figures = {"mean": F.col(f"mean{i}"), "std": F.col(f"std{i}"), "min": F.col(f"min{i}"),
                   "q25": F.get(quartile, 0), "q50": F.get(quartile, 1), "q75": F.get(quartile, 2),
                   "max": F.col(f"max{i}"), "mean_churn_yes": F.col(f"yes{i}"), "mean_churn_no": F.col(f"no{i}")}
        return F.struct(F.lit(column).alias("column_name"), F.col(f"count{i}").alias("count"),
                        *[shown(x).alias(name) for name, x in figures.items()])

    return row.select(F.inline(F.array(*[described(i, c) for i, c in enumerate(columns)])))


def describe_column(df: DataFrame, column: str, label: str = "Churn", decimals: int | None = 2,
                    approx_accuracy: int | None = None, with_class_means: bool = True) -> DataFrame:
    """The figures of ``describe_columns`` for one column."""
    out = describe_columns(df, [column], label, decimals, approx_accuracy).drop("column_name")
    return out if with_class_means else out.drop("mean_churn_yes", "mean_churn_no")


def _pearson(x: str, y: str) -> Column:
    """Pearson r over rows where both are non-null; null for a constant side or < 2 pairs."""
    xv, yv = _c(x).cast("double"), _c(y).cast("double")
    return F.try_divide(F.regr_sxy(yv, xv), F.sqrt(F.regr_sxx(yv, xv) * F.regr_syy(yv, xv)))


def correlation_with(df: DataFrame, column: str, columns: list[str] | None = None,
                     decimals: int = 4) -> DataFrame:
    _require_numeric(df, column)
    columns = columns or numeric_columns(df)
    row = df.agg(*[F.bround(_pearson(column, c), decimals).alias(f"r{i}") for i, c in enumerate(columns)])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"r{i}").alias("r")) for i, c in enumerate(columns)])))


def correlation_matrix(df: DataFrame, columns: list[str] | None = None, decimals: int = 4) -> DataFrame:
    """All ordered pairs (x, y) with r; each unordered pair is aggregated once."""
    columns = columns or numeric_columns(df)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    row = df.agg(*[F.bround(_pearson(a, b), decimals).alias(f"r{k}") for k, (a, b) in enumerate(pairs)])
    cells = []
    for k, (a, b) in enumerate(pairs):
        cells.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"r{k}").alias("r")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("x"), F.lit(a).alias("y"), F.col(f"r{k}").alias("r")))
    return row.select(F.inline(F.array(*cells)))


def crosstab_normalized(df: DataFrame, row: str, col: str = "Churn") -> DataFrame:
    """Row-normalised contingency table in long form; absent pairs are 0.

    Counts are joined to all pairs of levels, so levels may have any name and number.
    """
    counts = (df.where(_c(row).isNotNull() & _c(col).isNotNull())
              .groupBy(_c(row).cast("string").alias("row_value"), _c(col).cast("string").alias("col_value"))
              .agg(F.count(F.lit(1)).alias("n")))
    levels = counts.agg(F.collect_set("col_value")).scalar()
    pairs = (counts.groupBy("row_value").agg(F.sum("n").alias("_total"))
             .select("row_value", "_total", F.explode(levels).alias("col_value")))
    n = F.coalesce(F.col("n"), F.lit(0))
    return pairs.join(counts, ["row_value", "col_value"], "left").select(
        "row_value", "col_value", n.alias("n"), (n / F.col("_total")).alias("share"))


def mean_by(df: DataFrame, x: str, y: str) -> DataFrame:
    _require_numeric(df, y)
    return (df.where(_c(x).isNotNull()).groupBy(_c(x).cast("string").alias("value"))
            .agg(F.count(_c(y)).alias("n"), F.avg(_c(y).cast("double")).alias("mean")))


def count_by(df: DataFrame, x: str, color_by: str | None = None, bins: int | None = None) -> DataFrame:
    """Rows per value of ``x`` (or per equal-width bin, numbered from 0) and colour."""
    if bins:
        counted = histogram(df, x, bins, color_by)
        return counted.select(F.col("bin").cast("string").alias("x"), *(["color"] if color_by else []), "n")
    keys = [_c(x).cast("string").alias("x")]
    cond = _c(x).isNotNull()
    if color_by:
        keys.append(_c(color_by).cast("string").alias("color"))
        cond = cond & _c(color_by).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def sum_by(df: DataFrame, x: str, y: str) -> DataFrame:
    _require_numeric(df, y)
    return (df.where(_c(x).isNotNull()).groupBy(_c(x).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(_c(y).cast("double")).alias("total")))


def service_churn_matrix(df: DataFrame, services: list[str], label: str = "Churn",
                         positive: str = "Yes") -> DataFrame:
    """Churn rate per (service, No/Yes status) in one scan, pivoted to rate_no and rate_yes."""
    if not services:
        return df.sparkSession.createDataFrame([], "service string, rate_no double, rate_yes double")
    churned = is_churned(_c(label), positive).cast("double")
    cells = F.explode(F.array(*[
        F.struct(F.lit(s).alias("service"), _c(s).alias("status")) for s in services]))
    long = df.select(cells.alias("c"), churned.alias("flag")).select("c.*", "flag")
    return (long.where(F.col("status").isin("No", "Yes")).groupBy("service")
            .agg(F.avg(F.when(F.col("status") == "No", F.col("flag"))).alias("rate_no"),
                 F.avg(F.when(F.col("status") == "Yes", F.col("flag"))).alias("rate_yes")))


def histogram(df: DataFrame, column: str, nbins: int = 30, color_by: str | None = None,
              colors: list[str] | None = None) -> DataFrame:
    """Counts in ``nbins`` equal-width bins over the column's full range, shared by all groups."""
    x = _c(column).cast("double")
    bounds = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    rows = df.where(x.isNotNull())
    keys = [equal_width_bin(x, lo, hi, nbins).alias("bin")]
    if color_by:
        if colors is not None:
            rows = rows.where(_c(color_by).isin(colors))
        else:
            rows = rows.where(_c(color_by).isNotNull())
        keys.append(_c(color_by).cast("string").alias("color"))
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    lower, upper = bin_edges(F.col("bin"), lo, hi, nbins)
    return counted.select("bin", *(["color"] if color_by else []),
                          lower.alias("lower"), upper.alias("upper"), "n")


def box_stats(df: DataFrame, y: str, x: str | None = None, color_by: str | None = None) -> DataFrame:
    """Quartiles, Tukey whiskers and outlier counts of ``y``, per ``x`` group and colour if given."""
    _require_numeric(df, y)
    names = {name: column for name, column in (("value", x), ("color", color_by)) if column}
    group = F.struct(*[_c(c).cast("string").alias(name) for name, c in names.items()] or
                     [F.lit(None).cast("string").alias("value")])
    rows = df.dropna(subset=[y, *names.values()]).select(group.alias("g"), _c(y).cast("double").alias("v"))
    quart = exact_quartiles(rows, "g", "v").select(
        "g", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    # One row per group: adaptive execution broadcasts it when small and shuffles otherwise.
    fenced = rows.join(quart.select("g", (F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high")), "g")
    whisk = fenced.groupBy("g").agg(
        F.min(F.when(F.col("v") >= F.col("low"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("high"), F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < F.col("low")) | (F.col("v") > F.col("high"))).alias("n_outliers"))
    return quart.join(whisk, "g").select(
        "g.*", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def share_within_group(df: DataFrame, group: str | Column, label: str | Column,
                       group_name: str = "group", label_name: str = "label") -> DataFrame:
    """Proportion of each occurring label within its group, long form (absent pairs: no row)."""
    g = _c(group) if isinstance(group, str) else group
    lab = _c(label) if isinstance(label, str) else label
    counted = (df.where(g.isNotNull() & lab.isNotNull())
               .groupBy(g.cast("string").alias(group_name), lab.cast("string").alias(label_name))
               .agg(F.count(F.lit(1)).alias("n")))
    # The window runs over grouped counts (labels per group), never over raw rows.
    return counted.withColumn(
        "proportion", F.col("n") / F.sum("n").over(Window.partitionBy(group_name)))


def senior_churn_share(df: DataFrame, label: str = "Churn") -> DataFrame:
    segment = recode(F.col("SeniorCitizen"), SENIOR_NAMES)
    return share_within_group(df, segment, label, "segment", "label")


def churn_by_tenure_bucket(df: DataFrame, tenure: str = "tenure", label: str = "Churn") -> DataFrame:
    return churn_rate_by(df, tenure_bucket(_c(tenure)), label, value_type="int").withColumnRenamed(
        "value", "bucket")


def sample_rows(df: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly min(n, N) rows without replacement, the same for a seed however the rows are partitioned.

    Rows are ranked by a hash of the seed and their content, and the n smallest win (a
    top-k, so only n rows per partition are kept before the final merge).
    """
    ranked = df.withColumn("_key", F.xxhash64(F.lit(seed), *[_c(c) for c in df.columns]))
    return ranked.orderBy("_key", *[_c(c) for c in df.columns]).limit(n).drop("_key")


def segment_kpis(df: DataFrame, label: str = "Churn") -> DataFrame:
    """Count, churn percent (0 when empty) and mean charge, tenure and total charge."""
    n = F.count(F.lit(1))
    return df.agg(n.alias("n_customers"),
                  F.coalesce(F.try_divide(100.0 * F.count_if(is_churned(_c(label))), n), F.lit(0.0))
                  .alias("churn_pct"),
                  F.avg(F.col("MonthlyCharges").cast("double")).alias("avg_monthly"),
                  F.avg(F.col("tenure").cast("double")).alias("avg_tenure"),
                  F.avg(F.col("TotalCharges").cast("double")).alias("avg_total"))
