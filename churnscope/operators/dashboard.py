"""All aggregate panels of the dashboard from one pass over the customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from churnscope.functions.buckets import equal_width_bin
from churnscope.functions.labels import SENIOR_NAMES, recode
from churnscope.operators.analytics import quartiles_of_counts
from churnscope.schema import LABEL, NEGATIVE, POSITIVE, SERVICES
from churnscope.session import checkpoint_root

MEASURES = {"avg_monthly": "MonthlyCharges", "avg_tenure": "tenure", "avg_total": "TotalCharges"}
TENURE_BINS = 36


def count_panels(df: DataFrame) -> dict[str, DataFrame]:
    """Counts of every column that a panel shows, by its value ``x`` and churn label, as one grouping-sets aggregate.

    Each row also has sums and counts of the averaged measures.  The result is as small as the
    columns have values; it is stored, and the panels are read from it.
    """
    shown = ["Contract", "InternetService", "SeniorCitizen", "PaymentMethod", *SERVICES, "tenure", "MonthlyCharges"]
    columns = [LABEL, *shown]
    measured = [f(F.col(c).cast("double")).alias(f"{name}_{kind}") for name, c in MEASURES.items()
                for kind, f in (("sum", F.sum), ("n", F.count))]
    checkpoint_root(df.sparkSession)
    counts = df.groupingSets([[LABEL], *[[LABEL, c] for c in shown]], *columns).agg(
        F.grouping_id().alias("panel"), F.count(F.lit(1)).alias("n"), *measured).checkpoint()

    def panel(column: str | None) -> DataFrame:
        # A bit is set for every column that the row is not grouped by; the label's is the highest.
        place = sum(1 << (len(shown) - 1 - i) for i, c in enumerate(shown) if c != column)
        x = F.lit(None).cast("string") if column is None else F.col(column)
        return counts.where(F.col("panel") == place).select(x.alias("x"), F.col(LABEL).alias("label"), "n", *[
            f"{name}_{kind}" for name in MEASURES for kind in ("sum", "n")])

    return {c or "all": panel(c) for c in (None, *shown)}


def _rows(df: DataFrame, panel: str, x: Column | str, series: Column | str, value: Column | str) -> DataFrame:
    x, series, value = (F.col(c) if isinstance(c, str) else c for c in (x, series, value))
    return df.select(F.lit(panel).alias("panel"), x.cast("string").alias("x"), series.cast("string").alias("series"),
                     value.cast("double").alias("value")).where("value is not null")


def dashboard_panels(df: DataFrame) -> DataFrame:
    """Figures of all aggregate panels as (panel, x, series, value); figures that do not exist have no row.

    ``kpis`` has the headline figures, ``churn`` customers per label, ``contract``, ``internet``
    and ``senior`` the labels' shares within each value, ``payment`` and ``services`` churn
    rates, ``tenure`` customers per bin and label, ``charges`` box-plot figures per label.
    """
    found, everyone = count_panels(df), F.lit("all")
    left = F.sum(F.when(F.col("label") == POSITIVE, F.col("n")).otherwise(0))
    total = F.sum("n")
    kpis = found["all"].agg(
        F.coalesce(total, F.lit(0)).cast("double").alias("n_customers"),
        F.coalesce(F.try_divide(100.0 * left, total), F.lit(0.0)).alias("churn_pct"),
        *[F.try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_n")).alias(m) for m in MEASURES])
    panels = [_rows(kpis.unpivot([], kpis.columns, "x", "value"), "kpis", "x", everyone, "value"),
              _rows(found["all"].where("label is not null"), "churn", "label", everyone, "n")]
    share = F.col("n") / F.sum("n").over(Window.partitionBy("x"))  # over counts: a row per label
    for name, column in (("contract", "Contract"), ("internet", "InternetService"), ("senior", "SeniorCitizen")):
        x = recode(F.col("x"), SENIOR_NAMES) if name == "senior" else F.col("x")
        panels.append(_rows(found[column].where("x is not null and label is not null"), name, x, "label", share))
    rates = found["PaymentMethod"].where("x is not null").groupBy("x").agg((left / total).alias("rate"))
    panels.append(_rows(rates, "payment", "x", everyone, "rate"))
    for service in SERVICES:
        rates = found[service].where(F.col("x").isin("No", "Yes")).groupBy("x").agg((left / total).alias("rate"))
        panels.append(_rows(rates, "services", F.lit(service), "x", "rate"))

    tenure = found["tenure"].where("x is not null").withColumn("x", F.col("x").cast("double"))
    bounds = tenure.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    place = equal_width_bin(F.col("x"), bounds.select("lo").scalar(), bounds.select("hi").scalar(), TENURE_BINS)
    binned = tenure.where(F.col("label").isin(POSITIVE, NEGATIVE))
    panels.append(_rows(binned.groupBy(place.alias("x"), "label").agg(total.alias("n")), "tenure", "x", "label", "n"))

    charges = found["MonthlyCharges"].where("x is not null and label is not null").select(F.col("label").alias("g"), F.col("x").cast("double").alias("v"), "n")
    box = quartiles_of_counts(charges).select("g", *[F.col("q")[i].alias(q) for i, q in enumerate(("q1", "median", "q3"))])
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    whiskers = charges.join(box, "g").groupBy("g", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= F.col("q1") - reach, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("q3") + reach, F.col("v"))).alias("upper_whisker"))
    panels.append(_rows(whiskers.unpivot(["g"], whiskers.columns[1:], "series", "value"), "charges", "g", "series", "value"))
    result = panels[0]
    for rows in panels[1:]:
        result = result.unionByName(rows)
    return result
