"""Dashboard and assistant analyses over the stored customer table.

Each job takes the Spark session and the folder holding the tables, reads only the
columns it needs from ``subscribers`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from churnscope.functions.formatting import fixed, money_text, or_na, percent_text
from churnscope.operators import analytics as A
from churnscope.operators.dashboard import dashboard_panels
from churnscope.schema import LABEL, NUMERIC_COLUMNS, SERVICES, STRING_FEATURES
from churnscope.sources.tables import read_table

# The dashboard's default segment selection.
DEFAULT_SELECTION = {
    "gender": ["Female", "Male"],
    "Contract": ["Month-to-month", "One year"],
    "InternetService": ["Fiber optic", "DSL"],
    "SeniorCitizen": [0, 1],
}
FILTER_COLUMNS = ["gender", "Contract", "InternetService", "SeniorCitizen"]


def customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "subscribers")


def load_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer table as stored, without the id column."""
    return customers(spark, base_dir).drop("id")


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.distinct_values(customers(spark, base_dir), FILTER_COLUMNS)


def filter_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.filter_coverage(customers(spark, base_dir), A.segment_predicate(DEFAULT_SELECTION))


def segment_dashboard_kpis(spark: SparkSession, base_dir: str,
                           selection: dict | None = None) -> DataFrame:
    df = A.filter_segments(customers(spark, base_dir), selection or DEFAULT_SELECTION)
    return A.segment_kpis(df)


def kpi_cards(spark: SparkSession, base_dir: str, selection: dict | None = None) -> DataFrame:
    """The five headline KPI texts of the dashboard."""
    k = segment_dashboard_kpis(spark, base_dir, selection)
    return k.select(
        fixed(F.col("n_customers"), 0, grouping=True).alias("total_customers"),
        F.concat(fixed(F.col("churn_pct"), 1), F.lit("%")).alias("churn_rate"),
        or_na(money_text(F.col("avg_monthly"), 1), F.col("avg_monthly")).alias("avg_monthly"),
        or_na(F.concat(fixed(F.col("avg_tenure"), 0), F.lit(" months")), F.col("avg_tenure"))
        .alias("avg_tenure"),
        or_na(money_text(F.col("avg_total"), 0), F.col("avg_total")).alias("avg_total"))


def refresh_dashboard(spark: SparkSession, base_dir: str, selection: dict | None = None) -> DataFrame:
    """The data of all aggregate dashboard panels for the customers in the selected segments."""
    return dashboard_panels(A.filter_segments(customers(spark, base_dir), selection or DEFAULT_SELECTION))


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.value_counts(customers(spark, base_dir), "PaymentMethod")


def churn_rate_by(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.churn_rate_by(customers(spark, base_dir), "Contract")


def _fibre(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.filter_equals(customers(spark, base_dir), "InternetService", "Fiber optic")


def churn_rate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.churn_rate_report(_fibre(spark, base_dir), "Contract")


def churn_rate_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The churn-rate analysis packed as one JSON document, groups by rate descending."""
    rep = churn_rate_report(spark, base_dir)
    pct = percent_text(F.col("churn_rate") * 100.0)
    groups = rep.where(~F.col("is_total")).agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("churn_rate")).alias("k"), F.col("value").alias("v"), pct.alias("t")))).alias("g"))
    total = rep.where(F.col("is_total"))
    results = F.map_from_entries(F.transform(F.col("g"), lambda e: F.struct(e["v"], e["t"])))
    doc = F.struct(F.lit("Churn Rate by Contract").alias("analysis"),
                   total.select("n").scalar().alias("total_records"),
                   total.select(pct).scalar().alias("overall_churn_rate"), results.alias("results"))
    return groups.select(F.to_json(doc).alias("json"))


def describe_column(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.describe_column(customers(spark, base_dir), "MonthlyCharges")


def approx_describe_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact moments with approximate quartiles (rank error well under 1%)."""
    return A.describe_column(customers(spark, base_dir), "MonthlyCharges", decimals=None,
                             approx_accuracy=10_000, with_class_means=False)


def _numeric_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers(spark, base_dir).select(*NUMERIC_COLUMNS)


def correlation_with(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.correlation_with(_numeric_customers(spark, base_dir), "tenure", NUMERIC_COLUMNS)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.correlation_matrix(_numeric_customers(spark, base_dir), NUMERIC_COLUMNS)


def crosstab_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.crosstab_normalized(customers(spark, base_dir), "InternetService", "Churn")


def crosstab_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-tab of internet service against churn as nested percent maps in one JSON document."""
    ct = crosstab_normalized(spark, base_dir)
    # Maps have no order, so pairs are sorted first and turned into maps afterwards.
    inner = ct.groupBy("row_value").agg(F.array_sort(F.collect_list(F.struct(
        F.col("col_value"), percent_text(F.col("share") * 100.0)))).alias("m"))
    outer = inner.agg(F.array_sort(F.collect_list(F.struct("row_value", "m"))).alias("g")).select(
        F.map_from_entries(F.transform("g", lambda e: F.struct(e["row_value"], F.map_from_entries(e["m"])))).alias("results"))
    doc = F.struct(F.lit("Cross-tab: InternetService vs Churn").alias("analysis"),
                   F.coalesce(F.col("results"), F.create_map().cast("map<string,map<string,string>>"))
                   .alias("results"))
    return outer.select(F.to_json(doc).alias("json"))


def _ordered_object(order: list[Column], name: Column, value: Column) -> Column:
    """A map from name to value whose entries follow ``order``, aggregated over the rows of a group."""
    entries = F.array_sort(F.collect_list(F.when(name.isNotNull(), F.struct(
        *[o.alias(f"o{i}") for i, o in enumerate(order)], name.alias("name"), value.alias("value")))))
    return F.map_from_entries(F.transform(entries, lambda e: F.struct(e["name"], e["value"])))


def analysis_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The assistant's distribution, statistics and correlation answers as JSON documents.

    Distributions list the values of text columns by count, statistics describe the numeric
    columns, and correlations rank the numeric columns by their r with each of them.
    """
    df = customers(spark, base_dir)
    levels = [*STRING_FEATURES, "SeniorCitizen", LABEL]
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in levels]))
    counts = df.select(cells.alias("e")).groupBy("e.column_name", "e.v").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("column_name").agg(_ordered_object([-F.col("n")], F.col("v"), F.col("n")).alias("results"))
    total = df.agg(F.count(F.lit(1)).alias("total_records")).select(
        "total_records", F.explode(F.array(*map(F.lit, levels))).alias("column_name"))
    no_values = F.create_map().cast("map<string,bigint>")
    distribution = total.join(found, "column_name", "left").select(
        F.lit("distribution").alias("kind"), "column_name",
        F.to_json(F.struct(F.concat(F.lit("Distribution of "), "column_name").alias("analysis"), "total_records",
                           F.coalesce("results", no_values).alias("results"))).alias("json"))

    shown = {"q25": "25%", "q50": "50%", "q75": "75%"}
    stats = A.describe_columns(df, NUMERIC_COLUMNS)
    figures = F.struct(*[F.col(c).alias(shown.get(c, c)) for c in stats.columns if c != "column_name"])
    statistics = stats.select(
        F.lit("statistics").alias("kind"), "column_name",
        F.to_json(F.struct(F.concat(F.lit("Statistics of "), "column_name").alias("analysis"),
                           figures.alias("results")), {"ignoreNullFields": "false"}).alias("json"))

    r = F.col("r")
    correlation = A.correlation_matrix(df, NUMERIC_COLUMNS).groupBy(F.col("x").alias("column_name")).agg(
        _ordered_object([r.isNull(), -r], F.col("y"), r).alias("results")).select(
        F.lit("correlation").alias("kind"), "column_name",
        F.to_json(F.struct(F.concat(F.lit("Correlation with "), "column_name").alias("analysis"), "results")).alias("json"))
    return distribution.unionByName(statistics).unionByName(correlation).withColumnRenamed("kind", "analysis")


def assistant_chart_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Figures behind the assistant's charts: customers per tenure bin and contract, and box plots
    of monthly charges per internet service and churn label."""
    df = customers(spark, base_dir)
    bars = A.count_by(df, "tenure", "Contract", bins=30).select(
        F.lit("bar").alias("chart"), "x", "color", F.lit("n").alias("measure"), F.col("n").cast("double").alias("value"))
    boxes = A.box_stats(df, "MonthlyCharges", "InternetService", "Churn")
    measures = [c for c in boxes.columns if c not in ("value", "color")]
    boxes = boxes.select(F.lit("box").alias("chart"), F.col("value").alias("x"), "color",
                         *[F.col(m).cast("double") for m in measures])
    return bars.unionByName(boxes.unpivot(["chart", "x", "color"], measures, "measure", "value"))


def mean_by(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.mean_by(customers(spark, base_dir), "Contract", "MonthlyCharges")


def count_by(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.count_by(customers(spark, base_dir), "Contract", "Churn")


def sum_by(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.sum_by(customers(spark, base_dir), "PaymentMethod", "TotalCharges")


def service_churn_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.service_churn_matrix(customers(spark, base_dir), SERVICES)


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.histogram(customers(spark, base_dir), "tenure", 36, "Churn", ["Yes", "No"]) \
        .withColumnRenamed("color", "churn")


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.box_stats(customers(spark, base_dir), "MonthlyCharges", "Contract")


def share_within_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.share_within_group(customers(spark, base_dir), "Contract", "Churn")


def senior_churn_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.senior_churn_share(customers(spark, base_dir))


def churn_by_tenure_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.churn_by_tenure_bucket(customers(spark, base_dir))


def scatter_sample(spark: SparkSession, base_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    return A.sample_rows(customers(spark, base_dir), n, seed).select("tenure", "MonthlyCharges", "Churn")
