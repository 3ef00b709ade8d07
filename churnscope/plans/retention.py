"""Jobs for the retention team: offers to customers about to churn, lifetime value and score monitoring."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from churnscope.functions.buckets import tenure_bucket
from churnscope.functions.labels import churn_flag
from churnscope.operators import quantile_store
from churnscope.operators.hotspots import hotspots
from churnscope.operators.requests import clean_rows, parse_requests
from churnscope.operators.scoring import load_active_model, with_probability
from churnscope.plans.requests import score_requests
from churnscope.schema import FEATURES, RANGES, STRING_FEATURES
from churnscope.session import checkpoint_root, work_path
from churnscope.sources.tables import read_table

#: Offers of a longer contract: the contract, and the part of the monthly charge that remains.
CONTRACT_OFFERS = {"one_year": ("One year", 0.9), "two_year": ("Two year", 0.8)}
#: Services that the bundle adds where a customer has none.
BUNDLE = ("TechSupport", "OnlineSecurity")
DAYS = 28


def retention_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each offer open to a customer about to churn does to churn probability and expected monthly revenue, best first."""
    model = load_active_model(spark, base_dir)
    clean, _ = clean_rows(read_table(spark, base_dir, "subscribers"))
    checkpoint_root(spark)
    # Stored before they are filtered: a filter on scores would be pushed down and score every row again.
    scored = with_probability(clean.where("Churn is null or Churn <> 'Yes'"), model, out="p_now").checkpoint()
    leaving = scored.where(churn_flag(F.col("p_now")) == 1)

    def offer(name: str, changes: dict) -> F.Column:
        return F.struct(F.lit(name).alias("offer"), *[changes.get(f, F.col(f)).alias(f) for f in FEATURES])

    monthly = F.col("Contract") == "Month-to-month"
    offers = [F.when(monthly, offer(name, {"Contract": F.lit(contract), "MonthlyCharges": F.col("MonthlyCharges") * part}))
              for name, (contract, part) in CONTRACT_OFFERS.items()]
    lacking = F.lit(False)
    for service in BUNDLE:
        lacking |= F.col(service) == "No"
    offers.append(F.when(lacking, offer("service_bundle", {s: F.when(F.col(s) == "No", "Yes").otherwise(F.col(s)) for s in BUNDLE})))
    changed = leaving.select("id", "p_now", F.col("MonthlyCharges").alias("charge_now"), F.explode(F.array_compact(F.array(*offers))).alias("o"))
    after = with_probability(changed.select("id", "p_now", "charge_now", "o.*"), model, out="p_offer")
    gain = (1 - F.col("p_offer")) * F.col("MonthlyCharges") - (1 - F.col("p_now")) * F.col("charge_now")
    best = Window.partitionBy("id").orderBy(F.desc("gain"), "offer")  # at most three offers
    return after.withColumn("gain", gain).select("id", "offer", "p_now", "p_offer", "gain", F.row_number().over(best).alias("rank"))


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months that each current customer is expected to stay, from the churn of those with the same contract, and their revenue.

    The share that stays past a month is the product of what stayed in each month so far.
    """
    clean, _ = clean_rows(read_table(spark, base_dir, "subscribers"))
    checkpoint_root(spark)
    labelled = clean.where("Churn is not null").select("id", "Contract", "tenure", "MonthlyCharges", "Churn").checkpoint()
    last = RANGES["tenure"][1]
    counts = labelled.groupBy("Contract", "tenure").agg(F.count("*").alias("n"), F.count_if(F.col("Churn") == "Yes").alias("left"))
    months = counts.select("Contract").distinct().withColumn("tenure", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))))
    # One row for each contract and month.
    by_month = Window.partitionBy("Contract").orderBy("tenure")
    later = by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    table = months.join(counts, ["Contract", "tenure"], "left").withColumn("present", F.sum("n").over(later))
    table = table.withColumn("stayed", F.product(F.lit(1.0) - F.coalesce(F.try_divide("left", "present"), F.lit(0.0))).over(by_month))
    ahead = F.coalesce(F.sum("stayed").over(by_month.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0))
    expected = table.select("Contract", "tenure", F.try_divide(ahead, "stayed").alias("expected_months"))
    return labelled.where(F.col("Churn") == "No").join(F.broadcast(expected), ["Contract", "tenure"]).select(
        "id", "Contract", "tenure", "expected_months", (F.col("expected_months") * F.col("MonthlyCharges")).alias("lifetime_value"))


def rolling_score_quantiles(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Quartiles of the churn probabilities served to each client over the last 28 days, for every day with requests.

    Each day's summary is kept under ``store``; a later run only reads requests of new days.
    """
    store = store or f"{work_path(spark, 'score_summaries', base_dir)}/{uuid.uuid4().hex[:12]}"
    model = load_active_model(spark, base_dir)
    requests = read_table(spark, base_dir, "score_requests").select("client", "received_at", "body")
    quantile_store.add_new_days(requests, store, "client", "received_at",
                                lambda rows: score_requests(parse_requests(rows), model).withColumnRenamed("_p", "value"))
    return quantile_store.rolling_quantiles(quantile_store.stored_summaries(spark, store, "client"), "client", DAYS,
                                            {"q25": 0.25, "q50": 0.5, "q75": 0.75})


def churn_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments of up to three customer traits that churn at least one and a half times as often as all customers."""
    customers = read_table(spark, base_dir, "subscribers").where(F.col("Churn").isin("Yes", "No"))
    checkpoint_root(spark)
    traits = {c: F.col(c) for c in customers.columns if c in (*STRING_FEATURES, "SeniorCitizen")}
    return hotspots(customers, traits | {"Tenure_bucket": tenure_bucket("tenure")}, F.col("Churn") == "Yes")
