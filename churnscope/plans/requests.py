"""Jobs over scoring requests and over the raw customer export."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from churnscope.functions.labels import churn_flag, churn_label, risk_level
from churnscope.operators.drift import distances
from churnscope.operators.requests import check_domains as domain_report
from churnscope.operators.requests import clean_rows, parse_requests
from churnscope.operators.scoring import ScoringModel, load_active_model, with_probability
from churnscope.schema import DOUBLE_FEATURES, FEATURES, STRING_FEATURES
from churnscope.session import work_path
from churnscope.sources.tables import read_table


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_requests")


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request parsed into typed features, or rejected with the failing field names."""
    parsed = parse_requests(requests(spark, base_dir).select("request_id", "body"))
    return parsed.select("request_id", "accepted", "error_fields", "body", *FEATURES)


def score_requests(parsed: DataFrame, model: ScoringModel) -> DataFrame:
    """Adds ``_p`` for accepted rows (null for rejected ones)."""
    return with_probability(parsed, model).withColumn(
        "_p", F.when(F.col("accepted"), F.col("_p")))


def accepted_rows(scored: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of the accepted requests.

    Rejected rows leave as empty lists.  Spark would move a filter on ``accepted`` below the
    parsing, where every use of a field parses the whole body again.
    """
    return scored.select(F.inline(F.when(F.col("accepted"), F.array(F.struct(*columns)))))


def request_outcomes(df: DataFrame, model: ScoringModel) -> DataFrame:
    """One outcome row per request: scored with its results, or rejected with its error fields."""
    scored = score_requests(parse_requests(df), model)
    p = F.col("_p")
    return scored.select(
        "request_id", "received_at", "client", "customer_id",
        F.when(F.col("accepted"), F.lit("scored")).otherwise(F.lit("rejected")).alias("status"),
        churn_flag(p).alias("prediction"), p.alias("churn_probability"), risk_level(p).alias("risk_level"),
        "error_fields", "body")


def served_prediction_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the predictions served to each client match what the customers did.

    A customer counts with the one label (Yes or No) that its stored rows carry; customers with
    both or none are left out.  Predictions are counted per customer before labels are joined, so
    a customer that is asked about all the time is one row of the join.  Rejected requests have no
    prediction and drop out by their count of 0: a filter on them would parse every body again.
    """
    scored = score_requests(parse_requests(requests(spark, base_dir).select("client", "customer_id", "body")),
                            load_active_model(spark, base_dir)).where("customer_id is not null")
    asked = scored.select("client", "customer_id", churn_flag(F.col("_p")).alias("churn")) \
        .groupBy("client", "customer_id", "churn").agg(F.count("churn").alias("n")).where("n > 0")
    labels = read_table(spark, base_dir, "subscribers").where(F.col("Churn").isin("Yes", "No")) \
        .groupBy(F.col("id").alias("customer_id")).agg(F.min("Churn").alias("label"), F.max("Churn").alias("other")) \
        .where("label = other").select("customer_id", (F.col("label") == "Yes").alias("left"))
    left, churn = F.col("left"), F.col("churn") == 1

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return asked.join(labels, "customer_id").groupBy("client").agg(
        F.sum("n").alias("n"), total(left).alias("n_churn"),
        (total(left == churn) / F.sum("n")).alias("accuracy"),
        F.try_divide(total(left & churn), total(churn)).alias("precision"),
        F.try_divide(total(left & churn), total(left)).alias("recall"))


def request_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the features in each client's valid requests have moved from those of the customer base."""
    parsed = parse_requests(requests(spark, base_dir).select("client", "body"))
    found = distances(parsed, read_table(spark, base_dir, "subscribers"), levels=[*STRING_FEATURES, "SeniorCitizen"],
                      numbers=["tenure", *DOUBLE_FEATURES], group="client")
    return found.select("client", "feature", F.col("n").alias("n_requests"), F.col("n_reference").alias("n_customers"), "distance")


def prediction_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scoring API's JSON reply for every valid request (duplicates included)."""
    model = load_active_model(spark, base_dir)
    scored = score_requests(parse_requests(requests(spark, base_dir).select("request_id", "body")), model)
    p = F.col("_p")
    reply = F.to_json(F.struct(churn_flag(p).alias("prediction"), p.alias("churn_probability"),
                               risk_level(p).alias("risk_level")))
    return accepted_rows(scored, "request_id", reply.alias("reply"))


def assistant_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replies to the assistant's prediction tool: word, percent, tier and an input summary."""
    model = load_active_model(spark, base_dir)
    calls = requests(spark, base_dir).where(F.col("client") == "assistant-tool").select("request_id", "body")
    scored = score_requests(parse_requests(calls), model)
    p = F.col("_p")
    summary = F.struct(*[F.col(c) for c in ("gender", "tenure", "InternetService", "Contract",
                                            "MonthlyCharges", "PaymentMethod")])
    return accepted_rows(scored, "request_id", churn_label(p, yes="CHURN", no="STAY").alias("prediction"),
                         F.bround(p * 100.0, 2).alias("churn_probability"), risk_level(p).alias("risk_level"),
                         summary.alias("input_summary"))


def approx_distinct_customers(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct known customers per client from mergeable HLL sketches.

    Small sets are held exactly in the sketch's list/set mode, so counts up to a few
    thousand are exact; larger ones carry about 1% relative error at lg_k = 14.
    """
    return (requests(spark, base_dir).groupBy("client")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("customer_id"), lg_k)).alias("distinct_customers")))


def check_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    return domain_report(read_table(spark, base_dir, "subscribers"))


def clean_subscribers_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer row that cleaning rejects, with the checks it failed."""
    return clean_rows(read_table(spark, base_dir, "subscribers"))[1]


def clean_subscribers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the clean table and the quarantine (with failed checks); returns the clean table."""
    clean, quarantine = clean_rows(read_table(spark, base_dir, "subscribers"))
    out_dir = out_dir or f"{work_path(spark, 'clean_subscribers', base_dir)}/{uuid.uuid4().hex[:12]}"
    clean.write.mode("errorifexists").parquet(f"{out_dir}/clean")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/clean")
