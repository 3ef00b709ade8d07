"""Streaming jobs over the scoring-request feed, stated as their final result over the whole feed.

Each job streams ``score_requests`` from the table folder with ``trigger(availableNow)``,
so it processes everything present and stops; run again, it resumes from its checkpoint
and only new files are processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope.operators.changes import value_changes
from churnscope.operators.scoring import load_active_model
from churnscope.plans.requests import request_outcomes
from churnscope.session import work_path
from churnscope.sources.tables import table_path
from churnscope.streaming.requests import is_folder, read_request_stream, run_to_sinks, run_upserts
from churnscope.streaming.serving import read_serving_table

FEED_FILE = "score_requests.parquet"
OUTCOME_SCHEMA = ("request_id bigint, received_at timestamp, client string, customer_id bigint, status string, prediction int, "
                  "churn_probability double, risk_level string, error_fields array<string>, body string")


def _feed(spark: SparkSession, base_dir: str, feed_dir: str | None = None,
          feed_glob: str | None = FEED_FILE) -> DataFrame:
    """The request feed: by default the ``score_requests`` table in ``base_dir``, one file or a folder of them."""
    if feed_dir:
        return read_request_stream(spark, feed_dir, feed_glob)
    table = table_path(base_dir, "score_requests")
    return read_request_stream(spark, table) if is_folder(spark, table) else read_request_stream(spark, base_dir, FEED_FILE)


def _outcomes(spark: SparkSession, base_dir: str, feed_dir: str | None = None,
              feed_glob: str | None = FEED_FILE) -> DataFrame:
    return request_outcomes(_feed(spark, base_dir, feed_dir, feed_glob), load_active_model(spark, base_dir))


def score_request_stream(spark: SparkSession, base_dir: str, work: str | None = None,
                         feed_dir: str | None = None, feed_glob: str | None = None) -> DataFrame:
    """Scored requests, and rejected requests with the fields at fault.

    Every request is parsed and scored once.  The two kinds go to sinks of their own, ``scored``
    and ``rejected`` below ``work``; rejected rows keep their body.
    The model comes from ``base_dir``; the feed is ``feed_dir`` (every Parquet file, or
    those matching ``feed_glob``) when given, else the stored ``score_requests`` table.
    """
    work = work or work_path(spark, "score_request_stream", feed_dir or base_dir)
    outcomes = _outcomes(spark, base_dir, feed_dir, feed_glob)
    outcomes = outcomes.withColumn("body", F.when(F.col("status") == "rejected", F.col("body")))
    sinks = {f"{work}/{status}": F.col("status") == status for status in ("scored", "rejected")}
    run_to_sinks(outcomes, sinks, f"{work}/_checkpoints/sinks")
    scored, rejected = (spark.read.schema(OUTCOME_SCHEMA).parquet(sink) for sink in sinks)
    return scored.unionByName(rejected).select(
        "request_id", "received_at", "client", "status", "prediction", "churn_probability", "risk_level", "error_fields")


def latest_customer_scores(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """A serving table with the most recent churn score of every known customer.

    The latest arrival wins, then the greatest request id, so neither the order in which
    requests are read nor a late one changes the result.
    """
    work = work or work_path(spark, "latest_customer_scores", base_dir)
    valid = F.col("status") == "scored"
    latest = F.max(F.when(valid, F.struct("received_at", "request_id", "churn_probability", "risk_level")))
    scores = _outcomes(spark, base_dir).where("customer_id is not null") \
        .groupBy("customer_id").agg(latest.alias("latest"), F.count_if(valid).alias("n_requests"))
    run_upserts(scores, f"{work}/table", f"{work}/_checkpoints/table", ["customer_id"])
    view = read_serving_table(spark, f"{work}/table",
                              "customer_id bigint, latest struct<received_at:timestamp,request_id:bigint,"
                              "churn_probability:double,risk_level:string>, n_requests bigint").where("n_requests > 0")
    return view.select("customer_id", "latest.request_id", "latest.received_at", "latest.churn_probability",
                       "latest.risk_level", "n_requests")


def request_status_counts(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Running totals per client of scored, rejected and high-risk requests."""
    work = work or work_path(spark, "request_status_counts", base_dir)
    counts = _outcomes(spark, base_dir).groupBy("client").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("status") == "scored").alias("n_scored"),
        F.count_if(F.col("status") == "rejected").alias("n_rejected"),
        F.count_if(F.col("risk_level") == "High").alias("n_high"))
    run_upserts(counts, f"{work}/table", f"{work}/_checkpoints/table", ["client"])
    return read_serving_table(spark, f"{work}/table",
                              "client string, n_total bigint, n_scored bigint, n_rejected bigint, n_high bigint")


def dedupe_requests(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """One row per request id: earliest arrival, number of copies, and the earliest copy's fields."""
    work = work or work_path(spark, "dedupe_requests", base_dir)
    feed = _feed(spark, base_dir)
    first = F.min_by(F.struct("client", "customer_id", "body"), F.col("received_at"))
    per_id = feed.groupBy("request_id").agg(F.min("received_at").alias("first_received_at"),
                                            F.count(F.lit(1)).alias("n_copies"), first.alias("f"))
    run_upserts(per_id, f"{work}/table", f"{work}/_checkpoints/table", ["request_id"])
    view = read_serving_table(spark, f"{work}/table",
                              "request_id bigint, first_received_at timestamp, n_copies bigint, "
                              "f struct<client:string,customer_id:bigint,body:string>")
    return view.select("request_id", "first_received_at", "n_copies", "f.client", "f.customer_id", "f.body")


def hourly_risk_volume(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Scored requests per arrival hour (UTC) and risk tier, late rows included."""
    work = work or work_path(spark, "hourly_risk_volume", base_dir)
    # Rejected requests have no tier and are left out of the view: a filter here would parse every body again.
    volume = _outcomes(spark, base_dir).groupBy(F.date_trunc("hour", F.col("received_at")).alias("hour"), "risk_level") \
        .agg(F.count(F.lit(1)).alias("n"))
    run_upserts(volume, f"{work}/table", f"{work}/_checkpoints/table", ["hour", "risk_level"])
    return read_serving_table(spark, f"{work}/table",
                              "hour timestamp, risk_level string, n bigint").where("risk_level is not null")


def risk_tier_changes(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Every move of a known customer to another churn risk tier, with the request that showed it.

    Of repeated deliveries the earliest counts.  The stream keeps one row for each request of a customer,
    so a late request adds, alters or removes changes as if it had arrived in order.
    """
    work = work or work_path(spark, "risk_tier_changes", base_dir)
    first = F.min(F.when(F.col("status") == "scored",
                         F.struct("received_at", (-F.col("churn_probability")).alias("rank"), "risk_level")))
    served = _outcomes(spark, base_dir).where("customer_id is not null").groupBy("customer_id", "request_id").agg(first.alias("first"))
    run_upserts(served, f"{work}/table", f"{work}/_checkpoints/table", ["customer_id", "request_id"])
    rows = read_serving_table(spark, f"{work}/table", "customer_id bigint, request_id bigint, "
                              "first struct<received_at:timestamp,rank:double,risk_level:string>").where("first is not null")
    tiers = rows.select("customer_id", "request_id", F.col("first.received_at").alias("changed_at"),
                        F.col("first.risk_level").alias("new_risk"))
    return value_changes(tiers, "customer_id", "changed_at", "request_id", "new_risk", "old_risk").select(
        "customer_id", "request_id", "changed_at", "old_risk", "new_risk")
