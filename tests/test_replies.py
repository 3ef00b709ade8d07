"""Replies are made for accepted requests only, without parsing a body again for the choice of rows."""

import pytest
from pyspark.sql import functions as F

from churnscope.plans import requests


def test_only_accepted_rows_are_kept_with_all_repeats(spark):
    rows = spark.createDataFrame([(1, True, 0.5), (1, True, 0.5), (2, False, None), (3, True, None)], "id int, accepted boolean, p double")
    kept = requests.accepted_rows(rows, "id", (F.col("p") * 2).alias("twice"))
    assert kept.columns == ["id", "twice"]
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, 1.0), (1, 1.0), (3, None)]


def parses(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")


@pytest.mark.parametrize("job", [requests.prediction_json, requests.assistant_predictions])
def test_bodies_are_not_parsed_again_by_a_filter(spark, sf001, job):
    assert 0 < parses(job(spark, sf001)) <= parses(requests.validate_requests(spark, sf001))
