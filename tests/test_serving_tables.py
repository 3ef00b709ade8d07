"""Serving tables of streams, and changes of a value over time."""

import random
from datetime import datetime, timedelta

from churnscope.operators.changes import value_changes
from churnscope.streaming.serving import read_serving_table, upsert

SCHEMA = "a long, b string, n long"


def test_batches_replace_rows_by_key(spark, tmp_path):
    table, rng, expected = str(tmp_path / "t"), random.Random(3), {}
    assert read_serving_table(spark, table, SCHEMA).count() == 0
    for batch_id in range(4):
        keys = {(rng.choice([None, *range(20)]), rng.choice([None, "x", "y"])) for _ in range((0, 30, 3, 12)[batch_id])}
        rows = [(*key, 100 * batch_id + i) for i, key in enumerate(sorted(keys, key=str))]
        expected |= {row[:2]: row[2] for row in rows}
        upsert(spark.createDataFrame(rows, SCHEMA), table, ["a", "b"], batch_id)
        upsert(spark.createDataFrame([(1, "x", -1)], SCHEMA), table, ["a", "b"], batch_id)  # a replayed batch counts once
        got = [tuple(r) for r in read_serving_table(spark, table, SCHEMA).collect()]
        assert len(got) == len(expected) and {row[:2]: row[2] for row in got} == expected


def test_a_small_batch_leaves_other_buckets_alone(spark, tmp_path):
    table = str(tmp_path / "t")
    upsert(spark.range(1000).selectExpr("id a", "'x' b", "id n"), table, ["a"], 0)
    upsert(spark.createDataFrame([(5, "x", -5)], SCHEMA), table, ["a"], 1)
    assert len(list((tmp_path / "t" / "000000000001" / "rows").glob("_bucket=*"))) == 1
    assert read_serving_table(spark, table, SCHEMA).where("n < 0 or a = 6").count() == 2
    assert read_serving_table(spark, table, SCHEMA).count() == 1000


def test_value_changes_cross_days_and_ties(spark):
    rng, start = random.Random(5), datetime(2025, 3, 1)
    rows = [(rng.choice([1, 1, 1, 2, 3]), i, start + timedelta(hours=rng.randrange(0, 400, 5)), rng.choice("LMH")) for i in range(300)]
    rows.append((4, 999, start, "L"))
    expected, last = set(), {}
    for key, i, time, value in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        if last.get(key, value) != value:
            expected.add((key, i, time, value, last[key]))
        last[key] = value
    df = spark.createDataFrame(rows, "k long, i long, t timestamp, v string")
    assert {tuple(r) for r in value_changes(df, "k", "t", "i", "v", "old").select("k", "i", "t", "v", "old").collect()} == expected
