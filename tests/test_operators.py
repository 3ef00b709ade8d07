"""Edge cases of the operators on small rows built here."""

import io
import json
import math
import os
import random
import shutil
import tempfile
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.functions.buckets import tenure_bucket
from churnscope.functions.labels import churn_label, risk_level
from churnscope.operators import analytics as A
from churnscope.operators import retrieval as R
from churnscope.operators.numbering import index_rows, number_rows
from churnscope.operators.requests import parse_requests
from churnscope.schema import FEATURES


def test_tenure_bucket_edges(spark):
    vals = [-1, 0, 5, 6, 11, 12, 23, 24, 59, 60, 999, None]
    df = spark.createDataFrame([(v,) for v in vals], "t long")
    got = [r[0] for r in df.select(tenure_bucket(F.col("t"))).collect()]
    assert got == [None, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4, None]


def test_labels_and_tiers_use_unrounded_probability(spark):
    df = spark.createDataFrame([(p,) for p in [0.49996, 0.5, 0.79996, 0.8, 1.0]], "p double")
    rows = df.select(churn_label(F.col("p")), risk_level(F.col("p")), F.bround("p", 4)).collect()
    assert [(r[0], r[1]) for r in rows] == [("No", "Low"), ("Yes", "Medium"), ("Yes", "Medium"),
                                           ("Yes", "High"), ("Yes", "High")]
    assert [r[2] for r in rows][:3] == [0.5, 0.5, 0.8]


def test_chunk_counts(spark):
    texts = ["a" * 650, "a" * 651, "a" * 800, "a" * 1301, "", "   \n\t  ", "x" + " " * 900]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, content string")
    chunks = R.chunk_documents(df, "doc_id", "content").groupBy("doc_id").count().collect()
    counts = {r["doc_id"]: r["count"] for r in chunks}
    # The last text has a blank second window, which is dropped.
    assert counts == {0: 1, 1: 2, 2: 2, 3: 3, 6: 1}


def test_chunk_rejects_overlap_not_below_size():
    with pytest.raises(ValueError):
        R.kept_windows(F.col("x"), 100, 100)


def test_describe_column_small(spark):
    df = spark.createDataFrame([(1.0, "No"), (2.0, "No"), (3.0, "No"), (10.0, "No"), (None, "Yes")],
                               "MonthlyCharges double, Churn string")
    r = A.describe_column(df, "MonthlyCharges").first()
    assert (r["q25"], r["q50"], r["q75"], r["std"], r["mean_churn_yes"]) == (1.75, 2.5, 4.75, 4.08, 0.0)
    assert r["count"] == 4


def test_describe_rejects_text_column(spark):
    df = spark.createDataFrame([("a",)], "Contract string")
    with pytest.raises(ValueError):
        A.describe_column(df, "Contract")


def test_correlation_constant_and_pairwise(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 5.0, 5.0), (4.0, 3.0, 5.0), (9.0, None, 5.0)],
                               "x double, y double, c double")
    r = {row["column_name"]: row["r"] for row in A.correlation_with(df, "x", ["x", "y", "c"]).collect()}
    assert r == {"x": 1.0, "y": 0.3273, "c": None}


def test_crosstab_absent_pair_is_zero(spark):
    df = spark.createDataFrame([("DSL", "No"), ("DSL", "Yes"), ("No", "No"), (None, "Yes")],
                               "InternetService string, Churn string")
    got = {(r[0], r[1]): (r[2], r[3]) for r in A.crosstab_normalized(df, "InternetService").collect()}
    assert got == {("DSL", "No"): (1, 0.5), ("DSL", "Yes"): (1, 0.5), ("No", "No"): (1, 1.0), ("No", "Yes"): (0, 0.0)}


def test_rates_and_shares_with_null_label(spark):
    df = spark.createDataFrame([("M", "Yes"), ("M", "No"), ("M", None)], "Contract string, Churn string")
    assert A.churn_rate_by(df, "Contract").first()["churn_rate"] == pytest.approx(1 / 3)
    shares = {r["label"]: r["proportion"] for r in A.share_within_group(df, "Contract", "Churn").collect()}
    assert shares == {"Yes": 0.5, "No": 0.5}


def test_empty_selection_matches_nothing(spark):
    df = spark.createDataFrame([("Male", 10, 50.0, 500.0, "Yes")],
                               "gender string, tenure long, MonthlyCharges double, TotalCharges double, Churn string")
    k = A.segment_kpis(A.filter_segments(df, {"gender": []})).first()
    assert (k["n_customers"], k["churn_pct"], k["avg_monthly"]) == (0, 0.0, None)


def test_filter_equals_uses_text_form(spark):
    df = spark.createDataFrame([(74.0,), (20.0,)], "MonthlyCharges double")
    assert A.filter_equals(df, "MonthlyCharges", "74.0").count() == 1
    assert A.filter_equals(df, "MonthlyCharges", "74").count() == 0
    assert A.filter_equals(df, "Unknown", "1").count() == 2


def _body(**over):
    base = {"gender": "Male", "SeniorCitizen": 0, "Partner": "Yes", "Dependents": "No", "tenure": 12,
            "PhoneService": "Yes", "MultipleLines": "No", "InternetService": "DSL", "OnlineSecurity": "Yes",
            "OnlineBackup": "No", "DeviceProtection": "Yes", "TechSupport": "Yes", "StreamingTV": "No",
            "StreamingMovies": "No", "Contract": "Month-to-month", "PaperlessBilling": "Yes",
            "PaymentMethod": "Electronic check", "MonthlyCharges": 74.0, "TotalCharges": 1433.0}
    base.update(over)
    return json.dumps({k: v for k, v in base.items() if v != "<absent>"})


def test_request_coercion_rules(spark):
    bodies = [_body(tenure="12"), _body(tenure=12.0), _body(tenure=12.5), _body(tenure=None),
              _body(tenure="<absent>"), _body(gender=1), _body(SeniorCitizen=True),
              _body(MonthlyCharges="74.5"), '{"gender": "Male"', None, "[]", "{}"]
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    rows = {r["request_id"]: r for r in parse_requests(df).collect()}
    assert rows[0]["accepted"] and rows[0]["tenure"] == 12
    assert rows[1]["accepted"] and rows[1]["tenure"] == 12
    assert rows[2]["error_fields"] == ["tenure"] and rows[2]["tenure"] is None
    assert rows[3]["error_fields"] == ["tenure"]
    assert rows[4]["error_fields"] == ["tenure"]
    assert rows[5]["error_fields"] == ["gender"]
    assert rows[6]["accepted"] and rows[6]["SeniorCitizen"] == 1
    assert rows[7]["accepted"] and rows[7]["MonthlyCharges"] == 74.5
    assert rows[8]["error_fields"] == ["body"] and rows[8]["body"] == '{"gender": "Male"'
    assert rows[9]["error_fields"] == ["body"]
    assert rows[10]["error_fields"] == ["body"]
    assert rows[11]["error_fields"] == sorted(FEATURES)


def test_numbering_matches_sorted_order(spark):
    rnd = random.Random(7)
    vals = [(rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(vals, "v long, i long").repartition(5)
    got = {r["i"]: r["rank"] for r in number_rows(df, [F.asc("v"), F.asc("i")]).collect()}
    expected = {i: pos + 1 for pos, (_, i) in enumerate(sorted(vals))}
    assert got == expected
    idx = sorted(r["n"] for r in index_rows(spark.range(0, 300, 1, 4), "n").collect())
    assert idx == list(range(300))


def _vectors(spark, n, seed, name):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        v = [rnd.gauss(0, 1) for _ in range(8)]
        norm = math.sqrt(sum(x * x for x in v))
        rows.append((i, [x / norm for x in v]))
    return spark.createDataFrame(rows, f"{name} long, embedding array<float>")


def test_knn_matches_brute_force_and_ties(spark):
    q = _vectors(spark, 12, 1, "question_id")
    c = _vectors(spark, 300, 2, "i").select(F.concat(F.lit("e"), F.col("i").cast("string")).alias("entry_id"),
                                             "embedding")
    # A duplicate vector under another id ties exactly; the smaller entry_id ranks first.
    dup = c.where(F.col("entry_id") == "e5").withColumn("entry_id", F.lit("e0005"))
    c = c.unionByName(dup)
    got = {(r[0], r[1]): (r[2], r[3]) for r in R.knn_join(q, c, 3).collect()}
    qs = {r[0]: r[1] for r in q.collect()}
    cs = [(r[0], r[1]) for r in c.collect()]
    for qid, qv in qs.items():
        dists = sorted((sum((float(a) - float(b)) ** 2 for a, b in zip(qv, ev)), eid) for eid, ev in cs)[:3]
        for rank, (d, eid) in enumerate(dists, start=1):
            assert got[(qid, rank)][0] == eid
            assert got[(qid, rank)][1] == pytest.approx(d, abs=1e-9)


def test_knn_is_the_same_in_small_blocks(spark):
    q = _vectors(spark, 12, 5, "question_id")
    c = _vectors(spark, 60, 6, "i").select(F.col("i").cast("string").alias("entry_id"), "embedding")
    whole = sorted(R.knn_join(q, c, 3).collect())
    assert len(whole) == 36
    assert sorted(R.knn_join(q, c, 3, block=5).collect()) == whole


def test_knn_shuffles_only_what_tasks_found(spark):
    vectors = spark.range(40).select("id", F.array(F.col("id").cast("float")).alias("embedding"))
    found = R.knn_join(vectors.withColumnRenamed("id", "question_id"), vectors.select(F.col("id").cast("string").alias("entry_id"), "embedding"), 1, block=5)
    assert sorted((r.question_id, r.entry_id) for r in found.collect()) == [(i, str(i)) for i in range(40)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "CartesianProduct" in plan and plan.count("Exchange hash") == 1


def test_nearest_of_block_is_exact_with_ties_and_odd_vectors():
    rng = np.random.default_rng(7)
    queries, entries = rng.normal(size=(50, 16)), rng.normal(size=(700, 16)) * rng.choice([1, 1e3], size=(700, 1))
    entries[100:300] = entries[100]
    queries[0], entries[5, 3] = entries[100], np.nan
    names = np.array([f"e{i}" for i in range(700)], dtype=object)
    rows, distances, found = R._nearest_of_block(queries, entries, names, 3, slice_rows=64)
    for i, query in enumerate(queries):
        expected = sorted((d, name) for name, d in zip(names, ((query - entries) ** 2).sum(axis=1)) if d == d)[:3]
        assert list(found[rows == i]) == [name for _, name in expected]
        assert distances[rows == i] == pytest.approx([d for d, _ in expected])


def test_approx_knn_recall_on_stored_vectors(spark, sf001):
    from churnscope.plans import retrieval

    exact = {(r[0], r[2]) for r in retrieval.knn_join(spark, sf001).collect()}
    found = retrieval.approx_knn_join(spark, sf001)
    pairs = {(r[0], r[2]) for r in found.collect()}
    assert len(exact & pairs) / len(exact) >= 0.9
    assert found.groupBy("question_id").count().where("count > 3").count() == 0


def test_knn_corpus_smaller_than_k(spark):
    q = _vectors(spark, 2, 3, "question_id")
    c = _vectors(spark, 2, 4, "i").select(F.col("i").cast("string").alias("entry_id"), "embedding")
    assert R.knn_join(q, c, 3).count() == 4


def _xlsx(rows):
    """A minimal workbook made up for the test: inline strings and numbers on the first sheet."""
    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
    body = "".join(
        f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r)) + "</row>"
        for i, r in enumerate(rows))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                                      f'</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" '
                   'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/>'
                   '</Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


def test_stream_restart_neither_loses_nor_repeats(spark, sf001):
    from churnscope.plans import streams
    from churnscope.sources.tables import read_table

    scratch = tempfile.mkdtemp(prefix="feed-")
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    work = os.path.join(scratch, "work")
    feed = read_table(spark, sf001, "score_requests")
    early = feed.where(F.col("received_at") < F.lit("2025-10-01").cast("timestamp"))
    late = feed.where(F.col("received_at") >= F.lit("2025-10-01").cast("timestamp"))

    def deliver(df, tag):
        out = os.path.join(scratch, tag)
        df.write.parquet(out)
        for f in os.listdir(out):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(out, f), os.path.join(feed_dir, f"{tag}-{f}"))

    deliver(early, "early")
    first = streams.score_request_stream(spark, sf001, work=work, feed_dir=feed_dir)
    assert first.count() == early.count()
    deliver(late, "late")
    total = streams.score_request_stream(spark, sf001, work=work, feed_dir=feed_dir)
    assert total.count() == feed.count()
    assert total.select("request_id", "status").exceptAll(
        streams.score_request_stream(spark, sf001).select("request_id", "status")).count() == 0
    again = streams.score_request_stream(spark, sf001, work=work, feed_dir=feed_dir)
    assert again.count() == feed.count()


def test_search_stores_single_precision_as_it_is_and_returns_few_partial_lists(spark):
    rows = spark.range(600).select(F.col("id").alias("question_id"), F.array((F.col("id") / 7).cast("float"), F.lit(0.1).cast("float")).alias("embedding"))
    stored = {kind: R._stored_blocks(rows.select(F.col("question_id").alias("qid"), F.col("embedding").cast(f"array<{kind}>").alias("embedding")), "qid", "long", 2, 100)
              for kind in ("float", "double")}
    assert [stored[kind].agg(F.sum(F.length("vectors"))).first()[0] for kind in ("float", "double")] == [600 * 2 * 4, 600 * 2 * 8]
    corpus = rows.select(F.col("question_id").cast("string").alias("entry_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    found = R.knn_join(rows, corpus, 1, block=10)
    assert found.where((F.col("entry_id") != F.col("question_id").cast("string")) | (F.col("distance") != 0)).count() == 0
    assert found.count() == 600
