"""Results of jobs against plain Python over the same rows."""

import json
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from churnscope.operators import analytics as A
from churnscope.plans import analytics, requests, retrieval, streams
from churnscope.sources.tables import read_table


def same(found, expected):
    return found == expected if found is None or expected is None else found == pytest.approx(expected)


def test_exact_quartiles(spark):
    random = np.random.default_rng(7)
    groups = {"a": [1.0], "b": [2.0, 2.0, 5.0], "c": random.integers(0, 40, 997).astype(float).tolist(), "d": random.normal(size=500).tolist()}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values + [None]], "g string, v double")
    found = {r.g: (r.n, r.q) for r in A.exact_quartiles(rows.repartition(5), "g", "v").collect()}
    assert found == {g: (len(v), pytest.approx(np.quantile(v, [0.25, 0.5, 0.75]).tolist())) for g, v in groups.items()}


def test_description_of_no_rows(spark):
    empty = spark.createDataFrame([], "x double, Churn string")
    assert A.describe_column(empty, "x").first().asDict() == {
        "count": 0, **dict.fromkeys(["mean", "std", "min", "q25", "q50", "q75", "max"]), "mean_churn_yes": 0.0, "mean_churn_no": 0.0}


def test_analysis_documents(spark, odd):
    documents = {(r.analysis, r.column_name): json.loads(r.json) for r in analytics.analysis_documents(spark, odd).collect()}
    customers = read_table(spark, odd, "subscribers").collect()
    assert len(documents) == 17 + 4 + 4
    counts = Counter(r.Contract for r in customers if r.Contract is not None)
    contract = documents["distribution", "Contract"]
    assert list(contract) == ["analysis", "total_records", "results"] and contract["total_records"] == len(customers)
    assert list(contract["results"].items()) == sorted(counts.items(), key=lambda e: (-e[1], e[0].encode()))
    charges = [r.MonthlyCharges for r in customers if r.MonthlyCharges is not None]
    found = documents["statistics", "MonthlyCharges"]["results"]
    assert list(found) == ["count", "mean", "std", "min", "25%", "50%", "75%", "max", "mean_churn_yes", "mean_churn_no"]
    assert found["count"] == len(charges) and abs(found["75%"] - np.quantile(charges, 0.75)) <= 0.0051
    r = documents["correlation", "tenure"]["results"]
    assert next(iter(r)) == "tenure" and list(r.values()) == sorted(r.values(), reverse=True) and len(r) == 4


def test_chart_data(spark, odd):
    customers = read_table(spark, odd, "subscribers").collect()
    found = {(r.chart, r.x, r.color, r.measure): r.value for r in analytics.assistant_chart_data(spark, odd).collect()}
    assert sum(v for k, v in found.items() if k[0] == "bar") == sum(r.tenure is not None and r.Contract is not None for r in customers)
    boxes = defaultdict(list)
    for r in customers:
        if None not in (r.MonthlyCharges, r.InternetService, r.Churn):
            boxes[r.InternetService, r.Churn].append(r.MonthlyCharges)
    for (x, color), values in boxes.items():
        low, middle, high = np.quantile(values, [0.25, 0.5, 0.75])
        inside = [v for v in values if low - 1.5 * (high - low) <= v <= high + 1.5 * (high - low)]
        expected = {"n": len(values), "median": middle, "upper_whisker": max(inside), "n_outliers": len(values) - len(inside)}
        assert {m: found["box", x, color, m] for m in expected} == pytest.approx(expected)


def test_scores_by_customer(spark, odd, tmp_path):
    outcomes = streams.score_request_stream(spark, odd, work=str(tmp_path / "all")).select("request_id", "received_at", "client", "prediction", "churn_probability").distinct()
    table = read_table(spark, odd, "score_requests").select("request_id", "received_at", "client", "customer_id")
    valid = table.join(outcomes.where("prediction is not null"), ["request_id", "received_at", "client"]).where("customer_id is not null").collect()
    latest = {}
    for r in valid:
        latest[r.customer_id] = max(latest.get(r.customer_id, ()), (r.received_at, r.request_id, r.churn_probability))
    found = streams.latest_customer_scores(spark, odd, work=str(tmp_path / "latest")).collect()
    assert {r.customer_id: (r.received_at, r.request_id, r.churn_probability) for r in found} == latest

    labels = defaultdict(set)
    for r in read_table(spark, odd, "subscribers").where("Churn in ('Yes', 'No')").collect():
        labels[r.id].add(r.Churn)
    counted = defaultdict(list)
    for r in valid:
        if len(labels[r.customer_id]) == 1:
            counted[r.client].append((r.prediction == 1, labels[r.customer_id] == {"Yes"}))
    served = {r.client: r for r in requests.served_prediction_quality(spark, odd).collect()}
    assert set(served) == set(counted)
    for client, pairs in counted.items():
        assert served[client].n == len(pairs) and served[client].accuracy == pytest.approx(np.mean([p == y for p, y in pairs]))


def test_assistant_texts(spark, odd):
    hits = defaultdict(list)
    for r in sorted(retrieval.search_hits(spark, odd).collect(), key=lambda r: r["rank"]):
        hits[r.question_id].append(r)
    questions = {r.question_id: r.text for r in read_table(spark, odd, "user_questions").collect()}
    for r in retrieval.build_prompts(spark, odd).collect():
        context = "\n".join(h.text for h in hits[r.question_id] if h.text is not None)
        if questions[r.question_id] is not None:
            assert r.prompt == f"Context:\n{context}\n\nQuestion: {questions[r.question_id]}"
    for r in retrieval.format_hits(spark, odd).collect():
        assert r.n_hits == len(hits[r.question_id])
        assert hits[r.question_id] or r.tool_text == retrieval.NO_HITS_TEXT
    assert {r.question_id for r in retrieval.check_relevance(spark, odd).where("relevant").collect()} == {q for q, h in hits.items() if h}


def test_batch_messages(spark, odd):
    said = defaultdict(set)
    for r in read_table(spark, odd, "chat_messages").where("role != 'system'").collect():
        said[r.conv_id].add(r.turn)
    rows = retrieval.conversation_batch_messages(spark, odd).join(read_table(spark, odd, "user_questions").select("question_id", "conv_id", "text"), "question_id").collect()
    assert rows
    for r in rows:
        assert r.n_history == min(40, len(said.get(r.conv_id, ()))) == len(r.messages) - 2
        assert r.messages[0].role == "system" and (r.messages[-1].role, r.messages[-1].content) == ("user", r.text)


def test_customer_sentences(spark, odd):
    shown = lambda v: "" if v is None else str(v)
    expected = Counter(
        f"Customer ID {shown(r.id)}, Gender: {shown(r.gender)}, Service: {shown(r.InternetService)}, Contract: {shown(r.Contract)}, "
        f"Monthly Charges: {shown(r.MonthlyCharges)}, Churn Status: {shown(r.Churn)}" for r in read_table(spark, odd, "subscribers").collect())
    assert Counter(r.text for r in retrieval.row_to_text(spark, odd).collect()) == expected
