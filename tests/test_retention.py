"""Retention jobs against plain Python."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

from pyspark.sql import functions as F

from churnscope.operators import quantile_store
from churnscope.operators.scoring import load_active_model, with_probability
from churnscope.plans import requests, retention
from churnscope.schema import FEATURES


def test_offers_change_what_they_name(spark, sf001):
    offers = [r.asDict() for r in retention.retention_offers(spark, sf001).collect()]
    clean = {r.id: r.asDict() for r in requests.clean_subscribers(spark, sf001).collect()}
    rows = []
    for i, o in enumerate(offers):
        now = clean[o["id"]]
        new = dict(now)
        if o["offer"] == "service_bundle":
            new |= {s: "Yes" for s in ("TechSupport", "OnlineSecurity") if now[s] == "No"}
        else:
            new |= {"one_year": {"Contract": "One year", "MonthlyCharges": now["MonthlyCharges"] * 0.9},
                    "two_year": {"Contract": "Two year", "MonthlyCharges": now["MonthlyCharges"] * 0.8}}[o["offer"]]
        assert new != now and now["Churn"] != "Yes"
        rows += [(i, "now", *[now[f] for f in FEATURES]), (i, "new", *[new[f] for f in FEATURES])]
    types = ", ".join(f"{f} {t}" for f, t in requests.clean_subscribers(spark, sf001).select(FEATURES).dtypes)
    scored = with_probability(spark.createDataFrame(rows, f"row int, kind string, {types}"), load_active_model(spark, sf001))
    p = {(r.row, r.kind): (r["_p"], r.MonthlyCharges) for r in scored.collect()}
    ranks = {}
    for i, o in enumerate(offers):
        (before, charge), (after, new_charge) = p[i, "now"], p[i, "new"]
        assert before >= 0.5 and abs(o["p_now"] - before) < 1e-12 and abs(o["p_offer"] - after) < 1e-12
        assert abs(o["gain"] - ((1 - after) * new_charge - (1 - before) * charge)) < 1e-9
        ranks.setdefault(o["id"], []).append((-o["gain"], o["offer"], o["rank"]))
    assert ranks and all([r for *_, r in sorted(found)] == list(range(1, len(found) + 1)) for found in ranks.values())


def test_rolling_quartiles_lie_at_their_ranks(spark, sf001, tmp_path):
    found = retention.rolling_score_quantiles(spark, sf001, str(tmp_path)).collect()
    scored = requests.request_outcomes(requests.requests(spark, sf001), load_active_model(spark, sf001))
    values = {}
    for r in scored.select("client", F.to_date("received_at").alias("day"), "churn_probability").collect():
        if r.churn_probability is not None:
            values.setdefault((r.client, r.day), []).append(r.churn_probability)
    assert {(r.client, r.day) for r in found} == set(values)
    for r in found:
        window = sorted(v for back in range(28) for v in values.get((r.client, r.day - timedelta(back)), []))
        assert r.n == len(window) and r.q25 <= r.q50 <= r.q75
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert bisect_left(window, q) <= (p + 0.01) * r.n and bisect_right(window, q) >= (p - 0.01) * r.n and q in window


def test_only_new_days_are_read(spark, tmp_path):
    rows = spark.createDataFrame([("a", "2026-01-01", 1.0), ("a", "2026-01-02", 3.0), ("b", "2026-01-02", None)], "client string, day string, value double")
    seen = []
    note = lambda df: seen.append(df.count()) or df
    quantile_store.add_new_days(rows.where("day = '2026-01-01'"), str(tmp_path), "client", "day", note)
    quantile_store.add_new_days(rows, str(tmp_path), "client", "day", note)
    quantile_store.add_new_days(rows.where("client = 'a'"), str(tmp_path), "client", "day", note)
    assert seen == [1, 2, 0]
    summaries = quantile_store.stored_summaries(spark, str(tmp_path), "client")
    last = quantile_store.rolling_quantiles(summaries, "client", 2, {"q": 0.9}).orderBy("day").collect()
    assert [(r.n, r.q) for r in last] == [(1, 1.0), (2, 3.0)]
