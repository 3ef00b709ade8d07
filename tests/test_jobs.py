"""Jobs whose results are worked out here by hand or from their inputs."""

import json
import os

from pyspark.sql import functions as F

from churnscope.operators import analytics as A
from churnscope.operators.requests import parse_requests
from churnscope.operators.retrieval import chunk_documents
from churnscope.operators.scoring import load_active_model, with_probability
from churnscope.plans import analytics, requests, retrieval, streams
from churnscope.sources.tables import TABLE_NAMES, read_table, table_path


def test_crosstab_takes_any_levels(spark):
    rows = spark.range(10_001).select(F.lit("a").alias("r"), F.concat(F.lit("v"), "id").alias("c"))
    rows = rows.union(spark.createDataFrame([("b", "row_value"), ("b", "row_value"), ("b", "v1"), (None, "v1"), ("b", None)], "r string, c string"))
    got = {(r.row_value, r.col_value): (r.n, r.share) for r in A.crosstab_normalized(rows, "r", "c").collect()}
    assert len(got) == 2 * 10_002
    assert got["b", "row_value"] == (2, 2 / 3) and got["b", "v2"] == (0, 0.0) and got["a", "v7"] == (1, 1 / 10_001)


def test_crosstab_document_is_sorted(spark, odd):
    shares = {(r.row_value, r.col_value): r.share for r in analytics.crosstab_normalized(spark, odd).collect()}
    document = json.loads(analytics.crosstab_json(spark, odd).first()[0])
    assert list(document) == ["analysis", "results"]
    assert list(document["results"]) == sorted({r for r, _ in shares})
    for row, columns in document["results"].items():
        assert list(columns) == sorted({c for _, c in shares})
        assert all(abs(float(text[:-1]) - 100 * shares[row, c]) <= 0.00501 and text[-1] == "%" for c, text in columns.items())


def test_text_after_the_body_is_rejected(spark, odd):
    good = read_table(spark, odd, "score_requests").join(
        requests.validate_requests(spark, odd).where("accepted").select("request_id"), "request_id").first().body
    bodies = [good, f" {good} ", f"{good} garbage", f"{good}{good}", f"{good},{good}", f'{good},"end"', f"[{good}]", "{}x", "null", None]
    parsed = parse_requests(spark.createDataFrame(list(enumerate(bodies)), "n int, body string")).orderBy("n").collect()
    assert [r.accepted for r in parsed] == [True, True] + [False] * 8
    assert all(r.error_fields == ["body"] for r in parsed[2:])


def test_sample_does_not_depend_on_partitions(spark, odd):
    customers = read_table(spark, odd, "subscribers")
    few, many = (A.sample_rows(customers.repartition(n), 200, seed=42) for n in (4, 12))
    assert few.count() == 200 and few.exceptAll(many).count() == 0
    assert few.exceptAll(A.sample_rows(customers, 200, seed=43)).count() > 100


def test_level_without_a_row_counts_as_zero(spark, odd):
    model = load_active_model(spark, odd)
    named = {f"{c}_{level}" for c, level, _ in model.prep.onehot}
    tree = next(t for t, nodes in model.ensemble.trees.items() for n in nodes.values() if n.feature and n.threshold)
    node = next(n for n in model.ensemble.trees[tree].values() if n.feature and n.threshold)
    changed = type(node)("Contract_Never", 0.5, 1, 2, 2, None)
    leaves = {0: changed, 1: type(node)(None, None, None, None, None, 3.0), 2: type(node)(None, None, None, None, None, -3.0)}
    assert "Contract_Never" not in named
    only = type(model)("m", model.prep, type(model.ensemble)(0.0, {0: leaves}))
    scores = with_probability(read_table(spark, odd, "subscribers").limit(5), only).select("_p").distinct().collect()
    assert [round(r[0], 6) for r in scores] == [0.952574]


def test_streams_read_a_table_stored_as_a_folder(spark, odd, tmp_path):
    base = str(tmp_path / "tables")
    os.makedirs(base)
    for name in TABLE_NAMES:
        if name == "score_requests":
            read_table(spark, odd, name).repartition(3).write.parquet(table_path(base, name))
        else:
            os.symlink(table_path(odd, name), table_path(base, name))
    for job in (streams.request_status_counts, streams.score_request_stream, streams.hourly_risk_volume, streams.dedupe_requests):
        one, parts = job(spark, odd, work=str(tmp_path / f"one-{job.__name__}")), job(spark, base, work=str(tmp_path / f"parts-{job.__name__}"))
        if job is streams.dedupe_requests:  # copies that arrive together may differ in their other fields
            one, parts = (x.select("request_id", "first_received_at", "n_copies") for x in (one, parts))
        assert one.count() > 0 and one.exceptAll(parts).count() == parts.exceptAll(one).count() == 0


def test_rejected_customers(spark, odd):
    rows = requests.clean_subscribers_quarantine(spark, odd)
    customers = read_table(spark, odd, "subscribers")
    clean = requests.clean_subscribers(spark, odd)
    kept = customers.join(rows.select("id").distinct(), "id", "left_anti")
    assert rows.where("size(failed_checks) = 0").count() == 0
    assert kept.distinct().exceptAll(clean).count() == 0
    assert clean.intersect(rows.drop("failed_checks")).count() == 0


def test_windows_of_a_long_text(spark):
    text = "".join(chr(97 + i % 26) for i in range(1_000_000)) + "😀" * 900
    docs = spark.createDataFrame([(1, text), (2, " " * 900), (3, ""), (4, None), (5, "short")], "d long, t string")
    got = {(r.d, r.start): r.text for r in chunk_documents(docs, "d", "t", 800, 150).collect()}
    expected = {(1, s): text[s:s + 800] for s in range(0, len(text), 650)} | {(5, 0): "short"}
    assert got == expected


def test_an_empty_index_is_built_again(spark, odd, tmp_path):
    root = str(tmp_path / "index")
    full = retrieval.build_knowledge_index(spark, odd, index_root=f"{root}-a")
    full.limit(0).write.parquet(f"{root}/v-empty")
    assert retrieval.build_knowledge_index(spark, odd, index_root=root).count() == full.count() > 0
    assert retrieval.build_knowledge_index(spark, odd, index_root=root).count() == full.count()
