"""Stages of the corpus pipeline on rows the tests build."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from churnscope.llm import mixing

TEXTS = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcde"}


@pytest.mark.parametrize("from_files", [True, False])
def test_one_row_of_each_group_stays(spark, tmp_path, from_files):
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "b"), (None, "b"), (None, "c"), (5, "d"), (5, "e"), (4, "e"), (4, "e")]
    docs = spark.createDataFrame([(i, TEXTS[t], "en") for i, t in rows], "doc_id long, text string, lang string").repartition(3)
    if from_files:
        docs.write.parquet(str(tmp_path / "docs"))
        docs = spark.read.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text[0]) for r in kept.collect()) == Counter([(1, "a"), (None, "b"), (None, "c"), (5, "d"), (4, "e")])


def documents(spark, folder, rows):
    """Stores made-up documents with columns named like those that stages add, and labels for some."""
    docs = spark.createDataFrame([(i, t, "en", s, 7, "a", [1.5]) for i, t, s in rows],
                                 "doc_id long, text string, lang string, source string, size int, n_words string, moments array<double>")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("junk" not in (t or "junk")), 0) for i, t, _ in rows if i is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_all_stages_on_odd_documents(spark, tmp_path):
    chosen = random.Random(1)
    words = [f"{a}{b}" for a in "river stone light garden winter morning".split() for b in ("", "s", "ly", "ing")]
    good = [(i, ". ".join(" ".join(chosen.choices(words, k=12)).capitalize() for _ in range(15)) + ".", "ab"[i % 2]) for i in range(120)]
    bad = [(200 + i, "\n".join(["$$$ junk CLICK ### junk %%%"] * 30), "a") for i in range(40)]
    documents(spark, tmp_path, [*good, *bad, *good[:10], (300, None, "a"), (301, "", None), (None, good[5][1], "b")])
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    found = encoded.collect()
    texts = {t for _, t, _ in good}
    assert {r.text for r in found} <= texts and len({r.text for r in found}) > 100
    assert all((r["size"], r.n_words, r.moments) == (7, "a", [1.5]) and r.token_ids for r in found)
    assert len({(r.training_file, r.training_row) for r in found}) == len(found)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    planned = mixing.in_training_order(mixing.plan_mix(docs)).select("doc_id").collect()
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and [r.doc_id for r in mixed.collect()] == [r.doc_id for r in planned]


def test_stages_on_an_empty_table(spark, tmp_path):
    documents(spark, tmp_path, [(1, "Some text.", "a"), (2, "junk", "a")])
    none = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, str(tmp_path)).count() == 0
