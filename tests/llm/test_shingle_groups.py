"""Groups of documents with common shingles against a comparison of all pairs."""

import random

import numpy as np
import pytest

from churnscope.llm import shingle_groups as groups


def by_hand(texts, percent):
    sets = {i: {" ".join(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if (w := (t or "").lower().split()) else set() for i, t in texts.items()}
    component = {i: i for i in texts}
    for i in texts:
        for j in texts:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in texts}


@pytest.mark.parametrize("percent", [85, 60])
def test_groups_match_all_pairs(spark, monkeypatch, percent):
    monkeypatch.setattr(groups, "PART", 16)
    chosen = random.Random(percent)
    words = [f"w{i}" for i in range(500)]
    passage = chosen.choices(words, k=60)  # made-up text that many documents share
    texts = {}
    for i in range(60):
        text = chosen.choices(words, k=chosen.choice([3, 5, 40, 200])) + (passage if i % 2 else [])
        texts[i] = " ".join(text)
        for j in range(chosen.choice([0, 0, 1, 4])):  # copies with more and more changed words
            text = list(text)
            for _ in range(chosen.choice([0, 1, 3])):
                text[chosen.randrange(len(text))] = chosen.choice(words)
            texts[100 * (i + 1) + j] = " ".join(text).title() if j == 1 else " ".join(text)
    texts |= {9001: "", 9002: None, 9003: " \n", 9004: "one two", 9005: "One  two"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, component_id string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in groups.near_duplicates(docs, percent).collect()}
    assert got == by_hand(texts, percent)


def test_repeated_rows_and_missing_ids(spark):
    text, other = (" ".join(f"{c}{i}" for i in range(50)) for c in "ab")
    rows = [(3, text), (3, text), (3, other), (None, text), (2, text), (None, other), (None, None), (None, "alone here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in groups.near_duplicates(docs).collect()))
    assert got == sorted([(3, 46, 2), (3, 46, 2), (3, 46, 3), (0, 46, 2), (2, 46, 2), (0, 46, 3), (0, 0, 0), (0, 1, 0)])
    assert groups.near_duplicates(docs.limit(0)).count() == 0


def test_overlaps_of_sketches():
    chosen = np.random.default_rng(4)
    sketches = [np.unique(np.concatenate([chosen.integers(0, 40, 20), chosen.integers(0, 10**6, 20)]).astype(np.uint64)) for _ in range(300)]
    found = groups.overlaps(sketches[:200], sketches[100:])
    assert found.shape == (200, 200)
    for i, j in chosen.integers(0, 200, (300, 2)):
        assert found[i, j] == len(np.intersect1d(sketches[i], sketches[100 + j]))
