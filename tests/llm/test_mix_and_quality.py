"""Source mixing, licence notices and quality judgements."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from churnscope.llm import licenses, mixing, quality_crf, quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def targets_by_hand(sizes):
    """Shares by weight, the excess of full sources given to the others until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(names)
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if rate * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: rate * weight[s] for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return target


def test_sources_meet_their_targets(spark):
    chosen = random.Random(2)
    sources = ["big"] * 12 + ["a", "b", "é", "z", None, "empty"]
    rows = [(i, None if s == "empty" else " ".join("w" * chosen.randint(0, 60)), "en", s, "x")
            for i in range(900) for s in [chosen.choice(sources)]] + [(5000, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    planned = mixing.plan_mix(docs).orderBy("doc_id").collect()
    again = mixing.plan_mix(docs.repartition(7)).orderBy("doc_id").collect()
    assert planned == again and len(planned) == len(rows)
    sizes, taken, longest = defaultdict(int), defaultdict(int), max(r["size"] for r in planned)
    for r in planned:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert r.taken <= 2 * r["size"] and len(r.moments) == r.copies and r.moments == sorted(r.moments)
        assert all(0 <= m <= 1 for m in r.moments)
    expected = targets_by_hand(sizes)
    for r in planned:
        assert r.target == pytest.approx(expected[r.source]) and r.source_size == sizes[r.source]
    for source, target in expected.items():
        assert abs(taken[source] - target) <= longest / 2 + 1
    ordered = mixing.in_training_order(mixing.plan_mix(docs)).select("moment").collect()
    assert ordered == sorted(ordered) and len(ordered) == sum(r.copies for r in planned)


def test_moments_invert_the_schedule(spark):
    for schedule in mixing.SCHEDULES:
        shares = spark.range(101).select((F.col("id") / 100).alias("s"))
        for s, moment in shares.select("s", mixing.moment_of(F.col("s"), schedule)).collect():
            fine = [min(max(moment * 2 - i, 0), 1) for i in range(2)]
            area = sum(a * x + (b - a) / 2 * x * x for a, b, x in zip(schedule, schedule[1:], fine))
            assert area / (2 * mixing.weight_of(schedule)) == pytest.approx(s)


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.plan_mix(empty).count() == 0
    blank = spark.createDataFrame([(1, " ", "en", "a", None), (1, None, None, None, None)], SCHEMA)
    assert [r.taken for r in mixing.plan_mix(blank).collect()] == [0, 0]


def test_notices_are_found_wherever_they_stand(spark):
    chosen = random.Random(4)
    filler = lambda n: " ".join(chosen.choice(["under", "the", "lorem", "ipsum", "version", "by"]) for _ in range(n))
    rows, expected = [(900, None), (901, ""), (902, "license"), (903, filler(3000))], set()
    for i in range(120):
        name, _, notice = licenses.NOTICES[i % len(licenses.NOTICES)]
        rows.append((i, f"{filler(chosen.randint(0, 60))}\n{notice.upper() if i % 2 else notice}\n{filler(chosen.randint(0, 60))}"))
        expected.add((i, name))
    rows.append((3, rows[7][1]))  # a key that comes twice
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("license", F.lit(1))
    got = licenses.scan_licenses(docs).collect()
    assert {(r.doc_id, r.license) for r in got if r.containment == 1} == expected | {(3, licenses.NOTICES[3][0])}
    assert {r.doc_id for r in got} <= set(range(120))
    assert {(r.doc_id, r.license) for r in got} == expected | {(3, licenses.NOTICES[3][0])}
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_a_notice_cut_off_by_a_window_is_no_other_one(spark):
    notice = next(text for name, _, text in licenses.NOTICES if name == "GPL-3.0")
    docs = spark.createDataFrame([(i, "lorem " * i + notice + " ipsum" * 40) for i in range(60)], "doc_id long, text string")
    assert {(r.doc_id, r.license, r.first_word) for r in licenses.scan_licenses(docs).collect()} == {(i, "GPL-3.0", i) for i in range(60)}


def counts_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + j for i, w in enumerate(windows) if w in often for j in range(3)}
    lines = text.split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_measures():
    chosen = random.Random(6)
    for _ in range(500):
        text = "".join(chosen.choice(["a", "b", "é ", " ", "\n", "\n", "\x85", "#", "|", "\t", "a b a "]) for _ in range(chosen.randint(0, 40)))
        assert quality_rules.measure(text)[:5] == counts_by_hand(text), text


def prose(chosen, n):
    return " ".join(chosen.choice("abcdefghij") * chosen.randint(2, 9) + chosen.choice("klmnop") for _ in range(n))


def test_thresholds_follow_the_group(spark):
    chosen = random.Random(8)
    rows = [(i, prose(chosen, 80), "en", "web", "x") for i in range(300)]
    rows += [(1000 + i, " ".join(w + "|" for w in prose(chosen, 80).split()), "en", "tables", "x") for i in range(300)]
    rows += [(2000, rows[300][1], "en", "web", "x"), (2001, rows[301][1], None, None, None), (2002, rows[0][1], None, None, None),
             (2003, None, "en", "web", "x"), (2004, "", None, "web", "x"), (2005, "too short", "en", "web", "x"), (0, rows[0][1], "en", "web", "x")]
    judged = quality_rules.judge(quality_rules.with_measures(spark.createDataFrame(rows, SCHEMA))).collect()
    kept = {r.doc_id: r.kept for r in judged}
    assert len(judged) == len(rows)
    assert all(kept[i] for i in range(300)) and all(kept[1000 + i] for i in range(300))
    assert not kept[2000] and kept[2002] and not any(kept[i] for i in (2003, 2004, 2005))
    assert quality_rules.judge(quality_rules.with_measures(spark.createDataFrame([], SCHEMA))).count() == 0


@pytest.mark.parametrize("size", [100, 199, 200, 1000])
def test_much_bad_text_does_not_raise_the_thresholds(spark, size):
    chosen = random.Random(size)
    # Deliberately spoilt text, made up for this test: 40 % of one source has three symbols a word.
    spoilt = lambda i: i % 5 < 2
    rows = [(i, " ".join(w + "|#|" * spoilt(i) for w in prose(chosen, 80).split()), "en", "forum", "x") for i in range(size)]
    rows += [(5000 + i, prose(chosen, 80), "en", "web", "x") for i in range(300)]
    judged = quality_rules.judge(quality_rules.with_measures(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {r.doc_id for r in judged if not r.kept} == {i for i in range(size) if spoilt(i)}


def test_line_probabilities_match_all_labellings():
    import itertools

    import numpy as np
    scores, stay = np.array([[0.3, -1.2, 2.0, 0.1, 9.0]]), 0.7
    good, kept = quality_crf._forward_backward(scores, np.array([4]), stay)
    total, marginal, pairs = 0.0, np.zeros(4), 0.0
    for labels in itertools.product((0, 1), repeat=4):
        same = sum(a == b for a, b in zip(labels, labels[1:]))
        weight = np.exp(np.dot(scores[0, :4], labels) + stay * same)
        total, marginal, pairs = total + weight, marginal + weight * np.array(labels), pairs + weight * same
    assert good[0, :4] == pytest.approx(marginal / total)
    assert kept[0] == pytest.approx(pairs / total)


def test_held_out_documents_are_told_apart(spark):
    chosen = random.Random(9)
    good = lambda: "\n".join(prose(chosen, 30) for _ in range(chosen.randint(1, 5)))
    bad = lambda: "\n".join(" ".join([prose(chosen, 1)] * 30) + "$$$" for _ in range(chosen.randint(1, 5)))
    rows = [(i, good() if i % 3 else bad(), int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, ""), (1, rows[1][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows if i < 250] + [(None, 1), (5000, 0), (900, 0), (7, None)], "doc_id long, label int")
    model = quality_crf.train(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_crf.quality_score(model).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    wrong = sum((scores[i] >= 0.5) != label for i, _, label in rows if i >= 250)
    assert wrong <= 3
    none = quality_crf.train(docs, labels.limit(0))
    assert docs.select(quality_crf.quality_score(none)).distinct().first()[0] == 0.5


def test_license_texts_and_headers_are_found_whole_commented_and_changed(spark):
    """Every template is found as it is, within comment marks, and with a word changed; exact containment over all windows agrees."""
    long_ones = [t for t in licenses.TEMPLATES if len(t[2].split()) > 25]
    assert len(long_ones) >= 14
    rows, expected = [], set()
    for i, (name, _, notice) in enumerate(long_ones):
        words = notice.split()
        marked = "\n".join(" * " + " ".join(words[j:j + 9]) for j in range(0, len(words), 9))
        changed = " ".join([*words[:12], "hereby", *words[13:]])
        for j, body in enumerate((notice, f"/*\n{marked}\n */", changed)):
            rows.append((10 * i + j, f"{'some code before ' * (7 * i)}{body}{' and after it' * 40}"))
            expected.add((10 * i + j, name))
        rows.append((10 * i + 5, " ".join(words[:len(words) // 2])))  # half a notice is none
    found = {(r.doc_id, r.license) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {f for f in found if f[0] % 10 < 5} == expected
    halves = {(doc_id, name) for doc_id, name in found if doc_id % 10 == 5}

    def pairs(text):
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        return list(zip(words, words[1:]))

    held = {(doc_id, name) for doc_id, text in rows if doc_id % 10 == 5 for name, _, notice in licenses.TEMPLATES
            if len(set(pairs(notice)) & set(pairs(text))) >= 0.9 * len(set(pairs(notice)))}
    assert halves <= held and {d for d, _ in halves} == {d for d, _ in held}
