"""Fill-in-the-middle examples against plain slicing, and exact round trips."""

import random
from hashlib import sha256

import numpy as np
import pytest

from churnscope.llm import fill_in_middle as fim


def by_hand(key, text):
    h = [int(sha256(f"1:{key}".encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(text)
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return text, "plain", n, None, None
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", "spm", n, a, b - a
    return f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "psm", n, a, b - a


def test_examples_and_restored_texts(spark):
    chosen = random.Random(2)
    odd = ["", "a", "é", "\n", "<P", "<", "a<M>b", "x<S>", "🙂" * 3, "<<P<S<", "w " * 60_000, "\x00  é\r\n" * 700]
    texts = odd + ["".join(chosen.choices("ab é🙂<>PSM\n", k=chosen.randrange(2000))) for _ in range(300)]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(500, None, 5), (0, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form int")
    got = fim.with_fill_in_middle(docs).withColumn("restored", fim.restored_text()).collect()
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.example, r.form, r.n_units, r.prefix_chars, r.middle_chars) == by_hand(r.doc_id, r.text or "")
        assert r.restored == (r.text or "")
    assert fim.with_fill_in_middle(docs.limit(0)).count() == 0
    alike = fim.with_fill_in_middle(spark.createDataFrame([(None, "some text")] * 2, "doc_id long, text string"))
    assert alike.distinct().count() == 1


@pytest.mark.parametrize("unit, ends", [("word", " \t\r\n"), ("line", "\n")])
def test_cuts_between_words_and_lines(unit, ends):
    chosen = random.Random(3)
    text = "".join(chosen.choices("aé \n🙂", k=3000))
    cutter = fim.Cutter(text.encode(), unit)
    places = [0] + [len(text[:i + 1].encode()) for i, c in enumerate(text) if c in ends]
    assert cutter.n_units == len(places) - 1
    assert [cutter.cut_after(k) for k in range(len(places) - 1)] == places[:-1]
    assert cutter.cut_after(len(places) - 1) == len(text.encode())


def test_ranks():
    symbols = np.random.default_rng(1).integers(0, 4, 5000).astype(np.uint8)
    matrix = fim.WaveletMatrix(symbols)
    for end in [*range(0, 5000, 37), 511, 512, 513, 4999, 5000]:
        assert [matrix.rank(s, end) for s in range(4)] == np.bincount(symbols[:end], minlength=4).tolist()
