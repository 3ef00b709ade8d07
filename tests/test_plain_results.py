"""Retrieval and upload jobs against the same work in plain Python."""

import numpy as np

from churnscope.plans import retrieval
from churnscope.sources.tables import read_table


def text_files(spark, folder):
    rows = [r for r in read_table(spark, folder, "kb_documents").collect() if r.file_name.endswith(".txt")]
    return sorted((r.file_name.encode(), r.doc_id, r.file_name, r.content.replace("\r\n", "\n")) for r in rows)


def test_text_documents_and_numbered_chunks(spark, sf001):
    files = text_files(spark, sf001)
    assert [tuple(r) for r in retrieval.read_text_documents(spark, sf001).collect()] == [(name, text) for _, _, name, text in files]
    expected = []
    for _, _, name, text in files:
        kept = [w for i in range(0, len(text), 650) if not (w := text[i:i + 800]).isspace()]
        expected += [(f"chunk_{len(expected) + i}", name, i, w) for i, w in enumerate(kept)]
    assert sorted(map(tuple, retrieval.number_chunks(spark, sf001).collect())) == sorted(expected)
    corpus = retrieval.union_corpus(spark, sf001).collect()
    assert {(r.entry_id, r.source, r.chunk_id, r.text) for r in corpus if r.kind == "chunk"} == set(expected)
    customers = [r for r in corpus if r.kind == "customer_data"]
    assert {r.entry_id for r in customers} == {f"csv_{i}" for i in range(len(customers))} and len(corpus) == len(customers) + len(expected)
    sentences = retrieval.row_to_text(spark, sf001).collect()
    assert sorted(r.text for r in customers) == sorted(r.text for r in sentences)


def test_embedded_questions_and_cosines(spark, sf001):
    questions = read_table(spark, sf001, "user_questions").collect()
    texts = {r.question_id: r.text for r in questions}
    by_words = {}
    for r in retrieval.embed_text(spark, sf001).collect():
        assert len(r.embedding) == 64 and (abs(np.linalg.norm(r.embedding) - 1) < 1e-5 or not any(r.embedding))
        assert by_words.setdefault(" ".join(texts[r.question_id].lower().split()), r.embedding) == r.embedding
    assert len(set(map(tuple, by_words.values()))) > len(by_words) / 2
    asked = {r.question_id: np.array(r.embedding, float) for r in questions if r.embedding}
    entries = {r.entry_id: np.array(r.embedding, float) for r in read_table(spark, sf001, "vector_entries").collect() if r.embedding}
    found = retrieval.cosine_similarity(spark, sf001).collect()
    assert {r.question_id for r in found} == set(asked)
    for r in found:
        a, b = asked[r.question_id], entries[r.entry_id]
        assert abs(r[-1] - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-6


def test_unanswered_questions_are_ranked(spark, sf001):
    relevant = {r.question_id: r.relevant for r in retrieval.check_relevance(spark, sf001).collect()}
    asked = {}
    for r in read_table(spark, sf001, "user_questions").where("embedding is not null").collect():
        asked.setdefault(" ".join(r.text.lower().split()), []).append((relevant[r.question_id], r.asked_at))
    gaps = [(-sum(not ok for ok, _ in rows), q.encode(), q, rows) for q, rows in asked.items() if not all(ok for ok, _ in rows)]
    expected = [(i, q, len(rows), -n, max(at for ok, at in rows if not ok)) for i, (n, _, q, rows) in enumerate(sorted(gaps), 1)]
    assert expected and sorted(map(tuple, retrieval.knowledge_gaps(spark, sf001).collect())) == expected
