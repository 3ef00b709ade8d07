"""The retrieval index after changes to its files."""

import pytest

from churnscope.operators import growing_index
from churnscope.operators.retrieval import embed_texts
from churnscope.plans import retrieval
from churnscope.sources.tables import read_table

FILES = "source string, content string, deleted boolean"


def chunks(spark, root, version=None):
    return {(r.source, r.chunk_id): (r.text, r.embedded, r.version) for r in growing_index.read_chunks(spark, root, version).collect()}


def test_only_new_texts_are_embedded_and_old_versions_stay(spark, tmp_path):
    root = str(tmp_path / "index")
    assert growing_index.latest_version(spark, root) is None
    first = growing_index.refresh(spark, root, spark.createDataFrame([("a", "one", False), ("b", "two\r\n", False), ("c", None, False)], FILES))
    assert chunks(spark, root) == {("a", 0): ("one", True, first), ("b", 0): ("two\n", True, first)}
    changes = [("a", "two\n", False), ("b", "two\n", False), ("d", "three", False), ("c", "", True), ("never", None, True)]
    second = growing_index.refresh(spark, root, spark.createDataFrame(changes, FILES))
    assert chunks(spark, root) == {("a", 0): ("two\n", False, second), ("b", 0): ("two\n", True, first), ("d", 0): ("three", True, second)}
    assert spark.read.parquet(f"{root}/{second}/chunks").count() == 2  # b was saved unchanged
    assert growing_index.refresh(spark, root, spark.createDataFrame(changes, FILES)) == second  # nothing is left to do
    assert set(chunks(spark, root, first)) == {("a", 0), ("b", 0)}
    (tmp_path / "index" / "v-00000009-partial" / "chunks").mkdir(parents=True)  # a version whose writer stopped
    assert growing_index.latest_version(spark, root) == second


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_refreshed_index_equals_a_rebuild(spark, data_root, size):
    folder = f"{data_root}/{size}"
    found = retrieval.refresh_knowledge_index(spark, folder).collect()
    files = {}
    for r in read_table(spark, folder, "kb_documents").orderBy("modified_at", "doc_id").collect():
        files[r.file_name] = r.content
    split = lambda text: [w for i in range(0, len(text), 650) if not (w := text[i:i + 800]).isspace()]
    started = {w for name, text in files.items() if name.endswith(".txt") for w in split(text.replace("\r\n", "\n"))}
    for r in read_table(spark, folder, "kb_changes").orderBy("changed_at", "change_id").collect():
        files.pop(r.file_name, None) if r.action == "deleted" else files.update({r.file_name: r.content or ""}) if r.action == "written" else None
    expected = {(name, i, w, w not in started) for name, text in files.items() if name.endswith(".txt")
                for i, w in enumerate(split(text.replace("\r\n", "\n")))}
    assert {(r.source, r.chunk_id, r.text, r.embedded_now) for r in found} == expected and len(found) == len(expected)
    assert len({r.entry_id for r in found}) == len(found) and {r.embedded_now for r in found} == {True, False}
    vectors = {r.text: r.embedding for r in embed_texts(spark.createDataFrame([(r.text,) for r in found[:50]], "text string")).collect()}
    assert all(r.embedding == vectors[r.text] for r in found[:50])
