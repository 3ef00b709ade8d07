"""SentencePiece ids and token counts against the libraries themselves."""

import os
import random

import pytest
import sentencepiece as spm
from tokenizers import Tokenizer

from churnscope.llm import pieces, token_counts

PARTS = ["a", "the", " ", "  ", "\n", "\t", "'", "'re", "'ll", "re", "é", "ü", "中", "😀", "1", "23", "!", "<|endoftext|>", "<|", "▁",
         "\xa0", "\u2003", "\x85", "Hello", " world", "|>", "endoftext", "\u0301", "\r\n", "\ufeff", "½", "\0", "<s>"]


@pytest.fixture(scope="module")
def texts():
    """Invented mixtures of words, blanks, marks and special strings."""
    chosen = random.Random(3)
    mixed = ["".join(chosen.choice(PARTS) for _ in range(chosen.randint(0, 9))) for _ in range(300)]
    return [None, "", " ", "word " * 40_000, *mixed, "the same", "the same"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")


def test_ids_and_decoding_are_the_librarys(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = spm.SentencePieceProcessor(model_file=path)
    rows = pieces.encode_decode(frame(spark, texts), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "")
        assert row.token_ids == ids
        assert row.decoded_text == library.decode(ids)


def test_small_table_gives_the_same_ids(texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoder = pieces.ChunkEncoder(file.read(), entries=3)
    for text in texts[4:]:
        assert encoder.encode(text).tolist() == encoder.processor.encode(text)


def test_counts_hold_at_every_prefix(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    rows = (token_counts.with_prefix_counts(frame(spark, texts), path, budget=3)
            .select("doc_id", "prefix_tokens", "fitting_chars", token_counts.token_count().alias("n"),
                    token_counts.fitting_characters(3).alias("fitting")).collect())
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.n == count(text)
        assert len(row.prefix_tokens) == len(text)
        if len(text) < 100:
            counts = [count(text[:i + 1]) for i in range(len(text))]
            assert row.prefix_tokens == counts
            assert row.fitting == row.fitting_chars == max([i + 1 for i, n in enumerate(counts) if n <= 3], default=0)


def test_empty_table(spark):
    none = frame(spark, [])
    folder = os.environ["TOKENIZER_DIR"]
    assert pieces.encode_decode(none, os.path.join(folder, "piece_bpe_32k.model")).count() == 0
    assert token_counts.with_prefix_counts(none, os.path.join(folder, "byte_bpe_50k.json")).count() == 0
