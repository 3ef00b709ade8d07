"""SentencePiece ids and decoded text of whole documents, through a table of distinct chunks.

The library turns every blank into the marker U+2581.  In vocabularies whose pieces hold
that marker only at their start, no merge crosses the border before a run of markers, so a
text can be cut there and each chunk segmented by itself.  Every Python worker keeps a table
from chunk to ids: a chunk is segmented once, and a document's ids are the looked-up ids
joined in the order of its chunks.  Other vocabularies are encoded text by text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import DataFrame, functions as F

from churnscope.llm.chunk_table import TABLE_ENTRIES, ChunkTable

MARK = "▁"
_CHUNK = re.compile(f"{MARK}+[^{MARK}]*")
_RESULT = "struct<ids: array<int>, decoded: string>"


class ChunkEncoder:
    """Encodes texts exactly as the library does, segmenting each distinct chunk once."""

    def __init__(self, model: bytes, entries: int = TABLE_ENTRIES):
        self.processor = spm.SentencePieceProcessor(model_proto=model)
        self.table = ChunkTable(entries)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        # Cutting also needs blanks to be kept as they are and one marker put before the text.
        self.can_cut = (not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces)
                        and self.processor.normalize("a  b ") == f"{MARK}a{MARK}{MARK}b{MARK}")
        self.lone_mark = np.array([self.processor.piece_to_id(MARK)], "<i4").tobytes()

    def _segment(self, chunks: list[str]) -> dict[str, bytes]:
        # The library puts one marker before what it is given, so each chunk goes in without its first.
        encoded = self.processor.encode([c[1:] for c in chunks], num_threads=1)
        ends = np.cumsum([0, *map(len, encoded)]) * 4
        flat = np.fromiter(chain.from_iterable(encoded), "<i4", ends[-1] // 4).tobytes()
        fresh = {chunk: flat[a:b] for chunk, a, b in zip(chunks, ends.tolist(), ends[1:].tolist())}
        if MARK in fresh:
            fresh[MARK] = self.lone_mark
        return fresh

    def encode(self, text: str) -> np.ndarray:
        if not self.can_cut:
            return np.array(self.processor.encode(text), "<i4")
        chunks = _CHUNK.findall(self.processor.normalize(text))
        found = self.table.look_up(chunks)
        if None in found:
            fresh = self._segment(list({c for c, ids in zip(chunks, found) if ids is None}))
            self.table.add(fresh)
            found = [fresh[c] if ids is None else ids for c, ids in zip(chunks, found)]
        return np.frombuffer(b"".join(found), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        return self.processor.decode(ids.tolist())


@lru_cache(1)
def _worker_encoder(model: bytes) -> ChunkEncoder:
    """The encoder of this Python worker, whose table serves all tasks that run there."""
    return ChunkEncoder(model)


def encode_decode(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Adds ``token_ids`` (array of int, no begin or end ids) and ``decoded_text``.

    ``model_path`` is a local SentencePiece model; its bytes travel with the task, so
    executors need no copy.  A null text counts as empty; an empty text has no ids and an
    empty decoded text.  Equal texts get equal ids, row order and other columns are kept,
    and columns already named like the two results are replaced.
    """
    model = Path(model_path).read_bytes()

    @F.arrow_udf(_RESULT)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _worker_encoder(model)
        for batch in batches:
            ids, decoded = [], []
            for value in batch:
                one = encoder.encode(value.as_py() or "")
                ids.append(one)
                decoded.append(encoder.decode(one))
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = pa.array(np.concatenate([np.empty(0, "<i4"), *ids]))
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends), flat), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return (docs.withColumn("_encoded", run(F.col(text)))
            .withColumns({"token_ids": F.col("_encoded.ids"), "decoded_text": F.col("_encoded.decoded")})
            .drop("_encoded"))
