"""Reading one large delimited file with many tasks, although quoted fields may hold line breaks.

A line ends a record only if an even number of quotes stands before its end.  A first pass
counts quotes and possible records in every block of the file.  Running parities over the
blocks, one short row for each, then tell where records start and how many came before.  The
second pass decodes every block on its own.  Records that cross a block's border are put
together from their pieces.

Quotes must only stand around fields, or doubled within them.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from churnscope.session import checkpoint_root
from churnscope.sources.uploads import text_or_null


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[str], np.ndarray, bool]]:
    """(other columns, lines, quotes in each, whether a new block starts) for the lines of one block at a time."""
    last = None
    for batch in batches:
        blocks = np.asarray(batch["block"])
        borders = np.flatnonzero(blocks[1:] != blocks[:-1]) + 1
        for start, end in zip([0, *borders], [*borders, len(blocks)]):
            part = batch.slice(start, end - start)
            known = {c: part[c][0].as_py() for c in part.schema.names if c != "value"}
            lines = pc.utf8_rtrim(part["value"], "\r")
            quotes = np.asarray(pc.count_substring(lines, '"'))
            yield known, lines.to_pylist(), quotes, known["block"] != last
            last = known["block"]


def _describe_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every block: its quotes, its records if it starts outside or inside of a field, and the file's first record."""
    found: dict | None = None
    for known, lines, quotes, is_new in _lines(batches):
        if is_new:
            if found:
                yield pa.RecordBatch.from_pylist([found], schema=_BLOCKS)
            found = {"block": known["block"], "quotes": 0, "outside": 0, "inside": 0, "header": None}
            open_header = known["block"] == 0
        before = (found["quotes"] + np.cumsum(quotes) - quotes) % 2
        filled = np.array([bool(line) for line in lines])
        if open_header:
            for line, parity, count in zip(lines, before, quotes):
                if found["header"] is not None or line:
                    found["header"] = line if found["header"] is None else f"{found['header']}\n{line}"
                    if (parity + count) % 2 == 0:
                        open_header = False
                        break
        found["outside"] += int(np.sum(filled & (before == 0)))
        found["inside"] += int(np.sum(filled & (before == 1)))
        found["quotes"] += int(quotes.sum())
    if found:
        yield pa.RecordBatch.from_pylist([found], schema=_BLOCKS)


_BLOCKS = pa.schema([("block", pa.int64()), ("quotes", pa.int64()), ("outside", pa.int64()), ("inside", pa.int64()), ("header", pa.string())])


def parse_records(lines: list[str], separator: str) -> list[list[str]]:
    """Fields of all records in whole lines; empty lines are none."""
    csv.field_size_limit(2**31 - 1)
    return [row for row in csv.reader((line + "\n" for line in lines), delimiter=separator, strict=True) if row]


def read_large_file(spark: SparkSession, path: str, columns: list[str], separator: str = ",") -> tuple[list[str], DataFrame]:
    """(header, rows) of one delimited UTF-8 file: ``row_index``, the 1-based number of the record, and ``columns`` as text.

    Fields are bound by header name; a column that the header lacks is null, as are empty
    fields, ``NA`` and blanks.  A record with more fields than the header stops the job.
    """
    checkpoint_root(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_block_start").alias("block"), "value")
    blocks = lines.mapInArrow(_describe_blocks, "block long, quotes long, outside long, inside long, header string").checkpoint()
    first = blocks.where("header is not null").select("header").first()
    header = parse_records([first["header"].lstrip("\ufeff")], separator)[0] if first else []
    # Windows over one short row for each block of the file.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = blocks.withColumn("inside_field", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1)
    placed = placed.withColumn("records", F.when(F.col("inside_field"), F.col("inside")).otherwise(F.col("outside")))
    placed = placed.select("block", "inside_field", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("records_before"))
    places = [header.index(c) if c in header else None for c in columns]
    names = [f"c{i}" for i in range(len(columns))]
    schema = pa.schema([("row_index", pa.int64()), ("block", pa.int64()), ("piece", pa.string()), *[(n, pa.string()) for n in names]])

    def rows(records: list[list[str]], first_index: int) -> pa.RecordBatch:
        for i, record in enumerate(records):
            if len(record) > len(header):
                raise ValueError(f"record {first_index + i} has more fields than the header")
        fields = [[text_or_null(r[p]) if p is not None and p < len(r) else None for r in records] for p in places]
        nothing = [None] * len(records)
        return pa.record_batch([pa.array(v, t) for v, t in zip([range(first_index, first_index + len(records)), nothing, nothing, *fields], schema.types)], schema=schema)

    def piece(index: int, block: int, lines: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"row_index": index, "block": block, "piece": "\n".join(lines)}], schema=schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[str] = []  # lines of a record that is still open
        index = block = odd = 0
        continued = False  # whether that record began in an earlier block
        for known, lines, quotes, is_new in _lines(batches):
            if is_new:
                if held:
                    yield piece(index - continued, block, held)
                held, block, odd = [], known["block"], int(known["inside_field"])
                index, continued = known["records_before"], bool(odd)  # the header is record 0
            after = (odd + np.cumsum(quotes)) % 2
            closed = np.flatnonzero(after == 0)
            odd = int(after[-1])
            if not len(closed):
                held += lines
                continue
            if continued:
                yield piece(index - 1, block, held + lines[:closed[0] + 1])
                lines, held, continued = lines[closed[0] + 1:], [], False
                closed = closed[1:] - closed[0] - 1
            if len(closed):
                records = parse_records(held + lines[:closed[-1] + 1], separator)
                yield rows(records, index)
                index += len(records)
                lines, held = lines[closed[-1] + 1:], []
            held += lines
        if held:
            yield piece(index - continued, block, held)

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, text in zip(batch["row_index"].to_pylist(), batch["text"].to_pylist()):
                yield rows(parse_records(text.split("\n"), separator), index)

    types = "row_index long, block long, piece string" + "".join(f", {n} string" for n in names)
    decoded = lines.join(F.broadcast(placed), "block").mapInArrow(decode, types).checkpoint()
    pieces = decoded.where("piece is not null").groupBy("row_index").agg(F.array_sort(F.collect_list(F.struct("block", "piece"))).alias("p"))
    joined = pieces.select("row_index", F.array_join("p.piece", "\n").alias("text")).mapInArrow(join_pieces, types)
    every = decoded.where("piece is null").unionByName(joined).where("row_index > 0")
    return header, every.select("row_index", *[F.col(n).alias(c) for n, c in zip(names, columns)])
