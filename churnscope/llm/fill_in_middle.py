"""Turns documents into fill-in-the-middle examples, and back.

A text is cut twice between units (characters, words or lines); the parts are written in
another order with a sentinel before each, so that a model learns to fill in what lies between.

The bytes of a text fall into a few classes: white space, line ends, first bytes of other
characters and bytes that continue one.  A wavelet matrix over these classes tells how often
each class occurs before any place.  The number of units that end before a place is a sum of
such ranks, so both cuts are found by bisection without a list of all units.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

SENTINELS = ("<P>", "<S>", "<M>")
#: Classes of bytes.
FIRST, CONTINUING, SPACE, LINE_END = range(4)
#: Classes at whose bytes a unit starts (characters) or after whose bytes one ends.
UNITS = {"character": (FIRST, SPACE, LINE_END), "word": (SPACE, LINE_END), "line": (LINE_END,)}
#: Percentages of texts that stay as they are, and of the others that put the suffix first.
PLAIN, SUFFIX_FIRST = 10, 20

_CLASS = np.zeros(256, np.uint8)
_CLASS[0x80:0xC0] = CONTINUING
_CLASS[list(b" \t\r\x0b\x0c")] = SPACE
_CLASS[ord("\n")] = LINE_END
_BLOCK = 512


class BitRanks:
    """A bit vector with the number of ones before every block."""

    def __init__(self, bits: np.ndarray):
        self.packed = np.packbits(bits)
        padded = np.zeros(-(-len(bits) // _BLOCK) * _BLOCK // 8, np.uint8)
        padded[:len(self.packed)] = self.packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(padded).reshape(-1, _BLOCK // 8).sum(1, dtype=np.int64))])

    def ones(self, end: int) -> int:
        """Ones among the first ``end`` bits."""
        block, byte = end // _BLOCK, end // 8
        within = int.from_bytes(self.packed[block * _BLOCK // 8:byte].tobytes(), "big").bit_count()
        rest = int(self.packed[byte]) >> (8 - end % 8) if end % 8 else 0
        return int(self.before[block]) + within + rest.bit_count()


class WaveletMatrix:
    """Ranks of two-bit symbols: one bit vector per bit, each ordered by the bits above it."""

    def __init__(self, symbols: np.ndarray):
        self.size, self.levels = len(symbols), []
        for shift in (1, 0):
            bits = symbols >> shift & 1
            self.levels.append((BitRanks(bits), len(bits) - int(np.count_nonzero(bits))))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbol: int, end: int) -> int:
        """How often a symbol occurs among the first ``end``."""
        start = 0
        for shift, (ranks, zeros) in zip((1, 0), self.levels):
            ones_start, ones_end = ranks.ones(start), ranks.ones(end)
            if symbol >> shift & 1:
                start, end = zeros + ones_start, zeros + ones_end
            else:
                start, end = start - ones_start, end - ones_end
        return end - start


class Cutter:
    """Finds where units of a text end."""

    def __init__(self, data: bytes, unit: str = "character"):
        self.classes = WaveletMatrix(_CLASS[np.frombuffer(data, np.uint8)])
        self.counted, self.unit = UNITS[unit], unit
        self.n_units = self.units_before(len(data))

    def units_before(self, end: int) -> int:
        if self.unit == "character":  # all bytes but those that continue a character
            return end - self.classes.rank(CONTINUING, end)
        return sum(self.classes.rank(c, end) for c in self.counted)

    def cut_after(self, units: int) -> int:
        """The place after so many units, never within a character; all bytes for the last unit."""
        if units >= self.n_units:
            return self.classes.size
        # Characters are counted where they start, so the place is just before the next one's start.
        wanted = units + (self.unit == "character")
        low, high = 0, self.classes.size
        while low < high:
            middle = (low + high) // 2
            if self.units_before(middle) < wanted:
                low = middle + 1
            else:
                high = middle
        return low - (self.unit == "character")


def rearrange(text: str, key: str, unit: str = "character") -> tuple[str, str, int, int | None, int | None]:
    """The example of one text with its form, its number of units and the characters of prefix and middle.

    The digest of ``key`` decides cuts and form: ``plain`` (the text itself), ``psm`` (prefix,
    suffix, middle) or ``spm`` (suffix, prefix, middle).
    """
    data = text.encode()
    digest = sha256(key.encode()).digest()
    first, second, keep, order = (int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12))
    cutter = Cutter(data, unit)
    n = cutter.n_units
    if not text or any(s in text for s in SENTINELS) or keep % 100 >= 100 - PLAIN:
        return text, "plain", n, None, None
    start, end = (cutter.cut_after(u) for u in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = data[:start].decode(), data[start:end].decode(), data[end:].decode()
    p, s, m = SENTINELS
    if order % 100 < SUFFIX_FIRST:
        return f"{s}{suffix}{p}{prefix}{m}{middle}", "spm", n, len(prefix), len(middle)
    return f"{p}{prefix}{s}{suffix}{m}{middle}", "psm", n, len(prefix), len(middle)


def with_fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", unit: str = "character", seed: int = 1) -> DataFrame:
    """Adds ``example``, ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars`` to every document.

    Cuts and form depend on the seed and the document's key only, so reruns and repeated rows
    agree; documents without a key are treated alike.  A null text counts as empty.  Texts that
    are empty or hold a sentinel stay plain.  Columns already named like the new ones are replaced.
    """
    names = ["example", "form", "n_units", "prefix_chars", "middle_chars"]
    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]

    @F.arrow_udf("example string, form string, n_units long, prefix_chars long, middle_chars long")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for keys, texts in batches:
            rows = [rearrange(t.as_py() or "", k.as_py(), unit) for k, t in zip(keys, texts)]
            yield pa.StructArray.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    keys = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    # Every use of a result would otherwise rearrange the text again.
    made = run.asNondeterministic()(keys, F.col(text))
    return docs.withColumn("_made", made).withColumns({n: F.col(f"_made.{n}") for n in names}).drop("_made")


def restored_text(example: str = "example", form: str = "form") -> Column:
    """The text that an example was made from."""
    parts = F.split(F.col(example), "|".join(SENTINELS))
    prefix, suffix = (F.when(F.col(form) == "psm", parts[a]).otherwise(parts[b]) for a, b in ((1, 2), (2, 1)))
    return F.when(F.col(form) == "plain", F.col(example)).otherwise(F.concat(prefix, parts[3], suffix))
