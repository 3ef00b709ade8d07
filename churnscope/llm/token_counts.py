"""Exact token counts of a byte-level BPE tokenizer at every prefix of a text.

The tokenizer first cuts a text into words.  Within a word, the encoding of a prefix ends
in exactly one token that may follow the encoding of what stands before it, so one pass
over the word finds the count at every prefix from the counts at shorter ones.  A text's
counts are its words' counts on top of the running total.  Once stored, they tell how many
tokens any cut of the text has, and where to cut for a budget, without encoding again.
"""

from __future__ import annotations

import gc
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from churnscope.llm.chunk_table import TABLE_ENTRIES, ChunkTable

#: How byte-level BPE tokenizers of this family cut a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts of ASCII characters only.
ASCII_WORDS = r" ?[A-Za-z]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"

#: Texts whose new words are counted together.
TEXTS_TOGETHER = 1000


def byte_letters() -> dict[str, int]:
    """The printable stand-in of every byte in byte-level vocabularies: itself, or 256 and up."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class State(dict):
    """Leads from the next byte to the next state; ``tokens`` are those that may end here, longest first."""

    __slots__ = ("reached", "tokens")


class PrefixCounter:
    """Counts tokens at every prefix, as the tokenizer described by a ``tokenizer.json`` text does."""

    def __init__(self, definition: str, entries: int = TABLE_ENTRIES):
        spec = json.loads(definition)
        split = spec["pre_tokenizer"] or {}
        if (spec["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or not split.get("use_regex")
                or split.get("add_prefix_space") or spec["normalizer"] or spec["model"].get("ignore_merges")):
            raise ValueError("this tokenizer is not plain byte-level BPE")
        letters = byte_letters()
        as_bytes = lambda piece: bytes(letters[c] for c in piece)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        single = [bytes([b]) for b in range(256)]
        self.tokens = set(single)
        #: The merge that makes a token: its rank, the left and the right part.
        self.made = {b: (-1, b, b) for b in single}
        for pair, rank in self.ranks.items():
            # Merges stand in the order of their ranks, so a token's parts are there before it.
            token = pair[0] + pair[1]
            if token not in self.made and pair[0] in self.made and pair[1] in self.made and self._stay_apart(*pair, rank):
                self.made[token] = (rank, *pair)
                self.tokens.add(token)
        self.beginnings = {t[:i] for t in self.tokens for i in range(len(t) + 1)}
        #: Where a word's counting stands, by the longest beginning of a token that its bytes end with.
        self.states: dict[bytes, State] = {}
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.find_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.words = regex.compile(WORDS)
        self.ascii_words = re.compile(ASCII_WORDS, re.ASCII)
        self.blank_run = regex.compile(r"\s{2,}(?=\S)")
        self.entries = entries
        self.table = ChunkTable(entries)
        self.adjacent: dict[tuple[bytes, bytes], bool] = {}

    def _stay_apart(self, left: bytes, right: bytes, before: float = inf) -> bool:
        """Whether no merge of a rank below ``before`` crosses the border between two tokens.

        Goes back through the merges that made both, latest first, and looks at the two parts
        that met at the border at each time: they merged if that came before what used them up.
        """
        left_until = right_until = before
        while True:
            rank = self.ranks.get((left, right), inf)
            if rank < left_until and rank <= right_until:
                return False
            left_made, right_made = self.made[left], self.made[right]
            if left_made[0] < 0 and right_made[0] < 0:
                return True
            if left_made[0] > right_made[0]:
                left_until, left = left_made[0], left_made[2]
            else:
                right_until, right = right_made[0], right_made[1]

    def _state(self, reached: bytes) -> State:
        """The state after these bytes."""
        while reached not in self.beginnings:
            reached = reached[1:]
        state = self.states.get(reached)
        if state is None:
            state = self.states[reached] = State()
            state.reached = reached
            endings = (reached[i:] for i in range(len(reached)))
            state.tokens = [(len(t), t) for t in endings if t in self.tokens]
        return state

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether one token can stand after another, or first in a word if ``left`` is empty."""
        if len(self.adjacent) >= 4 * self.entries:
            self.adjacent.clear()
        known = self.adjacent[left, right] = not left or self._stay_apart(left, right)
        return known

    def count_words(self, words: list[str]) -> dict[str, bytes]:
        """For each word its token counts after every character, as little-endian int32.

        Words are taken in order, so that each goes on from the prefix it shares with the one before.
        """
        result, before, counts, last, states = {}, b"", [0], [b""], [self._state(b"")]
        adjacent = self.adjacent.get
        for word in sorted(words):
            data = word.encode()
            shared = 0
            for old, new in zip(before, data):
                if old != new:
                    break
                shared += 1
            del counts[shared + 1:], last[shared + 1:], states[shared + 1:]
            state = states[shared]
            for end in range(shared + 1, len(data) + 1):
                byte = data[end - 1]
                following = state.get(byte)
                if following is None:
                    following = state[byte] = self._state(state.reached + data[end - 1:end])
                state = following
                for length, token in state.tokens:
                    left = last[end - length]
                    known = adjacent((left, token))
                    if known or known is None and self._may_follow(left, token):
                        break
                counts.append(counts[end - length] + 1)
                last.append(token)
                states.append(state)
            before = data
            kept = counts[1:]
            if len(data) > len(word):  # only the counts where no byte that continues a character comes next
                kept = [count for count, byte in zip(kept, data[1:] + b" ") if byte & 0xC0 != 0x80]
            if word in ("'re", "'ve", "'ll"):
                kept[1] = 2  # a cut within these contractions leaves two words
            result[word] = pack(f"<{len(kept)}i", *kept)
        return result

    def _cut(self, text: str) -> list[str]:
        return (self.ascii_words if text.isascii() else self.words).findall(text)

    def _known(self, words: set[str]) -> dict[str, bytes]:
        """The counts of distinct words, from the table where they are there already."""
        listed = list(words)
        known = dict(zip(listed, self.table.look_up(listed)))
        fresh = self.count_words([w for w, counts in known.items() if counts is None])
        self.table.add(fresh)
        known.update(fresh)
        return known

    def _ordinary(self, text: str, words: list[str] | None = None, known: dict[str, bytes] | None = None) -> np.ndarray:
        words = self._cut(text) if words is None else words
        known = self._known(set(words)) if known is None else known
        found = map(known.__getitem__, words)
        counts = np.frombuffer(b"".join(found), "<i4")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        totals = counts[np.cumsum(lengths) - 1] if words else counts
        counts = counts + np.repeat(np.cumsum(totals) - totals, lengths).astype("<i4")
        for run in self.blank_run.finditer(text):
            # The last blank belongs to the next word, but a text cut right after it ends in the whole run.
            start, end = run.span()
            whole = np.frombuffer(self.count_words([run[0]])[run[0]], "<i4")
            counts[end - 1] = (counts[start - 1] if start else 0) + whole[-1]
        return counts

    def batch(self, texts: list[str]) -> list[np.ndarray]:
        """The counts of several texts, whose new words are counted together."""
        collecting = gc.isenabled()
        gc.disable()  # nothing made here refers to itself, and going through the tables takes a quarter of the time
        try:
            words = [None if self.find_special.search(t) else self._cut(t) for t in texts]
            known = self._known(set().union(*filter(None, words)))
            return [self.prefixes(t) if found is None else self._ordinary(t, found, known) for t, found in zip(texts, words)]
        finally:
            if collecting:
                gc.enable()

    def prefixes(self, text: str) -> np.ndarray:
        """Element i is the number of tokens of the text's first i + 1 characters."""
        parts, start, total = [], 0, 0
        for special in self.find_special.finditer(text):
            # Short of its last character, the special string is still ordinary text.
            counts = self._ordinary(text[start:special.end() - 1])
            before = self._ordinary(text[start:special.start()])
            done = total + (int(before[-1]) if len(before) else 0) + 1
            parts += [counts + total, np.array([done], "<i4")]
            start, total = special.end(), done
        parts.append(self._ordinary(text[start:]) + total)
        return np.concatenate(parts).astype("<i4")


@lru_cache(1)
def _worker_counter(definition: str) -> PrefixCounter:
    """The counter of this Python worker, whose table serves all tasks that run there."""
    return PrefixCounter(definition)


def with_prefix_counts(docs: DataFrame, tokenizer_path: str, text: str = "text", budget: int = 1024) -> DataFrame:
    """Adds ``prefix_tokens``, whose element i is the exact token count of the first i characters,
    and ``fitting_chars``, the length of the longest prefix of at most ``budget`` tokens.

    Characters are code points and elements count from 1, as in SQL.  Special strings inside
    a text count as one token, which is the library's default.  The array of a null or empty
    text is empty.  Columns already named like the two are replaced and all others are kept.
    """
    definition = Path(tokenizer_path).read_text()

    @F.arrow_udf("struct<counts: array<int>, fitting: long>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _worker_counter(definition)
        for batch in batches:
            counts = [one for start in range(0, len(batch), TEXTS_TOGETHER)
                      for one in counter.batch([t or "" for t in batch[start:start + TEXTS_TOGETHER].to_pylist()])]
            ends = np.cumsum([0, *map(len, counts)]).astype(np.int32)
            fitting = [int(fits[-1]) + 1 if len(fits := np.flatnonzero(c <= budget)) else 0 for c in counts]
            stored = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, "<i4"), *counts])))
            yield pa.StructArray.from_arrays([stored, pa.array(fitting, pa.int64())], ["counts", "fitting"])

    return (docs.withColumn("_counted", run(F.col(text)))
            .withColumns({"prefix_tokens": F.col("_counted.counts"), "fitting_chars": F.col("_counted.fitting")}).drop("_counted"))


def token_count(prefix_tokens: str | Column = "prefix_tokens") -> Column:
    """Tokens of the whole text."""
    stored = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    return F.coalesce(F.try_element_at(stored, F.lit(-1)), F.lit(0)).cast("long")


def fitting_characters(budget: int, prefix_tokens: str | Column = "prefix_tokens") -> Column:
    """Length of the longest prefix of at most ``budget`` tokens (a longer prefix may have fewer)."""
    stored = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    fits = F.transform(stored, lambda n: n <= budget)
    return F.when(F.array_contains(fits, True), F.size(fits) + 1 - F.array_position(F.reverse(fits), True)).otherwise(0).cast("long")
