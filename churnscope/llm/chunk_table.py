"""A bounded table from pieces of text to what was worked out for them, one per Python worker."""

from __future__ import annotations

#: Entries of one generation: two of them take about 100 MB.
TABLE_ENTRIES = 250_000
#: Longer pieces hardly come again and are worked out each time.
LONGEST_KEPT = 64


class ChunkTable:
    """Keeps what was used lately: when a generation is full it becomes the older one, and
    the one before it is forgotten.  Pieces found in the older generation move to the new."""

    def __init__(self, entries: int = TABLE_ENTRIES):
        self.entries = entries
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def look_up(self, chunks: list[str]) -> list[bytes | None]:
        found = list(map(self.new.get, chunks))
        if None in found and self.old:
            again = {c: kept for c, value in zip(chunks, found) if value is None and (kept := self.old.get(c)) is not None}
            if again:
                found = [again.get(c) if value is None else value for c, value in zip(chunks, found)]
                self.add(again)
        return found

    def add(self, fresh: dict[str, bytes]) -> None:
        if len(self.new) >= self.entries:
            self.new, self.old = {}, self.new
        self.new.update((c, value) for c, value in fresh.items() if len(c) <= LONGEST_KEPT)
