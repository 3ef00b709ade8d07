"""Results that are kept in the shared checkpoint folder and read again, and small sides of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from churnscope.session import checkpoint_root

#: A side of a join is sent to all executors up to this many rows; larger ones are shuffled.
MOST_ROWS_SENT = 200_000


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to the checkpoint folder, so that nothing before them runs again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def join_narrow(df: DataFrame, narrow: DataFrame, on: list[str]) -> DataFrame:
    """Left join with a table of few short rows for each key.

    It is stored and counted first; a large one is joined by shuffling instead of sent whole.
    """
    kept = stored(narrow)
    return df.join(F.broadcast(kept) if kept.count() <= MOST_ROWS_SENT else kept, on, "left")


def join_frequent(df: DataFrame, facts: DataFrame, on: list[str], frequency: str, most_sent: int = MOST_ROWS_SENT) -> DataFrame:
    """Left join with a table of one short row per key that says in ``frequency`` how many rows of ``df`` have the key.

    Fewer than ``most_sent`` keys can each have more than that part of all rows.  These keys
    are sent to all executors, so no task gets all rows of a common key; the others are shuffled.
    """
    facts = stored(facts)
    known = facts.drop(frequency)
    size, total = facts.agg(F.count("*"), F.sum(frequency)).first()
    if size <= most_sent:
        return df.join(F.broadcast(known), on, "left")
    common = F.col(frequency) > total // most_sent
    sent = F.broadcast(facts.where(common).drop(frequency))
    rest = df.join(F.broadcast(facts.where(common).select(on)), on, "left_anti")
    return df.join(sent, on).unionByName(rest.join(facts.where(~common).drop(frequency), on, "left"))
