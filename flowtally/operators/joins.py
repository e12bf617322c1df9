"""Joins against tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row bound under which a small side is shipped to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(small: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows.

    The row count is measured (one job over ``small``), so the broadcast
    has a proven bound.  Above the bound the frame is returned unmarked and
    the planner picks a shuffle join, which adaptive execution can still
    turn into a broadcast or split for skew at runtime.
    """
    if max_rows is None:
        return small
    cached_here = not small.is_cached
    kept = small.persist() if cached_here else small
    if kept.count() <= max_rows:
        # Cached once, so every join that broadcasts it reads the same rows.
        return F.broadcast(kept)
    if cached_here:
        kept.unpersist()
    return small


def join_small(big: DataFrame, small: DataFrame, on: str | list[str] | Column, how: str = "inner",
               max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` under the bound."""
    return big.join(broadcast_if_small(small, max_rows), on, how)
