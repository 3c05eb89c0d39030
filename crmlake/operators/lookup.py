"""Joins against dimension tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension with at most this many rows is shipped to every task instead of shuffled.
MAX_BROADCAST_ROWS = 2_000_000


def checked_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` marked for broadcast when it has at most ``max_rows`` rows.

    The count runs as a small job of its own; a larger table is returned unmarked and
    joins by shuffle (adaptive execution still splits skewed partitions).
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def lookup_join(fact: DataFrame, dim: DataFrame, condition, how: str = "left") -> DataFrame:
    """Left join of a large table to a lookup; unmatched rows keep NULL lookup columns."""
    return fact.join(checked_broadcast(dim), condition, how)
