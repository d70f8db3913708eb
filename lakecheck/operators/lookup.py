"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are shipped to every task instead of
# shuffling the large side.
BROADCAST_MAX_ROWS = 100_000


def checked_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(dim)`` when it has at most ``max_rows`` rows, else ``dim`` unchanged.

    The check counts at most ``max_rows + 1`` rows, so it is cheap even when
    the table is large; a large table falls back to a shuffled join.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def join_dimension(fact: DataFrame, dim: DataFrame, on: Column | list | str, how: str = "left", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    return fact.join(checked_broadcast(dim, max_rows), on=on, how=how)
