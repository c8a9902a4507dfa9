"""Broadcast a join side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count shipped to every executor as a broadcast side.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_small(frame: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``frame`` for broadcast when it has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows. A larger frame is returned
    unmarked and joins with a shuffle (or whatever AQE picks at run time).
    """
    rows = frame.limit(max_rows + 1).count()
    return F.broadcast(frame) if rows <= max_rows else frame


def never_broadcast(frame: DataFrame) -> DataFrame:
    """Mark a join side to be joined by sorting, whatever its size is taken to be.

    Spark judges a table by its files. The rows of an exploded array can be a
    hundred times larger, and a broadcast must fit the driver's memory whole.
    """
    return frame.hint("merge")
