"""Broadcast a join side only when its measured size allows it.

The zone cover is derived from a fixed zone table, so it normally stays small
while the trip side grows with the data. Its row count is still checked before
it is broadcast; past the limit the join falls back to a shuffle join, where
adaptive execution splits partitions of hot cells (skew join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a zone cover (or cell list) that may be broadcast. At a few hundred
# bytes per row this keeps the broadcast well under 1 GiB.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
