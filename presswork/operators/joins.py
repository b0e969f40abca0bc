"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows and in bytes, that is broadcast; above it the join shuffles both
# sides (and adaptive execution splits skewed partitions).
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 128 * 1024 * 1024


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Mark ``df`` for broadcast when its rows and bytes prove it small; else leave it to a shuffle join.

    Counting stops after ``max_rows + 1`` rows, so the check costs at most one
    bounded scan of the candidate side.
    """
    written = F.length(F.to_json(F.struct("*")))  # about the size in memory, or more
    rows, size = df.limit(max_rows + 1).agg(F.count("*"), F.coalesce(F.sum(written), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df
