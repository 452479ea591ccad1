"""Join helpers that keep broadcasting safe at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds under which a dimension-like side is shipped to every task.
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring at most ``max_rows`` rows and ``max_bytes`` bytes (as JSON).

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out to be large.  Beyond the bounds the side is returned
    unchanged and Spark shuffles both sides, with adaptive execution splitting
    skewed keys.
    """
    width = F.octet_length(F.to_json(F.struct("*")))
    size = df.select(width.alias("width")).limit(max_rows + 1).agg(F.count("*").alias("rows"), F.sum("width").alias("bytes")).first()
    if size.rows <= max_rows and (size.bytes or 0) <= max_bytes:
        return F.broadcast(df)
    return df
