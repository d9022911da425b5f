"""Broadcasting small lookup tables only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) shipped to every task as a broadcast.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else leave the join to the planner.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large; beyond the bound Spark plans an ordinary
    shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
