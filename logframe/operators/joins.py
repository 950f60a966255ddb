"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped to every task. Word lists and
# inventories are far below it; beyond it the join falls back to a shuffle.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``max_rows`` rows.

    The row count is measured, not assumed: a lexicon or host inventory that
    outgrows the bound is joined by an ordinary shuffle join instead of being
    copied to every executor.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def spread(df: DataFrame, *cols) -> DataFrame:
    """Hash partition ``df`` by ``cols`` into the session's shuffle partition
    count, given explicitly.

    Text scoring does much work per byte. Adaptive execution sizes shuffles
    by bytes and would merge a small-in-bytes token table into a task or
    two; an explicit count keeps the work spread over every core.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *[F.col(c) if isinstance(c, str) else c for c in cols])
