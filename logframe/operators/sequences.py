"""Ordered scans per key (per file, per host) that survive hot keys.

A plain ``Window.partitionBy(file_id)`` sends every line of a file to one
task; one huge file (or one chatty host) then becomes one straggler task.
These helpers split each key's sequence into ordered buckets (blocks of line
numbers, days of time): the row-level windows run per (key, bucket), and only
a small per-bucket summary, one row per bucket, is scanned per key to carry
values across bucket edges. The carry is joined back on (key, bucket), which
matches the windows' partitioning, so the large side is not shuffled again.
The rows are written once to the shared checkpoint folder, since both steps
read them; callers pass only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logframe.sources.tables import materialize

# Lines per bucket when a sequence is ordered by line number.
LINE_BUCKET = 1 << 16


def line_bucket(line_no: str = "line_no", size: int = LINE_BUCKET) -> Column:
    return F.floor(F.col(line_no) / size)


def day_bucket(ts: str) -> Column:
    return F.floor(F.unix_seconds(F.col(ts)) / 86400)


def _order_key(order) -> Column:
    return F.struct(*[F.col(c) for c in order])


def previous_row(df: DataFrame, part, order, values, bucket: Column) -> DataFrame:
    """Add ``prev_<v>`` for each ``v`` in ``values``: the values of the row
    just before, within the same ``part`` key, by ``order`` (a list of
    columns making the order total). NULL for the first row of a key.

    ``bucket`` must grow with ``order`` (for example a block of line numbers).
    """
    part, order, values = list(part), list(order), list(values)
    rows = materialize(df.withColumn("_b", bucket), "ordered_rows")
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    w = Window.partitionBy(*part, "_b").orderBy(*order)
    d = rows.withColumn("_prev", F.lag(packed).over(w))
    last = rows.groupBy(*part, "_b").agg(F.max_by(packed, _order_key(order)).alias("_last"))
    carry = last.select(*part, "_b", F.lag("_last").over(Window.partitionBy(*part).orderBy("_b")).alias("_carry"))
    out = d.join(carry, [*part, "_b"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return out.select(*df.columns, *[prev[v].alias(f"prev_{v}") for v in values])


def last_seen(df: DataFrame, part, order, value: str, bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row within
    its ``part`` key, by ``order`` (a running "fill forward")."""
    part, order = list(part), list(order)
    rows = materialize(df.withColumn("_b", bucket), "ordered_rows")
    running = Window.partitionBy(*part, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = rows.withColumn("_in", F.last(value, ignorenulls=True).over(running))
    # Rows without a value have no order key here, and max_by passes over them.
    marked = F.when(F.col(value).isNotNull(), _order_key(order))
    buckets = rows.groupBy(*part, "_b").agg(F.max_by(value, marked).alias("_mark"))
    before = Window.partitionBy(*part).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(*part, "_b", F.last("_mark", ignorenulls=True).over(before).alias("_carry"))
    joined = d.join(carry, [*part, "_b"], "left")
    return joined.select(*df.columns, F.coalesce(F.col("_in"), F.col("_carry")).alias(out))
