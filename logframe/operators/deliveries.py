"""Redelivered lines: pick one copy of each ``(file_id, line_no)``.

The collector sometimes delivers a line twice. Every job that reads
``log_lines`` as the set of distinct lines uses :func:`first_copies`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["file_id", "line_no"]


def copy_order(received_at="received_at", text="text", host="host"):
    """Sort key of a copy: earliest arrival, then smallest text with NULL
    first, then (when ``host`` is given) smallest host with NULL last.

    Packed in one struct so that ``min`` picks the whole winning copy. ``min``
    of a struct is a partial aggregate, so copies are merged inside each map
    task before the shuffle: a key delivered a billion times costs one row
    per task, not one hot reducer.
    """
    fields = [
        F.col(received_at).alias("received_at"),
        F.col(text).isNotNull().alias("has_text"),
        F.col(text).alias("text"),
    ]
    if host is not None:
        fields += [F.col(host).isNull().alias("no_host"), F.col(host).alias("host")]
    return F.struct(*fields)


def first_copies(lines: DataFrame, keep_host: bool = True) -> DataFrame:
    """One row per ``(file_id, line_no)``: the earliest-received copy.

    Ties on ``received_at`` go to the smallest text (NULL first), then to the
    smallest host. Returns ``file_id, line_no, host, received_at, text``;
    without ``keep_host`` the host is neither read nor returned.
    """
    order = copy_order(host="host" if keep_host else None)
    best = lines.groupBy(*KEY).agg(F.min(order).alias("c"))
    return best.select(*KEY, *(["c.host"] if keep_host else []), "c.received_at", "c.text")


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Keys delivered more than once, with copy count, first and last arrival
    and whether every copy carries the same text (NULLs equal each other)."""
    agg = lines.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        (F.min("text") == F.max("text")).alias("_one_text"),
        F.max(F.col("text").isNull().cast("int")).alias("_any_null"),
        F.min(F.col("text").isNull().cast("int")).alias("_all_null"),
    )
    # same_text: every copy NULL, or no copy NULL and the smallest text also the largest
    same = (F.col("_all_null") == 1) | ((F.col("_any_null") == 0) & F.col("_one_text"))
    return agg.where(F.col("copies") > 1).select(
        *KEY, "copies", "first_received", "last_received", same.alias("same_text")
    )
