"""Counts, averages and the labelled summary report of a structured log table.

All of these are hash aggregates with a partial (map-side) and a final phase,
so hot groups such as one dominant level are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALENDAR_DIMENSIONS = ["log_year", "log_month", "log_day", "log_hour"]


def count_entries(df: DataFrame) -> DataFrame:
    """One row, ``entries``: all rows, malformed and repeated ones included."""
    return df.agg(F.count(F.lit(1)).alias("entries"))


def count_by(df: DataFrame, column: str) -> DataFrame:
    """Rows per exact value of ``column``; NULL is one group of its own."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("entries"))


def count_by_level(logs: DataFrame) -> DataFrame:
    """Rows per exact ``log_level`` value (case and blanks matter)."""
    return count_by(logs, "log_level")


def count_by_year(logs: DataFrame) -> DataFrame:
    return count_by(logs, "log_year")


def count_by_month(logs: DataFrame) -> DataFrame:
    """Rows per month of the year, pooled over years."""
    return count_by(logs, "log_month")


def count_by_day(logs: DataFrame) -> DataFrame:
    """Rows per day of the month, pooled over months and years."""
    return count_by(logs, "log_day")


def count_by_hour(logs: DataFrame) -> DataFrame:
    """Rows per hour of the day, pooled over all days."""
    return count_by(logs, "log_hour")


def avg_entry_length(logs: DataFrame) -> DataFrame:
    """Mean ``log_length`` over non-NULL values, unrounded."""
    return logs.agg(F.avg("log_length").cast("double").alias("avg_length"))


def avg_message_length(logs: DataFrame) -> DataFrame:
    """Mean ``log_message_length`` over non-NULL values, unrounded."""
    return logs.agg(F.avg("log_message_length").cast("double").alias("avg_length"))


def _calendar_cube(logs: DataFrame) -> DataFrame:
    """Pre-aggregate by level and the four calendar fields.

    The result is bounded by the calendar and the level vocabulary, not by the
    row count, so everything downstream of it is cheap.
    """
    return logs.groupBy("log_level", *CALENDAR_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("log_length").alias("sum_len"),
        F.count("log_length").alias("cnt_len"),
        F.sum("log_message_length").alias("sum_msg"),
        F.count("log_message_length").alias("cnt_msg"),
    )


def summary_report(logs: DataFrame) -> DataFrame:
    """The labelled report ``(ANALYSIS, VALUE)``.

    Total, per level, per year, month, day and hour, and the two average
    lengths. The table is scanned once: a pre-aggregate by (level, year,
    month, day, hour) is exploded into one row per dimension, plus a "total"
    dimension, and aggregated once more. A generated zero row keeps the total
    present on empty input (total 0, averages NULL). A NULL group value gives
    a NULL label, as string concatenation with NULL does; equal rows appear
    once.
    """
    cube = _calendar_cube(logs)
    labels = [
        ("level", F.col("log_level"), "Total number of ", " log entries"),
        ("year", F.col("log_year").cast("string"), "Total number of log entries in ", ""),
        ("month", F.col("log_month").cast("string"), "Total number of log entries on ", " month of the year"),
        ("day", F.col("log_day").cast("string"), "Total number of log entries on ", " day of the month"),
        ("hour", F.col("log_hour").cast("string"), "Total number of log entries on ", " hour of the day"),
    ]
    dims = [F.struct(F.lit(d).alias("dim"), F.concat(F.lit(pre), v, F.lit(post)).alias("label")) for d, v, pre, post in labels]
    dims.append(F.struct(F.lit("total").alias("dim"), F.lit("Total number of log entries").alias("label")))
    measures = ["n", "sum_len", "cnt_len", "sum_msg", "cnt_msg"]
    per_dim = cube.select(*measures, F.explode(F.array(*dims)).alias("g")).select("g.dim", "g.label", *measures)
    zero = cube.sparkSession.range(1).select(
        F.lit("total").alias("dim"),
        F.lit("Total number of log entries").alias("label"),
        F.lit(0).cast("long").alias("n"),
        F.lit(None).cast("long").alias("sum_len"),
        F.lit(0).cast("long").alias("cnt_len"),
        F.lit(None).cast("long").alias("sum_msg"),
        F.lit(0).cast("long").alias("cnt_msg"),
    )
    # (dim, label) identifies a group: labels differ between dimensions, and
    # within one dimension the NULL group is the one NULL label.
    grouped = per_dim.unionByName(zero).groupBy("dim", "label").agg(*[F.sum(m).alias(m) for m in measures])
    avg_len = (F.col("sum_len") / F.col("cnt_len")).cast("double")
    avg_msg = (F.col("sum_msg") / F.col("cnt_msg")).cast("double")
    rows = F.when(
        F.col("dim") == "total",
        F.array(
            F.struct(F.col("label").alias("ANALYSIS"), F.col("n").cast("double").alias("VALUE")),
            F.struct(F.lit("Average log entry length").alias("ANALYSIS"), avg_len.alias("VALUE")),
            F.struct(F.lit("Average log message length").alias("ANALYSIS"), avg_msg.alias("VALUE")),
        ),
    ).otherwise(F.array(F.struct(F.col("label").alias("ANALYSIS"), F.col("n").cast("double").alias("VALUE"))))
    return grouped.select(F.inline(rows)).distinct()


def level_calendar_rollup(logs: DataFrame) -> DataFrame:
    """Counts by (year, month, level) with subtotals per (year, month), per
    year and overall; ``depth`` tells a rolled-up column from a NULL group."""
    rolled = logs.rollup("log_year", "log_month", "log_level").agg(
        F.count(F.lit(1)).alias("entries"),
        F.grouping_id().alias("gid"),
    )
    depth = (
        F.when(F.col("gid") == 0, 3)
        .when(F.col("gid") == 1, 2)
        .when(F.col("gid") == 3, 1)
        .otherwise(0)
    )
    return rolled.select(
        "log_year", "log_month", "log_level", depth.cast("int").alias("depth"), "entries"
    )


def preview(df: DataFrame, n: int = 20, order_by=("file_id", "line_no")) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def message_length_histogram(logs: DataFrame, width: int = 16) -> DataFrame:
    """Rows per fixed-width bucket of ``log_message_length``; NULL is a bucket."""
    bucket = (F.floor(F.col("log_message_length") / width) * width).cast("int")
    return logs.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("entries"))


def longest_messages(logs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` distinct entries with the longest messages (NULL lengths
    last, ties by file and line)."""
    # Rank narrow keys first (copies merge map-side), then fetch the messages
    # of just the n winners through a broadcast of at most n keys.
    keys = logs.groupBy("file_id", "line_no").agg(F.max("log_message_length").alias("log_message_length"))
    top = keys.orderBy(F.col("log_message_length").desc_nulls_last(), "file_id", "line_no").limit(n)
    winners = logs.join(F.broadcast(top.select("file_id", "line_no")), ["file_id", "line_no"], "left_semi")
    messages = winners.groupBy("file_id", "line_no").agg(F.first("log_message").alias("log_message"))
    return (
        top.join(messages, ["file_id", "line_no"])
        .orderBy(F.col("log_message_length").desc_nulls_last(), "file_id", "line_no")
        .select("file_id", "line_no", "log_message_length", "log_message")
    )
