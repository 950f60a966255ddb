"""Data quality: rule checks on the structured table and the quarantine of
malformed raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logframe.functions.text import ASCII_SPACE_CLASS
from logframe.operators.joins import bounded_broadcast
from logframe.operators.structure import structured_columns
from logframe.functions import parsing

RULES = ["null_key", "duplicate_key", "unknown_file", "time_parts", "message_length", "length_order"]


def validate_structured(logs: DataFrame, files: DataFrame) -> DataFrame:
    """``(rule, violations)`` for the six rules, always six rows.

    One scan: row-level flags are summed per key (which also yields the copy
    count of each key), the per-key rows are matched with the manifest, and a
    final global aggregate adds everything up.
    """
    ts = F.col("log_timestamp")
    parts = {
        "log_year": F.year(ts),
        "log_month": F.month(ts),
        "log_day": F.dayofmonth(ts),
        "log_hour": F.hour(ts),
        "log_minute": F.minute(ts),
        "log_second": F.second(ts),
    }
    time_bad = F.lit(False)
    for name, expected in parts.items():
        time_bad = time_bad | ~F.col(name).eqNullSafe(expected)
    msg_bad = ~F.col("log_message_length").eqNullSafe(F.length("log_message"))
    order_bad = F.coalesce(F.col("log_length") < F.col("log_message_length"), F.lit(False))
    keyed = logs.groupBy("file_id", "line_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(time_bad.cast("long")).alias("time_parts"),
        F.sum(msg_bad.cast("long")).alias("message_length"),
        F.sum(order_bad.cast("long")).alias("length_order"),
    )
    known = bounded_broadcast(files.select("file_id").distinct().withColumn("known", F.lit(True)))
    keyed = keyed.join(known, "file_id", "left")
    null_key = F.col("file_id").isNull() | F.col("line_no").isNull()
    totals = keyed.agg(
        F.sum(F.when(null_key, F.col("n")).otherwise(0)).alias("null_key"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("duplicate_key"),
        F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("unknown_file"),
        F.sum("time_parts").alias("time_parts"),
        F.sum("message_length").alias("message_length"),
        F.sum("length_order").alias("length_order"),
    )
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("violations"))
                    for r in RULES
                ]
            )
        )
    )


def with_quarantine_reason(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``reason``: the first failed test, NULL for a well-formed line.

    Tests in order: NULL text, blank text, no parsable timestamp, no level.
    """
    t = F.col(text_col)
    line = parsing.strip_final_cr(t)
    reason = (
        F.when(t.isNull(), F.lit("null_text"))
        .when(t.rlike("^" + ASCII_SPACE_CLASS + "*\\z"), F.lit("blank"))
        .when(parsing.extract_timestamp(line).isNull(), F.lit("no_timestamp"))
        .when(parsing.extract_level(line) == "", F.lit("no_level"))
    )
    return lines.withColumn("reason", reason)


def quarantine(lines: DataFrame) -> DataFrame:
    """The malformed lines with their reason, columns unchanged."""
    return with_quarantine_reason(lines).where(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "received_at", "text", "reason"
    )


def well_formed(lines: DataFrame) -> DataFrame:
    """The well-formed lines, structured, with their keys and arrival time."""
    ok = with_quarantine_reason(lines).where(F.col("reason").isNull())
    return ok.select("file_id", "line_no", "received_at", *structured_columns(F.col("text")))
