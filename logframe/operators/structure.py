"""Structuring: raw ``[timestamp] level: message`` lines to typed rows.

One narrow projection, no shuffle: every line maps to exactly one row, and
malformed lines are kept with NULL or empty fields rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logframe.functions import parsing


def structured_columns(text) -> list:
    """The eleven structured columns of a raw line, as named expressions.

    A final carriage return is removed first. Lengths count code points.
    Calendar parts are read in the session time zone, which the jobs pin to UTC.
    """
    line = parsing.strip_final_cr(text)
    ts = parsing.extract_timestamp(line)
    message = parsing.extract_message(line)
    return [
        ts.alias("log_timestamp"),
        parsing.extract_level(line).alias("log_level"),
        message.alias("log_message"),
        F.length(line).cast("int").alias("log_length"),
        F.year(ts).alias("log_year"),
        F.month(ts).alias("log_month"),
        F.dayofmonth(ts).alias("log_day"),
        F.hour(ts).alias("log_hour"),
        F.minute(ts).alias("log_minute"),
        F.second(ts).alias("log_second"),
        F.length(message).cast("int").alias("log_message_length"),
    ]


def structure_logs(raw: DataFrame, text_col: str = "text", keep=()) -> DataFrame:
    """Turn each raw line into one structured row.

    ``keep`` lists columns of ``raw`` (such as ``file_id`` and ``line_no``)
    that are carried in front of the eleven structured columns.
    """
    return raw.select(*[F.col(c) for c in keep], *structured_columns(F.col(text_col)))
