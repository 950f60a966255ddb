"""Raw text log files: one row per physical line, with file name and position.

Files are read splittably (a large file is spread over many tasks). The line
number of a row is rebuilt from the file block it was read from: rows of a
block keep their order inside a partition, so a row's offset in its block
plus the line count of the file's earlier blocks gives its position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logframe.sources.schemas import RAW_TEXT


def read_raw_logs(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path`` (a folder or glob) as ``text``.

    Only a line feed ends a line; a final carriage return is removed from
    the line, so CRLF files read like LF files.
    """
    df = spark.read.schema(RAW_TEXT).option("lineSep", "\n").text(path)
    v = F.col("value")
    return df.select(F.when(v.endswith("\r"), v.substr(F.lit(1), F.length(v) - 1)).otherwise(v).alias("text"))


def read_raw_log_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, position, text)``: one row per physical line of every
    text file in the folder, ``position`` 1-based within its file."""
    df = spark.read.schema(RAW_TEXT).option("lineSep", "\n").text(path)
    v = F.col("value")
    rows = df.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.when(v.endswith("\r"), v.substr(F.lit(1), F.length(v) - 1)).otherwise(v).alias("text"),
    )
    blocks = rows.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    positioned = rows.join(blocks, ["_path", "_block"])
    position = (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("int")
    return positioned.select("file_name", position.alias("position"), "text")
