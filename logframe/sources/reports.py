"""CSV reports written from the executors (no driver-side export)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_report(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, replacing ``path``.

    Quotes are escaped by doubling and white space is kept, so text fields
    come back unchanged. A sorted DataFrame keeps its order across the part
    files. ``single_file`` writes one part (only for small reports).
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report written by :func:`write_report` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
