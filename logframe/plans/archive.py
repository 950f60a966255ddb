"""Reports over the structured archive (``log_archive``).

Each job takes the Spark session and the folder holding the tables, and
returns a lazy DataFrame. Only the columns a report needs are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logframe.operators import summary
from logframe.operators.quality import validate_structured
from logframe.plans.common import prepare, table
from logframe.sources import reports
from logframe.sources.schemas import LOG_ARCHIVE
from logframe.sources.tables import check_schema, work_dir


def count_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.count_entries(table(spark, tables_dir, "log_archive", ["file_id"]))


def count_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.count_by_level(table(spark, tables_dir, "log_archive", ["log_level"]))


def count_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.count_by_year(table(spark, tables_dir, "log_archive", ["log_year"]))


def count_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.count_by_month(table(spark, tables_dir, "log_archive", ["log_month"]))


def count_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.count_by_day(table(spark, tables_dir, "log_archive", ["log_day"]))


def count_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.count_by_hour(table(spark, tables_dir, "log_archive", ["log_hour"]))


def avg_entry_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.avg_entry_length(table(spark, tables_dir, "log_archive", ["log_length"]))


def avg_message_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.avg_message_length(table(spark, tables_dir, "log_archive", ["log_message_length"]))


def summary_report_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["log_level", "log_year", "log_month", "log_day", "log_hour", "log_length", "log_message_length"]
    return summary.summary_report(table(spark, tables_dir, "log_archive", cols))


def summary_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the labelled summary as CSV with a header and return it as read back.

    ``output`` defaults to a fresh folder under the session's checkpoint folder.
    """
    out = output or work_dir(spark, "summary_report")
    reports.write_report(summary_report_frame(spark, tables_dir), out)
    return reports.read_report(spark, out, "ANALYSIS STRING, VALUE DOUBLE")


def level_calendar_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.level_calendar_rollup(table(spark, tables_dir, "log_archive", ["log_year", "log_month", "log_level"]))


def preview_structured_logs(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return summary.preview(table(spark, tables_dir, "log_archive"), n)


def message_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.message_length_histogram(table(spark, tables_dir, "log_archive", ["log_message_length"]))


def longest_messages(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    cols = ["file_id", "line_no", "log_message_length", "log_message"]
    return summary.longest_messages(table(spark, tables_dir, "log_archive", cols), n)


# The default query of query_logs: entries per level, most frequent first.
DEFAULT_LOG_QUERY = """
SELECT log_level, COUNT(*) AS entries
FROM structured_logs
GROUP BY log_level
ORDER BY entries DESC, log_level
"""


def checked_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive read with its stored schema, which must equal the declared one."""
    prepare(spark)
    path = f"{tables_dir.rstrip('/')}/log_archive.parquet"
    return check_schema(spark.read.parquet(path), LOG_ARCHIVE, "log_archive")


def run_sql(logs: DataFrame, sql: str, view: str = "structured_logs") -> DataFrame:
    """Run caller-supplied SQL against ``logs`` exposed as ``view``."""
    logs.createOrReplaceTempView(view)
    return logs.sparkSession.sql(sql)


def query_logs(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_LOG_QUERY) -> DataFrame:
    """SQL text (for example read from a file) over the archive as ``structured_logs``."""
    return run_sql(checked_archive(spark, tables_dir), sql)


def validate_structured_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the archive breaking each of its six rules (always six rows)."""
    files = table(spark, tables_dir, "log_files", ["file_id"])
    return validate_structured(checked_archive(spark, tables_dir), files)


# Expected-result SQL (DuckDB dialect) over the archive registered as the view
# log_archive: each constant states what the job of the same name returns.
COUNT_ENTRIES_SQL = "SELECT COUNT(*) AS entries FROM log_archive"
COUNT_BY_LEVEL_SQL = "SELECT log_level, COUNT(*) AS entries FROM log_archive GROUP BY log_level"
COUNT_BY_YEAR_SQL = "SELECT log_year, COUNT(*) AS entries FROM log_archive GROUP BY log_year"
COUNT_BY_MONTH_SQL = "SELECT log_month, COUNT(*) AS entries FROM log_archive GROUP BY log_month"
COUNT_BY_DAY_SQL = "SELECT log_day, COUNT(*) AS entries FROM log_archive GROUP BY log_day"
COUNT_BY_HOUR_SQL = "SELECT log_hour, COUNT(*) AS entries FROM log_archive GROUP BY log_hour"
AVG_ENTRY_LENGTH_SQL = "SELECT CAST(AVG(log_length) AS DOUBLE) AS avg_length FROM log_archive"
AVG_MESSAGE_LENGTH_SQL = "SELECT CAST(AVG(log_message_length) AS DOUBLE) AS avg_length FROM log_archive"
# One grouped scan: each grouping set is told by its bits and labelled afterwards.
SUMMARY_REPORT_SQL = """
WITH grouped AS (
  SELECT GROUPING_ID(log_level, log_year, log_month, log_day, log_hour) AS bits, log_level,
         CAST(coalesce(log_year, log_month, log_day, log_hour) AS VARCHAR) AS part,
         CAST(COUNT(*) AS DOUBLE) AS n, AVG(log_length) AS line_length, AVG(log_message_length) AS message_length
  FROM log_archive
  GROUP BY GROUPING SETS ((), (log_level), (log_year), (log_month), (log_day), (log_hour))
), labelled AS (
  SELECT unnest(CASE bits
    WHEN 31 THEN [{'label': '', 'value': n}, {'label': 'entry', 'value': line_length}, {'label': 'message', 'value': message_length}]
    WHEN 15 THEN [{'label': ' of ' || log_level, 'value': n}]
    WHEN 23 THEN [{'label': ' in ' || part, 'value': n}]
    WHEN 27 THEN [{'label': ' on ' || part || ' month of the year', 'value': n}]
    WHEN 29 THEN [{'label': ' on ' || part || ' day of the month', 'value': n}]
    WHEN 30 THEN [{'label': ' on ' || part || ' hour of the day', 'value': n}] END) AS r
  FROM grouped
)
SELECT DISTINCT CASE
    WHEN r.label = 'entry' THEN 'Average log entry length'
    WHEN r.label = 'message' THEN 'Average log message length'
    WHEN r.label LIKE ' of %' THEN 'Total number' || r.label || ' log entries'
    ELSE 'Total number of log entries' || r.label END AS ANALYSIS, r.value AS VALUE
FROM labelled
"""
LEVEL_CALENDAR_ROLLUP_SQL = """
SELECT log_year, log_month, log_level,
       CAST(3 - GROUPING(log_year) - GROUPING(log_month) - GROUPING(log_level) AS INTEGER) AS depth,
       COUNT(*) AS entries
FROM log_archive
GROUP BY ROLLUP (log_year, log_month, log_level)
"""
MESSAGE_LENGTH_HISTOGRAM_SQL = """
SELECT CAST(16 * FLOOR(log_message_length / 16) AS INTEGER) AS bucket_start, COUNT(*) AS entries
FROM log_archive GROUP BY 1
"""
LONGEST_MESSAGES_SQL = """
SELECT file_id, line_no, log_message_length, log_message
FROM (SELECT DISTINCT file_id, line_no, log_message_length, log_message FROM log_archive)
ORDER BY log_message_length DESC NULLS LAST, file_id, line_no
LIMIT 10
"""
