"""Operational jobs over the collected lines: volumes, error rates, delays,
ordering problems, bursts, silences, templates and manifest checks.

Unless a job says otherwise, "lines" are the structured distinct lines of
``log_lines``: one per file and line number, the earliest-received copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.functions import parsing
from logframe.operators import analytics as an
from logframe.operators import incidents, patterns, shifts
from logframe.operators.deliveries import duplicate_deliveries as duplicates
from logframe.operators.deliveries import first_copies
from logframe.operators.structure import structured_columns
from logframe.plans.common import table
from logframe.plans.ingest_jobs import distinct_lines


def _files(spark, tables_dir):
    return table(spark, tables_dir, "log_files", ["file_id", "host_id"])


def _hosts(spark, tables_dir):
    return table(spark, tables_dir, "hosts", ["host_id", "host_name", "service"])


def level_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.level_counts_by_day(distinct_lines(spark, tables_dir))


def error_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.error_rate_by_hour(distinct_lines(spark, tables_dir))


def level_counts_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.level_counts_by_host(distinct_lines(spark, tables_dir), _files(spark, tables_dir), _hosts(spark, tables_dir))


def error_rate_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.error_rate_by_service(distinct_lines(spark, tables_dir), _files(spark, tables_dir), _hosts(spark, tables_dir))


def service_error_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a service logged more error-class lines than its budget allows."""
    return an.service_error_budget(distinct_lines(spark, tables_dir), _files(spark, tables_dir), _hosts(spark, tables_dir))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each user was active, from the lines that name them on any host."""
    return an.user_sessions(distinct_lines(spark, tables_dir))


def operation_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each kind of operation takes per service."""
    return an.operation_latency(distinct_lines(spark, tables_dir), _files(spark, tables_dir), _hosts(spark, tables_dir))


def missing_host_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files shipped per host and day in service; days without any show silent collectors."""
    files = table(spark, tables_dir, "log_files", ["host_id", "shipped_at"])
    return an.missing_host_days(files, table(spark, tables_dir, "hosts", ["host_id", "host_name", "added_at", "retired_at"]))


def encoding_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical names of the declared encodings, with the lines stored under each."""
    files = table(spark, tables_dir, "log_files", ["file_id", "encoding"])
    return an.encoding_normalization(files, table(spark, tables_dir, "log_lines", ["file_id", "line_no"]))


def critical_precursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message templates that stand unusually often shortly before a critical line of the same host."""
    return incidents.critical_precursors(distinct_lines(spark, tables_dir), _files(spark, tables_dir))


def templates_failing_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error templates that occur together on a host within minutes, as rules."""
    return patterns.templates_failing_together(distinct_lines(spark, tables_dir), _files(spark, tables_dir))


def template_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message templates that users' sessions go through one after another."""
    return patterns.template_sequences(distinct_lines(spark, tables_dir))


def error_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods of steady error rate of each service, with the change between them."""
    return shifts.error_rate_shifts(distinct_lines(spark, tables_dir), _files(spark, tables_dir), _hosts(spark, tables_dir))


def top_error_messages(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return an.top_error_messages(distinct_lines(spark, tables_dir), n)


def late_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.late_arrivals_by_day(distinct_lines(spark, tables_dir))


def ingest_lag_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.ingest_lag_by_host(distinct_lines(spark, tables_dir, keep_host=True))


def out_of_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.out_of_order_lines(distinct_lines(spark, tables_dir))


def attach_continuation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    chosen = first_copies(table(spark, tables_dir, "log_lines"), keep_host=False)
    lines = chosen.select(
        "file_id", "line_no", parsing.strip_final_cr(F.col("text")).alias("text"), *structured_columns(F.col("text"))
    )
    return an.attach_continuation_lines(lines)


def level_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.level_transition_counts(distinct_lines(spark, tables_dir))


def error_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.error_bursts(distinct_lines(spark, tables_dir), _files(spark, tables_dir))


def host_silence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.host_silence_gaps(distinct_lines(spark, tables_dir), _files(spark, tables_dir))


def volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.volume_anomalies(distinct_lines(spark, tables_dir), _files(spark, tables_dir))


def message_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.message_templates(distinct_lines(spark, tables_dir))


def new_templates_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.new_templates_by_day(message_templates(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates(table(spark, tables_dir, "log_lines", ["file_id", "line_no", "received_at", "text"]))


def file_line_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.file_line_gaps(table(spark, tables_dir, "log_lines", ["file_id", "line_no"]))


def manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.manifest_reconciliation(
        table(spark, tables_dir, "log_files", ["file_id", "host_id"]),
        table(spark, tables_dir, "log_lines", ["file_id"]),
        table(spark, tables_dir, "log_archive", ["file_id"]),
        table(spark, tables_dir, "hosts", ["host_id"]),
    )


def message_key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = table(spark, tables_dir, "log_archive", ["file_id", "line_no", "log_message"]).distinct()
    return an.message_key_values(entries)


# Expected-result SQL (DuckDB dialect) over the tables registered as views under
# their own names.
FILE_LINE_GAPS_SQL = """
SELECT file_id, COUNT(DISTINCT line_no) AS distinct_lines, MAX(line_no) AS max_line,
       MAX(line_no) - COUNT(DISTINCT line_no) AS missing
FROM log_lines GROUP BY file_id
HAVING MAX(line_no) - COUNT(DISTINCT line_no) > 0
"""
MANIFEST_RECONCILIATION_SQL = """
WITH seen AS (SELECT file_id FROM log_lines UNION SELECT file_id FROM log_archive)
SELECT file_id, 'no_lines' AS status FROM log_files
WHERE file_id NOT IN (SELECT file_id FROM seen WHERE file_id IS NOT NULL)
UNION ALL
SELECT file_id, 'unknown_file' FROM seen
WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM log_files)
UNION ALL
SELECT file_id, 'unknown_host' FROM log_files WHERE host_id NOT IN (SELECT host_id FROM hosts)
"""

# The distinct lines in DuckDB: per (file_id, line_no) the earliest copy, then
# the smallest text with NULL first (arg_min_null, since arg_min skips a NULL
# text); a final carriage return removed; the level is the first word between
# "] " and ":", the message follows ": ".
_DISTINCT_LINES_CTE = """
WITH chosen AS (
  SELECT file_id, line_no,
         arg_min_null(text, struct_pack(r := received_at, t := text IS NOT NULL, x := text)) AS text
  FROM log_lines GROUP BY file_id, line_no
), lines AS (
  SELECT file_id, line_no,
         regexp_extract(t, '\\] ([A-Za-z0-9_]+):', 1) AS log_level,
         CASE WHEN t IS NULL THEN NULL WHEN strpos(t, ': ') > 0 THEN substr(t, strpos(t, ': ') + 2) ELSE '' END AS log_message
  FROM (SELECT file_id, line_no, CASE WHEN suffix(text, chr(13)) THEN left(text, length(text) - 1) ELSE text END AS t FROM chosen)
)
"""
LEVEL_COUNTS_BY_HOST_SQL = _DISTINCT_LINES_CTE + """
SELECT f.host_id, h.host_name, l.log_level, COUNT(*) AS entries
FROM lines l LEFT JOIN log_files f USING (file_id) LEFT JOIN hosts h ON f.host_id = h.host_id
GROUP BY f.host_id, h.host_name, l.log_level
"""
ERROR_RATE_BY_SERVICE_SQL = _DISTINCT_LINES_CTE + """
SELECT h.service, COUNT(*) AS entries,
       SUM(CASE WHEN upper(l.log_level) IN ('ERROR', 'CRITICAL', 'FATAL') THEN 1 ELSE 0 END) AS errors,
       SUM(CASE WHEN upper(l.log_level) IN ('ERROR', 'CRITICAL', 'FATAL') THEN 1 ELSE 0 END) / COUNT(*) AS error_rate
FROM lines l LEFT JOIN log_files f USING (file_id) LEFT JOIN hosts h ON f.host_id = h.host_id
GROUP BY h.service
"""
TOP_ERROR_MESSAGES_SQL = _DISTINCT_LINES_CTE + """
SELECT log_message, COUNT(*) AS entries FROM lines
WHERE upper(log_level) IN ('ERROR', 'CRITICAL', 'FATAL')
GROUP BY log_message ORDER BY entries DESC, log_message LIMIT 20
"""
LEVEL_TRANSITION_COUNTS_SQL = _DISTINCT_LINES_CTE + """
, pairs AS (
  SELECT lag(log_level) OVER (PARTITION BY file_id ORDER BY line_no) AS from_level,
         log_level AS to_level,
         lag(line_no) OVER (PARTITION BY file_id ORDER BY line_no) AS prev_line
  FROM lines
)
SELECT from_level, to_level, COUNT(*) AS transitions,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_level) AS share
FROM pairs WHERE prev_line IS NOT NULL GROUP BY from_level, to_level
"""


def host_name_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector host names against the inventory spelling, with line counts."""
    return an.host_name_drift(distinct_lines(spark, tables_dir, keep_host=True), _files(spark, tables_dir), _hosts(spark, tables_dir))


def reshipped_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files archived with fewer lines than were collected for them."""
    return an.reshipped_files(
        table(spark, tables_dir, "log_lines", ["file_id", "line_no"]), table(spark, tables_dir, "log_archive", ["file_id", "line_no"])
    )


def lines_outside_host_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, lines logged before it was added or after it was retired."""
    hosts = table(spark, tables_dir, "hosts", ["host_id", "host_name", "added_at", "retired_at"])
    return an.lines_outside_host_service(distinct_lines(spark, tables_dir), _files(spark, tables_dir), hosts)
