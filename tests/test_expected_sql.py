"""Jobs compared with the expected-result SQL kept beside them, run by DuckDB on
the same tables: the middle scale and the small table set with nulls, repeated
rows and repeated keys."""

import math

import duckdb
import pytest

from logframe.plans import archive, operations, text_jobs

TABLES = ["log_archive", "log_lines", "log_files", "hosts", "lexicon", "stop_words"]

CASES = [
    ("count_entries", archive.count_entries, archive.COUNT_ENTRIES_SQL),
    ("count_by_level", archive.count_by_level, archive.COUNT_BY_LEVEL_SQL),
    ("count_by_year", archive.count_by_year, archive.COUNT_BY_YEAR_SQL),
    ("count_by_month", archive.count_by_month, archive.COUNT_BY_MONTH_SQL),
    ("count_by_day", archive.count_by_day, archive.COUNT_BY_DAY_SQL),
    ("count_by_hour", archive.count_by_hour, archive.COUNT_BY_HOUR_SQL),
    ("avg_entry_length", archive.avg_entry_length, archive.AVG_ENTRY_LENGTH_SQL),
    ("avg_message_length", archive.avg_message_length, archive.AVG_MESSAGE_LENGTH_SQL),
    ("summary_report", archive.summary_report_frame, archive.SUMMARY_REPORT_SQL),
    ("level_calendar_rollup", archive.level_calendar_rollup, archive.LEVEL_CALENDAR_ROLLUP_SQL),
    ("message_length_histogram", archive.message_length_histogram, archive.MESSAGE_LENGTH_HISTOGRAM_SQL),
    ("longest_messages", archive.longest_messages, archive.LONGEST_MESSAGES_SQL),
    ("file_line_gaps", operations.file_line_gaps, operations.FILE_LINE_GAPS_SQL),
    ("level_counts_by_host", operations.level_counts_by_host, operations.LEVEL_COUNTS_BY_HOST_SQL),
    ("error_rate_by_service", operations.error_rate_by_service, operations.ERROR_RATE_BY_SERVICE_SQL),
    ("top_error_messages", operations.top_error_messages, operations.TOP_ERROR_MESSAGES_SQL),
    ("level_transition_counts", operations.level_transition_counts, operations.LEVEL_TRANSITION_COUNTS_SQL),
    ("manifest_reconciliation", operations.manifest_reconciliation, operations.MANIFEST_RECONCILIATION_SQL),
    ("word_counts", text_jobs.word_counts, text_jobs.WORD_COUNTS_SQL),
    ("word_counts_drop_mode", text_jobs.word_counts_drop_mode, text_jobs.WORD_COUNTS_DROP_MODE_SQL),
    ("top_words", text_jobs.top_words, text_jobs.TOP_WORDS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    con = duckdb.connect()
    path = f"{data_dir}/{request.param}"
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, folder, name, job, sql):
    path, duck = folder
    got = _rows(job(spark, path).collect())
    want = _rows(duck.execute(sql).fetchall())
    assert got == want
