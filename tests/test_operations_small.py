"""Operational jobs and word-based scores on small tables with hand-made results."""

import datetime as dt
import math
import statistics

from logframe.operators import analytics as an

LINE = "file_id LONG, line_no INT, log_timestamp TIMESTAMP, log_level STRING, log_message STRING"
LEXICON, STOPS = "form STRING, lemma STRING", "word STRING, lang STRING"


def _at(day, hour=0, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


def test_error_rate_by_hour(spark):
    rows = [(1, 1, _at(1, 5, 1), "INFO", ""), (1, 2, _at(1, 5, 59), "fatal", ""), (1, 3, _at(1, 6), "ERROR", ""), (1, 4, None, "ERROR", ""), (1, 5, _at(1, 5), None, "")]
    got = {r.hour_start: (r.entries, r.errors) for r in an.error_rate_by_hour(spark.createDataFrame(rows, LINE)).collect()}
    assert got == {_at(1, 5): (3, 1), _at(1, 6): (1, 1)}


def test_error_budget_counts_days_over_it(spark):
    levels = {1: ["ERROR", "INFO", "INFO", "INFO"], 2: ["ERROR", "INFO"], 3: ["CRITICAL"]}
    rows = [(1, 10 * day + i, _at(day), level, "") for day, of_day in levels.items() for i, level in enumerate(of_day)]
    rows += [(9, 1, _at(1), "INFO", ""), (1, 99, None, "ERROR", "")]
    files, hosts = spark.createDataFrame([(1, 5)], "file_id LONG, host_id LONG"), spark.createDataFrame([(5, "api")], "host_id LONG, service STRING")
    found = an.service_error_budget(spark.createDataFrame(rows, LINE), files, hosts).collect()
    got = {(r.service, r.day.day): (r.entries, r.errors, r.over_budget, r.days_over_budget) for r in found}
    assert got == {("api", 1): (4, 1, False, 2), ("api", 2): (2, 1, True, 2), ("api", 3): (1, 1, True, 2), (None, 1): (1, 0, False, 0)}


def test_missing_host_days(spark):
    files = spark.createDataFrame([(1, _at(2, 3)), (1, _at(2, 4)), (7, _at(4)), (2, _at(4, 1))], "host_id LONG, shipped_at TIMESTAMP")
    inventory = [(1, "a", _at(1), None), (2, "b", _at(3, 9), _at(3, 10)), (3, "c", _at(3), _at(2)), (4, "d", _at(5), None)]
    hosts = spark.createDataFrame(inventory, "host_id LONG, host_name STRING, added_at TIMESTAMP, retired_at TIMESTAMP")
    got = sorted((r.host_id, r.day.day, r.files, r.shipped) for r in an.missing_host_days(files, hosts).collect())
    assert got == [(1, 2, 2, True), (1, 3, 0, False), (1, 4, 0, False), (2, 3, 0, False)]
    assert an.missing_host_days(files.limit(0), hosts).count() == 0


def test_encoding_normalization(spark):
    files = spark.createDataFrame([(1, "utf-8"), (2, "UTF_8 "), (3, None), (4, " "), (5, "utf-8")], "file_id LONG, encoding STRING")
    lines = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 1), (3, 1), (8, 1)], "file_id LONG, line_no INT")
    got = {r.encoding: tuple(r)[1:] for r in an.encoding_normalization(files, lines).collect()}
    assert got == {"utf-8": ("UTF-8", 2, 2, 3), "UTF_8 ": ("UTF-8", 1, 1, 3), None: (None, 1, 1, 1), " ": ("unknown", 1, 0, 0)}


def test_tied_values_have_exact_percentiles(spark):
    values = [1.0] * 500 + [2.0] * 499 + [3.0, 4.0]
    df = spark.createDataFrame([("a", v) for v in values] + [(None, 7.0)], "g STRING, v DOUBLE")
    got = {r.g: (r.half, r.most) for r in an.exact_percentiles(df, "g", "v", {"half": 0.5, "most": 0.999}).collect()}
    assert got == {"a": (sorted(values)[math.ceil(0.5 * 1001) - 1], sorted(values)[math.ceil(0.999 * 1001) - 1]), None: (7.0, 7.0)}


def test_user_sessions_split_after_half_an_hour(spark):
    # Users and messages made up for this test.
    said = [
        (_at(1, 23, 50), "INFO", "User 007 in, user_id=8 too, user 007 again"),
        (_at(2, 0, 20), "error", "user_id=007 failed"),
        (_at(2, 0, 51), "INFO", "user 007"),
        (_at(2, 0, 52), "INFO", "superuser x"),
        (None, "INFO", "user 007"),
    ]
    rows = [(i % 2, i, *line) for i, line in enumerate(said)]
    got = {tuple(r) for r in an.user_sessions(spark.createDataFrame(rows, LINE)).collect()}
    assert got == {("007", _at(1, 23, 50), _at(2, 0, 20), 2, 1), ("007", _at(2, 0, 51), _at(2, 0, 51), 1, 0), ("8", _at(1, 23, 50), _at(1, 23, 50), 1, 0)}


def test_operation_latency_takes_the_first_duration(spark):
    took = [f"call took {n}ms, 999 ms in all" for n in range(1, 101)]
    odd = ["load 1.5 ms", "load -3ms", "load 3msec", "load 7  ms", "load v3ms", None]
    rows = [(1, i, None, "INFO", text) for i, text in enumerate(took + odd)] + [(2, 1, None, "INFO", "load 4 ms")]
    files, hosts = spark.createDataFrame([(1, 5)], "file_id LONG, host_id LONG"), spark.createDataFrame([(5, "api")], "host_id LONG, service STRING")
    got = {tuple(r) for r in an.operation_latency(spark.createDataFrame(rows, LINE), files, hosts).collect()}
    assert got == {("api", "call took <*> <*> ms in all", 100, 50.0, 95.0, 99.0, 100.0), ("api", "load <*> ms", 1, 1.5, 1.5, 1.5, 1.5), (None, "load <*> ms", 1, 4.0, 4.0, 4.0, 4.0)}
