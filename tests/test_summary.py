from logframe.operators import structure, summary
from tests.test_structure import CASES


def _logs(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text STRING")
    return structure.structure_logs(df)


def test_fixture_report(spark):
    report = {(r.ANALYSIS, r.VALUE) for r in summary.summary_report(_logs(spark, [c[0] for c in CASES])).collect()}
    expected = {
        ("Total number of log entries", 8.0),
        ("Total number of INFO log entries", 3.0),
        ("Total number of ERROR log entries", 1.0),
        ("Total number of warn log entries", 1.0),
        ("Total number of DEBUG log entries", 1.0),
        ("Total number of  log entries", 2.0),
        ("Total number of log entries in 2030", 2.0),
        ("Total number of log entries in 2031", 3.0),
        ("Total number of log entries on 1 month of the year", 1.0),
        ("Total number of log entries on 5 month of the year", 2.0),
        ("Total number of log entries on 12 month of the year", 2.0),
        ("Total number of log entries on 2 day of the month", 1.0),
        ("Total number of log entries on 6 day of the month", 2.0),
        ("Total number of log entries on 31 day of the month", 2.0),
        ("Total number of log entries on 3 hour of the day", 1.0),
        ("Total number of log entries on 7 hour of the day", 2.0),
        ("Total number of log entries on 23 hour of the day", 2.0),
        (None, 3.0),
        ("Average log entry length", 32.0),
        ("Average log message length", 8.25),
    }
    assert report == expected


def test_empty_input_gives_three_rows(spark):
    empty = _logs(spark, []).limit(0)
    report = {(r.ANALYSIS, r.VALUE) for r in summary.summary_report(empty).collect()}
    assert report == {("Total number of log entries", 0.0), ("Average log entry length", None), ("Average log message length", None)}


def test_report_scans_the_table_once(spark, tmp_path):
    path = str(tmp_path / "logs")
    _logs(spark, [c[0] for c in CASES]).write.parquet(path)
    plan = summary.summary_report(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 or plan.count("Scan parquet") == 1


def test_rollup_depths(spark):
    rows = summary.level_calendar_rollup(_logs(spark, [c[0] for c in CASES])).collect()
    by_depth = {}
    for r in rows:
        by_depth[r.depth] = by_depth.get(r.depth, 0) + r.entries
    assert by_depth == {0: 8, 1: 8, 2: 8, 3: 8}
    assert sum(1 for r in rows if r.depth == 0) == 1


def test_counts_sum_to_total(spark):
    logs = _logs(spark, [c[0] for c in CASES])
    for fn in (summary.count_by_level, summary.count_by_year, summary.count_by_month, summary.count_by_day, summary.count_by_hour):
        assert sum(r.entries for r in fn(logs).collect()) == 8
