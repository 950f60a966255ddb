import datetime as dt
import math
import random


from logframe.operators import analytics as an

T0 = dt.datetime(2023, 1, 1)


def _lines(spark, rows):
    schema = "file_id BIGINT, line_no INT, received_at TIMESTAMP, log_timestamp TIMESTAMP, log_level STRING, log_message STRING, host STRING"
    return spark.createDataFrame(rows, schema)


def test_out_of_order_skips_untimed_lines(spark):
    rows = [
        (1, 1, T0, T0 + dt.timedelta(minutes=5), "INFO", "a", "h"),
        (1, 2, T0, None, "", "trace", "h"),
        (1, 4, T0, T0 + dt.timedelta(minutes=1), "INFO", "b", "h"),
        (1, 5, T0, T0 + dt.timedelta(minutes=1), "INFO", "c", "h"),
        (2, 1, T0, T0, "INFO", "d", "h"),
    ]
    got = [(r.file_id, r.line_no, r.prev_timestamp) for r in an.out_of_order_lines(_lines(spark, rows)).collect()]
    assert got == [(1, 4, T0 + dt.timedelta(minutes=5))]


def test_transitions_skip_gaps(spark):
    rows = [(1, 1, T0, T0, "INFO", "", "h"), (1, 3, T0, T0, "ERROR", "", "h"), (1, 4, T0, T0, "INFO", "", "h"), (2, 1, T0, T0, "INFO", "", "h")]
    got = {(r.from_level, r.to_level): (r.transitions, r.share) for r in an.level_transition_counts(_lines(spark, rows)).collect()}
    assert got == {("INFO", "ERROR"): (1, 1.0), ("ERROR", "INFO"): (1, 1.0)}


def test_error_bursts_brute_force(spark):
    rnd = random.Random(11)
    files = spark.createDataFrame([(1, 10), (2, 10), (3, 20)], "file_id BIGINT, host_id BIGINT")
    rows, t = [], T0
    for i in range(300):
        t += dt.timedelta(seconds=rnd.choice([5, 30, 59, 60, 61, 400, 90000]))
        rows.append((rnd.choice([1, 2, 3, 4]), i, T0, t, rnd.choice(["ERROR", "error", "FATAL", "INFO", "Critical"]), "m", "h"))
    got = {(r.host_id, r.burst_start): (r.burst_end, r.errors) for r in an.error_bursts(_lines(spark, rows), files).collect()}
    host_of = {1: 10, 2: 10, 3: 20}
    expected = {}
    for host in (10, 20):
        ts = sorted(r[3] for r in rows if host_of.get(r[0]) == host and r[4].upper() in ("ERROR", "CRITICAL", "FATAL"))
        runs, cur = [], []
        for x in ts:
            if cur and (x - cur[-1]).total_seconds() > 60:
                runs.append(cur)
                cur = []
            cur.append(x)
        if cur:
            runs.append(cur)
        for run in runs:
            if len(run) >= 5:
                expected[(host, run[0])] = (run[-1], len(run))
    assert got == expected and expected


def test_exact_percentiles_nearest_rank(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice(["a", "b", None]), rnd.uniform(-50, 500)) for _ in range(700)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    got = {r.g: (r.p50, r.p95) for r in an.exact_percentiles(df, "g", "v", {"p50": 0.5, "p95": 0.95}).collect()}
    for g in ("a", "b", None):
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        assert got[g] == (vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.95 * n) - 1])


def test_continuations_attach_to_header_above(spark):
    rows = [
        (1, 1, None, "", "orphan"),
        (1, 2, T0, "ERROR", "[x] ERROR: boom"),
        (1, 3, None, "", "  at a.b(c)"),
        (1, 5, None, None, None),
        (1, 6, None, "WARN", "x] WARN: next"),
    ]
    df = spark.createDataFrame(rows, "file_id BIGINT, line_no INT, log_timestamp TIMESTAMP, log_level STRING, text STRING")
    got = {r.line_no: (r.continuation_lines, r.full_text) for r in an.attach_continuation_lines(df).collect()}
    assert got == {2: (2, "[x] ERROR: boom\n  at a.b(c)\n"), 6: (0, "x] WARN: next")}


def test_volume_anomalies_need_full_history(spark):
    files = spark.createDataFrame([(1, 7)], "file_id BIGINT, host_id BIGINT")
    rows, n = [], 0
    for day in range(40):
        count = 2 if day != 35 else 50
        if day == 10:
            count = 0
        for _ in range(count):
            n += 1
            rows.append((1, n, T0, T0 + dt.timedelta(days=day, seconds=n), "INFO", "m", "h"))
    got = [(r.day, r.lines) for r in an.volume_anomalies(_lines(spark, rows), files).collect()]
    assert got == [((T0 + dt.timedelta(days=35)).date(), 50)]


def test_file_line_gaps(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (1, 5), (2, 1), (2, 2)], "file_id BIGINT, line_no INT")
    assert [(r.file_id, r.distinct_lines, r.max_line, r.missing) for r in an.file_line_gaps(df).collect()] == [(1, 3, 5, 2)]


def test_host_name_drift(spark):
    # made-up host names for the test
    lines = spark.createDataFrame(
        [(1, 1, "web-1.east.corp"), (1, 2, "WEB-1.east.corp"), (1, 3, "web-1"), (1, 4, None), (1, 5, "db-9"), (2, 1, "x")],
        "file_id BIGINT, line_no INT, host STRING",
    )
    files = spark.createDataFrame([(1, 5)], "file_id BIGINT, host_id BIGINT")
    hosts = spark.createDataFrame([(5, "web-1.east.corp", "web")], "host_id BIGINT, host_name STRING, service STRING")
    got = {(r.collector_host, r.match): r.lines for r in an.host_name_drift(lines, files, hosts).collect()}
    assert got == {("web-1.east.corp", "exact"): 1, ("WEB-1.east.corp", "case"): 1, ("web-1", "short"): 1, (None, "missing"): 1, ("db-9", "other"): 1, ("x", "other"): 1}


def test_reshipped_files(spark):
    raw = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (1, 3), (2, 1)], "file_id BIGINT, line_no INT")
    archive = spark.createDataFrame([(1, 1), (1, 1), (2, 1)], "file_id BIGINT, line_no INT")
    assert [tuple(r) for r in an.reshipped_files(raw, archive).collect()] == [(1, 1, 3, 1, 3)]
