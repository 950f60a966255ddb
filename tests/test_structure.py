import datetime as dt

import pytest

from logframe.operators.structure import structure_logs

# (text, timestamp, level, message, line length, message length)
CASES = [
    ("[2030-05-06 07:08:09] INFO: Cache warmed.", dt.datetime(2030, 5, 6, 7, 8, 9), "INFO", "Cache warmed.", 41, 13),
    ("[2030-05-06T07:08:10] ERROR: Job stopped: code: 7", dt.datetime(2030, 5, 6, 7, 8, 10), "ERROR", "Job stopped: code: 7", 49, 20),
    ("[2031-12-31 23:59:59] warn: Café [eu] ok", dt.datetime(2031, 12, 31, 23, 59, 59), "warn", "Café [eu] ok", 40, 12),
    ("[2031-12-31 23:59:59] INFO:tight", dt.datetime(2031, 12, 31, 23, 59, 59), "INFO", "", 32, 0),
    ("[2031-01-02 03:04:05] [db] DEBUG: ping", dt.datetime(2031, 1, 2, 3, 4, 5), "DEBUG", "ping", 38, 4),
    ("[2030-02-30 00:00:00] INFO: bad date", None, "INFO", "bad date", 36, 8),
    ("Caused by: disk full", None, "", "disk full", 20, 9),
    ("", None, "", "", 0, 0),
]


def _structure(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id INT, text STRING")
    return {r.id: r for r in structure_logs(df, keep=("id",)).collect()}


def test_fixture_lines(spark):
    rows = _structure(spark, [c[0] for c in CASES])
    for i, (_, ts, level, msg, length, msg_len) in enumerate(CASES):
        r = rows[i]
        assert (r.log_timestamp, r.log_level, r.log_message, r.log_length, r.log_message_length) == (ts, level, msg, length, msg_len)
        parts = (r.log_year, r.log_month, r.log_day, r.log_hour, r.log_minute, r.log_second)
        if ts is None:
            assert parts == (None,) * 6
        else:
            assert parts == (ts.year, ts.month, ts.day, ts.hour, ts.minute, ts.second)


def test_null_text_gives_eleven_nulls(spark):
    row = _structure(spark, [None])[0]
    assert all(row[c] is None for c in row.asDict() if c != "id")


@pytest.mark.parametrize(
    "text",
    ["[1234] INFO: a", "[07:08:09] INFO: a", "[2022-01-01 00:00:00,250] INFO: a", "[12/Jan/2022:00:00:00] INFO: a"],
)
def test_rejected_stamps(spark, text):
    assert _structure(spark, [text])[0].log_timestamp is None


def test_zones_and_fractions(spark):
    rows = _structure(spark, ["[2022-01-01T01:00:00+02:00] INFO: a", "[2022-01-01 00:00:00.5Z] INFO: b", "[2022-01-01 00:00:00] INFO: c\r"])
    assert rows[0].log_timestamp == dt.datetime(2021, 12, 31, 23, 0, 0)
    assert rows[0].log_year == 2021
    assert rows[1].log_timestamp == dt.datetime(2022, 1, 1, 0, 0, 0, 500000)
    # the final carriage return is removed before measuring
    assert rows[2].log_message == "c" and rows[2].log_length == 29


def test_structure_is_one_narrow_projection(spark):
    df = spark.createDataFrame([("[2030-05-06 07:08:09] INFO: x",)], "text STRING")
    plan = structure_logs(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
