import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logframe.operators import structure, summary

LEVELS = st.sampled_from(["INFO", "DEBUG", "ERROR", "WARNING", "CRITICAL", "warn", "Error", "TRACE_2"])
MESSAGES = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=40)
STAMPS = st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2099, 12, 30)).map(lambda d: d.replace(microsecond=0))
ENTRIES = st.lists(st.tuples(STAMPS, LEVELS, MESSAGES, st.booleans()), min_size=1, max_size=25)


def _render(ts, level, message, t_sep):
    return f"[{ts.strftime('%Y-%m-%d' + ('T' if t_sep else ' ') + '%H:%M:%S')}] {level}: {message}"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ENTRIES)
def test_render_then_parse_is_identity(spark, entries):
    rows = [(i, _render(*e)) for i, e in enumerate(entries)]
    df = spark.createDataFrame(rows, "id INT, text STRING")
    got = {r.id: r for r in structure.structure_logs(df, keep=("id",)).collect()}
    for i, (ts, level, message, _) in enumerate(entries):
        r = got[i]
        assert (r.log_timestamp, r.log_level, r.log_message) == (ts, level, message)
        assert r.log_message_length == len(message)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ENTRIES, st.integers(min_value=1, max_value=7))
def test_counts_sum_to_total_and_ignore_partitioning(spark, entries, parts):
    df = spark.createDataFrame([(_render(*e),) for e in entries], "text STRING")
    logs = structure.structure_logs(df)
    for fn in (summary.count_by_level, summary.count_by_year, summary.count_by_hour):
        one = sorted(fn(logs).collect(), key=repr)
        assert sum(r.entries for r in one) == len(entries)
        assert sorted(fn(logs.repartition(parts)).collect(), key=repr) == one
    report = sorted(summary.summary_report(logs).collect(), key=repr)
    assert sorted(summary.summary_report(logs.repartition(parts)).collect(), key=repr) == report
