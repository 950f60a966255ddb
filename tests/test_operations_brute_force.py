"""Operational jobs on the odd tables compared with plain-Python versions
over the collected distinct lines."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from logframe.operators.deliveries import first_copies
from logframe.plans import operations
from logframe.plans.common import table
from logframe.plans.ingest_jobs import distinct_lines


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    d = f"{data_dir}/odd"
    lines = distinct_lines(spark, d, keep_host=True).collect()
    host_of = {r.file_id: r.host_id for r in table(spark, d, "log_files").collect()}
    return d, lines, host_of


def test_out_of_order(spark, odd):
    d, lines, _ = odd
    by_file = defaultdict(list)
    for r in lines:
        if r.log_timestamp is not None:
            by_file[r.file_id].append((r.line_no, r.log_timestamp))
    expected = set()
    for f, rows in by_file.items():
        rows.sort()
        for (_, prev), (ln, ts) in zip(rows, rows[1:]):
            if ts < prev:
                expected.add((f, ln, ts, prev))
    assert {tuple(r) for r in operations.out_of_order_lines(spark, d).collect()} == expected


def test_silence_gaps_and_late_arrivals(spark, odd):
    d, lines, host_of = odd
    times = defaultdict(set)
    days = defaultdict(lambda: [0, 0])
    for r in lines:
        if r.log_timestamp is None:
            continue
        if r.file_id in host_of:
            times[host_of[r.file_id]].add(r.log_timestamp)
        day = days[r.log_timestamp.date()]
        day[0] += 1
        day[1] += (r.received_at - r.log_timestamp).total_seconds() > 86400
    gaps = set()
    for h, ts in times.items():
        ts = sorted(ts)
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() > 86400:
                gaps.add((h, a, b))
    assert {(r.host_id, r.gap_start, r.gap_end) for r in operations.host_silence_gaps(spark, d).collect()} == gaps
    late = {r.day: (r.lines, r.late_lines) for r in operations.late_arrivals_by_day(spark, d).collect()}
    assert late == {k: tuple(v) for k, v in days.items()}


def test_lag_percentiles(spark, odd):
    d, lines, _ = odd
    lags = defaultdict(list)
    for r in lines:
        if r.log_timestamp is not None:
            lags[r.host].append((r.received_at - r.log_timestamp) / dt.timedelta(seconds=1))
    got = {r.host: r for r in operations.ingest_lag_by_host(spark, d).collect()}
    assert set(got) == set(lags)
    for h, vals in lags.items():
        vals.sort()
        n = len(vals)
        r = got[h]
        assert r.lines == n and r.max_lag == pytest.approx(vals[-1])
        assert r.p50_lag == pytest.approx(vals[math.ceil(0.5 * n) - 1]) and r.p95_lag == pytest.approx(vals[math.ceil(0.95 * n) - 1])


def test_continuations(spark, odd):
    d, lines, _ = odd
    texts = {(r.file_id, r.line_no): r.text for r in first_copies(table(spark, d, "log_lines")).collect()}
    by_file = defaultdict(list)
    for r in lines:
        by_file[r.file_id].append(r)
    expected = {}
    for f, rows in by_file.items():
        current = None
        for r in sorted(rows, key=lambda r: r.line_no):
            text = texts[(f, r.line_no)]
            text = text[:-1] if text is not None and text.endswith("\r") else text
            if r.log_timestamp is not None or (r.log_level or "") != "":
                current = [(f, r.line_no), [text or ""]]
                expected[current[0]] = current[1]
            elif current is not None:
                current[1].append(text or "")
    got = {(r.file_id, r.line_no): (r.continuation_lines, r.full_text) for r in operations.attach_continuation_lines(spark, d).collect()}
    assert got == {k: (len(v) - 1, "\n".join(v)) for k, v in expected.items()}


def test_error_bursts(spark, odd):
    d, lines, host_of = odd
    errors = defaultdict(list)
    for r in lines:
        if r.log_timestamp is not None and (r.log_level or "").upper() in ("ERROR", "CRITICAL", "FATAL") and r.file_id in host_of:
            errors[host_of[r.file_id]].append(r.log_timestamp)
    expected = set()
    for h, ts in errors.items():
        ts.sort()
        run = [ts[0]]
        for t in ts[1:] + [None]:
            if t is not None and (t - run[-1]).total_seconds() <= 60:
                run.append(t)
                continue
            if len(run) >= 5:
                expected.add((h, run[0], run[-1], len(run)))
            run = [t]
    assert {tuple(r) for r in operations.error_bursts(spark, d).collect()} == expected


def test_volume_anomalies(spark, odd):
    d, lines, host_of = odd
    daily = defaultdict(lambda: defaultdict(int))
    for r in lines:
        if r.log_timestamp is not None and r.file_id in host_of:
            daily[host_of[r.file_id]][r.log_timestamp.date()] += 1
    expected = set()
    for h, counts in daily.items():
        first, last = min(counts), max(counts)
        days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        series = [counts.get(day, 0) for day in days]
        for i in range(28, len(series)):
            past = series[i - 28:i]
            mean = sum(past) / 28
            sd = math.sqrt(sum((x - mean) ** 2 for x in past) / 28)
            if series[i] > mean + 3 * sd and series[i] >= 10:
                expected.add((h, days[i], series[i]))
    got = {(r.host_id, r.day, r.lines) for r in operations.volume_anomalies(spark, d).collect()}
    assert got == expected and expected


def test_lines_outside_host_service(spark, odd):
    d, lines, host_of = odd
    inventory = {r.host_id: r for r in table(spark, d, "hosts").collect()}
    counts = defaultdict(lambda: [0, 0, 0])
    for r in lines:
        h = host_of.get(r.file_id)
        if r.log_timestamp is None or h not in inventory:
            continue
        inv = inventory[h]
        c = counts[(h, inv.host_name)]
        c[0] += 1
        c[1] += r.log_timestamp < inv.added_at
        c[2] += inv.retired_at is not None and r.log_timestamp > inv.retired_at
    expected = {k: tuple(v) for k, v in counts.items() if v[1] or v[2]}
    got = {(r.host_id, r.host_name): (r.lines, r.before_added, r.after_retired) for r in operations.lines_outside_host_service(spark, d).collect()}
    assert got == expected
