"""Periods of steady error rate against a search of all divisions."""

import datetime as dt
import math

import numpy as np

from logframe.operators import shifts


def _cheapest(errors, entries, shortest):
    """All divisions of a short history, cheapest first by the stated order."""
    days = len(entries)

    def cost(a, b):
        e, n = sum(errors[a:b]), sum(entries[a:b])
        return 3 * math.log(days) - 2 * sum(x * math.log(x / n) for x in (e, n - e) if x)

    def divisions(start):
        yield [start]
        for cut in range(start + shortest, days - shortest + 1):
            yield from ([start, *rest] for rest in divisions(cut))

    return min(divisions(0), key=lambda d: (round(sum(cost(a, b) for a, b in zip(d, [*d[1:], days], strict=True)), 6), len(d), d))


def test_periods_equal_a_search_of_all_divisions():
    rng = np.random.default_rng(4)
    for _ in range(150):
        days, shortest = int(rng.integers(1, 22)), int(rng.integers(2, 5))
        entries = rng.integers(1, 60, days)
        errors = rng.binomial(entries, np.repeat(rng.choice([0, 0.1, 0.5, 1], 4), 6)[:days])
        due = _cheapest(errors.tolist(), entries.tolist(), shortest) if days >= shortest else [0]
        assert shifts.steady_periods(errors.astype(float), entries.astype(float), shortest) == due


def test_planted_shift_is_found(spark):
    rows = [(1, 100 * d + i, dt.datetime(2024, 1, 1, i % 24) + dt.timedelta(days=d), "ERROR" if i < (20 if 30 <= d < 60 else 2) else "INFO") for d in range(90) for i in range(40)]
    rows += [(2, 1, dt.datetime(2024, 1, 5), None), (9, 1, dt.datetime(2024, 1, 5), "ERROR"), (9, 2, None, "ERROR")]
    lines = spark.createDataFrame(rows, "file_id long, line_no int, log_timestamp timestamp, log_level string")
    files, hosts = spark.createDataFrame([(1, 5), (2, 6)], "file_id long, host_id long"), spark.createDataFrame([(5, "api"), (6, "mail")], "host_id long, service string")
    found = shifts.error_rate_shifts(lines, files, hosts).orderBy("service", "period_start").collect()
    day = dt.date(2024, 1, 1)
    assert [tuple(r)[:5] for r in found] == [
        (None, day + dt.timedelta(4), day + dt.timedelta(4), 1, 1),
        ("api", day, day + dt.timedelta(29), 1200, 60),
        ("api", day + dt.timedelta(30), day + dt.timedelta(59), 1200, 600),
        ("api", day + dt.timedelta(60), day + dt.timedelta(89), 1200, 60),
        ("mail", day + dt.timedelta(4), day + dt.timedelta(4), 1, 0),
    ]
    assert [r.rate_change and round(r.rate_change, 9) for r in found] == [None, None, 0.45, -0.45, None]
