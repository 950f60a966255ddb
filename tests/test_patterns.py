"""Template rules and sequences against a count of all subsets and subsequences."""

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

from logframe.operators import patterns

LINE = "file_id long, line_no int, log_timestamp timestamp, log_level string, log_message string"
START = dt.datetime(2024, 5, 1)


def test_rules_equal_all_subsets(spark):
    rng = random.Random(8)
    lines = []
    for i in range(900):
        at = START + dt.timedelta(seconds=rng.randrange(60_000))
        lines.append((rng.randrange(5), i, at, rng.choice(["ERROR", "fatal", "INFO", None]), rng.choice("abcdefg") + f" x{i}"))
    lines += [(0, 990, None, "ERROR", "a x1"), (77, 991, START, "ERROR", "a x1")]
    hosts = {0: 1, 1: 1, 2: 2, 3: 3, 4: 3}
    got = patterns.templates_failing_together(spark.createDataFrame(lines, LINE), spark.createDataFrame([*hosts.items()], "file_id long, host_id long"), least_share=0.02)
    got = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in got.collect()}

    windows = {}
    for f, _, at, level, message in lines:
        if f in hosts and at and (level or "").upper() in ("ERROR", "FATAL"):
            windows.setdefault((hosts[f], (at - START) // dt.timedelta(minutes=10)), set()).add(f"{message[0]} <*>")
    held = Counter(s for w in windows.values() for k in range(1, len(w) + 1) for s in combinations(sorted(w), k))
    least = max(2, math.ceil(0.02 * len(windows)))
    due = {}
    for items, n in held.items():
        if n >= least and len(items) > 1:
            for one in items:
                before = tuple(x for x in items if x != one)
                due[before, one] = (n, n / held[before], n / held[before] / (held[(one,)] / len(windows)))
    assert got.keys() == due.keys() and len(due) > 40 and max(len(a) for a, _ in due) >= 2
    assert all(got[k][0] == n and abs(got[k][1] - c) < 1e-12 and abs(got[k][2] - lift) < 1e-9 for k, (n, c, lift) in due.items())


def test_sequences_equal_all_subsequences(spark):
    rng = random.Random(9)
    lines, at = [], START
    for user in range(60):
        at += dt.timedelta(hours=2)
        for i in range(rng.randrange(1, 8)):
            lines.append((user % 3, 10 * user + i, at + dt.timedelta(minutes=i // 2), "INFO", f"{rng.choice('abc')} user {user}"))
    got = {tuple(r.pattern): (r.sessions, r.share) for r in patterns.template_sequences(spark.createDataFrame(lines, LINE), least_share=0.1).collect()}

    sessions = {}
    for f, n, at, _, message in lines:
        sessions.setdefault(message.split()[-1], []).append((at, f, n, message[0]))
    steps = [[f"{x[3]} user <*>" for x in sorted(s)] for s in sessions.values() if len(s) > 1]
    held = Counter(p for s in steps for p in {c for k in (2, 3, 4) for c in combinations(s, k)})
    assert got == {p: (n, n / len(steps)) for p, n in held.items() if n >= max(2, math.ceil(0.1 * len(steps)))} and len(got) > 20


def test_nothing_to_mine(spark):
    none = spark.createDataFrame([], LINE)
    assert patterns.templates_failing_together(none, spark.createDataFrame([], "file_id long, host_id long")).count() == 0
    assert patterns.template_sequences(none).count() == 0
