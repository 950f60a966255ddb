"""Structuring of the stored raw lines compared with a plain-Python version
of the same rules, row for row."""

import datetime as dt
import re

import pytest

from logframe.operators.structure import structure_logs
from logframe.sources.tables import read_table

STAMP = re.compile(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?")


def parse_line(text):
    if text is None:
        return (None,) * 11
    line = text[:-1] if text.endswith("\r") else text
    m = re.search(r"\[([^\]\n]*)\]", line)
    stamp = m.group(1) if m else ""
    ts = None
    s = STAMP.fullmatch(stamp)
    if s:
        y, mo, d, h, mi, se, frac, zone = s.groups()
        try:
            ts = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se), int((frac or "0")[:6].ljust(6, "0")))
            if zone and zone != "Z":
                sign = 1 if zone[0] == "+" else -1
                ts -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
        except ValueError:
            ts = None
    lv = re.search(r"\] ([A-Za-z0-9_]+):", line)
    level = lv.group(1) if lv else ""
    i = line.find(": ")
    message = line[i + 2:] if i >= 0 else ""
    parts = (ts.year, ts.month, ts.day, ts.hour, ts.minute, ts.second) if ts else (None,) * 6
    return (ts, level, message, len(line), *parts, len(message))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_plain_python(spark, data_dir, folder):
    raw = read_table(spark, f"{data_dir}/{folder}", "log_lines", ["file_id", "line_no", "text"])
    got = structure_logs(raw, "text", keep=("file_id", "line_no", "text")).collect()
    mismatches = []
    for r in got:
        row = tuple(r)[3:]
        expected = parse_line(r.text)
        if row != expected:
            mismatches.append((r.text, row, expected))
    assert not mismatches[:5], f"{len(mismatches)} of {len(got)} differ"
