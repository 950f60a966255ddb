"""Pattern-based jobs on the odd tables compared with plain-Python regular
expressions (ASCII classes, as in the JVM's defaults)."""

import re
from collections import Counter, defaultdict

import pytest
from logframe.plans import ingest_jobs, operations
from logframe.plans.common import table
from logframe.plans.ingest_jobs import distinct_lines


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return f"{data_dir}/odd"


def test_redaction(spark, odd, scratch):
    # The rule in its plainest form, written without the library's patterns.
    email = re.compile(r"[\w.%+-]+@(?:[a-zA-Z0-9-]+\.)*[a-zA-Z]{2,}", re.ASCII)
    number = "(?:" + "|".join(map(str, range(255, -1, -1))) + ")"
    ip = re.compile(rf"(?<!\d)(?<!\d\.){number}(?:\.{number}){{3}}(?!\d)(?!\.\d)", re.ASCII)
    raw = table(spark, odd, "log_lines").collect()
    expected = Counter((r.file_id, r.line_no, None if r.text is None else ip.sub("<ip>", email.sub("<email>", r.text))) for r in raw)
    got = Counter((r.file_id, r.line_no, r.text) for r in ingest_jobs.redact_personal_data(spark, odd, target=scratch + "/red").collect())
    assert got == expected
    assert not any(email.search(t) or ip.search(t) for (_, _, t) in got if t)


def test_duplicates_and_daily_levels(spark, odd):
    raw = table(spark, odd, "log_lines").collect()
    groups = defaultdict(list)
    for r in raw:
        groups[(r.file_id, r.line_no)].append(r)
    expected = {
        k: (len(v), min(r.received_at for r in v), max(r.received_at for r in v), len({r.text for r in v}) == 1)
        for k, v in groups.items()
        if len(v) > 1
    }
    got = {(r.file_id, r.line_no): (r.copies, r.first_received, r.last_received, r.same_text) for r in operations.duplicate_deliveries(spark, odd).collect()}
    assert got == expected
    daily = Counter((r.log_timestamp.date(), r.log_level) for r in distinct_lines(spark, odd).collect() if r.log_timestamp is not None)
    assert {(r.day, r.log_level): r.entries for r in operations.level_counts_by_day(spark, odd).collect()} == dict(daily)
