"""Removal of entries that name requested people; people and addresses are made up for the test."""

import re
from collections import Counter

import pytest

from logframe.operators import erasure, ingest
from logframe.plans import ingest_jobs

MESSAGES = [None, "", "user 12 logged in", "USER_ID=12, ok", "user 123 logged in", "user 012", "mail to Bob@Example.org.", "mail to bob@example.org and user 7", "superuser 12", "x.bob@example.org"]


def test_matches_by_id_and_address(spark):
    archive = spark.createDataFrame([(m,) for m in [*MESSAGES, "user 12 logged in"]], "log_message string")
    requests = spark.createDataFrame([(1, 12, None), (2, None, " BOB@example.org"), (3, 12, "bob@example.org"), (4, None, "  "), (5, 99, None), (6, None, None)], "request_id long, user_id long, email string")
    matched = erasure.people_in_messages(archive, requests)
    kept = [r.log_message for r in erasure.without_people(archive, matched).collect()]
    assert Counter(kept) == Counter([None, "", "user 123 logged in", "user 012", "x.bob@example.org"])
    assert {r.request_id: r.entries for r in erasure.erased_per_request(matched, requests).collect()} == {1: 4, 2: 2, 3: 6, 4: 0, 5: 0, 6: 0}


def test_stored_archive_is_replaced_once_and_resumed(spark, data_dir, scratch, monkeypatch):
    folder = f"{data_dir}/sf0.01"
    before = spark.read.parquet(f"{folder}/log_archive.parquet").collect()
    requests = spark.read.parquet(f"{folder}/erasure_requests.parquet").collect()
    ids = {str(r.user_id) for r in requests if r.user_id is not None}
    addresses = {r.email.strip().lower() for r in requests if r.email and r.email.strip()}

    def named(message):
        users = re.findall(r"user(?:_id=| )([0-9]+)", message or "", re.I)
        found = re.findall(r"[A-Za-z0-9._%+\-]+@(?:[A-Za-z0-9\-]+\.)*[A-Za-z]{2,}", message or "")
        return bool(ids & set(users) or addresses & {a.lower() for a in found})

    # A stop before the new archive is complete leaves the old one.
    with monkeypatch.context() as stopped:
        stopped.setattr(ingest, "write_checked", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            ingest_jobs.erase_user_records(spark, folder, target=scratch)
    assert ingest.VersionedTable(spark, f"{scratch}/archive").versions() == []

    after = ingest_jobs.erase_user_records(spark, folder, target=scratch).collect()
    assert Counter(after) == Counter(r for r in before if not named(r.log_message)) and len(after) < len(before)
    assert Counter(ingest_jobs.erase_user_records(spark, folder, target=scratch).collect()) == Counter(after)
    account = spark.read.parquet(f"{scratch}/erased").groupBy("counted_in").sum("entries").collect()
    assert sorted(r[1] == 0 for r in account) == [False, True]
