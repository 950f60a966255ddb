import csv
import glob
import os

import pytest

from logframe.__main__ import run
from logframe.sources.schemas import HOSTS
from logframe.sources.tables import SchemaMismatch, read_table


def _csv_rows(folder):
    rows = []
    for part in sorted(glob.glob(f"{folder}/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as fh:
            rows += list(csv.DictReader(fh))
    return rows


def test_four_commands(spark, scratch):
    # made-up raw log files for the test
    raw = f"{scratch}/raw"
    os.makedirs(raw)
    with open(f"{raw}/20300101.txt", "w", encoding="utf-8") as fh:
        fh.write("[2030-01-01 00:00:01] INFO: Disk write failed. Retrying disk writes...\n")
        fh.write("[2030-01-01T00:00:02] ERROR: Disk write failed. Retrying disk writes...\n")
    spark.createDataFrame([("failed", "fail"), ("writes", "write"), ("retrying", "retry")], "form STRING, lemma STRING").write.parquet(f"{scratch}/lex")
    spark.createDataFrame([("the", "en")], "word STRING, lang STRING").write.parquet(f"{scratch}/stops")
    run(["structure", f"{raw}/*.txt", f"{scratch}/structured"])
    run(["summarize", f"{scratch}/structured", f"{scratch}/summary"])
    run(["count-words", f"{scratch}/structured", f"{scratch}/words", "--lexicon", f"{scratch}/lex", "--stop-words", f"{scratch}/stops"])
    run(["keywords", f"{scratch}/structured", f"{scratch}/keywords", "--lexicon", f"{scratch}/lex", "--stop-words", f"{scratch}/stops"])
    summary = {r["ANALYSIS"]: float(r["VALUE"]) for r in _csv_rows(f"{scratch}/summary")}
    assert summary["Total number of log entries"] == 2.0 and summary["Total number of ERROR log entries"] == 1.0
    words = [(r["word"], int(r["count"])) for r in _csv_rows(f"{scratch}/words")]
    assert words == [("disk", 4), ("write", 4), ("fail", 2), ("retry", 2)]
    assert len(_csv_rows(f"{scratch}/keywords")) == 10
    run(["count-words", f"{scratch}/structured", f"{scratch}/plain"])
    assert ("disk", "4") in [(r["word"], r["count"]) for r in _csv_rows(f"{scratch}/plain")]


def test_a_renamed_column_is_reported(spark, scratch):
    hosts = spark.createDataFrame([], HOSTS).withColumnRenamed("service", "svc")
    hosts.write.parquet(f"{scratch}/hosts.parquet")
    with pytest.raises(SchemaMismatch, match="service"):
        read_table(spark, scratch, "hosts")
