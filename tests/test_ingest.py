import datetime as dt

from pyspark.sql import functions as F

import pytest

from logframe.operators import ingest, quality
from logframe.sources.schemas import LOG_LINES

T0 = dt.datetime(2023, 1, 1)


def _lines(spark):
    rows = [
        (1, 1, "h", T0, "[2023-01-01 00:00:00] INFO: a"),
        (1, 1, "h", T0 + dt.timedelta(hours=1), "[2023-01-01 00:00:00] INFO: a"),  # redelivered later
        (1, 2, "h", T0, "[2023-01-01 00:00:01] ERROR: b"),
        (1, 2, "h", T0, None),  # equally early copy without text wins
        (2, 1, "g", T0, "no header"),
        (3, 7, None, T0, "[2023-02-30 00:00:00] WARN: bad"),
    ]
    return spark.createDataFrame(rows, LOG_LINES)


def test_first_copies(spark):
    rows = {(r.file_id, r.line_no): r for r in ingest.structure_distinct_lines(_lines(spark)).collect()}
    assert len(rows) == 4
    assert rows[(1, 1)].received_at == T0
    assert rows[(1, 2)].log_message is None


def test_loader_is_idempotent_and_resumes(spark, scratch):
    lines = _lines(spark)
    loader = ingest.IncrementalLoader(spark, scratch + "/t")
    assert len(loader.load_all(lines, max_files=1)) == 3
    first = sorted(loader.table().collect())
    assert loader.load(lines) is None
    # A stop after writing a batch's rows but before its ledger entry leaves
    # rows that no reader sees; the next run loads that file again.
    extra = spark.createDataFrame([(9, 1, "h", T0, "[2023-01-02 00:00:00] INFO: late file")], LOG_LINES)
    orphan = ingest.structure_distinct_lines(extra)
    orphan.write.parquet(scratch + "/t/data/batch=b99999999-orphan")
    assert sorted(loader.table().collect()) == first
    loader.load(lines.unionByName(extra))
    table = loader.table()
    assert table.count() == 5 and table.where("file_id = 9").count() == 1


def test_merge_by_key(spark):
    archive = spark.createDataFrame([(1, 1, "old"), (1, 1, "old"), (5, 5, "keep")], "file_id BIGINT, line_no INT, v STRING")
    updates = spark.createDataFrame([(1, 1, "new"), (2, 2, "add")], "file_id BIGINT, line_no INT, v STRING")
    merged = ingest.merge_by_key(archive, updates)
    assert sorted(merged.collect()) == sorted(ingest.merge_by_key(merged, updates).collect())
    assert sorted((r.file_id, r.v) for r in merged.collect()) == [(1, "new"), (2, "add"), (5, "keep")]


def test_quarantine_reasons_cover_every_row(spark):
    rows = _lines(spark).unionByName(spark.createDataFrame([(4, 1, "h", T0, " \t"), (4, 2, "h", T0, "[2023-01-01 00:00:00] no level")], LOG_LINES))
    bad = {(r.file_id, r.line_no, r.text): r.reason for r in quality.quarantine(rows).collect()}
    assert bad == {
        (1, 2, None): "null_text",
        (4, 1, " \t"): "blank",
        (2, 1, "no header"): "no_timestamp",
        (3, 7, "[2023-02-30 00:00:00] WARN: bad"): "no_timestamp",
        (4, 2, "[2023-01-01 00:00:00] no level"): "no_level",
    }
    assert quality.well_formed(rows).count() + len(bad) == rows.count()


def test_partitioned_write_replaces_only_present_months(spark, scratch):
    rows = ingest.structure_distinct_lines(_lines(spark))
    path = scratch + "/p"
    ingest.write_partitioned(rows, path)
    before = ingest.read_partitioned(spark, path).count()
    jan = ingest.in_date_range(rows, "2023-01-01", "2023-01-31")
    ingest.write_partitioned(jan, path)
    ingest.write_partitioned(jan, path)
    back = ingest.read_partitioned(spark, path)
    assert back.count() == before
    assert back.where(F.col("log_year").isNull()).count() == rows.where(F.col("log_year").isNull()).count()


def test_range_read_prunes_partitions(spark, scratch):
    assert ingest.months_of_range("2023-11-15", "2024-02-01") == [(2023, 11), (2023, 12), (2024, 1), (2024, 2)]
    rows = ingest.structure_distinct_lines(_lines(spark))
    ingest.write_partitioned(rows, scratch + "/p")
    df = ingest.read_range(spark, scratch + "/p", "2023-01-01", "2023-01-31")
    plan = df._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "log_year" in filters and "log_month" in filters
    assert df.count() == ingest.in_date_range(rows, "2023-01-01", "2023-01-31").count() == 1


def _day_rows(spark, days):
    rows = [(i, 1, "h", T0, f"[{day} 00:00:00] INFO: line {i}") for i, day in enumerate(days)]
    return ingest.structure_distinct_lines(spark.createDataFrame(rows, LOG_LINES))


def _days(df):
    return sorted(str(r.log_timestamp.date()) for r in df.where("log_timestamp is not null").collect())


def test_replacing_a_date_range_keeps_all_other_rows(spark, scratch):
    path = scratch + "/p"
    ingest.write_partitioned(_day_rows(spark, ["2023-01-05", "2023-01-20", "2023-02-03", "2023-03-09"]), path)
    for _ in range(2):  # a rerun changes nothing
        ingest.replace_date_range(_day_rows(spark, ["2023-01-20", "2023-01-20", "2023-03-09"]), path, "2023-01-20", "2023-01-20")
        assert _days(ingest.read_partitioned(spark, path)) == ["2023-01-05", "2023-01-20", "2023-01-20", "2023-02-03", "2023-03-09"]


def test_replacing_a_date_range_empties_months_without_source_rows(spark, scratch):
    path = scratch + "/p"
    ingest.write_partitioned(_day_rows(spark, ["2023-01-05", "2023-02-03", "2023-03-09"]), path)
    ingest.replace_date_range(_day_rows(spark, ["2023-03-10"]), path, "2023-02-01", "2023-03-31")
    assert _days(ingest.read_partitioned(spark, path)) == ["2023-01-05", "2023-03-10"]


def test_a_replacement_that_stops_halfway_is_finished_by_the_next(spark, scratch, monkeypatch):
    path = scratch + "/p"
    ingest.write_partitioned(_day_rows(spark, ["2023-01-05", "2023-01-20", "2023-02-03", "2023-02-20"]), path)
    new = _day_rows(spark, ["2023-01-21", "2023-02-01"])

    def lost(staged, *_):
        # As if a month had been deleted and its new files not yet moved there.
        staged.limit(0).drop("log_year", "log_month").write.mode("overwrite").parquet(f"{path}/log_year=2023/log_month=1")
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(ingest, "write_partitioned", lost)
        with pytest.raises(RuntimeError):
            ingest.replace_date_range(new, path, "2023-01-10", "2023-02-10")
    assert _days(ingest.read_partitioned(spark, path)) == ["2023-02-03", "2023-02-20"]
    ingest.replace_date_range(new, path, "2023-01-10", "2023-02-10")
    assert _days(ingest.read_partitioned(spark, path)) == ["2023-01-05", "2023-01-21", "2023-02-01", "2023-02-20"]


def test_a_partly_written_ledger_loses_and_doubles_nothing(spark, scratch):
    lines = _lines(spark)
    loader = ingest.IncrementalLoader(spark, scratch + "/t")
    # Rows of three files, of which the ledger of the stopped load lists one.
    rows = ingest.structure_distinct_lines(lines)
    rows.write.parquet(scratch + "/t/data/batch=b00000000-stopped")
    spark.createDataFrame([(1, 2)], "file_id long, rows long").write.parquet(scratch + "/t/ledger/batch=b00000000-stopped")
    assert {r.file_id for r in loader.table().collect()} == {1}
    loader.load_all(lines)
    assert sorted(map(str, loader.table().collect())) == sorted(map(str, rows.collect()))
