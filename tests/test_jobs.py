"""Jobs on the smallest stored tables: outputs that can be stated exactly."""

import datetime as dt

from pyspark.sql import functions as F

from logframe.operators.quality import validate_structured
from logframe.plans import archive, text_jobs
from logframe.sources.schemas import LOG_ARCHIVE


def test_word_report_is_ordered(spark, data_dir, scratch):
    rows = text_jobs.word_report(spark, f"{data_dir}/sf0.001", output=scratch + "/words").collect()
    keys = [(-r["count"], r.word) for r in rows]
    assert keys == sorted(keys) and len(rows) > 100


def test_query_logs_runs_caller_sql(spark, data_dir):
    rows = archive.query_logs(spark, f"{data_dir}/sf0.001", "SELECT COUNT(*) AS n FROM structured_logs WHERE log_level = 'INFO'").collect()
    expected = spark.read.parquet(f"{data_dir}/sf0.001/log_archive.parquet").where("log_level = 'INFO'").count()
    assert rows[0].n == expected


def test_validation_rules(spark):
    t = dt.datetime(2023, 5, 6, 7, 8, 9)
    good = (1, 1, t, "INFO", "ok", 30, 2023, 5, 6, 7, 8, 9, 2)
    rows = [
        good,
        good,  # a copy: two duplicate_key violations
        (2, 1, t, "INFO", "ok", 30, 2023, 5, 6, 7, 8, 0, 2),  # wrong second
        (1, 3, None, "", "abc", 2, 2023, None, None, None, None, None, 3),  # parts without a time, length order
        (None, 4, None, "", "", 0, None, None, None, None, None, None, 5),  # null key, wrong message length
    ]
    logs = spark.createDataFrame(rows, LOG_ARCHIVE)
    files = spark.createDataFrame([(1,)], "file_id BIGINT")
    got = {r.rule: r.violations for r in validate_structured(logs, files).collect()}
    assert got == {"null_key": 1, "duplicate_key": 2, "unknown_file": 2, "time_parts": 2, "message_length": 1, "length_order": 2}


def test_word_counts_sum_to_token_count(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    tokens = text_jobs.clean_tokens(spark, d).count()
    counts = text_jobs.word_counts(spark, d)
    assert counts.agg(F.sum("count")).first()[0] == tokens
    by_level = text_jobs.word_counts_by_level(spark, d).groupBy("word").agg(F.sum("count").alias("c"))
    assert by_level.join(counts, "word").where(F.col("c") != F.col("count")).count() == 0
    freq = text_jobs.word_document_frequency(spark, d)
    assert freq.join(counts, "word").where(F.col("entries") > F.col("count")).count() == 0
    drop = text_jobs.word_counts_drop_mode(spark, d).withColumnRenamed("count", "dropped")
    assert drop.join(counts, "word", "left").where(F.col("count").isNull() | (F.col("dropped") > F.col("count"))).count() == 0
