"""Reading a stored structured table, and the first look at it."""

import pytest
from pyspark.sql import functions as F

from logframe.plans import archive
from logframe.sources.schemas import STRUCTURED_COLUMNS
from logframe.sources.tables import SchemaMismatch, read_structured_logs


def test_columns_are_checked_and_others_left_out(spark, data_dir, scratch):
    logs = spark.read.parquet(f"{data_dir}/sf0.001/log_archive.parquet")
    logs.select("line_no", *reversed(STRUCTURED_COLUMNS), "file_id").write.parquet(f"{scratch}/logs")
    got = read_structured_logs(spark, f"{scratch}/logs")
    assert got.columns == STRUCTURED_COLUMNS
    assert sorted(map(str, got.collect())) == sorted(map(str, logs.select(*STRUCTURED_COLUMNS).collect()))
    wrong = {"log_hour": logs.drop("log_hour"), "log_level": logs.withColumnRenamed("log_level", "level"), "log_length": logs.withColumn("log_length", F.col("log_length").cast("long"))}
    for column, table in wrong.items():
        table.limit(1).write.parquet(f"{scratch}/{column}")
        with pytest.raises(SchemaMismatch, match=column):
            read_structured_logs(spark, f"{scratch}/{column}")


def test_preview_shows_the_first_rows_in_order(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/log_archive.parquet").collect()
    got = archive.preview_structured_logs(spark, f"{data_dir}/sf0.001").collect()
    assert got == sorted(rows, key=lambda r: (r.file_id, r.line_no))[:20] and len(got) == 20
