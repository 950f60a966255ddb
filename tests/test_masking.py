import time

from pyspark.sql import functions as F
from logframe.operators import analytics as an


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "t STRING").select(expr(F.col("t")).alias("o")).first().o


def test_key_values(spark):
    df = spark.createDataFrame([(1, 1, "a=1, b.c=x;y=2 9z=3 -k=4 e= end=z q=w=v")], "file_id BIGINT, line_no INT, log_message STRING")
    got = [(r.pair_idx, r.key, r.value) for r in an.message_key_values(df).orderBy("pair_idx").collect()]
    assert got == [(0, "a", "1"), (1, "b.c", "x"), (2, "y", "2"), (3, "e", ""), (4, "end", "z"), (5, "q", "w=v")]
