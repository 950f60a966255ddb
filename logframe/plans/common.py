"""Shared set-up of the jobs: session settings and table access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logframe.sources.tables import read_table


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings the jobs rely on.

    - UTC session time zone: log times, calendar parts and days are UTC.
    - Joins whose sides are already hash partitioned on some of the join
      keys keep that partitioning: the key-phrase steps partition tokens by
      message once and join on (message, term) without shuffling again.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    return spark


def table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, name, columns)
