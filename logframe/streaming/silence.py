"""Alerts for hosts that stop sending lines, raised while they are still silent.

The stream's time is the latest arrival of any host's line. Each micro-batch
leaves one row per host behind: its last line and whether its silence has been
reported. The next batch starts from those rows, so alerts depend neither on how
the stream is cut into batches nor on restarts: a batch that runs again reads
the same rows and replaces its own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logframe.operators.joins import bounded_broadcast
from logframe.sources.tables import materialize

HOSTS_SCHEMA = "host_id LONG, last_received TIMESTAMP, reported BOOLEAN"


def silences(lines: DataFrame, files: DataFrame, known: DataFrame, hours: int = 24) -> tuple[DataFrame, DataFrame]:
    """New alerts ``(host_id, last_received, alert_at)``, and the hosts as known after ``lines``.

    ``known (host_id, last_received, reported)`` comes from the lines before. Its
    row without a host, like lines of unknown files, only tells the time. A
    host is silent once more than ``hours`` have passed since its last line.
    """
    limit = F.expr(f"INTERVAL {hours} HOURS")
    placed = lines.select("file_id", "received_at").join(bounded_broadcast(files.select("file_id", "host_id")), "file_id", "left")
    # A busy host comes down to two times an hour, between which nothing is missed.
    hourly = placed.groupBy("host_id", F.date_trunc("hour", "received_at").alias("hour")).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    before = known.select("host_id", F.col("last_received").alias("first"), F.col("last_received").alias("last"), "reported")
    spans = materialize(before.unionByName(hourly.select("host_id", "first", "last", F.lit(False).alias("reported"))), "silences")
    now = F.lit(spans.agg(F.max("last")).first()[0] or dt.datetime(1970, 1, 1))

    following = F.lead("first").over(Window.partitionBy("host_id").orderBy("first", "last", F.desc("reported")))
    followed = spans.where("host_id is not null").withColumn("until", F.coalesce(following, now))
    silent = followed.where(~F.col("reported") & (F.col("until") > F.col("last") + limit))
    alerts = silent.select("host_id", F.col("last").alias("last_received"), (F.col("last") + limit).alias("alert_at"))
    latest = spans.groupBy("host_id").agg(F.max("last").alias("last_received"))
    return alerts, latest.withColumn("reported", F.col("host_id").isNotNull() & (now > F.col("last_received") + limit))


def start_silence_alerts(lines: DataFrame, files: DataFrame, path: str, checkpoint: str, hours: int = 24, available_now: bool = True):
    """Write the alerts of a stream of raw lines to ``<path>/alerts``, batch by batch."""

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        known = spark.read.schema(HOSTS_SCHEMA).parquet(f"{path}/hosts/epoch={epoch - 1}") if epoch else spark.createDataFrame([], HOSTS_SCHEMA)
        alerts, hosts = silences(batch, files, known, hours)
        hosts.write.mode("overwrite").parquet(f"{path}/hosts/epoch={epoch}")
        alerts.write.mode("overwrite").parquet(f"{path}/alerts/epoch={epoch}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.parquet(f"{path}/alerts").select("host_id", "last_received", "alert_at")
