"""What comes before and goes with failures on a host."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logframe.functions import masking
from logframe.operators.joins import bounded_broadcast
from logframe.sources.tables import materialize


def critical_precursors(lines: DataFrame, files: DataFrame, minutes: int = 10) -> DataFrame:
    """``(template, entries, precursors, share, lift)``: message templates whose
    lines are followed by a critical line of their host within ``minutes``.

    Time is cut into periods of that length. A critical line follows soon
    enough if it is later in the same period, so the period's last one decides,
    or if it is in the next period and the first one there is near enough. Two
    times per host and period therefore settle every line, without ordering
    the lines of a busy host.
    """
    span = minutes * 60 * 1_000_000
    timed = lines.where("log_timestamp is not null").join(bounded_broadcast(files.select("file_id", "host_id")), "file_id")
    at, critical = F.unix_micros("log_timestamp"), F.upper("log_level").isin("CRITICAL", "FATAL")
    placed = timed.select("host_id", at.alias("at"), F.floor(at / F.lit(span)).alias("period"), F.coalesce(critical, F.lit(False)).alias("critical"), "log_message")

    ends = placed.where("critical").groupBy("host_id", "period").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    own = ends.select("host_id", "period", "last", F.lit(None).cast("long").alias("next"))
    following = ends.select("host_id", (F.col("period") - 1).alias("period"), F.lit(None).cast("long"), F.col("first"))
    known = own.union(following).groupBy("host_id", "period").agg(F.max("last").alias("last"), F.min("next").alias("next"))

    followed = F.coalesce(F.col("last") > F.col("at"), F.lit(False)) | F.coalesce(F.col("next") <= F.col("at") + span, F.lit(False))
    ordinary = placed.where("not critical").join(known, ["host_id", "period"], "left").select(masking.template("log_message").alias("template"), followed.alias("followed"))
    counts = materialize(ordinary.groupBy("template").agg(F.count("*").alias("entries"), F.count_if("followed").alias("precursors")), "precursors")
    totals = counts.agg(F.sum("precursors").alias("p"), F.sum("entries").alias("n")).first()
    share = F.col("precursors") / F.col("entries")
    overall = (totals.p or 0) / (totals.n or 1) or 1.0
    return counts.where("precursors > 0").select("template", "entries", "precursors", share.alias("share"), (share / F.lit(overall)).alias("lift"))
