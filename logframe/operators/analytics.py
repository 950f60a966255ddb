"""Operational analytics over structured log lines.

Inputs are the structured distinct lines (``file_id, line_no, received_at,
log_timestamp, log_level, log_message, ...``), optionally with the file
manifest and host inventory. Aggregates combine map-side; dimension tables
are broadcast behind a size check; ordered scans use
:mod:`logframe.operators.sequences` so a hot file or host is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logframe.functions import masking, parsing
from logframe.operators import sequences as seq
from logframe.operators.joins import bounded_broadcast
from logframe.sources.tables import materialize

DAY_SECONDS = 86400


def lag_seconds(received="received_at", logged="log_timestamp"):
    """Collection delay in seconds (double, negative if received earlier)."""
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(logged))) / F.lit(1e6)


def with_host(lines: DataFrame, files: DataFrame, hosts: DataFrame | None = None, host_cols=("host_name",)) -> DataFrame:
    """Attach ``host_id`` from the manifest (and host columns from the
    inventory); unknown files or hosts give NULLs."""
    manifest = bounded_broadcast(files.select("file_id", "host_id"))
    out = lines.join(manifest, "file_id", "left")
    if hosts is not None:
        inventory = bounded_broadcast(hosts.select("host_id", *host_cols))
        out = out.join(inventory, "host_id", "left")
    return out


def level_counts_by_day(lines: DataFrame) -> DataFrame:
    timed = lines.where(F.col("log_timestamp").isNotNull())
    return timed.groupBy(F.to_date("log_timestamp").alias("day"), "log_level").agg(F.count(F.lit(1)).alias("entries"))


def error_rate_by_hour(lines: DataFrame) -> DataFrame:
    timed = lines.where(F.col("log_timestamp").isNotNull())
    agg = timed.groupBy(F.date_trunc("hour", "log_timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(parsing.is_error_class("log_level")).alias("errors"),
    )
    return agg.withColumn("error_rate", F.col("errors") / F.col("entries"))


def level_counts_by_host(lines: DataFrame, files: DataFrame, hosts: DataFrame) -> DataFrame:
    joined = with_host(lines.select("file_id", "log_level"), files, hosts)
    return joined.groupBy("host_id", "host_name", "log_level").agg(F.count(F.lit(1)).alias("entries"))


def error_rate_by_service(lines: DataFrame, files: DataFrame, hosts: DataFrame) -> DataFrame:
    joined = with_host(lines.select("file_id", "log_level"), files, hosts, host_cols=("service",))
    agg = joined.groupBy("service").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(parsing.is_error_class("log_level")).alias("errors"),
    )
    return agg.withColumn("error_rate", F.col("errors") / F.col("entries"))


def service_error_budget(lines: DataFrame, files: DataFrame, hosts: DataFrame, budget_share: float = 0.25) -> DataFrame:
    """Per service and day, error-class lines against a budget of ``budget_share``
    of the day's lines, with how many days each service went over it."""
    timed = lines.where(F.col("log_timestamp").isNotNull()).select("file_id", "log_level", F.to_date("log_timestamp").alias("day"))
    daily = with_host(timed, files, hosts, host_cols=("service",)).groupBy("service", "day").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(parsing.is_error_class("log_level")).alias("errors")
    )
    judged = daily.withColumn("budget", F.col("entries") * F.lit(budget_share)).withColumn("over_budget", F.col("errors") > F.col("budget"))
    return judged.withColumn("days_over_budget", F.count_if("over_budget").over(Window.partitionBy("service")))


def missing_host_days(files: DataFrame, hosts: DataFrame) -> DataFrame:
    """Files shipped by each host on each day it was in service, zero included,
    between the first and the last day on which any file was shipped."""
    shipped = files.select("host_id", F.to_date("shipped_at").alias("day"))
    first, last = shipped.agg(F.min("day"), F.max("day")).first()
    # Only days of the span are listed, however far a host's dates reach beyond it.
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    start, end = F.greatest(F.to_date("added_at"), first), F.least(F.to_date("retired_at"), last)
    # Without files there is no span; greatest and least would pass over its missing ends.
    active = hosts.where(first.isNotNull() & (start <= end)).select("host_id", "host_name", F.explode(F.sequence(start, end)).alias("day"))
    counts = shipped.groupBy("host_id", "day").agg(F.count(F.lit(1)).alias("files"))
    found = active.join(counts, ["host_id", "day"], "left").withColumn("files", F.coalesce("files", F.lit(0)))
    return found.select("host_id", "host_name", "day", "files", (F.col("files") > 0).alias("shipped"))


#: Canonical names of text encodings by their bare lower-case spelling.
ENCODINGS = {
    "utf8": "UTF-8",
    "latin1": "ISO-8859-1",
    "iso88591": "ISO-8859-1",
    "ascii": "US-ASCII",
    "usascii": "US-ASCII",
    "cp1252": "windows-1252",
    "windows1252": "windows-1252",
    "utf16": "UTF-16",
    "utf16le": "UTF-16LE",
    "utf16be": "UTF-16BE",
}


def encoding_normalization(files: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Each declared encoding with its canonical name, its files and their
    distinct lines, and the lines of all spellings of the canonical name."""
    names = F.create_map(*[F.lit(x) for pair in ENCODINGS.items() for x in pair])
    bare = F.lower(F.regexp_replace("encoding", r"(?U)[\s_-]", ""))
    canonical = F.when(F.col("encoding").isNotNull(), F.coalesce(names[bare], F.lit("unknown")))
    per_file = raw_lines.select("file_id", "line_no").distinct().groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    spelled = files.join(per_file, "file_id", "left").groupBy("encoding").agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("n"), F.lit(0)).alias("lines")
    )
    named = spelled.withColumn("canonical", canonical)
    same_name = F.sum("lines").over(Window.partitionBy("canonical"))
    return named.select("encoding", "canonical", "files", "lines", same_name.alias("canonical_lines"))


def top_error_messages(lines: DataFrame, n: int = 20) -> DataFrame:
    errors = lines.where(parsing.is_error_class("log_level"))
    counts = errors.groupBy("log_message").agg(F.count(F.lit(1)).alias("entries"))
    return counts.orderBy(F.desc("entries"), "log_message").limit(n)


def late_arrivals_by_day(lines: DataFrame, late_after_seconds: int = DAY_SECONDS) -> DataFrame:
    timed = lines.where(F.col("log_timestamp").isNotNull())
    late = (lag_seconds() > late_after_seconds).cast("long")
    agg = timed.groupBy(F.to_date("log_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(late).alias("late_lines")
    )
    return agg.withColumn("late_share", F.col("late_lines") / F.col("lines"))


def exact_percentiles(df: DataFrame, group: str, value: str, quantiles: dict, accuracy: int = 1000) -> DataFrame:
    """Nearest-rank percentiles per group: for each ``name: q`` the smallest
    value with at least ``q`` of the group's values at or below it.

    No group is sorted whole, however large. A quantile sketch (rank error at
    most n / ``accuracy``) first brackets each target rank k = ceil(q n)
    between two values; the rows below the bracket are counted (a map-side
    combined aggregate) and only the values inside it are ranked to find the
    exact one: equal values are counted before they are gathered, so at most
    about 4 n / ``accuracy`` rows of a group meet. Groups with a NULL key are
    kept.
    """
    names = list(quantiles)
    slack = 2.0 / accuracy
    probes = []
    for n in names:
        q = quantiles[n]
        probes += [max(q - slack, 0.0), min(q + slack, 1.0)]
    d = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    sketch = d.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", probes, accuracy).alias("_p"))
    bounds = sketch.select(
        "_g",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("_q"),
                        F.greatest(F.ceil(F.round(F.lit(quantiles[n]) * F.col("_n"), 6)), F.lit(1)).alias("_k"),
                        F.col("_p")[2 * i].alias("_lo"),
                        F.col("_p")[2 * i + 1].alias("_hi"),
                    )
                    for i, n in enumerate(names)
                ]
            )
        ).alias("_b"),
    ).select("_g", "_b.*")
    # One bounds row per group and quantile: small, but derived from all the
    # rows, so adaptive execution decides on broadcasting it from its measured
    # size instead of an extra counting pass.
    bounds = bounds.withColumnRenamed("_g", "_bg")
    joined = d.join(bounds, F.col("_g").eqNullSafe(F.col("_bg"))).select("_g", "_q", "_k", "_lo", "_hi", "_v")
    below = joined.groupBy(F.col("_g").alias("_wg"), F.col("_q").alias("_wq")).agg(
        F.sum((F.col("_v") < F.col("_lo")).cast("long")).alias("_below")
    )
    band = joined.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    values = band.groupBy("_g", "_q", "_k", "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = values.withColumn("_rn", F.sum("_c").over(Window.partitionBy("_g", "_q").orderBy("_v")))
    picked = ranked.join(below, F.col("_g").eqNullSafe(F.col("_wg")) & (F.col("_q") == F.col("_wq"))).where(
        F.col("_rn") >= F.col("_k") - F.col("_below")
    ).select("_g", "_q", "_v")
    return picked.groupBy("_g").pivot("_q", names).agg(F.min("_v")).withColumnRenamed("_g", group)


def ingest_lag_by_host(lines: DataFrame) -> DataFrame:
    """Per collector host name: lines, nearest-rank p50 and p95 lag, max lag."""
    timed = materialize(lines.where(F.col("log_timestamp").isNotNull()).select("host", lag_seconds().alias("lag")), "delays")
    basic = timed.groupBy("host").agg(F.count(F.lit(1)).alias("lines"), F.max("lag").alias("max_lag"))
    pct = exact_percentiles(timed, "host", "lag", {"p50_lag": 0.5, "p95_lag": 0.95})
    joined = basic.alias("b").join(pct.alias("p"), F.col("b.host").eqNullSafe(F.col("p.host")), "left")
    return joined.select("b.host", "b.lines", "p.p50_lag", "p.p95_lag", "b.max_lag")


def out_of_order_lines(lines: DataFrame) -> DataFrame:
    """Lines whose timestamp is earlier than that of the nearest preceding
    timestamped line of the same file."""
    timed = lines.where(F.col("log_timestamp").isNotNull()).select("file_id", "line_no", "log_timestamp")
    prev = seq.previous_row(timed, ["file_id"], ["line_no"], ["log_timestamp"], seq.line_bucket())
    return prev.where(F.col("log_timestamp") < F.col("prev_log_timestamp")).select(
        "file_id", "line_no", "log_timestamp", F.col("prev_log_timestamp").alias("prev_timestamp")
    )


def attach_continuation_lines(lines: DataFrame) -> DataFrame:
    """Headers (a timestamp or a level) with the headerless lines below them.

    Input: distinct lines with ``text`` (final CR removed). Each continuation
    belongs to the nearest preceding header of its file; continuations above
    the first header are dropped.
    """
    is_header = F.col("log_timestamp").isNotNull() | (F.coalesce(F.col("log_level"), F.lit("")) != "")
    marked = lines.select(
        "file_id", "line_no", "log_timestamp", "log_level", "text",
        F.when(is_header, F.col("line_no")).alias("_hdr"),
    )
    owned = seq.last_seen(marked, ["file_id"], ["line_no"], "_hdr", seq.line_bucket(), "header_line")
    header = F.struct("log_timestamp", "log_level")
    part = F.struct("line_no", F.coalesce("text", F.lit("")).alias("t"))
    # The header is the first line of its own group.
    entries = owned.where(F.col("header_line").isNotNull()).groupBy("file_id", "header_line").agg(
        F.min_by(header, "line_no").alias("_header"), F.array_sort(F.collect_list(part)).alias("_parts")
    )
    return entries.select(
        "file_id",
        F.col("header_line").alias("line_no"),
        "_header.log_timestamp",
        "_header.log_level",
        (F.size("_parts") - 1).alias("continuation_lines"),
        F.array_join(F.col("_parts.t"), "\n").alias("full_text"),
    )


def level_transition_counts(lines: DataFrame) -> DataFrame:
    """Counts of (level of a line, level of the next present line of its file)."""
    prev = seq.previous_row(lines.select("file_id", "line_no", "log_level"), ["file_id"], ["line_no"], ["log_level", "line_no"], seq.line_bucket())
    pairs = prev.where(F.col("prev_line_no").isNotNull()).groupBy(
        F.col("prev_log_level").alias("from_level"), F.col("log_level").alias("to_level")
    ).agg(F.count(F.lit(1)).alias("transitions"))
    total = F.sum("transitions").over(Window.partitionBy("from_level"))
    return pairs.withColumn("share", F.col("transitions") / total)


def error_lines_by_host(lines: DataFrame, files: DataFrame) -> DataFrame:
    errors = lines.where(F.col("log_timestamp").isNotNull() & parsing.is_error_class("log_level"))
    manifest = bounded_broadcast(files.select("file_id", "host_id"))
    return errors.select("file_id", "line_no", "log_timestamp").join(manifest, "file_id")


def with_run_start(events: DataFrame, key: str, max_gap_seconds: int) -> DataFrame:
    """Add ``run_start``: when the run of events that each event is in began.

    A run holds the events of one ``key``, in time order, that follow each
    other by at most ``max_gap_seconds``.
    """
    order, day = ["log_timestamp", "file_id", "line_no"], seq.day_bucket("log_timestamp")
    prev = seq.previous_row(events, [key], order, ["log_timestamp"], day)
    gap = F.unix_micros("log_timestamp") - F.unix_micros("prev_log_timestamp")
    begins = F.col("prev_log_timestamp").isNull() | (gap > max_gap_seconds * 1_000_000)
    starts = prev.withColumn("_start", F.when(begins, F.col("log_timestamp"))).drop("prev_log_timestamp")
    return seq.last_seen(starts, [key], order, "_start", day, "run_start").drop("_start")


def error_bursts(lines: DataFrame, files: DataFrame, max_gap_seconds: int = 60, min_errors: int = 5) -> DataFrame:
    """Runs of error-class lines per host, each within ``max_gap_seconds`` of
    the previous one; runs of at least ``min_errors`` are reported."""
    owned = with_run_start(error_lines_by_host(lines, files), "host_id", max_gap_seconds)
    bursts = owned.groupBy("host_id", F.col("run_start").alias("burst_start")).agg(
        F.max("log_timestamp").alias("burst_end"), F.count(F.lit(1)).alias("errors")
    )
    return bursts.where(F.col("errors") >= min_errors)


def named_sessions(lines: DataFrame, max_gap_seconds: int, *columns: str) -> DataFrame:
    """Each timed line once for every user it names, with the start of the
    session it belongs to as ``run_start``: lines of a user at most
    ``max_gap_seconds`` apart, on whatever host."""
    named = lines.where(F.col("log_timestamp").isNotNull()).select(
        F.explode(F.array_distinct(masking.named_users("log_message"))).alias("user_id"), "log_timestamp", "file_id", "line_no", *columns
    )
    return with_run_start(named, "user_id", max_gap_seconds)


def user_sessions(lines: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each user named in log messages. A line that names several
    users counts for each of them."""
    return named_sessions(lines, max_gap_seconds, "log_level").groupBy("user_id", F.col("run_start").alias("session_start")).agg(
        F.max("log_timestamp").alias("session_end"), F.count(F.lit(1)).alias("entries"), F.count_if(parsing.is_error_class("log_level")).alias("errors")
    )


def operation_latency(lines: DataFrame, files: DataFrame, hosts: DataFrame) -> DataFrame:
    """Exact percentiles of the milliseconds that messages state, per service
    and message template. A line counts with the first duration it states."""
    stated = masking.first_duration_ms("log_message").alias("ms")
    timed = lines.select("file_id", masking.template("log_message").alias("operation"), stated).where(F.col("ms").isNotNull())
    placed = with_host(timed, files, hosts, host_cols=("service",))
    durations = materialize(placed.select(F.struct("service", "operation").alias("of"), "ms"), "durations")
    basic = durations.groupBy("of").agg(F.count(F.lit(1)).alias("entries"), F.max("ms").alias("max_ms"))
    ranks = exact_percentiles(durations, "of", "ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}).withColumnRenamed("of", "_of")
    both = basic.join(ranks, F.col("of").eqNullSafe(F.col("_of")))
    return both.select("of.service", "of.operation", "entries", "p50_ms", "p95_ms", "p99_ms", "max_ms")


def host_silence_gaps(lines: DataFrame, files: DataFrame, min_hours: float = 24.0) -> DataFrame:
    """Consecutive distinct log times of a host more than ``min_hours`` apart."""
    manifest = bounded_broadcast(files.select("file_id", "host_id"))
    times = lines.where(F.col("log_timestamp").isNotNull()).select("file_id", "log_timestamp").join(manifest, "file_id")
    times = times.select("host_id", "log_timestamp").distinct()
    prev = seq.previous_row(times, ["host_id"], ["log_timestamp"], ["log_timestamp"], seq.day_bucket("log_timestamp"))
    hours = (F.unix_micros("log_timestamp") - F.unix_micros("prev_log_timestamp")) / F.lit(3.6e9)
    return prev.where(hours > min_hours).select(
        "host_id", F.col("prev_log_timestamp").alias("gap_start"), F.col("log_timestamp").alias("gap_end"), hours.alias("gap_hours")
    )


def volume_anomalies(lines: DataFrame, files: DataFrame, history_days: int = 28, sigmas: float = 3.0, min_lines: int = 10) -> DataFrame:
    """Host-days with more than mean + ``sigmas``·sd lines of the host's
    previous ``history_days`` dates (zero-filled), and at least ``min_lines``.

    Daily counts are tiny next to the lines (hosts × days), so the rolling
    window over them is cheap.
    """
    manifest = bounded_broadcast(files.select("file_id", "host_id"))
    timed = lines.where(F.col("log_timestamp").isNotNull()).select("file_id", F.to_date("log_timestamp").alias("day"))
    daily = timed.join(manifest, "file_id").groupBy("host_id", "day").agg(F.count(F.lit(1)).alias("lines"))
    span = daily.groupBy("host_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select("host_id", F.explode(F.sequence("first", "last")).alias("day"))
    filled = calendar.join(daily, ["host_id", "day"], "left").withColumn("lines", F.coalesce("lines", F.lit(0)))
    w = Window.partitionBy("host_id").orderBy("day").rowsBetween(-history_days, -1)
    stats = filled.select(
        "host_id", "day", "lines",
        F.avg("lines").over(w).alias("baseline_mean"),
        F.stddev_pop("lines").over(w).alias("baseline_sd"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    flagged = stats.where(
        (F.col("_n") == history_days)
        & (F.col("lines") > F.col("baseline_mean") + sigmas * F.col("baseline_sd"))
        & (F.col("lines") >= min_lines)
    )
    return flagged.select("host_id", "day", F.col("lines").cast("long").alias("lines"), "baseline_mean", "baseline_sd")


def message_templates(lines: DataFrame) -> DataFrame:
    """Lines per template (digit-holding words masked), first and last seen."""
    msgs = lines.where(F.col("log_message").isNotNull())
    return msgs.groupBy(masking.template("log_message").alias("template")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.min("log_timestamp").alias("first_seen"),
        F.max("log_timestamp").alias("last_seen"),
    )


def new_templates_by_day(templates: DataFrame) -> DataFrame:
    seen = templates.where(F.col("first_seen").isNotNull())
    return seen.groupBy(F.to_date("first_seen").alias("day")).agg(F.count(F.lit(1)).alias("new_templates"))


def file_line_gaps(raw_lines: DataFrame) -> DataFrame:
    """Files whose distinct line numbers leave holes below the largest one."""
    keys = raw_lines.select("file_id", "line_no").distinct()
    agg = keys.groupBy("file_id").agg(
        F.count("line_no").alias("distinct_lines"), F.max("line_no").alias("max_line")
    )
    agg = agg.withColumn("missing", (F.col("max_line") - F.col("distinct_lines")).cast("long"))
    return agg.where(F.col("missing") > 0)


def manifest_reconciliation(files: DataFrame, raw_lines: DataFrame, archive: DataFrame, hosts: DataFrame) -> DataFrame:
    """``(file_id, status)`` for manifest files without lines, line files
    missing from the manifest, and manifest files of unknown hosts."""
    seen = raw_lines.select("file_id").distinct().unionByName(archive.select("file_id").distinct()).distinct()
    listed = files.select("file_id").distinct()
    no_lines = listed.join(seen, "file_id", "left_anti").withColumn("status", F.lit("no_lines"))
    unknown_file = seen.where(F.col("file_id").isNotNull()).join(listed, "file_id", "left_anti").withColumn("status", F.lit("unknown_file"))
    inventory = bounded_broadcast(hosts.select("host_id").distinct())
    unknown_host = files.join(inventory, "host_id", "left_anti").select("file_id").withColumn("status", F.lit("unknown_host"))
    return no_lines.unionByName(unknown_file).unionByName(unknown_host)


def message_key_values(entries: DataFrame) -> DataFrame:
    """``key=value`` pairs of each entry's message, numbered in order."""
    return entries.select(
        "file_id", "line_no", F.posexplode(masking.key_values("log_message")).alias("pair_idx", "kv")
    ).select("file_id", "line_no", F.col("pair_idx").cast("int"), "kv.key", "kv.value")


def host_name_drift(lines: DataFrame, files: DataFrame, hosts: DataFrame) -> DataFrame:
    """How the collector's host name of each line compares with the inventory
    name of the line's host: ``exact``, ``case`` (differs only in case),
    ``short`` (the first label of the inventory name), ``other``, or
    ``missing`` (no collector name). Lines of unknown files or hosts have a
    NULL inventory name and count as ``other`` unless the name is missing."""
    joined = with_host(lines.select("file_id", "host"), files, hosts)
    inv, got = F.col("host_name"), F.col("host")
    match = (
        F.when(got.isNull(), F.lit("missing"))
        .when(got == inv, F.lit("exact"))
        .when(F.lower(got) == F.lower(inv), F.lit("case"))
        .when(F.lower(got) == F.lower(F.substring_index(inv, ".", 1)), F.lit("short"))
        .otherwise(F.lit("other"))
    )
    return joined.groupBy("host_id", "host_name", F.col("host").alias("collector_host"), match.alias("match")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def reshipped_files(raw_lines: DataFrame, archive: DataFrame) -> DataFrame:
    """Files whose archived copy holds fewer distinct lines than were
    collected for them, as when a file is shipped again after archiving."""
    collected = raw_lines.select("file_id", "line_no").distinct().groupBy("file_id").agg(
        F.count(F.lit(1)).alias("collected_lines"), F.max("line_no").alias("collected_max_line")
    )
    archived = archive.select("file_id", "line_no").distinct().groupBy("file_id").agg(
        F.count(F.lit(1)).alias("archived_lines"), F.max("line_no").alias("archived_max_line")
    )
    both = archived.join(collected, "file_id")
    return both.where(F.col("collected_lines") > F.col("archived_lines")).select(
        "file_id", "archived_lines", "collected_lines", "archived_max_line", "collected_max_line"
    )


def lines_outside_host_service(lines: DataFrame, files: DataFrame, hosts: DataFrame) -> DataFrame:
    """Lines logged while their host was not in service: before the host's
    ``added_at`` or after its ``retired_at``; a sign of misattributed or
    replayed logs. One row per host with the counts of each kind."""
    timed = lines.where(F.col("log_timestamp").isNotNull()).select("file_id", "log_timestamp")
    joined = with_host(timed, files, hosts, host_cols=("host_name", "added_at", "retired_at")).where(F.col("added_at").isNotNull())
    before = (F.col("log_timestamp") < F.col("added_at")).cast("long")
    after = F.coalesce(F.col("log_timestamp") > F.col("retired_at"), F.lit(False)).cast("long")
    per_host = joined.groupBy("host_id", "host_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(before).alias("before_added"), F.sum(after).alias("after_retired")
    )
    return per_host.where((F.col("before_added") > 0) | (F.col("after_retired") > 0))
