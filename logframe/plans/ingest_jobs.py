"""Jobs that load raw log lines into structured tables.

Every job that writes takes an optional target folder; by default it writes
to a fresh folder under the session's ``spark.checkpoint.dir``, a location
every executor can reach. Results are returned as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.functions import masking
from logframe.operators import erasure, ingest, quality, shipped
from logframe.operators.structure import structure_logs as structure
from logframe.plans.common import table
from logframe.sources.schemas import LOG_ARCHIVE
from logframe.sources.tables import materialize, work_dir

# Range re-structured by the backfill job when none is given (UTC dates).
BACKFILL_FIRST_DAY = "2023-01-01"
BACKFILL_LAST_DAY = "2023-03-31"

def distinct_lines(spark: SparkSession, tables_dir: str, keep_host: bool = False) -> DataFrame:
    """The structured distinct lines of ``log_lines`` (one per file and line
    number, the earliest-received copy), with ``received_at``."""
    return ingest.structure_distinct_lines(table(spark, tables_dir, "log_lines"), keep_host=keep_host)


def structure_logs(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Structure every raw line (repeats kept) and store the table as Parquet.

    The raw lines are read with their declared schema, the table at
    ``output`` is replaced, and the write is checked row for row.
    """
    raw = table(spark, tables_dir, "log_lines", ["file_id", "line_no", "text"])
    out = output or work_dir(spark, "structure_logs")
    ingest.write_checked(structure(raw, "text", keep=("file_id", "line_no")), out)
    return spark.read.schema(LOG_ARCHIVE).parquet(out)


def ingest_new_files(spark: SparkSession, tables_dir: str, target: str | None = None, max_files: int | None = None) -> DataFrame:
    """Load the lines of every file not loaded yet, batch by batch, and return
    the committed table. Running it again over the same lines adds nothing."""
    loader = ingest.IncrementalLoader(spark, target or work_dir(spark, "ingest_new_files"))
    loader.load_all(table(spark, tables_dir, "log_lines"), max_files=max_files)
    return loader.table()


def upsert_structured_logs(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the structured distinct lines into the archive by key and replace
    the merged table atomically (a new committed version)."""
    archive = table(spark, tables_dir, "log_archive")
    updates = ingest.structure_distinct_lines(table(spark, tables_dir, "log_lines"), keep_received=False)
    versions = ingest.VersionedTable(spark, target or work_dir(spark, "upsert_structured_logs"))
    versions.replace(ingest.merge_by_key(archive, updates))
    return versions.current(LOG_ARCHIVE)


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Split raw lines into structured well-formed rows and a quarantine with
    the reason each line failed; returns the quarantine.

    One pass tags every line; both tables are then written from that single
    tagged table, and together they hold exactly the input rows.
    """
    lines = table(spark, tables_dir, "log_lines")
    base = target or work_dir(spark, "quarantine_malformed_lines")
    tagged_path = f"{base}/tagged"
    total = ingest.write_checked(quality.with_quarantine_reason(lines), tagged_path)
    tagged = spark.read.parquet(tagged_path)
    ok = ingest.write_checked(quality.well_formed(tagged.where(F.col("reason").isNull())), f"{base}/structured")
    bad = ingest.write_checked(quality.quarantine(tagged), f"{base}/quarantine")
    if ok + bad != total:
        raise ingest.WriteCheckFailed(f"{ok} well-formed + {bad} quarantined != {total} input rows")
    return spark.read.parquet(f"{base}/quarantine")


def write_partitioned_structured_logs(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the structured distinct lines partitioned by year and month and
    return the table as read back (its row count is checked)."""
    rows = distinct_lines(spark, tables_dir)
    out = target or work_dir(spark, "partitioned_structured_logs")
    written = ingest.write_partitioned(rows, out)
    back = ingest.read_partitioned(spark, out)
    found = back.count()
    if found != written:
        raise ingest.WriteCheckFailed(f"{out}: wrote {written} rows, found {found}")
    return back


def backfill_date_range(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    first_day: str = BACKFILL_FIRST_DAY,
    last_day: str = BACKFILL_LAST_DAY,
) -> DataFrame:
    """Re-structure the lines logged in ``[first_day, last_day]`` and replace
    just the rows of those dates in the partitioned table; rerunning gives the
    same table.

    Without ``target`` a partitioned table is first built in a fresh folder.
    Returns the range's rows as read back from the table.
    """
    if target is None:
        target = work_dir(spark, "backfill_date_range")
        ingest.write_partitioned(distinct_lines(spark, tables_dir), target)
    ingest.replace_date_range(distinct_lines(spark, tables_dir), target, first_day, last_day)
    return ingest.read_range(spark, target, first_day, last_day)


def redact_personal_data(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """A copy of the raw lines with e-mail and IPv4 addresses masked, written
    as a table and returned as read back."""
    lines = table(spark, tables_dir, "log_lines", ["file_id", "line_no", "received_at", "text"])
    redacted = lines.withColumn("text", masking.redact(F.col("text")))
    out = target or work_dir(spark, "redacted_lines")
    ingest.write_checked(redacted, out)
    return spark.read.parquet(out)


def decode_shipped_files(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Turn the files waiting at the collector into numbered text lines.

    Writes ``lines`` and, for files that can't be decoded, ``rejected`` with the
    reason; returns the lines as read back.
    """
    base = target or work_dir(spark, "decode_shipped_files")
    # Decoded once; both tables are written from that result.
    decoded = materialize(shipped.decode_files(table(spark, tables_dir, "inbox_files")), "decoded-files")
    ingest.write_checked(shipped.file_lines(decoded), f"{base}/lines")
    ingest.write_checked(decoded.where("reason is not null").drop("text"), f"{base}/rejected")
    return spark.read.parquet(f"{base}/lines")


def erase_user_records(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Remove the archived entries that name people who asked for erasure.

    The archive under ``target`` is replaced as a whole once the new one is
    complete; where there is none yet, it starts from ``log_archive``. Before
    that, ``erased`` takes one row per request and run with the number of
    entries that named the person, under the version it was counted in, so a
    run that stops and starts again leaves one account. Another run finds
    nothing to remove.
    """
    target = target or work_dir(spark, "erase_user_records")
    versions = ingest.VersionedTable(spark, f"{target}/archive")
    stored = versions.current(LOG_ARCHIVE)
    archive = table(spark, tables_dir, "log_archive") if stored is None else stored
    counted_in = (versions.versions() or ["initial"])[-1]
    requests = table(spark, tables_dir, "erasure_requests")
    matched = materialize(erasure.people_in_messages(archive, requests), "erasure")
    erasure.erased_per_request(matched, requests).write.mode("overwrite").parquet(f"{target}/erased/counted_in={counted_in}")
    versions.replace(erasure.without_people(archive, matched))
    return versions.current(LOG_ARCHIVE)
