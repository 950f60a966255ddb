"""Loading raw lines into structured Parquet tables, safely and repeatably.

Plain Parquet has no transactions, so the loaders commit through small
ledger tables written with Spark: a batch of rows counts only once its
ledger entry exists, and the ledger entry is written after the rows. A stop
between the two leaves rows that no reader sees; the next run loads those
files again into a new batch. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logframe.operators.deliveries import first_copies
from logframe.operators.joins import bounded_broadcast
from logframe.operators.structure import structured_columns
from logframe.sources.schemas import INGESTED
from logframe.sources.tables import materialize


def structure_distinct_lines(lines: DataFrame, keep_received: bool = True, keep_host: bool = False) -> DataFrame:
    """One structured row per distinct ``(file_id, line_no)``: the chosen copy
    (earliest received, then smallest text with NULL first)."""
    chosen = first_copies(lines, keep_host=keep_host)
    extra = (["received_at"] if keep_received else []) + (["host"] if keep_host else [])
    return chosen.select("file_id", "line_no", *extra, *structured_columns(F.col("text")))


class WriteCheckFailed(RuntimeError):
    """The rows found after a write differ from the rows written."""


def write_checked(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None, options=None, verify=True) -> int:
    """Write ``df`` as Parquet and return the number of rows written.

    The rows are counted while they are written (an observed metric), so this
    costs no second pass over the input. With ``verify`` (for a full
    replacement) the table is read back and must hold exactly that many rows.
    """
    obs = Observation("write")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.parquet(path)
    written = obs.get["rows"]
    if verify:
        found = df.sparkSession.read.parquet(path).count()
        if found != written:
            raise WriteCheckFailed(f"{path}: wrote {written} rows, found {found}")
    return written


LEDGER_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("rows", T.LongType()), T.StructField("batch", T.StringType())]
)
DATA_SCHEMA = T.StructType(INGESTED.fields + [T.StructField("batch", T.StringType())])
VERSIONS_SCHEMA = T.StructType([T.StructField("version", T.StringType())])


class IncrementalLoader:
    """Append the lines of not-yet-loaded files to a structured table.

    Layout under ``target``: ``data/batch=<id>/`` holds the rows of one load,
    ``ledger/batch=<id>/`` lists the files of that load with their row
    counts. A batch is committed when its ledger exists. Files already in the
    ledger are skipped, so reruns add nothing and a restart after a stop
    loads exactly the files that were not committed.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")
        # Appending nothing creates the folders, so later reads with the
        # declared schema always find a (possibly empty) table.
        spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").partitionBy("batch").parquet(self.ledger_path)
        spark.createDataFrame([], DATA_SCHEMA).write.mode("append").partitionBy("batch").parquet(self.data_path)

    @property
    def data_path(self) -> str:
        return f"{self.target}/data"

    @property
    def ledger_path(self) -> str:
        return f"{self.target}/ledger"

    def ledger(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)

    def committed_batches(self) -> list[str]:
        # one short row per load, never per line
        return [r.batch for r in self.ledger().select("batch").distinct().collect()]

    def load(self, lines: DataFrame, max_files: int | None = None) -> str | None:
        """Load the files of ``lines`` that are not in the ledger.

        ``max_files`` bounds one batch (smallest file ids first). Returns the
        new batch id, or None when there was nothing to load.
        """
        loaded = self.ledger().select("file_id").distinct()
        pending = lines.select("file_id").distinct().join(loaded, "file_id", "left_anti")
        if max_files is not None:
            pending = pending.orderBy("file_id").limit(max_files)
        ordinal = len(self.committed_batches())
        batch = f"b{ordinal:08d}-{uuid.uuid4().hex[:12]}"
        # The pending file ids are written once, so the emptiness check, the
        # size check of the broadcast and the load all read that small list
        # instead of scanning the lines again.
        pending = materialize(pending, f"pending-{batch}")
        if pending.limit(1).count() == 0:
            return None
        batch_lines = lines.join(bounded_broadcast(pending), "file_id", "left_semi")
        rows = structure_distinct_lines(batch_lines)
        path = f"{self.data_path}/batch={batch}"
        write_checked(rows, path)
        # The ledger is built from the rows actually written, so it can never
        # list a file whose rows are missing.
        written = self.spark.read.schema(INGESTED).parquet(path)
        ledger_rows = written.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
        ledger_rows.select("file_id", "rows", F.lit(batch).alias("batch")).write.mode("append").partitionBy(
            "batch"
        ).parquet(self.ledger_path)
        return batch

    def load_all(self, lines: DataFrame, max_files: int | None = None) -> list[str]:
        """Load batch after batch until every file is loaded."""
        batches = []
        while True:
            b = self.load(lines, max_files)
            if b is None:
                return batches
            batches.append(b)

    def table(self) -> DataFrame:
        """The committed rows: those of files that the ledger lists for their batch.

        A stop while a ledger is written can leave a part of it. The files it
        misses stay invisible here and are loaded again into a later batch.
        """
        batches = self.committed_batches()
        data = self.spark.read.schema(DATA_SCHEMA).parquet(self.data_path)
        listed = self.ledger().select("batch", "file_id").distinct()
        rows = data.where(F.col("batch").isin(batches)).join(listed, ["batch", "file_id"], "left_semi")
        return rows.select(*INGESTED.fieldNames())


def merge_by_key(archive: DataFrame, updates: DataFrame, key=("file_id", "line_no")) -> DataFrame:
    """Upsert: ``updates`` replace archive rows with the same key and add new
    keys; other archive keys keep one copy of their row.

    Archive copies of a key are identical rows, so a hash ``distinct``
    (combined map-side) keeps one.
    """
    key = list(key)
    kept = archive.join(updates.select(*key), key, "left_anti").distinct()
    return kept.unionByName(updates.select(*archive.columns))


class VersionedTable:
    """A Parquet table replaced atomically by writing whole new versions.

    ``<target>/v=<id>/`` holds a version, ``<target>/_versions`` lists the
    committed ones; readers take the latest committed version, so they see
    either the old table or the new one, never a half-written one.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")
        spark.createDataFrame([], VERSIONS_SCHEMA).write.mode("append").parquet(f"{self.target}/_versions")

    def versions(self) -> list[str]:
        df = self.spark.read.schema(VERSIONS_SCHEMA).parquet(f"{self.target}/_versions")
        return sorted(r.version for r in df.collect())

    def replace(self, df: DataFrame) -> str:
        ordinal = len(self.versions())
        version = f"v{ordinal:08d}-{uuid.uuid4().hex[:12]}"
        write_checked(df, f"{self.target}/v={version}")
        self.spark.createDataFrame([(version,)], "version STRING").write.mode("append").parquet(
            f"{self.target}/_versions"
        )
        return version

    def current(self, schema=None) -> DataFrame | None:
        versions = self.versions()
        if not versions:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.target}/v={versions[-1]}")


def write_partitioned(rows: DataFrame, path: str) -> int:
    """Write rows partitioned by ``log_year`` and ``log_month``, replacing only
    the partitions present in ``rows`` (dynamic partition overwrite).

    NULL years or months land in Spark's default partition for NULL. Rows are
    range partitioned first, so a month is written by few tasks, however many
    there are, and a large month by several.
    """
    order = ("log_year", "log_month", "file_id", "line_no")
    return write_checked(
        rows.repartitionByRange(*order),
        path,
        mode="overwrite",
        partition_by=["log_year", "log_month"],
        options={"partitionOverwriteMode": "dynamic"},
        verify=False,
    )


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_partitioned` in its column order."""
    df = spark.read.parquet(path)
    return df.select(*INGESTED.fieldNames())


def in_date_range(rows: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Rows whose ``log_timestamp`` falls on a UTC date in the range."""
    return rows.where(_is_in_range(first_day, last_day))


def _is_in_range(first_day: str, last_day: str) -> Column:
    return F.to_date("log_timestamp").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))


def _in_months(rows: DataFrame, months: list[tuple[int, int]]) -> DataFrame:
    """Rows of the given (year, month) pairs; filters on the partition columns alone."""
    wanted = F.lit(False)
    for y, m in months:
        wanted = wanted | ((F.col("log_year") == y) & (F.col("log_month") == m))
    return rows.where(wanted)


def months_of_range(first_day: str, last_day: str) -> list[tuple[int, int]]:
    """The (year, month) pairs a date range touches, in order."""
    y, m = int(first_day[:4]), int(first_day[5:7])
    end = (int(last_day[:4]), int(last_day[5:7]))
    months = []
    while (y, m) <= end:
        months.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


STAGED_SCHEMA = "stage STRING, first_day STRING, last_day STRING, finished BOOLEAN"


def _put_in_place(staged: DataFrame, path: str, months: list[tuple[int, int]]) -> None:
    """Make the staged rows the only ones of these months; repeating it changes nothing."""
    write_partitioned(staged, path)
    stored = _in_months(read_partitioned(staged.sparkSession, path), months).select("log_year", "log_month").distinct()
    for year, month in stored.join(staged.select("log_year", "log_month").distinct(), ["log_year", "log_month"], "left_anti").collect():
        emptied = staged.limit(0).drop("log_year", "log_month")
        emptied.write.mode("overwrite").parquet(f"{path}/log_year={year}/log_month={month}")


def finish_replacements(spark: SparkSession, path: str) -> None:
    """Finish replacements that stopped while months of the table were being exchanged."""
    ledger = f"{path}/_replacements/ledger"
    spark.createDataFrame([], STAGED_SCHEMA).write.mode("append").parquet(ledger)
    entries = spark.read.schema(STAGED_SCHEMA).parquet(ledger)
    open_ones = entries.groupBy("stage", "first_day", "last_day").agg(F.max("finished").alias("finished")).where("not finished")
    for stage in open_ones.orderBy("stage").collect():
        staged = spark.read.schema(INGESTED).parquet(stage.stage)
        _put_in_place(staged, path, months_of_range(stage.first_day, stage.last_day))
        _note_replacement(spark, path, (stage.stage, stage.first_day, stage.last_day, True))


def _note_replacement(spark: SparkSession, path: str, entry: tuple[str, str, str, bool]) -> None:
    spark.createDataFrame([entry], STAGED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/_replacements/ledger")


def replace_date_range(rows: DataFrame, path: str, first_day: str, last_day: str) -> None:
    """Make ``rows`` the only ones in a date range of a partitioned table.

    Rows of other dates stay, also those in months that the range covers in
    part. The new months are first written in full beside the table's own and
    noted there; only then are they exchanged. If that stops halfway, the next
    replacement puts the noted months in place before it reads the table, so
    no row outside the range is lost. A month that ends up without rows is
    emptied.
    """
    spark = rows.sparkSession
    finish_replacements(spark, path)
    stored = _in_months(read_partitioned(spark, path), months_of_range(first_day, last_day))
    inside = F.coalesce(_is_in_range(first_day, last_day), F.lit(False))
    fresh = in_date_range(rows, first_day, last_day).select(*INGESTED.fieldNames())
    stage = f"{path}/_replacements/{uuid.uuid4().hex}"
    stored.where(~inside).unionByName(fresh).write.parquet(stage)
    _note_replacement(spark, path, (stage, first_day, last_day, False))
    finish_replacements(spark, path)


def read_range(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    """The rows of a date range from a table written by :func:`write_partitioned`.

    The year and month filter is on the partition columns, so only the
    range's month folders are listed and read.
    """
    stored = _in_months(read_partitioned(spark, path), months_of_range(first_day, last_day))
    return in_date_range(stored, first_day, last_day)

