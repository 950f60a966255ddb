"""Readers and writers for the Parquet tables of a log warehouse folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logframe.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table does not have the declared layout."""


def check_schema(df: DataFrame, expected: T.StructType, name: str = "table") -> DataFrame:
    """Fail unless ``df`` has every declared column with its type; more columns may follow."""
    got = {f.name: f.dataType for f in df.schema.fields}
    wrong = {f.name: (f.dataType, got.get(f.name)) for f in expected.fields if got.get(f.name) != f.dataType}
    if wrong:
        raise SchemaMismatch(f"{name}: declared and stored types differ: {wrong}")
    return df


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    The stored schema is compared with the declared one, so renamed or retyped
    columns raise :class:`SchemaMismatch` up front.
    ``columns`` narrows the projection so only those columns are scanned.
    """
    expected = schemas.TABLES[name]
    path = f"{folder.rstrip('/')}/{name}.parquet"
    df = check_schema(spark.read.parquet(path), expected, path)
    return df.select(*(columns if columns is not None else expected.fieldNames()))


def read_structured_logs(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """Read a structured log table written by :func:`write_structured_logs`.

    The eleven structured columns are checked before any row is read: a missing,
    renamed or retyped one raises :class:`SchemaMismatch` with its name. They are
    returned in their declared order; further stored columns, such as line keys,
    are left out. ``columns`` prunes the scan (for example to ``["log_message"]``).
    """
    df = check_schema(spark.read.parquet(path), schemas.STRUCTURED, path)
    return df.select(*(columns if columns is not None else schemas.STRUCTURED_COLUMNS))


def write_structured_logs(logs: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write structured logs as Parquet, replacing the table by default."""
    writer = logs.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for the intermediate tables of one run of ``job``.

    It lies under the shared folder the session names in
    ``spark.checkpoint.dir``, so every executor can reach it; a machine-local
    temporary folder would break as soon as tasks move between hosts.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return f"{base.rstrip('/')}/logframe/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read
    it back, cutting its lineage.

    Used where a result feeds several later steps: they all read the written
    table instead of recomputing it, and a lost executor costs a re-read, not
    a recomputation from the sources.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
