"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def partitions(spark: SparkSession) -> int:
    """How many tasks the session deals shuffled rows to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_key(*columns: Column) -> Column:
    """A 64-bit key of a row's values in which a null differs from every value."""
    return F.xxhash64(*[part for c in columns for part in (c.isNull(), c)])


def remainder_of_four(doc_id: Column) -> Column:
    """crc32 of the id's decimal text modulo 4; remainder 2 is held out of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training; false where the id is null."""
    return F.coalesce(remainder_of_four(doc_id) == 2, F.lit(False))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of rows with about ``size`` bytes each."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    run = np.cumsum(lengths) // size
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(texts)], strict=True):
        yield texts[start:end]
    if not len(texts):
        yield texts


def lowered(texts: pa.Array) -> pa.Array:
    """Texts with A-Z in lower case and nulls empty.

    They are copied first: Arrow's function misreads an array that starts
    within a larger one.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    return pc.ascii_lower(texts.take(pa.array(np.arange(len(texts)))))


def short_batches(spark: SparkSession, rows: int = 2000) -> None:
    """Hand Python workers fewer rows at a time, since whole texts are long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
