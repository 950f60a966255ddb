"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Fingerprints of 64 bits are linked when at most two bits differ. Seven masks
built from a linear code cover that radius: whichever two bits differ, at
least one mask ignores both, so the two fingerprints meet in that mask's table.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from logframe.llm.common import row_key, short_batches, unused_name
from logframe.llm.components import connected_components
from logframe.sources.tables import materialize

BITS = 64
RADIUS = 2
SEED = 42
#: Shingle hashes whose bits are counted at once, which bounds memory for very long texts.
HASHES_AT_ONCE = 1 << 16


def covering_masks(radius: int = RADIUS, bits: int = BITS) -> list[int]:
    """Masks such that any ``radius`` bit positions are left out by one of them.

    Position i gets a non-zero vector of radius + 1 bits; mask v keeps the
    positions whose vector has an odd overlap with v. ``radius`` vectors span
    less than the whole space, so some v is orthogonal to all of them.
    """
    size = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(bits) if ((1 + i % size) & v).bit_count() % 2) for v in range(1, size + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def text_fingerprint(text: str | None, words_in_shingle: int) -> int:
    """SimHash of one text: a bit is set if it is set in over half the shingle hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < words_in_shingle:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        n = len(words) - words_in_shingle + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_in_shingle)), strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        part = np.fromiter(hashes, np.uint64, min(HASHES_AT_ONCE, n - start))
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words_in_shingle: int) -> Column:
    """SimHash of a text column as a signed long.

    A-Z are lower-cased, words end at ASCII white space and shingles are runs
    of ``words_in_shingle`` words with repeats; a shorter text is one shingle,
    and a null or blank one has fingerprint zero.
    """
    short_batches(SparkSession.active())

    @pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words_in_shingle) for t in texts], dtype="int64")

    return of_batch(text)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` at most two bits apart.

    Members of a table's bucket are matched through the fingerprints one bit
    away from them: two members share such a neighbour exactly if they differ
    in at most two bits. Each neighbour links its members to the smallest
    one, and has at most 65 of them, so a bucket costs time in proportion to
    its size and no list of all its pairs is formed.
    """
    tables = [
        F.struct(F.lit(number).alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("bucket"))
        for number, mask in enumerate(covering_masks())
    ]
    placed = prints.select("fp", F.explode(F.array(*tables)).alias("place")).select("fp", "place.*")
    shared = placed.groupBy("mask", "bucket").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    free = F.array(*[
        F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(BITS) if not mask >> i & 1])
        for mask in covering_masks()
    ])
    near = (
        placed.join(shared, ["mask", "bucket"], "left_semi")
        .select("fp", F.explode(free[F.col("mask")]).alias("flip"))
        .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("neighbour"))
        .distinct()
    )
    least = near.groupBy("neighbour").agg(F.min("fp").alias("low"), F.count("*").alias("n")).where("n > 1")
    return near.join(least, "neighbour").where("fp <> low").select(F.col("fp").alias("a"), F.col("low").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words_in_shingle: int, max_bits: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, fp, root, component_id, row_key)`` for every row of ``docs``.

    Fingerprints at most ``max_bits`` apart are linked; root is the smallest
    fingerprint a chain of links reaches and component_id the smallest id among
    the documents of that component, the row's own included. Null ids don't
    count: a component of null ids alone has a null component_id. row_key
    tells rows with different ids or texts apart. Repeated rows give repeated
    results, an empty table an empty one, and further columns of ``docs`` are
    not read. The masks cover two bits, the only ``max_bits`` accepted.
    """
    if max_bits != RADIUS:
        raise ValueError(f"the covering masks are built for {RADIUS} bits, not {max_bits}")
    doc_id, text = F.col(id_column), F.col(text_column)
    rows = materialize(docs.select(doc_id.alias("doc_id"), fingerprint(text, words_in_shingle).alias("fp"), row_key(doc_id, text).alias("row_key")), "simhash")
    prints = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash")
    roots = connected_components(fingerprint_links(prints)).withColumnRenamed("node", "fp")
    rooted = prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(groups, "root").select("fp", "root", "component_id")
    return rows.join(members, "fp").select("doc_id", "fp", "root", "component_id", "row_key")


def keep_one_per_group(docs: DataFrame, words_in_shingle: int, max_bits: int) -> DataFrame:
    """``docs`` with one row of each group of near duplicates and all its columns.

    The row with the smallest doc_id stays; a null id only where the group has
    no other, and of rows with equal ids the one with the smallest row_key.
    """
    found = near_duplicates(docs, words_in_shingle, max_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    key = unused_name(docs, "row_key")
    kept = found.groupBy("root").agg(F.min(order).alias("first")).select(F.col("first.row_key").alias(key))
    keyed = docs.withColumn(key, row_key(F.col("doc_id"), F.col("text")))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
