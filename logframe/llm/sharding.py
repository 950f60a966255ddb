"""Division of a collection into shards of equal size by sampled splitters.

Records are ordered by the hash of their group and then by id. Splitters drawn
from a size-weighted sample cut that order into many small ranges, ranges that
turn out too full are cut again, and running sums within and before the ranges
give every record its exact place. Groups stay whole: a large group is put
into the emptiest shard, and only one that is larger than the room there is
spread over several.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from logframe.llm.common import partitions, row_key
from logframe.sources.tables import materialize

#: Ranges for each task, so that tasks get even shares whatever ranges they are dealt.
RANGES_PER_TASK = 8
#: Sampled keys for each range.
SAMPLES_PER_RANGE = 32
#: A range is overfull from so many times the mean size.
OVERFULL = 3.0
#: Groups over this share of a shard are placed one by one; there are few of them.
LARGE_GROUP = 1 / 200

Key = tuple[int, int]
#: Sorts before every second part of a key.
LEAST = -1


def _sample(records: DataFrame, per_byte: Column, seed: int) -> list[Key]:
    """Keys of records drawn with a chance in proportion to their size."""
    chance = (F.xxhash64("grp", "tie", F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1))) / F.lit(float(1 << 52))
    rows = records.where(chance < F.col("size") * per_byte).select("grp", "tie").collect()
    return sorted((r.grp, r.tie) for r in rows)


def _range_of(splitters: list[Key], grp: Column, tie: Column) -> Column:
    """The number of the range of a key: how many splitters are not above it."""
    groups, ties = (np.array([s[i] for s in splitters], np.int64) for i in (0, 1))

    @pandas_udf("int")
    def of_batch(g: pd.Series, t: pd.Series) -> pd.Series:
        g, t = g.to_numpy(), t.to_numpy()
        low, high = np.searchsorted(groups, g), np.searchsorted(groups, g, side="right")
        # Splitters inside one group are told apart by their second part.
        for start in np.unique(low[low < high]):
            rows = (low == start) & (low < high)
            end = high[rows][0]
            low[rows] += np.searchsorted(ties[start:end], t[rows], side="right")
        return pd.Series(low.astype(np.int32))

    return of_batch(grp, tie)


def _splitters(records: DataFrame, total: int, ranges: int, large: set[int]) -> list[Key]:
    """Quantiles of a size-weighted sample; overfull ranges are cut again until none is left.

    Only a large group may be cut inside; other splitters stand at the start of a group.
    """

    def at_start(keys: list[Key]) -> set[Key]:
        return {(g, t if g in large else LEAST) for g, t in keys}

    rate = F.lit(ranges * SAMPLES_PER_RANGE / total)
    keys = _sample(records, rate, 0)
    chosen = sorted(at_start(keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]))
    for seed in range(1, 10):
        placed = records.withColumn("range", _range_of(chosen, F.col("grp"), F.col("tie")))
        full = placed.groupBy("range").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > OVERFULL * total / ranges)
        overfull = [r.range for r in full.select("range").collect()]
        inside = _sample(placed.where(F.col("range").isin(overfull)), rate, seed) if overfull else []
        finer = sorted({*chosen, *at_start(inside[SAMPLES_PER_RANGE // 2 :: SAMPLES_PER_RANGE])})
        if finer == chosen:
            break
        chosen = finer
    return chosen


def _place_large(sizes: dict[int, int], room: list[float]) -> dict[int, int]:
    """Put each group that fits into the emptiest shard, largest first, taking up its room."""
    placed = {}
    for group, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        shard = max(range(len(room)), key=lambda i: (room[i], -i))
        if size <= room[shard]:
            placed[group] = shard
            room[shard] -= size
    return placed


def shards_of_equal_size(docs: DataFrame, shards: int, group: Column, tie: Column, size: Column) -> DataFrame:
    """``docs`` with ``shard`` and ``slot`` added, the slots of a shard running from 0 without a gap.

    ``size`` is each record's size, at least 1. Records with equal values of
    ``group`` share a shard unless the group is larger than any shard's room.
    ``tie`` orders the records of a group. Every column of ``docs`` is carried
    through the shuffle, so pass only those that are needed; columns named
    like the ones used here (grp, tie, size, range, shard, slot) are replaced.
    An empty table gives an empty result; repeated rows get slots of their own.
    """
    spark = docs.sparkSession
    positive = F.lit((1 << 62) - 1)
    keys = {"grp": row_key(group).bitwiseAND(positive), "tie": row_key(tie).bitwiseAND(positive), "size": size.cast("long")}
    records = materialize(docs.withColumns(keys), "shards")
    total = records.agg(F.sum("size")).first()[0] or 1
    groups = records.groupBy("grp").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > total * LARGE_GROUP / shards)
    large = {r.grp: r.bytes for r in groups.collect()}
    room = [total / shards] * shards
    whole = _place_large(large, room)
    ranges = _splitters(records, total, RANGES_PER_TASK * partitions(spark), set(large))

    fixed = spark.createDataFrame(list(whole.items()) or [(-1, 0)], "grp long, fixed int")
    ranged = records.withColumn("range", _range_of(ranges, F.col("grp"), F.col("tie"))).join(F.broadcast(fixed), "grp", "left")
    # Records without a fixed shard fill the room that is left, in key order.
    flowing = F.when(F.col("fixed").isNull(), F.col("size")).otherwise(0)
    filled = {r.range: r.bytes for r in ranged.groupBy("range").agg(F.sum(flowing).alias("bytes")).collect()}
    starts, before = [], 0
    for number in sorted(filled):
        starts.append((number, before))
        before += filled[number]
    ranged = ranged.join(F.broadcast(spark.createDataFrame(starts or [(0, 0)], "range int, start long")), "range")

    by_range = Window.partitionBy("range")
    ahead = F.sum(flowing).over(by_range.orderBy("grp", "tie").rowsBetween(Window.unboundedPreceding, -1))
    ahead_of_group = F.sum(flowing).over(by_range.orderBy("grp").rangeBetween(Window.unboundedPreceding, -1))
    spread = F.col("grp").isin([g for g in large if g not in whole])
    offset = F.col("start") + F.coalesce(F.when(spread, ahead).otherwise(ahead_of_group), F.lit(0))
    ends = F.array(*[F.lit(float(end)) for end in np.cumsum(room)[:-1]]).cast("array<double>")
    shard = F.coalesce("fixed", F.size(F.filter(ends, lambda end: end <= F.col("offset"))))
    rank = F.row_number().over(Window.partitionBy("range", "shard").orderBy("grp", "tie"))
    placed = materialize(ranged.withColumn("offset", offset).withColumn("shard", shard).withColumn("rank", rank), "shards")

    counts = placed.groupBy("shard", "range").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    first = counts.select("shard", "range", F.coalesce(earlier, F.lit(0)).alias("first"))
    slotted = placed.join(F.broadcast(first), ["shard", "range"]).withColumn("slot", F.col("first") + F.col("rank") - 1)
    return slotted.drop("grp", "tie", "range", "fixed", "start", "offset", "rank", "first")
