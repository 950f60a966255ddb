"""Nearest neighbours by inner product with an inverted multi-index.

Both halves of a vector are quantised separately, so a few centroids a half
divide the vectors into the cells of all centroid pairs. A search visits cells
in order of the summed distance of their two centroids, found with a heap,
until the cells hold enough vectors, and scores those vectors exactly.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from logframe.sources.tables import materialize

#: Vectors the centroids and the search depth are fitted on at most, about.
SAMPLE = 20_000
#: Sampled searches that set the depth, and the share of true neighbours they must reach.
TRIALS = 200
RECALL = 0.97
#: Vectors a cell should hold on average, and the most centroids a half gets.
CELL_SIZE = 64
MAX_CENTROIDS = 512
#: Vectors of one first-half centroid scored in one task; more are dealt to several.
GROUP_SIZE = 8_192
QUERIES_AT_ONCE = 512


def _centroids(x: np.ndarray, k: int) -> np.ndarray:
    """Centroids of k-means, begun from vectors spread over the sample."""
    centres = x[np.random.default_rng(0).permutation(len(x))[:k]].copy()
    for _ in range(12):
        nearest = _nearest(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        counts = np.bincount(nearest, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * x @ centres.T, axis=1)


@dataclass
class MultiIndex:
    """Centroids of both halves, the vectors in each cell, and how many a search must reach."""

    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray
    wanted: float = np.inf

    def cells(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return _nearest(x[:, :half], self.first), _nearest(x[:, half:], self.second)

    def visited(self, query: np.ndarray) -> list[tuple[int, int]]:
        """Cells in ascending order of summed distance until they hold enough vectors.

        The distance of a half is the negative inner product with its centroid.
        """
        half = self.first.shape[1]
        near, far = -self.first @ query[:half], -self.second @ query[half:]
        rows, columns = np.argsort(near, kind="stable").tolist(), np.argsort(far, kind="stable").tolist()
        near, far = near[rows].tolist(), far[columns].tolist()
        heap, reached, found = [(near[0] + far[0], 0, 0)], 0, []
        while heap and reached < self.wanted:
            _, i, j = heapq.heappop(heap)
            cell = rows[i], columns[j]
            if count := self.counts[cell]:
                found.append(cell)
                reached += count
            if j + 1 < len(far):
                heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(near):
                heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))
        return found


def fit(sample: np.ndarray, total: int, k: int) -> MultiIndex:
    """Centroids from a sample, and the search depth at which trial searches in it succeed."""
    half = sample.shape[1] // 2
    size = int(np.clip(round(np.sqrt(total / CELL_SIZE)), 1, min(MAX_CENTROIDS, len(sample))))
    index = MultiIndex(_centroids(sample[:, :half], size), _centroids(sample[:, half:], size), np.zeros((size, size), np.int64))
    a, b = index.cells(sample)
    np.add.at(index.counts, (a, b), 1)
    depths = []
    for row in np.linspace(0, len(sample) - 1, min(TRIALS, len(sample))).astype(int):
        scores = sample @ sample[row]
        scores[row] = -np.inf
        best = np.argsort(-scores, kind="stable")[: min(k, len(sample) - 1)]
        order = index.visited(sample[row])
        before = dict(zip(order, np.cumsum([index.counts[c] for c in order]).tolist(), strict=True))
        depths += [before[a[i], b[i]] for i in best.tolist()]
    share = np.quantile(depths, RECALL) / len(sample) if depths else 1.0
    index.wanted = max(share * total, 2 * k)
    return index


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(vec_id, vector)`` in double precision, one row an id, without the vectors that can't be compared."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    there = table.select(F.col(id_column).alias("vec_id"), vector.alias("vector")).where(finite & F.exists(vector, lambda x: x != 0))
    return there.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _best(queries: pd.DataFrame, entries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best-scored entries of each query among those in the cells it visits."""
    out = []
    if len(queries) and len(entries):
        x, ids, cell = np.stack(entries["vector"]), entries["vec_id"].to_numpy(), entries["second"].to_numpy()
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            part = queries.iloc[start : start + QUERIES_AT_ONCE]
            q, own = np.stack(part["vector"]), part["query_id"].to_numpy()
            visits = np.zeros((len(part), cell.max() + 1), bool)
            for row, cells in enumerate(part["cells"]):
                visits[row, cells[cells <= cell.max()]] = True
            scores = np.where(visits[:, cell] & (own[:, None] != ids), q @ x.T, -np.inf)
            least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            for row, low in enumerate(least.tolist()):
                # Rounding may part equal scores, so near ones are compared again.
                near = np.flatnonzero((scores[row] >= low - 1e-9 * max(1, abs(low)) if np.isfinite(low) else np.isfinite(scores[row])))
                exact = (x[near] * q[row]).sum(axis=1)
                top = np.lexsort((ids[near], -exact))[:k]
                out.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[near[top]], "score": exact[top]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k nearest vectors found for each query.

    ``is_query`` picks the queries by ``vec_id``; every other row is a
    candidate. score is the inner product in double precision, ties go to the
    smaller id, and fewer candidates than k give fewer rows. Vectors that are
    null, zero, of another length than most, or hold null or non-finite
    components take no part; of rows that share an id the smallest vector
    counts. Further columns are not read. The centroids and the search depth
    are fitted on a bounded sample, all vectors are indexed.
    """
    spark = table.sparkSession
    vectors = materialize(usable_vectors(table, id_column, vector_column), "vectors")
    sizes = vectors.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, total = sizes
    vectors = vectors.where(F.size("vector") == length)
    chance = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) / 1_000_003
    sample = vectors.where(chance <= SAMPLE / total).orderBy("vec_id").select("vector").collect()
    index = fit(np.array([r.vector for r in sample or vectors.select("vector").head(1)]), total, k)
    shared = SparkContext.getOrCreate().broadcast(index)

    @pandas_udf("struct<first: int, second: int>")
    def cell(x: pd.Series) -> pd.DataFrame:
        first, second = shared.value.cells(np.stack(x)) if len(x) else ([], [])
        return pd.DataFrame({"first": first, "second": second}).astype("int32")

    placed = materialize(vectors.withColumn("cell", cell("vector")).select("vec_id", "vector", "cell.*"), "vectors")
    filled = placed.groupBy("first", "second").count().collect()
    index.counts = np.zeros_like(index.counts)
    for first, second, count in filled:
        index.counts[first, second] = count
    parts = np.maximum(-(-index.counts.sum(axis=1) // GROUP_SIZE), 1).tolist()
    full = SparkContext.getOrCreate().broadcast(index)

    @pandas_udf("array<struct<first: int, cells: array<int>>>")
    def visits(x: pd.Series) -> pd.Series:
        out = []
        for query in x:
            cells: dict[int, list[int]] = {}
            for first, second in full.value.visited(query):
                cells.setdefault(first, []).append(second)
            out.append([{"first": first, "cells": seconds} for first, seconds in cells.items()])
        return pd.Series(out, dtype=object)

    in_parts = F.array(*map(F.lit, parts))[F.col("first")]
    entries = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), in_parts).cast("int"))
    queries = vectors.where(is_query).select(F.col("vec_id").alias("query_id"), "vector", F.explode(visits("vector")).alias("visit"))
    queries = queries.select("query_id", "vector", "visit.*").withColumn("part", F.explode(F.sequence(F.lit(0), (in_parts - 1).cast("int"))))
    found = queries.groupBy("first", "part").cogroup(entries.groupBy("first", "part")).applyInPandas(lambda q, e: _best(q, e, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
