"""Search for benchmark items inside documents by MinHash containment.

Similarity of whole sets says little when a test item of thirty words stands
in a document of thousands, so containment is searched from the item's side.
Items are split into size classes. The items of a class are sketched by their
smallest shingle hashes, as many as the class needs for the guarantee: a
document that lacks so few shingles of an item that it still counts as a match
cannot lack all of the sketch. Documents that hold a sketched shingle are then
compared with the item's full shingle set.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from logframe.llm.common import short_batches

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Items searched for in one pass over the documents; a larger benchmark takes several.
ITEMS_IN_BLOCK = 20_000

_WORD = re.compile(r"\w+")
_MATCHES = "array<struct<item_id: bigint, containment: double>>"


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def shingles_of(text: str | None) -> set[tuple[str, ...]]:
    """The distinct runs of five words, in lower case and without punctuation."""
    words = words_of(text)
    return set(zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False))


def _shingle_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each run of five words, in text order."""
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE_WORDS + 1
    mixed = np.zeros(max(n, 0), np.uint64)
    for i in range(SHINGLE_WORDS if n > 0 else 0):
        mixed = (mixed ^ each[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


class BenchmarkIndex:
    """Sketches of a bounded block of items, by size class."""

    def __init__(self, items: list[Row], min_containment: float):
        self.min_containment = min_containment
        self.shingles = {}
        holders = defaultdict(set)
        for item_id, text in items:
            shingles = shingles_of(text)
            if not shingles:
                continue
            number = len(self.shingles)
            self.shingles[number] = item_id, shingles
            largest = 2 ** math.ceil(math.log2(len(shingles)))
            sketch = np.unique(_shingle_hashes(words_of(text)))[: self._may_lack(largest) + 1]
            for value in sketch.tolist():
                holders[value].add(number)
        self.holders = dict(holders)
        self.values = np.array(sorted(holders), np.uint64)

    def _may_lack(self, size: int) -> int:
        return size - math.ceil(size * self.min_containment - 1e-9)

    def matches(self, text: str | None) -> list[tuple[int, float]]:
        """Items contained in ``text``, by item id."""
        if not len(self.values):
            return []
        words = words_of(text)
        hashes = _shingle_hashes(words)
        if not len(hashes):
            return []
        at = np.minimum(np.searchsorted(self.values, hashes), len(self.values) - 1)
        candidates = {number for value in set(hashes[self.values[at] == hashes].tolist()) for number in self.holders[value]}
        if not candidates:
            return []
        present = set(zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False))
        found = set()
        for number in candidates:
            item_id, wanted = self.shingles[number]
            share = len(wanted & present) / len(wanted)
            if share >= self.min_containment - 1e-9:
                found.add((item_id, share))
        return sorted(found)


def _find(index: BenchmarkIndex, text: Column) -> Column:
    short_batches(SparkSession.active())
    shared = SparkContext.getOrCreate().broadcast(index)

    @pandas_udf(_MATCHES)
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": i, "containment": c} for i, c in shared.value.matches(t)] for t in texts], dtype=object)

    return of_batch(text)


def contained_items(benchmark: DataFrame, text: Column, min_containment: float = MIN_CONTAINMENT) -> Column:
    """Array of ``(item_id, containment)``: the benchmark items found in a text.

    containment is the share of the item's distinct five-word shingles that the
    whole text holds. Words are runs of letters, digits and underscores in
    lower case. Items of fewer than five words, or with a null id or text, are
    never found; a null or short text holds none. Repeated items with equal
    containment are listed once. The benchmark is read in blocks of bounded
    size, each of which is searched for in turn.
    """
    usable = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    found, block = [], []
    for item in usable.toLocalIterator():
        block.append(item)
        if len(block) == ITEMS_IN_BLOCK:
            found.append(_find(BenchmarkIndex(block, min_containment), text))
            block = []
    if block or not found:
        found.append(_find(BenchmarkIndex(block, min_containment), text))
    return found[0] if len(found) == 1 else F.array_distinct(F.flatten(F.array(*found)))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``(doc_id, item_id, containment)`` for each document that holds a benchmark item.

    Further columns are not read. Repeated rows give repeated results.
    """
    items = contained_items(benchmark, F.col("text"), min_containment)
    return docs.select("doc_id", F.explode(items).alias("item")).select("doc_id", "item.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns."""
    return docs.where(F.size(contained_items(benchmark, F.col("text"), min_containment)) == 0)
