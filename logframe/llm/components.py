"""Connected components of a link table, as a sequence of Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logframe.sources.tables import materialize


def _with_least_neighbour(links: DataFrame) -> DataFrame:
    """Each link (a, b) with ``low``, the smallest of a and all its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return links.join(least, "a")


def _state(links: DataFrame) -> tuple:
    mark = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), mark).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``, root being the
    smallest node its links reach.

    Large-star and small-star steps alternate: the first hangs a node's larger
    neighbours on its smallest neighbour, the second its smaller ones. Each
    pass works on distinct links, never more than it began with, and the loop
    ends when a pass changes nothing, after a number of passes that grows with
    the logarithm of the node count. Passes are written to the shared
    checkpoint folder, so a lost executor costs a re-read. Links from a node
    to itself and links with a null end are ignored; an empty table gives an
    empty one.
    """
    ends = (F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = materialize(links.where("a <> b").select(*ends).distinct(), "components")
    state = _state(current)
    while state[0]:
        both = current.union(current.select("b", "a"))
        large = _with_least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        starred = _with_least_neighbour(large.distinct())
        small = starred.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))).alias("link"))
        current = materialize(small.select("link.*").where("a <> b").distinct(), "components")
        before, state = state, _state(current)
        if state == before:
            break
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
