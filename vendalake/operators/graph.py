"""Connected components, by alternating large-star and small-star steps.

Each round hangs every node's larger neighbours on its smallest neighbour, then
hangs what is left of each node's smaller neighbours on the smallest of them.
Trees flatten to stars in about log(n) squared rounds at most, and in a handful
in practice, however long the longest chain is. All steps are grouped minimums
and equality joins, so a node with very many neighbours is reduced on the map
side. Each round's links are checkpointed, so plans stay small and a lost
executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("hi"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) of every id linked to another one; component is the smallest id reachable."""
    links = (links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
             .where("hi <> lo").distinct().checkpoint())
    before = _state(links)
    while before[0]:
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = small.union(least.select("hi", "m")).distinct().checkpoint()
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(
        links.select("lo", "lo").distinct())


def connected_components(edges: DataFrame, entity: str = "id", value: str = "value") -> DataFrame:
    """(entity, component, size) of entities linked through shared values; component is the smallest id reachable."""
    e = edges.select(entity, value).where(F.col(entity).isNotNull() & F.col(value).isNotNull()).distinct().checkpoint()
    first = e.groupBy(value).agg(F.min(entity).alias("_first"))
    links = e.join(first, value).select(F.col(entity).alias("a"), F.col("_first").alias("b"))
    found = link_components(links).withColumnRenamed("id", entity)
    labels = (e.select(entity).distinct().join(found, entity, "left")
              .withColumn("component", F.coalesce("component", entity)))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(entity, "component", "size")
