"""Sharding by a hierarchical weighted hash tree, in built-in functions only.

A document descends from region to rack to shard. At each level it draws one
exponential number per child, by hash of its id and the child's name, at a rate
of the child's weight, and follows the smallest. Children therefore receive
documents in proportion to weight, and a change of weights moves documents only
into subtrees that gained and out of those that lost. Capacity is added as a
subtree of its own (``grow``), so documents move only into the new shard.

Slots number the documents of a shard without gaps. A null id draws like the empty
string; a null text is one byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendalake.llm.ranking import number_within
from vendalake.sources.landing import read_parquet_table

#: Region name -> rack name -> shard number -> weight.
Tree = dict[str, dict[str, dict[int, float]]]

SHARDS = 16
SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2


def shard_tree(shards: int = SHARDS) -> Tree:
    """A tree of equal shards 0 to shards - 1. Those beyond the first ``SHARDS`` are grown one by one."""
    tree: Tree = {}
    for shard in range(min(shards, SHARDS)):
        rack = shard // SHARDS_PER_RACK
        tree.setdefault(f"region{rack // RACKS_PER_REGION}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    for _ in range(SHARDS, shards):
        tree = grow(tree)
    return tree


def grow(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    shard = 1 + max((s for racks in tree.values() for shards in racks.values() for s in shards), default=-1)
    return {**tree, f"grown{shard}": {f"grown{shard}": {shard: weight}}}


def _draw(key: Column, children: dict[str, tuple[float, Column]]) -> Column:
    """The value of the child with the smallest draw."""
    draws = []
    for name, (weight, value) in children.items():
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11).cast("double") + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.log(uniform) / weight).alias("draw"), value.alias("value")))
    return (F.least(*draws) if len(draws) > 1 else draws[0]).getField("value")


def shard_of(key: Column, tree: Tree) -> Column:
    """Shard of a key: one weighted draw at each level of the tree."""
    regions = {}
    for region, racks in tree.items():
        inside = {}
        for rack, shards in racks.items():
            leaf = _draw(key, {f"shard{s}": (w, F.lit(s)) for s, w in shards.items()})
            inside[rack] = sum(shards.values()), leaf
        regions[region] = sum(w for w, _ in inside.values()), _draw(key, inside)
    return _draw(key, regions)


def assign_shards(documents: DataFrame, tree: Tree, doc_id: str = "doc_id") -> DataFrame:
    """The rows given, with ``shard`` and a gapless ``slot`` in it."""
    key = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return number_within(documents.withColumn("shard", shard_of(key, tree)), ["shard"], [doc_id], "slot", documents.count())


def shard_report(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document: size, checksum, its shard and slot, and its shard once there is one more."""
    tree = shard_tree(shards)
    rows = documents.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
                            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    grown = shard_of(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), grow(tree))
    return assign_shards(rows, tree).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                                            grown.alias("grown_shard"))


def run_shard_report(spark, data_dir: str) -> DataFrame:
    """Sixteen shards over every document."""
    return shard_report(read_parquet_table(spark, data_dir, "documents"))
