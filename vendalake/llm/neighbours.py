"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are centred and rotated so that their signs keep as much of them as they
can (iterative quantisation, fitted on a bounded sample). A code is cut into
substrings and each is indexed. Two codes within Hamming distance
``substrings * (radius + 1) - 1`` agree on some substring up to ``radius`` bits,
so probing all substrings at a growing radius finds every code within a growing
distance. Once ``CANDIDATES`` codes are certain, their original vectors are
compared with the query's by cosine in double precision.

Index rows are dealt into shards and queries into blocks of bounded size; each
task searches one shard for one block. Equal vectors are collapsed beforehand
and give back their smallest ids, so a vector that fills a third of the table is
one row. Vectors that are null, zero, of another length than most, or that hold
null or non-finite components take no part.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendalake.sources.landing import read_parquet_table

NEIGHBOURS = 5
BITS = 64
SUBSTRING_BITS = 16
#: Vectors that the rotation is fitted on, at most.
FIT_ROWS = 8192
#: Codes certain to be the nearest, from each shard, whose vectors are compared.
CANDIDATES = 1500
SHARD_ROWS = 50_000
BLOCK_QUERIES = 10_000


class BinaryCoder:
    """Signs of centred, rotated vectors."""

    def __init__(self, sample: np.ndarray, bits: int = BITS, rounds: int = 30):
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        self.centre = unit.mean(0)
        centred = unit - self.centre
        _, _, axes = np.linalg.svd(centred, full_matrices=False)
        rng = np.random.default_rng(5)
        lift = np.zeros((sample.shape[1], bits))
        lift[:, :min(bits, len(axes))] = axes[:bits].T
        points = centred @ lift
        turn = np.linalg.qr(rng.normal(size=(bits, bits)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.sign(points @ turn).T @ points)
            turn = (u @ v).T
        self.projection = lift @ turn

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of 16-bit substrings per vector."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.packbits((unit - self.centre) @ self.projection > 0, axis=1).view(np.uint16)


@lru_cache(maxsize=None)
def _masks(radius: int) -> np.ndarray:
    """All 16-bit numbers with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SUBSTRING_BITS), radius)], np.uint16)


class CodeIndex:
    """A table of rows by value for each substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[rows], np.arange((1 << SUBSTRING_BITS) + 1))
                       for column, rows in zip(codes.T, self.rows)]

    def nearest(self, code: np.ndarray, wanted: int) -> np.ndarray:
        """All rows within the smallest probed distance that holds ``wanted`` rows."""
        if wanted >= len(self.codes):
            return np.arange(len(self.codes))
        seen = np.zeros(len(self.codes), bool)
        for radius in range(SUBSTRING_BITS + 1):
            for rows, starts, value in zip(self.rows, self.starts, code):
                probe = (_masks(radius) ^ value).astype(np.int64)
                a, size = starts[probe], starts[probe + 1] - starts[probe]
                a, size = a[size > 0], size[size > 0]
                at = np.repeat(a - np.cumsum(size) + size, size) + np.arange(size.sum())
                seen[rows[at]] = True
            found = np.flatnonzero(seen)
            distance = np.bitwise_count(self.codes[found] ^ code).sum(1)
            certain = found[distance < len(code) * (radius + 1)]
            if len(certain) >= wanted:
                return certain
        return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                       k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest vectors but itself, ties to the smaller id."""
    def usable(frame: DataFrame) -> DataFrame:
        values = F.col(embedding).cast("array<double>")
        frame = frame.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull()).select(F.col(vec_id).alias("id"), values.alias("v"))
        finite = F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
        return frame.where(finite & F.exists("v", lambda x: x != 0))

    points = usable(vectors)
    common = points.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    points = points.where(F.size("v") == common.n)
    nth = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    points = (points.withColumn("nth", nth).where(F.col("nth") <= k + 1).groupBy("v")
              .agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint())
    asked = usable(queries).where(F.size("v") == common.n)
    shards, blocks = ceil(points.count() / SHARD_ROWS), ceil(asked.count() / BLOCK_QUERIES) or 1
    sample = points.orderBy(F.xxhash64("v")).limit(FIT_ROWS).select("v").toPandas()["v"]
    coder = vectors.sparkSession.sparkContext.broadcast(BinaryCoder(np.stack(sample)))

    def search(index: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(index) and len(block):
            data, wanted = np.stack(index["v"]), np.stack(block["v"])
            lookup, ids = CodeIndex(coder.value.codes(data)), index["ids"].to_numpy()
            norms = np.linalg.norm(data, axis=1)
            for query, vector, code in zip(block["id"], wanted, coder.value.codes(wanted)):
                rows = lookup.nearest(code, CANDIDATES)
                scores = data[rows] @ vector / (norms[rows] * np.linalg.norm(vector))
                least = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf
                best = [(-score, i) for row, score in zip(rows, scores) if score >= least for i in ids[row] if i != query]
                out += [(query, i, -score) for score, i in sorted(best)[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    def deal(frame: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return (frame.withColumn(own, F.pmod(F.xxhash64("v", *(["id"] if "id" in frame.columns else [])), F.lit(own_count)))
                .withColumn(other, F.explode(F.sequence(*(F.lit(x).cast("bigint") for x in (0, other_count - 1))))))

    key = ["shard", "block"]
    found = (deal(points, "shard", shards, "block", blocks).groupBy(*key)
             .cogroup(deal(asked, "block", blocks, "shard", shards).groupBy(*key))
             .applyInPandas(search, "query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    vectors = read_parquet_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
