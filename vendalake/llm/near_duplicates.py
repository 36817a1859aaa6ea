"""Near-duplicate documents by SetSketch registers, with every link confirmed on the full sets.

A document is its set of word shingles. Its sketch holds, for each of
``REGISTERS`` hash functions, the smallest hash of the set on an exponential
scale, cut to one byte. Sketches of parts merge by maximum, and equal registers
grow likelier with the sets' similarity, so bands of registers bring similar sets
together. Equal sets are collapsed first: thousands of copies count as one.

The smallest id in a band's group is its pivot. Two sets that share a band share
its pivot, and the many bands of a family have few pivots, so sets are dealt by
pivot and not by band. Registers and set sizes jointly give the likelihood of each
similarity; a lone pair for which the least similarity is implausible goes no
further. The full sets of every other group meet in a task, which compares them
until each is known to link to another component or not, and reports one link for
each two components that it joins. So no group emits its pairs, and none that
share a band is skipped. A group with more than ``TILE_SHINGLES`` is cut into
blocks, and each two blocks meet in a task.

With 4 registers to a band and 32 bands, a pair at similarity 0.8 shares no band
once in ten million times. Null and empty texts have no shingle and link to none.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendalake.llm.text import BLANK_WORDS, Runs, Texts, free_name, texts_of
from vendalake.operators.graph import link_components
from vendalake.session import new_run_folder
from vendalake.sources.landing import read_parquet_table

SHINGLE_WORDS = 5
#: Least similarity of a link, in percent of the union.
SIMILAR_PERCENT = 80

REGISTERS = 128
BAND_REGISTERS = 4
#: Ratio between neighbouring register values.
BASE = 1.1
#: A pair is dropped if the least similarity is this much less likely (natural log) than the best one.
IMPLAUSIBLE = 12.0
#: Shingles of a group's block that are held in one task.
TILE_SHINGLES = 4_000_000

_rng = np.random.default_rng(20240117)
_FACTORS = _rng.integers(0, 1 << 32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, one text after another, and the bounds of each."""
    words = texts.words(BLANK_WORDS, lower=True)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    runs = Runs(words.hashes())
    count = np.diff(words.bounds)
    limit = np.repeat(words.bounds[1:], count)
    start = np.arange(len(words))
    start = start[(start + size <= limit) | (start == np.repeat(words.bounds[:-1], count))]
    hashes = runs.hash(start, np.minimum(start + size, limit[start]))
    bounds = np.searchsorted(start, words.bounds)
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return np.concatenate(sets), np.append(0, np.cumsum([len(own) for own in sets]))


def sketch(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of registers per non-empty set."""
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(bounds) - 1, REGISTERS), np.float64)
    for i in range(REGISTERS):
        least[:, i] = np.minimum.reduceat(hashes * _FACTORS[i] + _SHIFTS[i], bounds[:-1])
    rate = -np.log1p(-(least + 0.5) / (1 << 32))
    return np.clip(np.floor(1 - np.log(rate) / np.log(BASE)), 0, 255).astype(np.uint8)


def plausible(ours: np.ndarray, theirs: np.ndarray, our_size: np.ndarray, their_size: np.ndarray, percent: int) -> np.ndarray:
    """Whether registers and sizes leave room for a similarity of ``percent``."""
    more, less = (ours > theirs).sum(-1), (ours < theirs).sum(-1)
    u = our_size / (our_size + their_size)

    def likelihood(similarity: float) -> np.ndarray:
        def chance(x: np.ndarray) -> np.ndarray:
            return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
        above, below = chance(u - (1 - u) * similarity), chance(1 - u - u * similarity)
        return (more * np.log(above) + less * np.log(below)
                + (REGISTERS - more - less) * np.log(np.maximum(1 - above - below, 1e-9)))

    best = np.max([likelihood(s) for s in np.linspace(0, percent / 100, 12)], axis=0)
    fits = np.minimum(our_size, their_size) * 100 >= np.maximum(our_size, their_size) * percent
    return fits & (best - likelihood(percent / 100) <= IMPLAUSIBLE)


def _sketches(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, number of shingles, a 128-bit fingerprint of the set, and its registers."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                hashes, bounds = shingle_sets(texts, size)
                count = np.diff(bounds)
                some = np.flatnonzero(count)
                registers = np.full(len(count), None, object)
                prints = np.zeros((2, len(count)), np.int64)
                if len(some):
                    starts = bounds[:-1][some]
                    registers[some] = [row.tobytes() for row in sketch(hashes, np.append(starts, len(hashes)))]
                    prints[0, some] = np.add.reduceat(hashes, starts).view(np.int64)
                    prints[1, some] = np.add.reduceat(hashes * (hashes | np.uint64(1)), starts).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[texts.first:texts.first + len(texts)], pa.array(count), *map(pa.array, prints),
                     pa.array(registers, pa.binary())], ["doc_id", "n_shingles", "print1", "print2", "registers"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_shingles bigint, print1 bigint, print2 bigint, registers binary")


def _plausible_udf(percent: int) -> Column:
    def judge(ours: pa.Array, theirs: pa.Array, our_size: pa.Array, their_size: pa.Array) -> pa.Array:
        ours, theirs = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, REGISTERS) for x in (ours, theirs))
        return pa.array(plausible(ours, theirs, our_size.to_numpy(), their_size.to_numpy(), percent))
    return F.arrow_udf(judge, "boolean")


def joining_links(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that together connect all sets connected by similar pairs."""
    count = len(bounds) - 1
    distinct, codes = np.unique(hashes, return_inverse=True)
    sizes, mark = np.diff(bounds), np.zeros(len(distinct), np.int32)
    component, done, links = np.arange(count), np.zeros(count, bool), []
    while True:
        largest = np.bincount(component).argmax()  # its members meet all others when those have their turn
        todo = np.flatnonzero(~done & (component != largest))
        if not len(todo):
            return links
        for x in todo if links else todo[:1]:
            if component[x] == largest:
                continue
            done[x] = True
            fits = np.minimum(sizes, sizes[x]) * 100 >= np.maximum(sizes, sizes[x]) * percent
            others = np.flatnonzero(fits & ~done & (component != component[x]))
            if not len(others):
                continue
            own = codes[bounds[x]:bounds[x + 1]]
            mark[own] = 1
            size = sizes[others]
            ends = np.cumsum(size)
            both = np.add.reduceat(mark[codes[np.repeat(bounds[others] - ends + size, size) + np.arange(ends[-1])]], ends - size)
            mark[own] = 0
            for y in others[both * 100 >= percent * (size + sizes[x] - both)]:
                if component[y] != component[x]:
                    component[component == component[y]] = component[x]
                    links.append((x, y))


def _links_of_tiles(size: int, percent: int):
    """Joining links of each tile's documents; rows arrive sorted by tile."""

    def links(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        sets, bounds = [], [np.zeros(1, np.int64)]
        for texts in texts_of(rows["text"]):
            hashes, own = shingle_sets(texts, size)
            sets.append(hashes)
            bounds.append(own[1:] + bounds[-1][-1])
        hashes, bounds, ids, tile = np.concatenate(sets), np.concatenate(bounds), rows["id"].to_numpy(), rows["tile"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(tile)) + 1).tolist(), len(tile)]
        found = [(ids[a + x], ids[a + y]) for a, b in zip(cuts, cuts[1:])
                 for x, y in joining_links(hashes[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a], percent)]
        if found:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], ["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if held and batch["tile"][0] == held[-1]["tile"][-1] == batch["tile"][-1]:
                held.append(batch)
                continue
            rows = pa.Table.from_batches([*held, batch])
            ready = int(np.argmax(rows["tile"].to_numpy() == rows["tile"][-1].as_py()))
            if ready:
                yield from links(rows[:ready])
            held = rows[ready:].to_batches()
        if held:
            yield from links(pa.Table.from_batches(held))

    return search


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id): component_id is the smallest doc_id reachable over similar documents.

    doc_id must be a number; rows without one are left out, and rows that share one count as copies.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "sketches")
    _sketches(documents.where("doc_id is not null"), size).write.parquet(folder)
    rows = spark.read.parquet(folder)
    prints = ["print1", "print2", "n_shingles"]
    sets = (rows.where("n_shingles > 0").groupBy(*prints)
            .agg(F.min("doc_id").alias("id"), F.first("registers").alias("registers")).checkpoint())

    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND_REGISTERS - 1)), lambda i: F.concat(
        F.substring("registers", i * BAND_REGISTERS + 1, F.lit(BAND_REGISTERS)), F.encode(F.chr(i + 32), "UTF-8")))
    keyed = sets.select("id", F.explode(bands).alias("band"))
    pivots = keyed.groupBy("band").agg(F.min("id").alias("pivot"), F.count("id").alias("n")).where("n > 1").drop("n")
    members = keyed.join(pivots, "band").select("pivot", "id").distinct().join(sets.select("id", "n_shingles", "registers"), "id")
    members = members.select("pivot", "id", "n_shingles", "registers").checkpoint()
    groups = members.groupBy("pivot").agg(F.count("id").alias("n"), F.sum("n_shingles").alias("shingles")).where("n > 1")
    first = members.where("pivot = id").select("pivot", F.col("n_shingles").alias("size"), F.col("registers").alias("theirs"))
    lone = (members.where("pivot <> id").join(groups.where("n = 2"), "pivot").join(first, "pivot")
            .where(~_plausible_udf(percent)("registers", "theirs", "n_shingles", "size")).select("pivot"))

    blocks = F.ceil(F.col("shingles") / TILE_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    tiles = (members.select("pivot", "id").join(groups.join(lone, "pivot", "left_anti"), "pivot")
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("id", F.xxhash64("pivot", F.least(own, "other"), F.greatest(own, "other")).alias("tile")))
    links = (tiles.join(documents.select(F.col("doc_id").alias("id"), "text"), "id")
             .repartition("tile").sortWithinPartitions("tile")
             .mapInArrow(_links_of_tiles(size, percent), "a bigint, b bigint"))
    components = link_components(links)

    reached = sets.select(*prints, "id").join(components, "id", "left").select(
        *prints, F.coalesce("component", "id").alias("component"))
    return rows.join(reached, prints, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicate_report(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: size of its shingle set, its component, and whether it is the one to keep."""
    return near_duplicates(documents, size).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents without those that are similar, over any number of links, to one with a smaller doc_id."""
    name = free_name(documents, "duplicate")
    copies = near_duplicates(documents).where("doc_id <> component_id").select(F.col("doc_id").alias(name)).distinct()
    return documents.join(copies, F.col("doc_id") == F.col(name), "left_anti")


def run_near_duplicate_report(spark, data_dir: str) -> DataFrame:
    """Near-duplicates of the whole corpus by pairs of neighbouring words."""
    return near_duplicate_report(read_parquet_table(spark, data_dir, "documents"), size=2)
