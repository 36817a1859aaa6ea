"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

Each of a fingerprint's 64 bits is the majority of that bit over the hashes of the
document's word shingles, so similar texts differ in few bits. Fingerprints link if
they differ in at most three.

Cut into two halves, such a pair has one half that differs in at most one bit.
Every half is therefore filed 32 times, each time with another bit deleted: two
halves that differ in at most one bit have a signature in common. Fingerprints that
share a signature meet by equality and are verified bit by bit. Those that share a
signature with more than ``BUCKET`` others are filed again by the other half, cut
and deleted in the same way. They then agree on all but 18 bits, so however many
documents there are, no more than 2 ** 18 can meet, and instead of being compared
in pairs, each looks up all fingerprints within reach. Nothing is left out.

A bucket reports how its members hang together, not its pairs: one link for each
member at most. Equal fingerprints count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendalake.llm.text import BLANK_WORDS, Texts, texts_of
from vendalake.operators.graph import link_components
from vendalake.session import new_run_folder
from vendalake.sources.landing import read_parquet_table

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Fingerprints that differ in so many bits at most are linked. Two halves serve for up to three.
NEAR_BITS = 3
#: Fingerprints with a common signature that are compared in pairs.
BUCKET = 1000


def simhashes(texts: Texts, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One fingerprint per text; 0 for texts without words."""
    words = texts.words(BLANK_WORDS, lower=True)
    count = np.diff(words.bounds)
    found = np.zeros(len(texts), np.uint64)
    if not len(words):
        return found
    # All words, each followed by one blank: a shingle is a stretch of that.
    length = words.end - words.start
    place = np.cumsum(length + 1) - length - 1
    joined = np.full(place[-1] + length[-1] + 1, 32, np.uint8)
    inside = np.repeat(np.arange(len(words)), length)
    step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    joined[place[inside] + step] = words.data[words.start[inside] + step]

    limit = np.repeat(words.bounds[1:], count)
    first = np.arange(len(words))
    first = first[(first + size <= limit) | (first == np.repeat(words.bounds[:-1], count))]
    last = np.minimum(first + size, limit[first]) - 1
    view, digest = memoryview(joined.tobytes()), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(view[a:b], HASH_SEED) for a, b in zip(place[first].tolist(), (place[last] + length[last]).tolist())),
                         np.uint64, len(first))

    some = np.flatnonzero(count)
    starts = np.searchsorted(first, words.bounds[:-1][some])
    half = np.diff(np.append(starts, len(first))) // 2
    for bit in range(64):
        ones = np.add.reduceat((hashes >> np.uint64(bit) & np.uint64(1)).astype(np.int64), starts)
        found[some] |= (ones > half).astype(np.uint64) << np.uint64(bit)
    return found


def fingerprints(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print) of every document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[texts.first:texts.first + len(texts)],
                                                  pa.array(simhashes(texts, size).view(np.int64))], ["doc_id", "print"])

    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, print bigint")


def _variants(value: Column, bits: int, mark: int) -> list[Column]:
    """The value with each of its bits deleted in turn; ``mark`` and the bit's place tell it from all others."""
    return [value.bitwiseAND(~(1 << bit)).bitwiseOR(mark * bits + bit << bits) for bit in range(bits)]


def _part(value: Column, first: int, bits: int) -> Column:
    return F.shiftrightunsigned(value, first).bitwiseAND((1 << bits) - 1)


def _meeting(filed: DataFrame, key: list[str]) -> DataFrame:
    """The rows of every key that more than one row has, with the number of them.

    Merged, never broadcast: each fingerprint is filed many times, which size estimates leave out.
    """
    return filed.join(filed.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").hint("merge"), key)


def hanging_together(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each position the first one that it is connected to, over links between positions ``a`` and ``b``."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if np.array_equal(label[a], label[b]) and np.array_equal(label[label], label):
            return label


def _pairs(prints: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of near fingerprints within each bucket; rows are sorted by bucket."""
    found, here, step = [], np.arange(len(prints)), 0
    while len(here):
        step += 1
        here = here[here + step < len(prints)]
        here = here[bucket[here] == bucket[here + step]]
        near = here[np.bitwise_count(prints[here] ^ prints[here + step]) <= NEAR_BITS]
        found.append((near, near + step))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (here, here)


def _reachable(prints: np.ndarray) -> np.ndarray:
    """As ``hanging_together``, for one large bucket: each fingerprint is changed in all possible ways and looked up."""
    order = np.argsort(prints)
    prints, label = prints[order], np.arange(len(prints))
    differing = int(np.bitwise_or.reduce(prints ^ prints[0]))
    free = [1 << bit for bit in range(64) if differing >> bit & 1]
    for changed in range(1, NEAR_BITS + 1):
        for bits in combinations(free, changed):
            other = prints ^ np.uint64(sum(bits))
            at = np.minimum(np.searchsorted(prints, other), len(prints) - 1)
            hit = np.flatnonzero((prints[at] == other) & (label != label[at]))
            if len(hit):
                label = hanging_together(len(prints), np.append(np.arange(len(prints)), hit), np.append(label, at[hit]))
    found = np.empty_like(label)
    found[order] = order[label]
    return found


def _links_of_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect what is near within each bucket; rows arrive sorted by bucket."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        prints, key = rows["print"].to_numpy().view(np.uint64), np.stack([rows["key"].to_numpy(), rows["rest"].to_numpy()])
        start = np.append(0, np.flatnonzero((np.diff(key) != 0).any(0)) + 1)
        size = np.diff(np.append(start, len(prints)))
        bucket = np.repeat(np.arange(len(start)), size)
        small = np.flatnonzero((size <= BUCKET)[bucket])
        x, y = _pairs(prints[small], bucket[small])
        label = hanging_together(len(prints), small[x], small[y])
        for a, n in zip(start[size > BUCKET].tolist(), size[size > BUCKET].tolist()):
            label[a:a + n] = a + _reachable(prints[a:a + n])
        far = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(prints[far].view(np.int64)), pa.array(prints[label[far]].view(np.int64))], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < 2 * BUCKET:
            continue
        rows = pa.Table.from_batches(held)
        last = (rows["key"].to_numpy() == rows["key"][-1].as_py()) & (rows["rest"].to_numpy() == rows["rest"][-1].as_py())
        if ready := int(np.argmax(last)):
            yield links(rows[:ready])
            held = rows[ready:].to_batches()
    if held:
        yield links(pa.Table.from_batches(held))


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """(a, b): links that connect all fingerprints connected by pairs that differ in at most three bits."""
    halves = _variants(_part(F.col("print"), 0, 32), 32, 0) + _variants(_part(F.col("print"), 32, 32), 32, 1)
    met = _meeting(prints.select("print", F.explode(F.array(*halves)).alias("key")), ["key"]).checkpoint()
    few = met.where(F.col("n") <= BUCKET).select("key", F.lit(0).cast("bigint").alias("rest"), "print")
    other = F.when(F.shiftrightunsigned("key", 37) == 0, _part(F.col("print"), 32, 32)).otherwise(_part(F.col("print"), 0, 32))
    quarters = _variants(_part(other, 0, 16), 16, 0) + _variants(_part(other, 16, 16), 16, 1)
    many = met.where(F.col("n") > BUCKET).select("key", "print", F.explode(F.array(*quarters)).alias("rest"))
    return (few.union(_meeting(many, ["key", "rest"]).select("key", "rest", "print"))
            .repartition("key", "rest").sortWithinPartitions("key", "rest")
            .mapInArrow(_links_of_buckets, "a bigint, b bigint"))


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    component_id is the smallest doc_id reachable over linked fingerprints. Null and
    empty texts have fingerprint zero and are linked like any other. Rows without a
    doc_id keep their place but name no component. Extra columns are ignored.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "fingerprints")
    fingerprints(documents, size).write.parquet(folder)
    rows = spark.read.parquet(folder)
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    components = link_components(near_fingerprints(prints.select("print")))
    reached = prints.join(components.withColumnRenamed("id", "print"), "print").checkpoint()
    smallest = reached.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = reached.join(smallest, "component").select("print", "component_id")
    named = prints.join(linked, "print", "left").select("print", F.coalesce("component_id", "first").alias("component_id"))
    return rows.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def run_fingerprint_report(spark, data_dir: str) -> DataFrame:
    """Near-duplicates of the whole corpus by fingerprints of three-word shingles."""
    return near_duplicates(read_parquet_table(spark, data_dir, "documents"))
