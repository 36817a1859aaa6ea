"""Benchmark decontamination: find windows of benchmark words in training documents.

The benchmark's windows of normalised words are few and go to every executor as
a hash set. Documents stream past it: one vectorised pass hashes the window at
every word, a bit table rejects nearly all, and the rest are compared with the
benchmark's own words. A benchmark with more windows than ``BLOCK_WINDOWS`` is
taken in blocks of at most about that many, one pass over the documents each. What a
block found is stored before the next one is built, so the driver and the executors
hold one block at a time, and no window is left out.

Null and empty texts have no words and are clean. Items that repeat count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendalake.llm.text import ALNUM_WORDS, Runs, Words, free_name, texts_of
from vendalake.session import new_run_folder
from vendalake.sources.landing import read_parquet_table

WINDOW_WORDS = 13
#: Windows broadcast at once, about 200 bytes each.
BLOCK_WINDOWS = 200_000
#: A document is contaminated if benchmark windows cover one word in so many.
CONTAMINATED_ONE_IN = 20

_TABLE_BITS = 22
_MATCH = "n_words bigint, ranges array<bigint>, items array<string>"


def _windows_at(words: Words, runs: Runs, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows of ``size`` words that lie in one text, and their hashes."""
    start = np.arange(len(words))
    start = start[start + size <= np.repeat(words.bounds[1:], np.diff(words.bounds))]
    return start, runs.hash(start, start + size)


class WindowSet:
    """Benchmark windows by hash, with their words and the items that hold them."""

    def __init__(self, rows: list[tuple[str, int, list[str]]]):
        self.items: dict[bytes, list[str]] = {}
        by_size: dict[int, list[bytes]] = {}
        for window, size, items in rows:
            self.items[window.encode()] = items
            by_size.setdefault(size, []).append(window.encode())
        self.sizes = {}
        for size, windows in by_size.items():
            words = next(texts_of(pa.array([b"\n".join(windows).decode()]), 1)).words(ALNUM_WORDS)
            start = np.arange(0, len(words), size)
            hashes = np.sort(Runs(words.hashes()).hash(start, start + size))
            bits = np.zeros(1 << _TABLE_BITS, bool)
            bits[hashes >> np.uint64(64 - _TABLE_BITS)] = True
            self.sizes[size] = hashes, bits

    def find(self, words: Words) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, size, items) of every window in the texts."""
        runs = Runs(words.hashes())
        for size, (hashes, bits) in self.sizes.items():
            start, found = _windows_at(words, runs, size)
            near = np.flatnonzero(bits[found >> np.uint64(64 - _TABLE_BITS)])
            near = near[np.isin(found[near], hashes)]
            for i in start[near].tolist():
                if items := self.items.get(words.text(i, i + size)):
                    yield i, size, items


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                      size: int = WINDOW_WORDS) -> DataFrame:
    """(window, size, items): each distinct window of the items; one shorter than a window is a window itself."""

    @F.arrow_udf("array<struct<window:string,size:int>>")
    def cut(column: pa.Array) -> pa.Array:
        out = []
        for texts in texts_of(column):
            words = texts.words(ALNUM_WORDS, lower=True)
            for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
                n = min(size, b - a)
                out.append([{"window": words.text(i, i + n).decode(), "size": n} for i in range(a, b - n + 1)] if n else [])
        return pa.array(out, pa.list_(pa.struct([("window", pa.string()), ("size", pa.int32())])))

    rows = benchmark.where(F.col(item_id).isNotNull()).select(F.col(item_id).cast("string").alias("item"),
                                                              F.explode(cut(F.col(text))).alias("w"))
    return rows.groupBy("w.window", "w.size").agg(F.sort_array(F.collect_set("item")).alias("items"))


def match_windows(documents: DataFrame, text: str, benchmark: DataFrame, name: str = "matches",
                  block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """The documents with a struct column ``name``: n_words, ranges (first word, end, ...) hit, items found."""
    spark = documents.sparkSession
    matches: Column = F.lit(None).cast(f"struct<{_MATCH}>")
    windows = benchmark_windows(benchmark).checkpoint()
    blocks = max(1, -(-windows.count() // block_windows))
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(WindowSet([tuple(row) for row in part.toLocalIterator()]))
        documents = documents.withColumn(name, _matcher(shared)(F.col(text), matches))
        matches = F.col(name)
        if block < blocks - 1:
            folder = new_run_folder(spark, "matches")
            documents.write.parquet(folder)
            shared.unpersist()
            documents = spark.read.parquet(folder)
    return documents


def _matcher(shared):
    @F.arrow_udf(f"struct<{_MATCH}>")
    def match(column: pa.Array, earlier: pa.Array) -> pa.Array:
        n_words, ranges, items = [], [], []
        for texts in texts_of(column):
            words = texts.words(ALNUM_WORDS, lower=True)
            hit = np.zeros(len(words) + 1, np.int64)
            found: dict[int, set[str]] = {}
            for i, size, names in shared.value.find(words):
                hit[i] += 1
                hit[i + size] -= 1
                found.setdefault(int(np.searchsorted(words.bounds, i, "right")) - 1, set()).update(names)
            for d in range(len(texts)):
                before = earlier[texts.first + d].as_py()
                if before and before["items"]:
                    found.setdefault(d, set()).update(before["items"])
                    at = np.array(before["ranges"]) + words.bounds[d]
                    np.add.at(hit, at[::2], 1)
                    np.add.at(hit, at[1::2], -1)
            covered = np.cumsum(hit) > 0
            for d, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                n_words.append(b - a)
                names = sorted(found.get(d, ()))
                items.append(names)
                ranges.append(np.flatnonzero(np.diff(covered[a:b], prepend=False, append=False)).tolist() if names else [])
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(ranges, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
            ["n_words", "ranges", "items"])

    return match.asNondeterministic()


def n_hit(matches: str = "matches") -> Column:
    """Words covered by the ranges of a ``match_windows`` column."""
    return F.aggregate(F.transform(f"{matches}.ranges", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)),
                       F.lit(0).cast("bigint"), lambda total, x: total + x)


def is_contaminated(matches: str = "matches") -> Column:
    return (n_hit(matches) > 0) & (CONTAMINATED_ONE_IN * n_hit(matches) >= F.col(f"{matches}.n_words"))


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, those hit, the items found and whether it counts as contaminated."""
    found = match_windows(documents.select("doc_id", "text"), "text", benchmark)
    return found.select("doc_id", "matches.n_words", n_hit().alias("n_hit"),
                        F.size("matches.items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "matches.items"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"), "matches.ranges")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    name = free_name(documents, "matches")
    return match_windows(documents, "text", benchmark, name).where(~is_contaminated(name)).drop(name)


def run_contamination_report(spark, data_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark beside it."""
    return contamination_report(read_parquet_table(spark, data_dir, "documents"),
                                read_parquet_table(spark, data_dir, "benchmark"))
