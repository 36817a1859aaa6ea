"""Substring deduplication: remove passages that an earlier document already has.

A window is ``WINDOW_WORDS`` consecutive words. Every word covered by a window
that also starts in a document with a smaller id is removed; windows are judged
on the input. The search has three steps, each linear in the text:

1. Each window is filed under the smallest hash among the short word runs in it.
   Equal windows agree on it, and neighbouring windows mostly share it, so one
   entry stands for a stretch of windows. Entries of one document only are
   dropped; what remains is text that probably repeats.
2. Stretches are dealt into shards by entry, equal ones once. A shard builds an
   FM-index over its stretches: the Burrows-Wheeler transform of their words in
   a wavelet matrix. All stretches stream through it backwards; each step widens
   the match to the interval of suffixes that share a full window, which gives
   the smallest document id of every window.
3. Documents whose windows have a smaller id elsewhere lose the covered words.

An entry that occurs more than ``HOT_STRETCHES`` times is split into single
windows filed under their own hash, so no shard grows with one common passage.

Null and empty texts have no words. doc_id must be a number; documents without
one keep everything and lend nothing. Rows that share a doc_id must share a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendalake.llm.text import BLANK_WORDS, Runs, texts_of
from vendalake.session import new_run_folder
from vendalake.sources.landing import read_parquet_table

WINDOW_WORDS = 50
ANCHOR_WORDS = 12
HOT_STRETCHES = 100_000
#: Words indexed together; one entry's stretches always are.
SHARD_WORDS = 1_000_000

_STRETCHES = "array<struct<entry:bigint,first:int,windows:int,hot:boolean>>"


class WaveletMatrix:
    """Rank of any symbol in a sequence, from one bit vector per binary digit."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        self.base = np.zeros(alphabet, np.int64)
        every = np.arange(alphabet)
        for digit in range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1):
            bits = (symbols >> digit & 1).astype(bool)
            packed = np.packbits(np.append(bits, np.zeros(128 - len(bits) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))
            self.levels.append((digit, packed, before, len(bits) - int(before[-1])))
            self.base = self._down(self.levels[-1], every, self.base)
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    @staticmethod
    def _down(level: tuple, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        digit, packed, before, zeros = level
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        ones = before[word] + np.bitwise_count(packed[word] & mask)
        return np.where(symbol >> digit & 1, zeros + ones, at - ones)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        start = self.base[symbol]
        for level in self.levels:
            at = self._down(level, symbol, at)
        return at - start


class PassageIndex:
    """FM-index over word sequences, each with an owner; equal windows share an interval of suffixes."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, owners: np.ndarray, window: int):
        count = len(bounds) - 1
        distinct, ids = np.unique(words, return_inverse=True)
        self.alphabet = len(distinct) + count
        sizes = np.diff(bounds)
        text = np.insert(ids + count, bounds[1:], np.arange(count))  # each sequence ends in a symbol of its own
        self.text, self.starts = text, bounds[:-1] + np.arange(count)
        self.sizes = sizes
        total = len(text)
        rank, ranks, step = text.astype(np.int64), {1: text}, 1
        while True:
            ahead = np.append(rank[step:], np.full(min(step, total), -1))[:total] + 1
            key = rank * (total + self.alphabet + 1) + ahead
            suffixes = np.argsort(key, kind="stable")
            new = np.append(0, np.cumsum(np.diff(key[suffixes]) != 0))
            rank = np.empty(total, np.int64)
            rank[suffixes] = new
            step *= 2
            ranks[step] = rank
            if new[-1] == total - 1 and step >= window:
                break
        same = np.ones(total - 1, bool)  # neighbouring suffixes that share a window
        at = 0
        for part in (1 << b for b in range(step.bit_length() - 1, -1, -1) if window >> b & 1):
            shifted = np.append(ranks[part][at:], -1 - np.arange(min(at, total)))
            same &= shifted[suffixes[1:]] == shifted[suffixes[:-1]]
            at += part
        first = np.flatnonzero(np.append(True, ~same))
        self._block = np.cumsum(np.append(True, ~same)) - 1
        self._limits = np.append(first, total)
        self._least = np.minimum.reduceat(np.repeat(owners, sizes + 1)[suffixes], first)
        self._smaller = np.append(0, np.cumsum(np.bincount(text, minlength=self.alphabet)))
        self._transform = WaveletMatrix(text[suffixes - 1], self.alphabet)

    def least_owner(self, window: int) -> np.ndarray:
        """For every window of every sequence, the smallest owner of an equal one."""
        offsets = np.append(0, np.cumsum(self.sizes - window + 1))
        out = np.empty(offsets[-1], np.int64)
        active = np.arange(len(self.sizes))
        low, high = np.zeros(len(active), np.int64), np.full(len(active), len(self.text))
        for depth in range(1, int(self.sizes.max(initial=0)) + 1):
            alive = self.sizes[active] >= depth
            active, low, high = active[alive], low[alive], high[alive]
            at = self.sizes[active] - depth
            symbol = self.text[self.starts[active] + at]
            low = self._smaller[symbol] + self._transform.rank(symbol, low)
            high = self._smaller[symbol] + self._transform.rank(symbol, high)
            if depth >= window:
                block = self._block[low]
                out[offsets[active] + at] = self._least[block]
                low, high = self._limits[block], self._limits[block + 1]
        return out


def _digest(words, first: int, last: int, kept: np.ndarray | None = None) -> str:
    text = words.text(first, last) if kept is None else b" ".join(
        words.data[a:b].tobytes() for a, b in zip(words.start[first:last][kept], words.end[first:last][kept]))
    return hashlib.sha256(text).hexdigest()


def _scan(window: int):
    """Per document: number of words, digest of all of them, and stretches of windows by entry."""
    anchor = min(ANCHOR_WORDS, window)

    def scan(column: pa.Array) -> pa.Array:
        n_words, digests, bounds, parts = [], [], [0], []
        for texts in texts_of(column):
            words = texts.words(BLANK_WORDS)
            limit = np.repeat(words.bounds[1:], np.diff(words.bounds))
            start = np.arange(max(0, len(words) - anchor + 1))
            least = Runs(words.hashes()).hash(start, start + anchor) if len(start) else np.zeros(0, np.uint64)
            width, wanted = 1, window - anchor + 1
            while width < wanted and len(least):
                step = min(width, wanted - width)
                least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
                width += step
            fits = np.flatnonzero(np.arange(len(least)) + window <= limit[:len(least)])
            new = np.ones(len(fits), bool)
            new[1:] = (least[fits[1:]] != least[fits[:-1]]) | (fits[1:] != fits[:-1] + 1)
            first = np.flatnonzero(new)
            first = np.unique(np.concatenate([first, np.arange(0, len(fits), 2 * window)]))  # periodic text
            size = np.diff(np.append(first, len(fits)))
            at = fits[first]
            owner = np.searchsorted(words.bounds, at, "right") - 1
            parts.append((least[at].view(np.int64), at - words.bounds[owner], size))
            bounds += (bounds[-1] + np.searchsorted(at, words.bounds[1:])).tolist()
            for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
                n_words.append(b - a)
                digests.append(_digest(words, a, b))
        entry, first, size = (np.concatenate(x) if parts else np.zeros(0, np.int64) for x in (zip(*parts) if parts else ((),) * 3))
        stretches = pa.StructArray.from_arrays([pa.array(entry), pa.array(first.astype(np.int32)), pa.array(size.astype(np.int32)),
                                                pa.array(np.zeros(len(entry), bool))], ["entry", "first", "windows", "hot"])
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(digests, pa.string()),
                                           pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), stretches)],
                                          ["n_words", "sha256", "stretches"])

    return F.arrow_udf(scan, f"struct<n_words:bigint,sha256:string,stretches:{_STRETCHES}>").asNondeterministic()


def _cut(window: int, with_text: bool):
    """One row per stretch: entry, print of its text, document, first window, number of windows, text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                words = texts.words(BLANK_WORDS)
                lists = batch.column(2)[texts.first:texts.first + len(texts)]
                entry, first, size, hot = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
                owner = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
                split = np.where(hot, size, 1)
                row = np.repeat(np.arange(len(entry)), split)
                at = words.bounds[owner[row]] + first[row] + np.arange(len(row)) - np.repeat(np.cumsum(split) - split, split)
                size = np.where(hot, 1, size)[row]
                fits = at + size + window - 1 <= words.bounds[owner[row] + 1]
                row, at, size = row[fits], at[fits], size[fits]
                if not len(row):
                    continue
                prints = Runs(words.hashes()).hash(at, at + size + window - 1).view(np.int64)
                columns = {"entry": pa.array(np.where(hot[row], prints, entry[row])), "print": pa.array(prints),
                           "doc_id": batch.column(0).take(pa.array(texts.first + owner[row])).cast(pa.int64()),
                           "first": pa.array(at - words.bounds[owner[row]]), "windows": pa.array(size.astype(np.int64))}
                if with_text:
                    columns["text"] = pa.array([words.text(a, b).decode() for a, b in zip(at.tolist(), (at + size + window - 1).tolist())])
                yield pa.RecordBatch.from_pydict(columns)

    return cut


def _search(window: int):
    """Smallest document of every window of the stretches; rows arrive sorted by entry."""

    def index(rows: pa.Table) -> pa.RecordBatch:
        hashes, bounds = [], [0]
        for texts in texts_of(rows["text"]):
            words = texts.words(BLANK_WORDS)
            hashes.append(words.hashes())
            bounds += (bounds[-1] + words.bounds[1:]).tolist()
        bounds = np.array(bounds)
        least = PassageIndex(np.concatenate(hashes), bounds, rows["doc_id"].to_numpy(), window).least_owner(window)
        offsets = np.append(0, np.cumsum(np.diff(bounds) - window + 1))
        return pa.RecordBatch.from_arrays([rows["entry"].combine_chunks(), rows["print"].combine_chunks(),
                                           pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(least))],
                                          ["entry", "print", "least"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += int(batch["windows"].to_numpy().sum()) + window * len(batch)
            if size >= SHARD_WORDS:
                rows = pa.Table.from_batches(held)
                entry = rows["entry"].to_numpy()
                ready = len(entry) - int(np.argmax(entry[::-1] != entry[-1])) if entry[0] != entry[-1] else 0
                if ready:
                    yield index(rows[:ready])
                    held = rows[ready:].to_batches()
                    size = sum(int(x["windows"].to_numpy().sum()) + window * len(x) for x in held)
        if size:
            yield index(pa.Table.from_batches(held))

    return search


def repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, text, n_words, sha256, starts): text and starts only where windows repeat an earlier document."""
    spark = documents.sparkSession
    folder = new_run_folder(spark, "passages")
    scanned = documents.select("doc_id", _scan(window)("text").alias("scan")).select("doc_id", "scan.*")
    scanned.write.parquet(f"{folder}/scanned")
    scanned = spark.read.parquet(f"{folder}/scanned")
    entries = scanned.where("doc_id is not null").select("doc_id", F.explode("stretches").alias("s")).select(
        "doc_id", "s.entry", "s.first", "s.windows")
    common = (entries.groupBy("entry").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
              .where("low < high").select("entry", (F.col("n") > HOT_STRETCHES).alias("hot")))
    marked = entries.join(common, "entry").groupBy("doc_id").agg(
        F.collect_list(F.struct("entry", "first", "windows", "hot")).alias("stretches"))
    documents.select("doc_id", "text").join(marked, "doc_id").write.parquet(f"{folder}/marked")
    marked = spark.read.parquet(f"{folder}/marked")

    schema = "entry bigint, print bigint, doc_id bigint, first bigint, windows bigint"
    stretches = marked.mapInArrow(_cut(window, True), schema + ", text string")
    distinct = stretches.groupBy("entry", "print").agg(F.min("doc_id").alias("doc_id"), F.first("windows").alias("windows"),
                                                       F.first("text").alias("text"))
    least = (distinct.repartition("entry").sortWithinPartitions("entry")
             .mapInArrow(_search(window), "entry bigint, print bigint, least array<bigint>"))
    places = marked.mapInArrow(_cut(window, False), schema)
    starts = F.transform("least", lambda owner, i: F.when(owner < F.col("doc_id"), F.col("first") + i))
    removed = (places.join(least, ["entry", "print"]).select("doc_id", F.array_compact(starts).alias("starts"))
               .where(F.size("starts") > 0).groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts")))
    changed = marked.select("doc_id", "text").distinct().join(removed, "doc_id")
    return scanned.select("doc_id", "n_words", "sha256").join(changed, "doc_id", "left")


def _kept(window: int, column: pa.Array, starts: pa.Array) -> Iterator[tuple]:
    """(words, first, last, kept) of each text."""
    for texts in texts_of(column):
        words = texts.words(BLANK_WORDS)
        for d, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
            at = np.array(starts[texts.first + d].as_py() or [], np.int64)
            change = np.zeros(b - a + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
            yield words, a, b, np.cumsum(change[:-1]) == 0


def passage_report(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: its words, those removed, and a digest of the rest."""

    def judge(column: pa.Array, starts: pa.Array) -> pa.Array:
        rows = [(int((~kept).sum()), _digest(words, a, b, kept)) for words, a, b, kept in _kept(window, column, starts)]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in rows], pa.int64()), pa.array([x for _, x in rows], pa.string())],
                                          ["n_removed", "sha256"])

    found = repeated_passages(documents, window)
    same = found.where("starts is null").select("doc_id", "n_words", F.lit(0).cast("bigint").alias("n_removed"),
                                                F.col("sha256").alias("kept_sha256"))
    cut = (found.where("starts is not null")
           .withColumn("cut", F.arrow_udf(judge, "struct<n_removed:bigint,sha256:string>").asNondeterministic()("text", "starts"))
           .select("doc_id", "n_words", "cut.n_removed", F.col("cut.sha256").alias("kept_sha256")))
    return same.union(cut)


def remove_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, text) of documents that lose words, with the words kept joined by one blank."""

    def rest(column: pa.Array, starts: pa.Array) -> pa.Array:
        return pa.array([b" ".join(words.data[x:y].tobytes() for x, y in zip(words.start[a:b][kept], words.end[a:b][kept])).decode()
                         for words, a, b, kept in _kept(window, column, starts)], pa.string())

    found = repeated_passages(documents, window).where("starts is not null")
    return found.select("doc_id", F.arrow_udf(rest, "string")("text", "starts").alias("text"))


def run_passage_report(spark, data_dir: str) -> DataFrame:
    """Passages of fifty words that repeat across the whole corpus."""
    return passage_report(read_parquet_table(spark, data_dir, "documents"))
