"""Best-fit packing of tokenised documents into sequences of a fixed size.

Documents are tokenised once; from then on only lengths matter, and there are at
most as many of those as a sequence has tokens. The packing is planned on that
histogram, so the plan's cost does not grow with the corpus:

1. Large lengths are cut into groups of equal cardinality and rounded up to the
   largest of their group (linear grouping), which leaves few sizes.
2. A linear program finds how often to use each configuration of those sizes.
   Its columns are generated by a knapsack over the current prices.
3. Actual lengths replace the rounded ones, which only loosens the sequences.
4. Large pieces left over by rounding down the program, and then all small ones,
   go where they fit best, longest first.

The plan says which run of pieces of one length goes to which run of sequences.
Tasks number their pieces of each length as they cut them; shifted by the counts of
earlier tasks, the number tells a piece's place. The filled sequences are stored
with the pieces that each holds, and what is reported of a piece is read back from
there. Their ids are unsigned little-endian numbers, of two bytes each if the
vocabulary allows (``numpy.frombuffer(ids, "<u2")``), else of four.

Null and empty texts are one end token. A document longer than a sequence is cut
into full pieces and a rest; nothing is dropped.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendalake.llm.text import texts_of
from vendalake.llm.tokens import SharedEncoder, tokenizer_path
from vendalake.session import new_run_folder
from vendalake.sources.landing import read_parquet_table

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
#: Lengths of at least this share of a sequence are large.
LARGE_SHARE = 1 / 8
GROUPS = 24

#: Up to so many counts (one for each task and length, about 120 bytes) go to every executor; more are joined by a shuffle.
SHARED_COUNTS = 500_000

_PIECES = "doc_id {id}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, number bigint"


def token_pieces(documents: DataFrame, encoder: SharedEncoder, capacity: int = SEQUENCE_TOKENS,
                 keep_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, its number among the task's of that length and, if wanted, ids."""
    width = encoder.id_bytes

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                flat, offsets = encoder.get().encode(texts)
                wide = np.insert(flat, offsets[1:], END_TOKEN).astype("<u4")
                narrow = wide.astype(f"<u{width}") if keep_ids else wide
                offsets = offsets + np.arange(len(offsets))
                owner, columns, ids = [], ([], [], [], [], []), []
                for d, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    for piece, start in enumerate(range(a, b, capacity)):
                        end = min(start + capacity, b)
                        owner.append(texts.first + d)
                        for column, value in zip(columns, (piece, start - a, end - start, zlib.crc32(wide[start:end]), seen[end - start])):
                            column.append(value)
                        seen[end - start] += 1
                        if keep_ids:
                            ids.append(narrow[start:end].tobytes())
                arrays = [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(columns[0], pa.int32()),
                          *(pa.array(column, pa.int64()) for column in columns[1:4]),
                          pa.array([task] * len(owner), pa.int32()), pa.array(columns[4], pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"]
                if keep_ids:
                    arrays.append(pa.array(ids, pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(arrays, names)

    schema = _PIECES.format(id=documents.schema["doc_id"].dataType.simpleString()) + ", ids binary" * keep_ids
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def _configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations of few sizes and how often to use each, from the rounded-down linear program."""
    k = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(40 * k):
        amounts = np.linalg.solve(basis, counts)
        prices = np.linalg.solve(basis.T, np.ones(k))
        value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for i in np.flatnonzero(prices > 1e-12):  # best value of each fill; sizes may repeat
            size = sizes[i]
            for fill in range(size, capacity + 1, size):
                window = slice(fill, min(fill + size, capacity + 1))
                offer = value[fill - size:window.stop - size] + prices[i]
                better = offer > value[window] + 1e-12
                value[window][better] = offer[better]
                last[window][better] = i
        if value[capacity] <= 1 + 1e-7:
            break
        column, fill = np.zeros(k), capacity
        while fill > 0 and last[fill] >= 0:
            column[last[fill]] += 1
            fill -= sizes[last[fill]]
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, amounts / np.maximum(change, 1e-9), np.inf)
        basis[:, np.argmin(ratio)] = column
    amounts = np.linalg.solve(basis, counts)
    return [(basis[:, j].astype(int), int(amounts[j] + 1e-9)) for j in range(k) if amounts[j] >= 1]


class _Supply:
    """Pieces not placed yet, by length, with the number of the next one."""

    def __init__(self, counts: np.ndarray):
        self.left, self.next = counts.copy(), np.zeros(len(counts), np.int64)

    def take(self, length: int, count: int) -> int:
        first = int(self.next[length])
        self.next[length] += count
        self.left[length] -= count
        return first


def plan_packing(counts: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Places for ``counts[n]`` pieces of n tokens each.

    Rows are (length, first, count, sequence, offset): pieces first to first + count - 1
    of that length go to as many sequences from ``sequence`` on, at ``offset``.
    """
    supply, rows, sequences = _Supply(np.asarray(counts, np.int64)), [], 0
    open_blocks: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of (first sequence, count)

    def release(free: int, first: int, count: int) -> None:
        if free and count:
            open_blocks.setdefault(free, []).append((first, count))

    large = [n for n in range(capacity, max(1, int(capacity * LARGE_SHARE)) - 1, -1) if supply.left[n]]
    if large:
        total = supply.left[large].sum()
        group = np.minimum(np.cumsum(supply.left[large]) - 1, total - 1) * GROUPS // total
        members = [[n for n, g in zip(large, group) if g == own] for own in np.unique(group)]
        sizes = np.array([own[0] for own in members])
        for column, times in _configurations(sizes, np.array([supply.left[own].sum() for own in members]), capacity):
            wanted = [g for g in range(len(members)) for _ in range(column[g])]
            while times:
                chosen, need = [], {}
                for g in wanted:  # the longest of the group that is left
                    n = next((n for n in members[g] if supply.left[n] > need.get(n, 0)), 0)
                    if not n:
                        break
                    need[n] = need.get(n, 0) + 1
                    chosen.append(n)
                if len(chosen) < len(wanted):
                    break
                count = int(min(times, *(supply.left[n] // times_used for n, times_used in need.items())))
                offset = 0
                for n in chosen:
                    rows.append((n, supply.take(n, count), count, sequences, offset))
                    offset += n
                release(capacity - offset, sequences, count)
                sequences += count
                times -= count
    heap = list(open_blocks)
    heapq.heapify(heap)
    free_sizes = np.zeros(capacity + 1, bool)
    free_sizes[heap] = True
    for n in range(capacity, 0, -1):
        while supply.left[n]:
            fits = np.flatnonzero(free_sizes[n:])
            if len(fits):
                free = int(fits[0]) + n
                first, count = open_blocks[free].pop()
                free_sizes[free] = bool(open_blocks[free])
            else:
                free, first, count = capacity, sequences, int(-(-supply.left[n] // (capacity // n)))
                sequences += count
            used = int(min(count, supply.left[n]))
            rows.append((n, supply.take(n, used), used, first, capacity - free))
            for rest, at, size in ((free, first + used, count - used), (free - n, first, used)):
                release(rest, at, size)
                free_sizes[rest] = bool(open_blocks.get(rest))
    return np.array(rows, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces with sequence_id and offset. Pass a stored table: it is read several times."""
    spark = pieces.sparkSession
    sizes = pieces.groupBy("task", "length").count().checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most one row per length
        counts[row.length] = row.n
    runs = spark.createDataFrame(plan_packing(counts, capacity).tolist(),
                                 "length bigint, first bigint, count bigint, sequence bigint, offset bigint")
    runs = runs.groupBy("length").agg(F.collect_list(F.struct("first", "sequence", "offset")).alias("runs"))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    if sizes.count() <= SHARED_COUNTS:
        before = F.broadcast(before)
    number = F.col("number") + F.col("before")
    placed = pieces.join(before, ["task", "length"]).join(F.broadcast(runs), "length").withColumn("number", number)
    run = F.array_max(F.filter("runs", lambda own: own["first"] <= F.col("number")))
    placed = placed.withColumn("run", run).withColumn("sequence_id", F.col("run.sequence") + F.col("number") - F.col("run.first"))
    return placed.withColumn("offset", F.col("run.offset")).select(
        *(name for name in pieces.columns if name not in ("task", "number")), "sequence_id", "offset")


def _pack(documents: DataFrame, encoder: SharedEncoder, capacity: int, keep_ids: bool) -> DataFrame:
    folder = new_run_folder(documents.sparkSession, "pieces")
    token_pieces(documents, encoder, capacity, keep_ids).write.parquet(folder, compression="zstd")
    return pack(documents.sparkSession.read.parquet(folder), capacity)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Tokenise and pack whole documents; one row per piece."""
    return _pack(documents, SharedEncoder(documents.sparkSession, tokenizer), capacity, keep_ids)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids, pieces): the packed sequences themselves, from pieces packed with their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "start", "ids")))  # at most ``capacity`` tokens
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", joined.alias("ids"), F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"))


def pieces_of(filled: DataFrame, width: int) -> DataFrame:
    """One row per piece of stored sequences: its place, and the checksum of the ids found there, of ``width`` bytes each."""

    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(np.frombuffer(own.as_buffer(), f"<u{width}").astype("<u4")) for own in ids], pa.int64())

    rows = filled.select("sequence_id", "ids", F.explode("pieces").alias("p"))
    own = F.substring("ids", (F.col("p.offset") * width + 1).cast("int"), (F.col("p.length") * width).cast("int"))
    rows = rows.select("p.doc_id", "p.piece", "p.start", "p.length", own.alias("own"), "sequence_id", "p.offset")
    return rows.select("doc_id", "piece", "start", "length", checksum("own").alias("ids_crc32"), "sequence_id", "offset")


def store_sequences(documents: DataFrame, tokenizer: str, folder: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack whole documents and write the filled sequences to a new folder; returns one row per piece in them."""
    encoder = SharedEncoder(documents.sparkSession, tokenizer)
    sequences(_pack(documents, encoder, capacity, keep_ids=True)).write.parquet(folder, compression="zstd")
    return pieces_of(documents.sparkSession.read.parquet(folder), encoder.id_bytes)


def run_pack_documents(spark, data_dir: str) -> DataFrame:
    """Every document of the corpus, packed into stored sequences of 2,048 tokens."""
    documents = read_parquet_table(spark, data_dir, "documents")
    return store_sequences(documents, tokenizer_path("word_bpe_49k.json"), new_run_folder(spark, "sequences"))
