"""Token ids on disk: frequency-ranked, in one to four bytes each, decoded by table lookup.

Ids are renumbered by how often they occur in the whole corpus, so the commonest
256 take one byte. Lengths are kept apart from the data: a control byte holds
those of four ids, two bits each. A reader turns control bytes into byte
positions with one table lookup and gathers all ids at once.

A token table is a folder with two Parquet tables:

* ``ranks``: ids by rank (rank, id);
* ``blocks``: (part, first, doc_ids, sizes, control, data), some documents each.
  ``first`` counts the ids before the block in its part. Parts, blocks in a part
  and documents in a block ascend by doc_id.

Null and empty texts hold the end token only. Null doc_ids come first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendalake.llm.text import texts_of
from vendalake.llm.tokens import SharedEncoder, tokenizer_path
from vendalake.session import new_run_folder
from vendalake.sources.landing import read_parquet_table

END_TOKEN = 2

#: Byte lengths of four values by control byte.
SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack_numbers(values: np.ndarray) -> tuple[bytes, bytes]:
    """(control, data) of non-negative 32-bit numbers."""
    values = np.concatenate([values, np.zeros(-len(values) % 4, values.dtype)]).astype("<u4")
    size = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    control = ((size - 1).reshape(-1, 4) << np.array([0, 2, 4, 6])).sum(1).astype(np.uint8)
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]].tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The first ``count`` numbers of ``pack_numbers``."""
    size = SIZES[np.frombuffer(control, np.uint8)].ravel()[:count]
    raw = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(4, np.uint8)])
    start = np.cumsum(size) - size
    out = raw[start].astype(np.uint32)
    for byte in range(1, int(size.max(initial=1))):
        more = np.flatnonzero(size > byte)
        out[more] |= raw[start[more] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return out


def _encode(documents: DataFrame, encoder: SharedEncoder, end: int) -> DataFrame:
    """Blocks of documents in doc_id order, with raw ids and the number of times each occurs."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = 0
        for batch in batches:
            for texts in texts_of(batch.column(2)):
                flat, offsets = encoder.get().encode(texts)
                ids = np.insert(flat, offsets[1:], end).astype("<u4")
                seen = np.bincount(ids)
                some = np.flatnonzero(seen)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[:1], pa.array([first]),
                     pa.ListArray.from_arrays([0, len(texts)], batch.column(1)[texts.first:texts.first + len(texts)]),
                     pa.array([np.diff(offsets) + 1], pa.list_(pa.int64())),
                     pa.array([ids.astype("<u2" if len(seen) <= 1 << 16 else "<u4").tobytes()], pa.binary()),
                     pa.array([some], pa.list_(pa.int64())), pa.array([seen[some]], pa.list_(pa.int64()))],
                    ["part", "first", "doc_ids", "sizes", "raw", "seen", "times"])
                first += len(ids)

    kind = documents.schema["doc_id"].dataType.simpleString()
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.select(F.spark_partition_id().cast("bigint").alias("part"), "doc_id", "text").mapInArrow(
        blocks, f"part bigint, first bigint, doc_ids array<{kind}>, sizes array<bigint>, raw binary, "
                "seen array<bigint>, times array<bigint>")


def write_token_table(documents: DataFrame, tokenizer: str, folder: str, end: int = END_TOKEN) -> None:
    """Encode all documents in ascending doc_id order into a new token table."""
    spark = documents.sparkSession
    raw = new_run_folder(spark, "raw-tokens")
    _encode(documents, SharedEncoder(spark, tokenizer), end).write.option("compression", "zstd").parquet(raw)
    blocks = spark.read.parquet(raw)
    seen = (blocks.select(F.explode(F.arrays_zip("seen", "times")).alias("s")).groupBy(F.col("s.seen").alias("id"))
            .agg(F.sum("s.times").alias("times")).collect())  # at most one row per id of the vocabulary
    by_rank = [row.id for row in sorted(seen, key=lambda row: (-row.times, row.id))]
    spark.createDataFrame(list(enumerate(by_rank)), "rank bigint, id bigint").coalesce(1).write.parquet(f"{folder}/ranks")
    rank = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    shared = spark.sparkContext.broadcast(rank)

    def compact(column: pa.Array, sizes: pa.Array) -> pa.Array:
        out = []
        for ids, count in zip(column, sizes):
            ids = ids.as_buffer()
            out.append(pack_numbers(shared.value[np.frombuffer(ids, f"<u{ids.size // count.as_py()}")]))
        return pa.StructArray.from_arrays([pa.array([c for c, _ in out], pa.binary()), pa.array([d for _, d in out], pa.binary())],
                                          ["control", "data"])

    total = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)
    coded = blocks.withColumn("coded", F.arrow_udf(compact, "struct<control:binary,data:binary>").asNondeterministic()("raw", total))
    coded.select("part", "first", "doc_ids", "sizes", "coded.*").write.parquet(f"{folder}/blocks")


def read_token_table(spark: SparkSession, folder: str, digest: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; with ``digest`` ids_crc32 takes the place of ids.

    ``start`` counts the ids of all earlier documents.
    """
    by_rank = np.zeros(spark.read.parquet(f"{folder}/ranks").count(), "<u4")
    for row in spark.read.parquet(f"{folder}/ranks").collect():
        by_rank[row.rank] = row.id
    shared = spark.sparkContext.broadcast(by_rank)
    blocks = spark.read.parquet(f"{folder}/blocks")
    tokens = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.max(F.col("first") + tokens).alias("tokens"))  # one row per written partition
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    blocks = blocks.join(F.broadcast(parts), "part").withColumn("first", F.col("first") + F.col("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in ("first", "doc_ids", "sizes", "control", "data")}
                size = row["sizes"].values.to_numpy()
                ids = shared.value[unpack_numbers(row["control"].as_buffer(), row["data"].as_buffer(), int(size.sum()))]
                start = np.cumsum(size) - size
                if digest:
                    last = pa.array([zlib.crc32(ids[a:a + n]) for a, n in zip(start.tolist(), size.tolist())], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(pa.array(np.append(start, size.sum()).astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([row["doc_ids"].values, pa.array(start + row["first"].as_py()), pa.array(size), last],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32" if digest else "ids"])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.select("first", "doc_ids", "sizes", "control", "data").mapInArrow(
        decode, f"doc_id {kind}, start bigint, n_tokens bigint, " + ("ids_crc32 bigint" if digest else "ids array<int>"))


def run_token_table(spark, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read them back and give each one's place and checksum."""
    folder = new_run_folder(spark, "tokens")
    write_token_table(read_parquet_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), folder)
    return read_token_table(spark, folder, digest=True)
