"""Alignment of two tokenizers over the same texts by pointer jumping.

Both tokenizers cut a text's bytes into tokens. Tokens of the two that overlap,
directly or through others, form a group: the shortest stretches that both
tokenizers delimit alike. Each token points to the farthest token of the other
side that it overlaps; where both end together, the one points to the other, which
points to itself. Following the pointers of pointers doubles the reach each time,
so a few passes over whole batches take every token to the last one of its group.

Tokens of the two sides that end together are linked. How often the corpus links
two ids shows which ids stand for each other.

Texts that are null or empty, and those that a tokenizer doesn't give back byte by
byte, have no tokens here. Every row of the input has one row in the result; other
columns take no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendalake.llm.text import Texts, texts_of
from vendalake.llm.tokens import SharedEncoder, tokenizer_path
from vendalake.session import new_run_folder
from vendalake.sources.landing import read_parquet_table

#: Up to so many distinct linked pairs of ids (about 50 bytes each) go to every executor; more are joined by a shuffle.
SHARED_PAIRS = 1_000_000

_BLANK = "▁"


class Spelling:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(token) for token in tokens])
        self._start = np.cumsum(self.size) - self.size
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        ends = np.cumsum(size)
        return self._bytes[np.repeat(self._start[ids] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


def byte_level_spelling(path: str) -> Spelling:
    """Tokens of a byte-level vocabulary, whose entries show each byte as one printable character."""
    from tokenizers import Tokenizer
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # these bytes stand for themselves, the others follow from 256 on
    hidden = [byte for byte in range(256) if byte not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    vocabulary = Tokenizer.from_file(path).get_vocab()
    entries = dict(zip(vocabulary.values(), vocabulary))
    return Spelling([bytes(byte_of[c] for c in entries.get(i, "")) for i in range(max(entries) + 1)])


def piece_spelling(path: str) -> Spelling:
    """Pieces of a sentencepiece model; a byte piece is its byte."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    return Spelling([bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                     else model.id_to_piece(i).replace(_BLANK, " ").encode() for i in range(model.get_piece_size())])


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, which token of A is the last one of its group.

    Both lists hold the tokens' end offsets in the same bytes, strictly ascending, up to the same last one.
    """
    after_a, after_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    own = np.arange(len(ends_a))
    pointer = np.concatenate([np.where(ends_b[after_a] == ends_a, own, after_a + len(own)), after_b]) if len(own) else own
    while True:
        farther = pointer[pointer]
        if np.array_equal(farther, pointer):
            return pointer[:len(own)], pointer[len(own):]
        pointer = farther


def _with_blank(texts: Texts) -> Texts:
    """The texts with a blank in front of each that isn't empty."""
    some = np.diff(texts.offsets) > 0
    return Texts(np.insert(texts.data, texts.offsets[:-1][some], 32), texts.offsets + np.append(0, np.cumsum(some)), texts.first)


class _Side:
    """Tokens of one tokenizer: only those of texts that both give back."""

    def __init__(self, encoder, spelling: Spelling, texts: Texts):
        self.ids, self.offsets = encoder.encode(texts)
        self.spelling = spelling
        spelled, ends = spelling.spell(self.ids), np.append(0, np.cumsum(spelling.size[self.ids]))[self.offsets]
        self.exact = np.diff(ends) == np.diff(texts.offsets)
        for text in np.flatnonzero(self.exact).tolist():
            self.exact[text] = np.array_equal(spelled[ends[text]:ends[text + 1]], texts.data[texts.offsets[text]:texts.offsets[text + 1]])

    def keep(self, exact: np.ndarray) -> None:
        count = np.diff(self.offsets)
        self.ids = self.ids[np.repeat(exact, count)]
        self.offsets = np.append(0, np.cumsum(count * exact))
        self.ends = np.cumsum(self.spelling.size[self.ids])


def align(a: _Side, b: _Side, signs: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The groups of each text written out, and the linked tokens of A and of B with their offsets by text.

    ``signs`` holds each id followed by a comma, then each by a bar, then each by a semicolon.
    """
    last_a, last_b = group_ends(a.ends, b.ends)
    closing_a = np.flatnonzero(last_a == np.arange(len(last_a)))
    closing_b = np.searchsorted(b.ends, a.ends[closing_a])
    place = np.concatenate([2 * last_a, 2 * last_b + 1])  # groups in order, in each the tokens of A before those of B
    sign = np.zeros(len(place), np.int64)
    sign[closing_a], sign[len(last_a) + closing_b] = 1, 2
    shown = (np.concatenate([a.ids, b.ids]) + sign * (len(signs) // 3))[np.argsort(place, kind="stable")]
    offsets = (a.offsets + b.offsets).tolist()
    written = ["".join([signs[i] for i in shown[x:y].tolist()])[:-1] for x, y in zip(offsets, offsets[1:])]
    return written, closing_a, closing_b, np.searchsorted(closing_a, a.offsets)


def _aligned_texts(documents: DataFrame, byte_tokenizer: str, piece_model: str, keep_groups: bool) -> DataFrame:
    """Per document its figures and digest, and its distinct linked pairs (id of A << 32 | id of B) with their numbers."""
    spark = documents.sparkSession
    encoders = SharedEncoder(spark, byte_tokenizer, names_as_text=True), SharedEncoder(spark, piece_model)
    spellings = spark.sparkContext.broadcast((byte_level_spelling(byte_tokenizer), piece_spelling(piece_model)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = max(len(spelling.size) for spelling in spellings.value)
        signs = [f"{i}{sign}" for sign in ",|;" for i in range(most)]
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                blank = _with_blank(texts)
                a, b = (_Side(encoder.get(), spelling, blank) for encoder, spelling in zip(encoders, spellings.value))
                exact = a.exact & b.exact
                a.keep(exact)
                b.keep(exact)
                written, closing_a, closing_b, bounds = align(a, b, signs)
                pairs = a.ids[closing_a].astype(np.int64) << 32 | b.ids[closing_b]
                distinct = [np.unique(pairs[x:y], return_counts=True) for x, y in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                at = pa.array(np.append(0, np.cumsum([len(own) for own, _ in distinct])), pa.int32())
                lists = [pa.ListArray.from_arrays(at, pa.array(np.concatenate(part), pa.int64())) for part in zip(*distinct)]
                groups = pa.array(np.diff(bounds), pa.int64())
                digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in written]
                columns = [batch.column(0)[texts.first:texts.first + len(texts)], pa.array(np.diff(a.offsets), pa.int64()),
                           pa.array(np.diff(b.offsets), pa.int64()), groups, groups, pa.array(digests), *lists]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(written)] * keep_groups, names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
              "pairs array<bigint>, times array<bigint>" + ", groups string" * keep_groups)
    names = [column.split()[0] for column in schema.split(", ")]
    return documents.select("doc_id", "text").mapInArrow(scan, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, best): how often the corpus links two ids, and whether no id of A is linked to that of B more often."""
    links = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counts = links.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("count")).checkpoint()
    id_b = F.col("pair").bitwiseAND((1 << 32) - 1)
    best = counts.groupBy(id_b.alias("id_b")).agg(F.max("count").alias("most"))
    return counts.join(best, id_b == F.col("id_b")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def align_tokenizers(documents: DataFrame, byte_tokenizer: str, piece_model: str, keep_groups: bool = False) -> DataFrame:
    """Align both tokenizers on all documents; one row per document.

    n_best counts the links that are the commonest of their id of B in the corpus, and
    count_sum adds up how common the links are. With ``keep_groups`` the groups
    themselves are returned too, as ``a1,a2|b1;a3|b2,b3``.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "aligned")
    aligned = _aligned_texts(documents, byte_tokenizer, piece_model, keep_groups)
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder, compression="zstd")
    aligned = spark.read.parquet(folder)

    counts = link_counts(aligned).checkpoint()
    if counts.count() <= SHARED_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    sums = links.join(counts, F.col("pairs") == F.col("pair")).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    shown = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return aligned.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).select(*shown, *["groups"] * keep_groups)


def run_tokenizer_alignment(spark, data_dir: str) -> DataFrame:
    """How a byte-level tokenizer and a sentencepiece model agree on every document of the corpus."""
    return align_tokenizers(read_parquet_table(spark, data_dir, "documents"),
                            tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
