"""Phrases whose words occur together far more often than apart.

Only the longest windows are counted: each word with the two that follow it in its
piece of text, padded at the end of the piece. Shorter phrases are prefixes of such
windows, so a rollup over the windows' words sums them up, and no phrase length is
scanned for on its own.

Most windows are rare, and a rare phrase is of no use. Windows are dealt out by their
first two words, so each task sees all windows of a pair and can shorten those whose
pair, or whole, is too rare before anything is summed up. A pair that holds a large
share of a sample is known to be common: its windows are dealt out by all their words.

A piece ends at ``. , ; : ! ?`` or a line break, a word at a blank or tab. A-Z count as
a-z. Each language has its own counts; a null language is ``und``, a null text empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendalake.llm.text import Runs, texts_of
from vendalake.session import new_run_folder
from vendalake.sources.landing import read_parquet_table

WINDOW_WORDS = 3
#: Phrases that occur less often are no candidates.
MIN_COUNT = 10
#: A phrase goes if a longer one that holds it occurs at least this share as often, in percent.
COVERED_PERCENT = 50
#: Phrases reported for each language.
TOP = 2000
NO_LANGUAGE = "und"

#: Share of documents in which very common pairs are looked for, and how many pairs are kept at most (8 bytes each).
SAMPLE_SHARE = 0.01
COMMON_PAIRS = 10_000
#: Tasks among which the windows of a very common pair are dealt out.
SPREAD = 256

_BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
_WORDS = ~_BREAKS & ~np.isin(np.arange(256), [32, 9])


def windows(documents: DataFrame, common: np.ndarray | None = None) -> DataFrame:
    """(window, n, code): windows with their numbers in a stretch of text, as one row for each different window.

    ``window`` is one string, which takes half the room of its parts in a shuffle: two
    words, a tab, part and language, a tab, and the third word. Absent words are empty,
    and so is ``part``, unless the first two words' ``code`` is in ``common`` (sorted).
    Windows with equal beginnings follow one another, as that compresses better.
    """
    shared = documents.sparkSession.sparkContext.broadcast(common if common is not None else np.zeros(0, np.int64))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            language = batch.column(0)
            for texts in texts_of(batch.column(1)):
                words = texts.words(_WORDS, lower=True)
                count = len(words)
                if not count:
                    continue
                owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
                langs = language[texts.first:texts.first + len(texts)].dictionary_encode()
                lang = langs.indices.to_numpy()[owner]
                named = np.array([xxhash.xxh64_intdigest(name) | 1 for name in langs.dictionary.to_pylist()], np.uint64)
                breaks = np.append(0, np.cumsum(_BREAKS[words.data]))
                piece = np.cumsum(np.append(True, (owner[1:] != owner[:-1]) | (breaks[words.start[1:]] != breaks[words.end[:-1]])))
                # After the last word come empty ones, which belong to no piece.
                piece, value = np.append(piece, [-1, -2]), np.append(words.hashes(), np.zeros(2, np.uint64))
                here = np.arange(count)
                second = np.where(piece[here + 1] == piece[here], here + 1, count)
                third = np.where(piece[here + 2] == piece[here], here + 2, count)
                runs = Runs(np.stack([named[lang], value[here], value[second], value[third]], 1).ravel())
                code = runs.hash(4 * here, 4 * here + 3)
                _, first, times = np.unique(runs.hash(4 * here, 4 * here + 4), return_index=True, return_counts=True)
                begins = value[here[first]] >> np.uint64(32) << np.uint64(32) | value[second[first]] >> np.uint64(32)
                order = np.argsort(begins)
                first, times = first[order], times[order]
                code = code[first].view(np.int64)

                ends = np.append(0, np.cumsum(words.end - words.start)).astype(np.int32)
                own = pa.StringArray.from_buffers(count + 1, pa.py_buffer(np.append(ends, ends[-1])),
                                                  pa.py_buffer(words.data[_WORDS[words.data]]))
                part = np.full(len(first), "", object)
                if len(known):
                    spread = np.flatnonzero(known[np.minimum(np.searchsorted(known, code), len(known) - 1)] == code)
                    part[spread] = (value[third[first[spread]]] % np.uint64(SPREAD)).astype(str)
                place = pc.binary_join_element_wise(pa.array(part, pa.string()), langs.dictionary.take(pa.array(lang[first])), " ")
                begin = pc.binary_join_element_wise(own.take(pa.array(first)), own.take(pa.array(second[first])), " ")
                window = pc.binary_join_element_wise(begin, place, own.take(pa.array(third[first])), "\t")
                yield pa.RecordBatch.from_arrays([window, pa.array(times), pa.array(code)], ["window", "n", "code"])

    rows = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    return rows.mapInArrow(scan, "window string, n bigint, code bigint")


def common_pairs(documents: DataFrame) -> np.ndarray:
    """Codes of the commonest pairs of a sample, sorted. Each occurs at least ``MIN_COUNT`` times."""
    found = windows(documents.sample(SAMPLE_SHARE, seed=1)).groupBy("code").agg(F.sum("n").alias("n"))
    found = found.where(F.col("n") >= MIN_COUNT).orderBy(F.desc("n"), "code").limit(COMMON_PAIRS)
    return np.sort(np.array([row.code for row in found.collect()], np.int64))


def phrase_counts(documents: DataFrame) -> DataFrame:
    """(lang, phrase, size, n) of all phrases of one to three words that occur ``MIN_COUNT`` times or more.

    A row of size 0 for each language counts all its words.
    """
    third = F.substring_index("window", "\t", -1)
    pair = F.substr("window", F.lit(1), F.length("window") - F.length(third) - 1)
    rows = windows(documents, common_pairs(documents)).select("window", "n").repartition(pair)
    rows = rows.select(pair.alias("pair"), third.alias("third"), "n").groupBy("pair", "third").agg(F.sum("n").alias("n"))
    word, place = F.split(F.substring_index("pair", "\t", 1), " "), F.split(F.split("pair", "\t", 2)[1], " ", 2)
    second = F.when((F.sum("n").over(Window.partitionBy("pair")) >= MIN_COUNT) | (place[0] != ""), word[1]).otherwise("")
    rows = rows.select(place[1].alias("lang"), F.concat_ws(" ", word[0], second, F.when(F.col("n") >= MIN_COUNT, F.col("third"))
                                                           .otherwise("")).alias("window"), "n")
    words = ["first", "second", "third"]
    rows = rows.groupBy("lang", "window").agg(F.sum("n").alias("n")).withColumn("word", F.split("window", " "))
    rows = rows.select("lang", "n", *[F.col("word")[i].alias(name) for i, name in enumerate(words)])
    size = F.when(F.grouping("first") == 1, 0).when(F.grouping("second") == 1, 1).when(F.grouping("third") == 1, 2).otherwise(3)
    sums = rows.rollup("lang", *words).agg(F.sum("n").alias("n"), size.alias("size"), F.grouping("lang").alias("all"))
    last = F.when(F.col("size") == 3, F.col("third")).when(F.col("size") == 2, F.col("second")).otherwise("word")
    return sums.where((F.col("all") == 0) & (last != "") & ((F.col("n") >= MIN_COUNT) | (F.col("size") == 0))).select(
        "lang", F.concat_ws(" ", *words).alias("phrase"), "size", "n")


def _joined(first, length):
    return F.concat_ws(" ", F.slice(F.split("phrase", " "), first, length))


def collocations(documents: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    a counts the phrase, l and r the two parts at its weakest cut, n all words of the
    language; score is a * a / (l * r) in millionths. Phrases that mostly occur within a
    longer one are left out. Ties go to the commoner phrase, then to the first by its bytes.
    """
    spark, folder = documents.sparkSession, new_run_folder(documents.sparkSession, "phrases")
    phrase_counts(documents).write.parquet(folder)
    counts = spark.read.parquet(folder)
    found = counts.where("size > 1").withColumnRenamed("n", "a")
    inner = found.where(F.col("size") == WINDOW_WORDS).select(
        "lang", F.explode(F.array(_joined(F.lit(1), F.lit(2)), _joined(F.lit(2), F.lit(2)))).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    found = found.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a"))).drop("longer")

    part = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), "n")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    for name, own in (("l", _joined(F.lit(1), F.col("k"))), ("r", _joined(F.col("k") + 1, F.col("size")))):
        cuts = cuts.withColumn("part", own).join(part, ["lang", "part"]).drop("part").withColumnRenamed("n", name)
    a, l, r = (F.col(name).cast("decimal(13,0)") for name in ("a", "l", "r"))
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    kept = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.spark_partition_id().alias("task"))
    for groups in (["lang", "task"], ["lang"]):  # first the best of each task, so that no task gets a whole language
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a"), "phrase")
        kept = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = counts.where("size = 0").select("lang", "n")
    return kept.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of the corpus."""
    return collocations(read_parquet_table(spark, data_dir, "documents"))
