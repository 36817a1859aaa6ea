"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A document is a bag of sentences. Each sentence gets a probability from the
words in it, and noisy-or combines them: a document is toxic unless every one of
its sentences is clean. Training sees document labels only, yet the fitted
sentence scores point at the offending sentences. The bias explains labels that
no word does; it says nothing of a single sentence, so a sentence adds to its
document's score only what its words raise it above the bias. A clean document
stays clean at any length.

A sentence's evidence is its words and their first few bytes, hashed to
``BUCKETS`` weights, so inflected forms share what is learned of their stem.
Null and empty texts have no sentence and score 0. Without labelled rows, or with
rows of one label only, nothing can be learned and every score is 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendalake.llm.text import ALNUM_WORDS, Texts, free_name, texts_of
from vendalake.sources.landing import read_parquet_table

BUCKETS = 1 << 20
#: A word counts as a whole and by its first bytes.
PREFIX_BYTES = (4, 5, 6)
SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n"))
#: Labelled documents that a model is fitted on, at most; a uniform sample beyond that.
TRAINING_ROWS = 5000
#: Evidence gets a weight if its documents are toxic more often than chance explains:
#: the log-likelihood ratio must beat this, so that a million buckets give few false ones.
LEAST_SURPRISE = 12.0
TOXIC_FROM = 0.3


class Sentences:
    """Evidence of some texts: ``buckets`` of sentence i start at ``starts[i]``; text d has sentences ``bounds[d]`` on."""

    def __init__(self, texts: Texts):
        words = texts.words(ALNUM_WORDS, lower=True)
        ends = np.flatnonzero(SENTENCE_ENDS[texts.data])
        part = np.searchsorted(ends, words.start)
        new = np.ones(len(words), bool)
        new[1:] = part[1:] != part[:-1]
        new[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
        first = np.flatnonzero(new)
        pieces = [words.hashes()] + [words.hashes(end=np.minimum(words.start + n, words.end)) for n in PREFIX_BYTES]
        self.buckets = (np.stack(pieces, axis=1) >> np.uint64(44)).astype(np.int32).ravel()
        self.starts = first * len(pieces)
        self.bounds = np.searchsorted(first, words.bounds)
        last = np.append(first[1:], len(words)) - 1
        self.spans = np.stack([words.start[first], words.end[last]], axis=1) if len(first) else np.zeros((0, 2), np.int64)


class ToxicityModel:
    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def sentence_scores(self, sentences: Sentences) -> np.ndarray:
        """Log-odds of each sentence."""
        if not len(sentences.starts):
            return np.zeros(0)
        return np.add.reduceat(self.weights[sentences.buckets], sentences.starts, dtype=np.float64) + self.bias


def noisy_or(log_odds: np.ndarray, bounds: np.ndarray, bias: float = -np.inf) -> np.ndarray:
    """Probability that at least one sentence of each document is toxic, by what exceeds log-odds of ``bias``."""
    excess = np.maximum(np.logaddexp(0, log_odds) - np.logaddexp(0, bias), 0)
    clean = np.concatenate([[0.0], np.cumsum(excess)])
    return np.clip(-np.expm1(clean[bounds[:-1]] - clean[bounds[1:]]), 0.0, 1.0)


def _evidence(column: pa.Array) -> pa.Array:
    buckets, sizes = [], []
    for texts in texts_of(column):
        found = Sentences(texts)
        starts = np.append(found.starts, len(found.buckets))
        for a, b in zip(found.bounds[:-1], found.bounds[1:]):
            buckets.append(found.buckets[starts[a]:starts[b]])
            sizes.append(np.diff(starts[a:b + 1]).astype(np.int32))
    return pa.StructArray.from_arrays([pa.array(buckets, pa.list_(pa.int32())), pa.array(sizes, pa.list_(pa.int32()))],
                                      ["buckets", "sizes"])


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents; labels are (doc_id, toxic).

    Spark picks the evidence worth a weight; only that of the sample reaches the driver program.
    """
    spark = documents.sparkSession
    sample = (labels.where("toxic is not null and doc_id is not null").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    evidence = F.arrow_udf(_evidence, "struct<buckets:array<int>,sizes:array<int>>").asNondeterministic()
    found = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", evidence("text").alias("e"))
             .select("doc_id", "toxic", "e.*").where(F.size("sizes") > 0).checkpoint())
    usual = found.agg(F.avg("toxic")).first()[0]
    if not usual or usual == 1:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -np.inf)
    seen = (found.select("toxic", F.explode(F.array_distinct("buckets")).alias("bucket")).groupBy("bucket")
            .agg(F.count("toxic").alias("n"), F.avg("toxic").alias("share")))
    clean = F.when(F.col("share") < 1, (1 - F.col("share")) * F.log((1 - F.col("share")) / (1 - usual))).otherwise(0.0)
    surprise = F.col("n") * (F.col("share") * F.log(F.col("share") / usual) + clean)
    common = seen.where((F.col("share") > usual) & (surprise >= LEAST_SURPRISE)).select("bucket").toPandas()["bucket"].to_numpy()
    place = np.full(BUCKETS, -1, np.int32)
    place[common] = np.arange(len(common))
    shared = spark.sparkContext.broadcast(place)

    def pick(buckets: pa.Array, sizes: pa.Array) -> pa.Array:
        places, sentences = [], []
        for own, size in zip(buckets, sizes):
            at = shared.value[own.values.to_numpy()]
            places.append(at[at >= 0])
            sentences.append(np.repeat(np.arange(len(size), dtype=np.int32), size.values.to_numpy())[at >= 0])
        return pa.StructArray.from_arrays([pa.array(x, pa.list_(pa.int32())) for x in (places, sentences)], ["places", "sentences"])

    picked = found.select("doc_id", "toxic", F.size("sizes").alias("count"),
                          F.arrow_udf(pick, "struct<places:array<int>,sentences:array<int>>")("buckets", "sizes").alias("p"))
    picked = picked.select("doc_id", "toxic", "count", "p.*").toPandas().sort_values("doc_id", kind="stable")
    bounds = np.append(0, np.cumsum(picked["count"]))
    sentence = np.concatenate([own + first for own, first in zip(picked["sentences"], bounds)]).astype(np.int64)
    weights = np.zeros(BUCKETS, np.float32)
    weights[common], bias = _fit(np.concatenate(list(picked["places"])).astype(np.int64), sentence, bounds,
                                 picked["toxic"].to_numpy() > 0, len(common))
    return ToxicityModel(weights, bias)


def _fit(at: np.ndarray, sentence: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, count: int,
         steps: int = 200, rate: float = 0.15, shrink: float = 2e-4) -> tuple[np.ndarray, float]:
    """Maximise the likelihood of document labels by Adam over all documents at once, with L1 shrinkage.

    Weight ``at[i]`` occurs in ``sentence[i]``; document d has sentences ``bounds[d]`` on.
    """
    sentences = np.diff(bounds)
    label = np.repeat(toxic, sentences)
    w, b = np.zeros(count), -5.0
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        z = np.bincount(sentence, w[at], bounds[-1]) + b
        p = np.repeat(np.clip(noisy_or(z, bounds), 1e-9, 1), sentences)
        slope = np.where(label, -(1 - p) / p, 1.0) / (1 + np.exp(-np.clip(z, -60, 60)))
        gradient = np.append(np.bincount(at, slope[sentence], len(w)), slope.sum()) / len(toxic)
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        w = w - move[:-1]
        w = np.sign(w) * np.maximum(0, np.abs(w) - rate * shrink * 50)
        b = min(b - move[-1], -2.0)
    return w, b


def toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """Struct column: score, and the offending sentences of documents that count as toxic."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<score:double,sentences:array<string>>")
    def judge(column: pa.Array) -> pa.Array:
        scores, offending = [], []
        for texts in texts_of(column):
            found = Sentences(texts)
            odds = shared.value.sentence_scores(found)
            score = noisy_or(odds, found.bounds, shared.value.bias)
            scores.append(score)
            for d, toxic in enumerate(score >= TOXIC_FROM):
                a, b = found.bounds[d], found.bounds[d + 1]
                worst = a + np.flatnonzero(odds[a:b] >= min(0, odds[a:b].max())) if toxic else ()
                offending.append([texts.data[slice(*found.spans[i])].tobytes().decode("utf-8", "replace") for i in worst])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores) if scores else [], pa.float64()),
                                           pa.array(offending, pa.list_(pa.string()))], ["score", "sentences"])

    return judge.asNondeterministic()(F.col(text))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents whose labels no model may see."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document, from a model fitted on the labels that are not held out."""
    model = fit_toxicity(documents, labels.where(~is_held_out()))
    judged = documents.select("doc_id", "text").withColumn("toxicity", toxicity(documents, model))
    return judged.select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"),
                         F.col("toxicity.sentences").alias("toxic_sentences"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that do not count as toxic, unchanged."""
    model = fit_toxicity(documents, labels.where(~is_held_out()))
    name = free_name(documents, "toxicity")
    return documents.withColumn(name, toxicity(documents, model)).where(F.col(f"{name}.score") < TOXIC_FROM).drop(name)


def run_toxicity_report(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels beside it."""
    return toxicity_report(read_parquet_table(spark, data_dir, "documents"), read_parquet_table(spark, data_dir, "labels"))
