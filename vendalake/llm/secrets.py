"""Secret scans: known patterns, plus random-looking strings found by character Markov models.

Two first-order character models are trained on the documents themselves. What
the known patterns match labels random strings; long plain words and identifiers
label the rest; those long enough to be reported are left out, so that no string
vouches for itself. Their transition counts are summed over all documents by Spark.
A string is reported if the random model explains it better than the identifier
model by ``LEAST_RATIO`` (natural log) or more. Each different transition counts
once: random strings hardly repeat any, while rulers, underlines and table borders
consist of two or three. Strings that a known pattern has already claimed are left
to it.

Null and empty texts hold no secret. Offsets count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendalake.llm.text import Texts, free_name, texts_of
from vendalake.sources.landing import read_parquet_table

#: Known kinds in reporting order: pattern, the group whose length counts, least length.
KINDS = {
    "assign": (re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
#: True of every text in which a kind can match; scanned by a linear-time engine.
_ANY_KIND = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}"""
             r"|AKIA[A-Z0-9]{14}|[0-9a-f]{16}")
RANDOM = "random"
PLACEHOLDER = "[secret]"

#: Characters of random strings and identifiers; any other ends a string, be it a letter of another script.
_TOKEN = np.isin(np.arange(256), [*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-"])
_CODE = np.zeros(256, np.int64)
_CODE[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-"]] = np.arange(67)
LETTERS = 67
LEAST_RANDOM = 20
LEAST_IDENTIFIER = 4
LEAST_RATIO = 25.0


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the known patterns by start, then kind as listed."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        found += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _known(column: pa.Array) -> list[list[tuple[int, int, str]]]:
    some = pc.fill_null(pc.match_substring_regex(column, _ANY_KIND), False).to_pylist()
    return [known_spans(column[i].as_py()) if match else [] for i, match in enumerate(some)]


def _strings(texts: Texts, least: int) -> Iterator[tuple[int, int, int]]:
    """(text, start, end) in bytes of each run of token characters."""
    runs = texts.words(_TOKEN)
    fit = np.flatnonzero(runs.end - runs.start >= least)
    owner = np.searchsorted(runs.bounds, fit, "right") - 1
    yield from zip(owner.tolist(), runs.start[fit].tolist(), runs.end[fit].tolist())


def _pairs(texts: Texts, spans: list[tuple[int, int]]) -> np.ndarray:
    """Counts of neighbouring characters in byte spans."""
    if not spans:
        return np.zeros(LETTERS ** 2, np.int64)
    start, end = np.array(spans).T
    size = end - start - 1
    at = np.repeat(start - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())
    return np.bincount(_CODE[texts.data[at]] * LETTERS + _CODE[texts.data[at + 1]], minlength=LETTERS ** 2)


def _training_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, LETTERS ** 2), np.int64)
    for batch in batches:
        column = batch.column(0).fill_null("")
        known = _known(column)
        for texts in texts_of(column):
            total[0] += _pairs(texts, [(a, b) for _, a, b in _strings(texts, LEAST_IDENTIFIER) if b - a < LEAST_RANDOM])
        values = [column[i].as_py()[a:b] for i, spans in enumerate(known) for a, b, _ in spans]
        values = [re.split(r"[^A-Za-z0-9+/_=-]", value.strip("\"'"))[-1] for value in values]
        for form in (str, str.upper):  # random strings are as random in capitals
            for texts in texts_of(pa.array(map(form, values), pa.string())):
                spans = [(a, b) for _, a, b in _strings(texts, LEAST_IDENTIFIER)]
                total[1] += _pairs(texts, spans)
                if form is str:
                    total[0] -= _pairs(texts, [(a, b) for a, b in spans if b - a < LEAST_RANDOM])
    for random in (0, 1):
        some = np.flatnonzero(total[random])
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), random)), pa.array(some),
                                          pa.array(total[random][some])], ["random", "pair", "n"])


class SecretModel:
    """Log-likelihood ratio of each character transition: random string against identifier."""

    def __init__(self, identifiers: np.ndarray, random: np.ndarray):
        ratio = np.zeros(LETTERS ** 2)
        if random.sum() and identifiers.sum():
            for counts, sign in ((random, 1), (identifiers, -1)):
                table = np.maximum(counts, 0).reshape(LETTERS, LETTERS) + 0.0
                single = table.sum(0) + 0.5
                table += 5 * single / single.sum()
                ratio += sign * np.log(table / table.sum(1, keepdims=True)).ravel()
        self.ratio = ratio

    def random_strings(self, texts: Texts) -> Iterator[tuple[int, int, int]]:
        for owner, start, end in _strings(texts, LEAST_RANDOM):
            codes = _CODE[texts.data[start:end]]
            if self.ratio[np.unique(codes[:-1] * LETTERS + codes[1:])].sum() >= LEAST_RATIO:
                yield owner, start, end


def fit_secret_model(documents: DataFrame, text: str = "text") -> SecretModel:
    """Train both character models on all documents."""
    counts = np.zeros((2, LETTERS ** 2))
    rows = documents.select(text).mapInArrow(_training_counts, "random bigint, pair bigint, n bigint")
    for random, pair, n in rows.groupBy("random", "pair").agg(F.sum("n")).collect():  # at most 2 x 67 x 67 rows
        counts[random, pair] = n
    return SecretModel(*counts)


def _all_spans(column: pa.Array, model: SecretModel) -> list[list[tuple[int, int, str]]]:
    column = column.fill_null("")
    spans = _known(column)
    for texts in texts_of(column):
        for owner, a, b in model.random_strings(texts):
            begin = texts.offsets[owner]
            start = len(texts.data[begin:a].tobytes().decode())
            end = start + b - a
            own = spans[texts.first + owner]
            if not any(start < y and x < end for x, y, _ in own):
                own.append((start, end, RANDOM))
    ranks = [*KINDS, RANDOM]
    return [sorted(own, key=lambda s: (s[0], ranks.index(s[2]))) for own in spans]


def secret_spans(documents: DataFrame, model: SecretModel, text: str = "text") -> Column:
    """Array column of (kind, start, end), by start."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(column: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in own] for own in _all_spans(column, shared.value)],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return F.arrow_udf(scan, "array<struct<kind:string,start:bigint,end:bigint>>").asNondeterministic()(F.col(text))


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: matches of each known kind, a digest of them, and all spans as kind:start:end."""
    found = documents.select("doc_id", "text").withColumn("found", secret_spans(documents, fit_secret_model(documents)))

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS),
        F.sha2(joined(F.filter("found", lambda s: s.kind != RANDOM)), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The documents with each secret replaced by a placeholder; ``n_chars``, if there, follows the text."""
    shared = documents.sparkSession.sparkContext.broadcast(fit_secret_model(documents))

    def redact(column: pa.Array) -> pa.Array:
        spans, out = _all_spans(column, shared.value), column.to_pylist()
        for i, own in enumerate(spans):
            parts, at = [], 0
            for start, end, _ in own:
                if start >= at:
                    parts += [out[i][at:start], PLACEHOLDER]
                at = max(at, end)
            if own:
                out[i] = "".join([*parts, out[i][at:]])
        return pa.array(out, pa.string())

    clean = F.arrow_udf(redact, "string").asNondeterministic()
    name, columns = free_name(documents, "clean_text"), documents.columns
    out = documents.withColumn(name, clean("text"))
    if "n_chars" in columns:
        changed = ~F.col(name).eqNullSafe(F.col("text"))
        out = out.withColumn("n_chars", F.when(changed, F.length(name).cast("bigint")).otherwise(F.col("n_chars")))
    return out.withColumn("text", F.col(name)).select(*columns)


def run_secret_report(spark, data_dir: str) -> DataFrame:
    """Secrets in every document of the corpus."""
    return secret_report(read_parquet_table(spark, data_dir, "documents"))
