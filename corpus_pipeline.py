"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept. Toxic, near-duplicate
and contaminated documents are dropped, secrets are replaced in the text, and
what remains is tokenised and packed into stored training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendalake.llm.decontaminate import drop_contaminated
from vendalake.llm.near_duplicates import drop_near_duplicates
from vendalake.llm.packing import store_sequences
from vendalake.llm.secrets import redact_secrets
from vendalake.llm.tokens import tokenizer_path
from vendalake.llm.toxicity import drop_toxic
from vendalake.session import new_run_folder
from vendalake.sources.landing import read_parquet_table


def clean_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that a model learned from ``labels`` finds toxic."""
    return drop_toxic(docs, read_parquet_table(spark, sf_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that hold passages of ``benchmark``."""
    return drop_contaminated(docs, read_parquet_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a placeholder for each secret."""
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Store filled sequences of 2,048 tokens in a new folder; returns the place of every piece in them."""
    return store_sequences(docs, tokenizer_path("word_bpe_49k.json"), folder or new_run_folder(spark, "sequences"))


STAGES = [
    ("toxicity", clean_language),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored before the next one reads it.

    Results go to subfolders of a new ``folder``, the training sequences to ``sequences``.
    Null and empty texts stay, as one end token each. Of repeated texts one document stays.
    Rows without a doc_id stay unless they are toxic or contaminated. Without documents the
    result has no rows; without labels or benchmark items, nothing is toxic or contaminated.
    """
    docs = read_parquet_table(spark, sf_dir, "documents")
    folder = folder or new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        place = {"folder": f"{folder}/sequences"} if stage is packed else {}
        stage(spark, docs, sf_dir, **place).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
