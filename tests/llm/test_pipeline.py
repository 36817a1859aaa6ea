"""The whole corpus pipeline on a few rows. Texts and credentials are made up for the tests."""

import random

import corpus_pipeline
import numpy as np
from tokenizers import Tokenizer

from vendalake.llm.tokens import tokenizer_path

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def tables(spark, folder, documents, labels, benchmark):
    for name, rows, schema in (("documents", documents, COLUMNS), ("labels", labels, "doc_id bigint, quality int, toxic int"),
                               ("benchmark", benchmark, "item_id bigint, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_pipeline_keeps_what_is_clean(spark, scratch):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(500)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    item = prose(30)
    texts = {1: prose(80), 3: None, 4: "", 5: f'{prose(40)} password = "abcdefgh12345678"', 6: f"{item} {prose(10)}", 7: prose(3000), None: prose(20)}
    texts[2] = texts[1]  # a copy
    texts |= {i: f"{prose(12)}{' zorkish' * (i % 4 == 0)}. {prose(9)}" for i in range(100, 500)}  # a made-up insult
    documents = [(i, text, None, None, None if text is None else len(text)) for i, text in texts.items()]
    tables(spark, f"{scratch}/in", documents, [(i, None, int(i % 4 == 0)) for i in range(100, 500)] + [(None, 1, 1)], [(1, item), (2, None)])
    pieces = corpus_pipeline.run(spark, f"{scratch}/in", f"{scratch}/out")
    stored = {r.sequence_id: np.frombuffer(r.ids, "<u2") for r in spark.read.parquet(f"{scratch}/out/sequences").collect()}
    found = {}
    for row in pieces.orderBy("piece").collect():
        found[row.doc_id] = found.get(row.doc_id, []) + stored[row.sequence_id][row.offset:row.offset + row.length].tolist()
    assert {i for i in found if i is None or i < 100} == {1, 3, 4, 5, 7, None}
    assert {i for i in found if i and i >= 100} == {i for i in range(100, 500) if i % 4}
    plain = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    texts[5] = texts[5].split("password")[0] + "[secret]" + '"'
    for i, ids in found.items():
        assert ids == plain.encode(texts[i] or "", add_special_tokens=False).ids + [0], i


def test_pipeline_without_documents(spark, scratch):
    tables(spark, f"{scratch}/in", [], [], [])
    assert corpus_pipeline.run(spark, f"{scratch}/in", f"{scratch}/out").count() == 0
