"""Random strings are found whatever script or punctuation touches them. Credentials here are made up and open nothing."""

import random

from vendalake.llm import secrets


def test_strings_beside_other_scripts(spark):
    rng = random.Random(5)
    token = lambda n: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=n))
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(4, 9))) for _ in range(300)]
    rows = [f'{" ".join(rng.choices(words, k=60))} token = "{token(32)}"' for _ in range(60)]
    bare = token(40)
    around = [("the key “", "” opens it"), ("密钥：", "。"), ("请使用", "登录系统"), ("clé«", "»")]
    rows += [before + bare + after for before, after in around]
    rows.append("é".join(["gabehacedagabehacedagab"] * 3))  # a long accented word is no secret
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    found = {r.doc_id: r.spans for r in secrets.secret_report(frame).collect()}
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(frame).collect()}
    for i, (before, after) in enumerate(around, 60):
        assert found[i] == f"random:{len(before)}:{len(before) + 40}"
        assert clean[i] == before + secrets.PLACEHOLDER + after
    assert found[64] == ""


def test_rulers_and_paths_are_no_secrets(spark):
    rng = random.Random(6)
    token = lambda n: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=n))
    words = ["garden", "window", "station", "library", "market", "summer", "paper", "table", "river", "school", "user", "share"]
    rows = [f'{" ".join(rng.choices(words, k=60))} token = "{token(32)}"' for _ in range(80)]
    plain = ["Heading\n" + "=" * 40, "-" * 60, "_" * 30, "/" * 30, "x" * 40, "+-----+--------+-----+\n| a | b | c |\n|-----|--------|-----|",
             "=-" * 12, "/user/share/library/table/paper/school", "window-market-summer-garden-river"]
    keys = [f"key {token(40)} end" for _ in range(20)]
    frame = spark.createDataFrame(list(enumerate(rows + plain + keys)), "doc_id int, text string")
    found = {r.doc_id: r.spans for r in secrets.secret_report(frame).collect()}
    assert [text for i, text in enumerate(plain, len(rows)) if found[i]] == []
    assert sum(found[i] == "random:4:44" for i in range(len(rows) + len(plain), len(found))) >= 18
