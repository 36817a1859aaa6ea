"""Corpus jobs against brute-force versions, on small rows with nulls, repeats, ties and long texts.

Texts, secrets and pages are made up for the tests.
"""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from vendalake.llm import (decontaminate, near_duplicates, neighbours, packing, pages, repeated_passages, secrets, sharding,
                           token_files, tokens, toxicity)
from vendalake.llm.text import texts_of

DOCUMENTS = "doc_id bigint, text string, score string, n_words int"  # the last two clash with names of results
BLANK_WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Random prose with exact and near copies, shared passages, odd white space, a very long text, nulls and empties."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 7))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = prose(70), rng.choices(words, k=120)
    found = [None, "", "  \n ", "one", "One", "one two", "two one", prose(30000), "again " * 300, "again " * 260]
    found += [prose(rng.randint(1, 200)) for _ in range(20)]
    found += [f"{prose(20)}\t{passage}\n{prose(30)}" for _ in range(8)]
    for edits in (0, 0, 1, 3, 4, 5, 6, 8, 12, 20):
        copy = list(base)
        for at in rng.sample(range(len(copy)), edits):
            copy[at] = rng.choice(words)
        found.append("  ".join(copy))
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], DOCUMENTS).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def by_id(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


@pytest.mark.parametrize("block", [decontaminate.BLOCK_WINDOWS, 40])
def test_contamination(spark, documents, texts, monkeypatch, block):
    monkeypatch.setattr(decontaminate.match_windows, "__defaults__", ("matches", block))
    items = [(1, texts[31]), (2, "ONE, two"), (3, None), (None, "one"), (10, texts[31]), (10, texts[31]), (4, texts[12])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = PLAIN_WORD.findall(lower(text))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words and item is not None else 0):
            windows[tuple(words[i:i + size])].add(str(item))
    found = by_id(decontaminate.contamination_report(documents, benchmark))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words, hit, names = PLAIN_WORD.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if own := windows.get(tuple(words[at:at + size])):
                    hit.update(range(at, at + size))
                    names |= own
        row = found[i]
        assert (row.n_words, row.n_hit, row.n_items) == (len(words), len(hit), len(names))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
    kept = decontaminate.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if not r.contaminated}


def test_contamination_without_rows(spark, documents, nothing, texts):
    empty = spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.contamination_report(documents, empty).where("contaminated").count() == 0
    assert decontaminate.contamination_report(nothing, empty).count() == 0


@pytest.mark.parametrize("hot", [100_000, 2])
def test_repeated_passages(documents, texts, nothing, monkeypatch, hot):
    monkeypatch.setattr(repeated_passages, "HOT_STRETCHES", hot)
    found = by_id(repeated_passages.passage_report(documents))
    assert len(found) == len(texts)
    first = {}
    for i, text in enumerate(texts):
        words = BLANK_WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at:at + 50]), i) < i:
                gone.update(range(at, at + 50))
        rest = " ".join(w for at, w in enumerate(words) if at not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone)), i
        assert found[i].kept_sha256 == hashlib.sha256(rest.encode()).hexdigest()
    assert sum(r.n_removed > 0 for r in found.values()) >= 8
    assert repeated_passages.passage_report(nothing).count() == 0


@pytest.mark.parametrize("size, tile", [(2, 4_000_000), (5, 300)])
def test_near_duplicates(documents, texts, nothing, monkeypatch, size, tile):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile)
    sets = []
    for text in texts:
        words = BLANK_WORD.findall(lower(text))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    found = by_id(near_duplicates.near_duplicate_report(documents, size))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), c, c == i) for i, c in enumerate(component)}
    if size == near_duplicates.SHINGLE_WORDS:
        kept = near_duplicates.drop_near_duplicates(documents)
        assert kept.columns == documents.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component))
        assert near_duplicates.near_duplicate_report(nothing).count() == 0


def test_toxicity_finds_the_offending_sentences(spark, nothing):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows, labels = [(9000, None, "x", 1), (9001, "", "x", 1)], [(9000, 0), (9001, 1), (9002, None)]
    for i in range(800):
        sentences = [" ".join(rng.choices(words, k=8)) for _ in range(rng.randint(2, 9))]
        if i % 4 == 0:
            sentences[rng.randrange(len(sentences))] += " zorkish" + rng.choice("xyz")  # a made-up insult, inflected
        rows.append((i, ". ".join(sentences), "x", 1))
        labels.append((i, int(i % 4 == 0)))
    documents = spark.createDataFrame(rows, DOCUMENTS)
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    found = by_id(toxicity.toxicity_report(documents, labels))
    assert found[9000].score == found[9001].score == 0
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in found.items())
    assert all(r.predicted == (i % 4 == 0) for i, r in found.items() if i < 800)
    assert all(len(r.toxic_sentences) == 1 and "zorkish" in r.toxic_sentences[0] for r in found.values() if r.predicted)
    kept = toxicity.drop_toxic(documents, labels)
    assert kept.columns == documents.columns and kept.count() == 602
    unlabelled = toxicity.toxicity_report(documents, labels.limit(0)).agg({"score": "max"}).first()[0]
    assert unlabelled == 0 and toxicity.toxicity_report(nothing, labels).count() == 0


def test_length_alone_is_not_toxic(spark):
    weights = np.zeros(toxicity.BUCKETS, np.float32)
    weights[toxicity.Sentences(next(texts_of(pa.array(["zorkish"])))).buckets] = 3  # a made-up insult
    long = "The garden is green. " * 50_000
    documents = spark.createDataFrame([(0, long), (1, long + "What a zorkish day."), (2, "zorkish")], "doc_id int, text string")
    found = by_id(documents.select("doc_id", toxicity.toxicity(documents, toxicity.ToxicityModel(weights, -6.0)).alias("t")))
    assert found[0].t.score < 0.01 and found[0].t.sentences == []
    assert found[1].t.score > 0.9 and found[1].t.sentences == ["What a zorkish day"]
    assert found[2].t.score > 0.9


def test_secret_scan(spark, documents, texts, nothing):
    rng = random.Random(2)
    token = lambda n: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=n))
    bare = token(40)  # all credentials here are random and open nothing
    rows = [f'é {texts[12]} Api_Key = "{token(24)}" x', f"token: secret: {token(20)}", "AKIA" + "B" * 13, "AKIA" + "B7" * 8 + " end",
            f"id {'0123456789abcdef' * 2}", f"ß {texts[13]} {bare} {texts[14]}", "password=short", None, "", *texts[10:]]
    rows += [f'{texts[15]} token = "{token(32)}"' for _ in range(40)]
    frame = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(rows)], DOCUMENTS)
    found = by_id(secrets.secret_report(frame))
    assign = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for i, text in enumerate(rows):
        base = [(m.start(), 0, m.end()) for m in assign.finditer(text or "") if len(m[1]) >= 12]
        base += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
        base += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16]
        shown = [f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, kind, b in sorted(base)]
        assert [found[i].n_assign, found[i].n_access, found[i].n_hex] == [sum(k == kind for _, k, _ in base) for kind in range(3)]
        assert found[i].base_sha256 == hashlib.sha256(",".join(shown).encode()).hexdigest()
        assert [s for s in found[i].spans.split(",") if s and not s.startswith("random")] == shown
    start = rows[5].index(bare)
    assert found[5].spans == f"random:{start}:{start + 40}"
    clean = by_id(secrets.redact_secrets(frame))
    assert clean[5].text == rows[5].replace(bare, secrets.PLACEHOLDER) and clean[7].text is None and clean[9].text == rows[9]
    assert secrets.secret_report(nothing).count() == 0


@pytest.mark.parametrize("names_as_text", [False, True])
def test_token_ids_equal_the_library(texts, names_as_text):
    odd = ["it's  a\n\n test, ok?\t end  ", "don't.stop'me 'tis  x 　y . ,a", "é.è—x.—y 1.5,a1b2", "<|endoftext|> x", "a.<|startoftext|>b <|ENDOFTEXT|>", "plain", "\r\n x \x85 y"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        with open(tokens.tokenizer_path(name), encoding="utf-8") as file:
            definition = file.read()
        plain = Tokenizer.from_str(definition)
        plain.encode_special_tokens = names_as_text
        rows, encoder = odd + texts, tokens.WordEncoder(definition, names_as_text)
        for part in texts_of(pa.array(rows, pa.string()), 1000):
            ids, offsets = encoder.encode(part)
            for d in range(len(part)):
                expected = plain.encode(rows[part.first + d] or "", add_special_tokens=False).ids
                assert ids[offsets[d]:offsets[d + 1]].tolist() == expected


def test_numbers_round_trip():
    for values in ([], [0], [1, 255, 256, 65535, 65536, 2 ** 24, 2 ** 32 - 1], list(range(1000))):
        control, data = token_files.pack_numbers(np.array(values, np.uint32))
        assert token_files.unpack_numbers(control, data, len(values)).tolist() == values


def test_token_table(spark, documents, texts, nothing, scratch):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_table(documents, path, f"{scratch}/t")
    found, plain, start = by_id(token_files.read_token_table(spark, f"{scratch}/t")), Tokenizer.from_file(path), 0
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (found[i].start, found[i].n_tokens, found[i].ids) == (start, len(ids), ids)
        start += len(ids)
    token_files.write_token_table(nothing, path, f"{scratch}/none")
    assert token_files.read_token_table(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("shared", [1_000_000, 0])
def test_packing(spark, documents, texts, nothing, monkeypatch, shared):
    monkeypatch.setattr(packing, "SHARED_COUNTS", shared)
    path = tokens.tokenizer_path("word_bpe_49k.json")
    packed = packing.pack_documents(documents, path, keep_ids=True).cache()
    plain, ids = Tokenizer.from_file(path), defaultdict(list)
    for row in packed.orderBy("doc_id", "piece").collect():
        own = np.frombuffer(row.ids, "<u2").tolist()
        assert row.start == len(ids[row.doc_id]) and row.start % 2048 == 0 and row.length == len(own)
        assert row.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        ids[row.doc_id] += own
    assert dict(ids) == {i: plain.encode(text or "", add_special_tokens=False).ids + [0] for i, text in enumerate(texts)}
    filled = packing.sequences(packed).collect()
    total = sum(map(len, ids.values()))
    assert max(len(r.ids) for r in filled) <= 2 * 2048 and sum(len(r.ids) for r in filled) == 2 * total
    assert len(filled) <= total / 2048 + 3
    assert packing.pack_documents(nothing, path).count() == 0


def test_stored_sequences_hold_every_document(spark, documents, texts, nothing, scratch):
    path = tokens.tokenizer_path("word_bpe_49k.json")
    pieces = packing.store_sequences(documents, path, f"{scratch}/s")
    stored = by_id(spark.read.parquet(f"{scratch}/s"), "sequence_id")
    plain, ids = Tokenizer.from_file(path), defaultdict(list)
    for row in pieces.orderBy("doc_id", "piece").collect():
        own = np.frombuffer(stored[row.sequence_id].ids, "<u2")[row.offset:row.offset + row.length].tolist()
        assert row.start == len(ids[row.doc_id]) and row.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        ids[row.doc_id] += own
    assert dict(ids) == {i: plain.encode(text or "", add_special_tokens=False).ids + [0] for i, text in enumerate(texts)}
    assert sum(len(r.ids) for r in stored.values()) == 2 * sum(map(len, ids.values()))
    without_ids = packing.pack_documents(documents, path)
    assert pieces.columns == without_ids.columns and sorted(pieces.collect()) == sorted(without_ids.collect())
    assert packing.store_sequences(nothing, path, f"{scratch}/none").count() == 0


def test_packing_plan_places_every_piece_once():
    for seed, pieces in enumerate((1, 40, 5000, 200_000)):
        lengths = np.clip(np.random.default_rng(seed).lognormal(6, 1, pieces).astype(int) + 1, 1, 2048)
        counts = np.bincount(lengths, minlength=2049)
        plan = packing.plan_packing(counts)
        fill, placed = np.zeros(int((plan[:, 3] + plan[:, 2]).max()), int), np.zeros(2049, int)
        for length, first, count, sequence, offset in plan:
            assert first == placed[length] and (fill[sequence:sequence + count] == offset).all()
            fill[sequence:sequence + count] += length
            placed[length] += count
        assert (placed == counts).all() and fill.max() <= 2048 and len(fill) <= lengths.sum() / 2048 * 1.02 + 2


def test_shards(documents, texts, nothing):
    found = by_id(sharding.shard_report(documents))
    slots = defaultdict(list)
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        assert (found[i].size, found[i].text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        assert found[i].grown_shard in (found[i].shard, 16)
        slots[found[i].shard].append(found[i].slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert sharding.shard_report(nothing).count() == 0


def test_shard_count_decides():
    assert sharding.shard_tree(18) == sharding.grow(sharding.grow(sharding.shard_tree(16)))


def test_shards_follow_weights(spark):
    tree = {"r1": {"a": {0: 1.0, 1: 3.0}}, "r2": {"b": {2: 4.0}, "c": {3: 8.0}}}
    heavier = {"r1": tree["r1"], "r2": {"b": {2: 8.0}, "c": {3: 8.0}}}
    key = spark.range(40_000).selectExpr("cast(id as string) as k")
    rows = key.select(sharding.shard_of(key.k, tree).alias("old"), sharding.shard_of(key.k, heavier).alias("new")).collect()
    shares = np.bincount([r.old for r in rows]) / len(rows)
    assert np.allclose(shares, [1 / 16, 3 / 16, 4 / 16, 8 / 16], atol=0.01)
    assert all(r.new == r.old or r.new in (2, 3) for r in rows)  # only into the subtree that gained


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(size=(2500, 64)), np.ones((300, 64))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (5000, None), (5050, [0.0] * 64), (5100, [float("nan")] * 64), (5150, [None] * 64), (5200, [1.0] * 3)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = defaultdict(list)
    for row in neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
    assert sorted(found) == list(range(0, 2800, 50))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query, own in found.items():
        scores = unit @ unit[query]
        best = [i for i in np.lexsort((np.arange(len(scores)), -np.round(scores, 12))) if i != query][:5]
        hits += len({i for i, _ in own} & set(best))
        assert np.allclose([s for _, s in own], scores[[i for i, _ in own]])
    assert hits >= 0.9 * 5 * len(found)
    assert [i for i, _ in found[2700]] == [2500, 2501, 2502, 2503, 2504]
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_main_text_of_pages(spark):
    page = ('<html><head><title>no</title><script>var t="</p>";</script></head><body><nav><a href="/">Menu</a></nav>'
            '<div class="ad">{advert}</div><div class="post-{n} text"><h1>A &amp; B</h1><p><b>First\n  line<br>more<p>{body}</p>'
            '<!-- <p>no</p> --><form>no</form><div class="comments"><p>no</p></div></div><footer>&copy; no</footer></body></html>')
    rows = [(n, "http://Host.example/a", page.format(n=n, advert="buy " * 20, body="text " * (60 if n else 1))) for n in range(4)]
    rows += [(4, None, None), (5, "http://host.example/b", ""), (6, "nowhere", "<p>lone &lt;tag")]
    found = by_id(pages.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")), "page_id")
    for n in range(4):
        assert found[n].text == "A & B\n\nFirst line more\n\n" + " ".join(["text"] * (60 if n else 1))
    assert found[4].text == found[5].text == ""
    assert found[6].text == "lone <tag"
