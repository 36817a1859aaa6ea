"""Phrases, tokenizer alignment and fingerprints against brute-force versions. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vendalake.llm import alignment, fingerprints, phrases, tokens
from vendalake.llm.text import texts_of

DOCUMENTS = "doc_id bigint, text string, lang string, pair string, print string"  # the last two clash with inner names


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def rows_of(texts, languages=(None,)):
    return [(i, text, languages[i % len(languages)], "x", "y") for i, text in enumerate(texts)]


@pytest.mark.parametrize("share, spread", [(0.01, 256), (1.0, 3)])
def test_collocations(spark, monkeypatch, share, spread):
    monkeypatch.setattr(phrases, "SAMPLE_SHARE", share)
    monkeypatch.setattr(phrases, "SPREAD", spread)
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 3))) for _ in range(18)]
    texts = [None, "", " . ", "a a a a a a a a a a a a a a", "one\ttwo  THREE, one two three\nfour"]
    for _ in range(300):
        text = [rng.choice(words) + rng.choice(["", "", "", ".", ",", "\n", "\x0b"]) for _ in range(rng.randint(1, 60))]
        at = rng.randrange(len(text))
        texts.append(" ".join(text[:at] + rng.choice([["New", "york", "City"], ["new", "york"], ["of", "the"]]) + text[at:]))
    rows = rows_of(texts, ("en", None, "old norse"))
    found = phrases.collocations(spark.createDataFrame(rows, DOCUMENTS).repartition(3), top=40).collect()

    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            own = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(own[i:i + size]) for i in range(len(own) - size + 1))
    expected = []
    for lang, f in counts.items():
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        kept = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= 10:
                longer = [c for other, c in f.items() if len(other) == 3 > len(phrase) and c >= 10 and phrase in (other[:2], other[1:])]
                if not any(100 * c >= 50 * a for c in longer):
                    score, _, l, r = min((10 ** 6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                         for k in range(1, len(phrase)))
                    kept.append((-score, -a, " ".join(phrase).encode(), l, r))
        expected += [(lang, rank, phrase.decode(), -a, l, r, n, -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:40], 1)]
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 60
    assert phrases.collocations(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_sentencepiece_ids_equal_the_library():
    path = tokens.tokenizer_path("piece_bpe_32k.model")
    plain = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        encoder = tokens.PieceEncoder(file.read())
    texts = ["a", " ", "  ", "a ", " a  b ", "x\n y\t z\r", "<s> </s> <unk> <0x0A>", "é 漢字 ▁ x▁y", "ａ ½ ﬁ ̈ ​ x", "don't 12.5%"]
    for part in texts_of(pa.array(texts), 12):
        ids, offsets = encoder.encode(alignment._with_blank(part))
        for i in range(len(part)):
            assert ids[offsets[i]:offsets[i + 1]].tolist() == plain.encode(texts[part.first + i]), texts[part.first + i]


@pytest.mark.parametrize("shared", [1_000_000, 0])
def test_alignment(spark, monkeypatch, shared):
    monkeypatch.setattr(alignment, "SHARED_PAIRS", shared)
    rng = random.Random(8)
    words = ["house", "understandable", "Zürich", "漢字", "x1", "...", "antidisestablishment", "the", "<|endoftext|>", "\n", "É"]
    texts = [None, "", " ", "a▁b", "the", "the", "a  b ", *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)), "very long " * 5000]
    paths = [tokens.tokenizer_path(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    plain, pieces = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    plain.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    expected, counts = [], Counter()
    for text in texts:
        a = plain.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        bytes_a = [bytes(table[c] for c in plain.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            expected.append((0, 0, "", []))
            continue
        ends_a, ends_b = (np.cumsum([len(t) for t in side]).tolist() for side in (bytes_a, bytes_b))
        links = [(x, y) for x, end in zip(a, ends_a) for y, other in zip(b, ends_b) if end == other] if len(a) < 500 else [
            (a[ends_a.index(end)], b[ends_b.index(end)]) for end in sorted({*ends_a} & {*ends_b})]
        groups, i, j = [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            i2, j2 = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:i2])) + "|" + ",".join(map(str, b[j:j2])))
            i, j = i2, j2
        expected.append((len(a), len(b), ";".join(groups), links))
        counts.update(links)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    frame = spark.createDataFrame(rows_of(texts), DOCUMENTS).repartition(4)
    found = {r.doc_id: r for r in alignment.align_tokenizers(frame, *paths, keep_groups=True).collect()}
    assert len(found) == len(texts) and expected[3][0] == 0
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        assert found[i].groups == groups and (found[i].n_a, found[i].n_b) == (n_a, n_b)
        assert found[i].n_groups == found[i].n_links == len(links)
        assert found[i].n_best == sum(counts[link] == most[link[1]] for link in links)
        assert found[i].count_sum == sum(counts[link] for link in links)
        assert found[i].groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
    assert alignment.align_tokenizers(frame.limit(0), *paths).count() == 0


def brute_components(prints):
    own = np.array(prints, np.uint64)
    label = np.arange(len(own))
    for a in range(len(own)):
        for b in np.flatnonzero(np.bitwise_count(own[a] ^ own[:a]) <= 3):
            low, high = sorted((label[a], label[b]))
            label[label == high] = low
    return label.tolist()


def test_fingerprints_of_texts(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgé", k=5)) for _ in range(400)]
    base = rng.choices(words, k=400)
    texts = [None, "", "one", "One", "one  two", "a b c a b c a b c", " ".join(rng.choices(words, k=20_000))]
    for edits in (0, 0, 1, 1, 2, 2, 3, 4, 6, 9, 15, 40):
        copy = list(base)
        for at in rng.sample(range(400), edits):
            copy[at] = rng.choice(words)
        texts.append(" \t".join(copy))
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 50))) for _ in range(40)]
    prints = []
    for text in texts:
        own = re.findall("[^\x20\x09-\x0D]+", lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(own[i:i + 3]).encode(), 42) for i in range(max(1, len(own) - 2))] if own else []
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    found = {r.doc_id: r for r in fingerprints.near_duplicates(spark.createDataFrame(rows_of(texts), DOCUMENTS).repartition(4)).collect()}
    assert [int(found[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == brute_components(prints)
    assert len(set(brute_components(prints))) < len(texts) - 5
    assert fingerprints.near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0


@pytest.mark.parametrize("bucket", [1000, 8])
def test_links_connect_what_is_near(spark, monkeypatch, bucket):
    monkeypatch.setattr(fingerprints, "BUCKET", bucket)
    rng = random.Random(10)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        middle = rng.getrandbits(64)
        for _ in range(60):
            prints.add(middle ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6))))
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = fingerprints.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "print bigint")).collect()
    place, label = {p: i for i, p in enumerate(signed)}, list(range(len(prints)))
    for a, b in links:
        low, high = sorted((label[place[a]], label[place[b]]))
        label = [low if own == high else own for own in label]
    assert label == brute_components(prints) and len(set(label)) > 12
