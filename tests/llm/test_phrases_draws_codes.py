"""Phrase mining, resampling and byte-level coding against brute force and the tokenizer
library, on small made-up rows with NULLs, empty and long texts, ties, repeated rows and
columns with clashing names."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
import tiktoken

from sitesense.llm import byte_codec, collocations, resampling
from sitesense.llm.encoding import tokenizer_path

LOWER = {c: c + 32 for c in range(65, 91)}
# Made-up fragments with white space, endings, several scripts and marks.
PIECES = ["a", "the", " ", "  ", "\n", "\t", "'s", "'re", "'", " 'll", "é", "日本語", "Привет", "1234", "!", "\x1c",
          "\xa0", " ", "<|endoftext|>", "Word.", "ing", "\r\n", "😀", "́", "ß", "ﬃ", "२०"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of few words, so that phrases repeat."""
    rng = random.Random(11)
    words = ["New", "York", "city", "is", "far", "from", "Ägypten", "the", "old", "x1"]
    prose = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for _ in range(n))
    texts = [None, "", " . ", "one", *(prose(rng.randint(5, 200)) for _ in range(40)), prose(8000), "long" * 5000]
    rows = [(i, t, [None, "en", "de"][i % 3], "clash", i) for i, t in enumerate(texts)]
    rows += [rows[10], rows[10], (None, texts[7], "en", "clash", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string, n_words int")


def best_phrases(rows, top):
    """The phrases by their definition, from counts of every run of one to three words."""
    counts, totals, out = {}, Counter(), []
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < 10:
                continue
            if any(c >= 10 and 100 * c >= 50 * a for longer, c in f.items()
                   if len(longer) > len(phrase) and phrase in (longer[:2], longer[1:])):
                continue
            score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_equal_brute_force(docs, top):
    got = sorted(map(tuple, collocations.collocations(docs, top=top).collect()))
    assert got == best_phrases([(r["lang"], r["text"]) for r in docs.collect()], top)
    assert len(got) > 15 or top == 7


def test_phrase_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3 * 10**14 + 7, 4 * 10**14 + 1, 5 * 10**14 + 3
    phrases = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, l), ("en", "y", 1, r)],
                                    "lang string, phrase string, size int, n long")
    assert collocations.scored(phrases).first()["score"] == 10**6 * a * a // (l * r)


def test_windows_do_not_depend_on_task_chunks(docs, monkeypatch):
    whole = sorted(map(tuple, collocations.collocations(docs).collect()))
    monkeypatch.setattr(collocations, "RANKING_PARTS", 1)
    assert sorted(map(tuple, collocations.collocations(docs.repartition(7)).collect())) == whole


def test_spread_heads_change_nothing(docs, monkeypatch):
    whole = sorted(map(tuple, collocations.collocations(docs).collect()))
    monkeypatch.setattr(collocations, "common_heads", lambda docs, size: ["new york", "the", "is far"])
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == whole


def drawn(rows, target, percent, least):
    """The draw by its definition, by sorting all documents."""
    def features(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]
    docs = [(doc_id, *features(text)) for doc_id, text in rows]
    s, t = Counter(b for d in docs for b in d[2]), Counter(b for text in target for b in features(text)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in s}
    out = []
    for doc_id, n, buckets in docs:
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((n >= least, score, doc_id, len(buckets), weight))
    pool = sorted((r for r in out if r[0]), key=lambda r: (-r[1], -1 if r[2] is None else r[2]))
    wanted = percent * len(pool) // 100
    ranked = [(r, i + 1 if i < wanted else None) for i, r in enumerate(pool)] + [(r, None) for r in out if not r[0]]
    return sorted(((i, n, w, score, rank) for (_, score, i, n, w), rank in ranked), key=repr)


@pytest.mark.parametrize("percent", [25, 100, 0])
def test_draw_equals_brute_force(spark, docs, percent):
    target = spark.createDataFrame([("The old CITY of New York",), (None,), ("",)], "text string")
    got = sorted(map(tuple, resampling.resample(docs, target, percent=percent).collect()), key=repr)
    assert got == drawn([(r["doc_id"], r["text"]) for r in docs.collect()], [r[0] for r in target.collect()], percent, 20)


def test_cutoff_among_ties(spark):
    rows = spark.createDataFrame([(i, 5 if i % 3 else 9, 1, 0) for i in range(100)],
                                 "doc_id long, score long, n_features long, weight long")
    got = {r["doc_id"]: r["rank"] for r in resampling.ranked_draw(rows, resampling.F.col("doc_id") >= 0, 50).collect()}
    order = sorted(range(100), key=lambda i: (bool(i % 3), i))
    assert got == {i: place + 1 if place < 50 else None for place, i in enumerate(order)}


def test_long_texts_are_cut_between_words():
    text = " ".join(f"w{i % 70}" for i in range(9000))
    n_words, whole = resampling.feature_buckets(text)
    blocks = list(resampling.word_blocks(text.encode(), 100))
    assert len(blocks) > 100 and [w for b in blocks for w in b] == text.encode().split()
    assert (n_words, len(whole)) == (9000, 17999)


@pytest.mark.parametrize("name", [byte_codec.RANKS, "byte_bpe_50k.tiktoken"])
def test_codes_equal_the_library(name):
    path, rng = tokenizer_path(name), random.Random(4)
    ranks = byte_codec.load_ranks(path)
    library = tiktoken.Encoding("test", pat_str=byte_codec.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder, decoder = byte_codec.ByteEncoder(path), byte_codec.StreamDecoder(ranks)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))) for _ in range(2000)]
    texts += ["".join(chr(rng.choice([97, 101, 116, 104, 233, 0x4E00 + rng.randint(0, 500), 0x1F600])) for _ in range(40))
              for _ in range(300)]
    for text in [*texts, " " * 300 + "x", "ab" * 3000, "-" * 999]:
        ids = encoder.encode(text).tolist()
        assert ids == library.encode_ordinary(text), text
        assert "".join(decoder.decode(ids)) == text


def test_codes_after_the_states_are_forgotten(monkeypatch):
    path = tokenizer_path(byte_codec.RANKS)
    words = [f"{a}{b}ing" for a in ("strang", "xylo", "quer") for b in ("est", "phon", "ul")]
    want = [byte_codec.ByteEncoder(path).encode(w).tolist() for w in words]
    monkeypatch.setattr(byte_codec, "MAX_STEPS", 5)
    monkeypatch.setattr(byte_codec, "MAX_CHUNK_CHARS", 20)
    encoder = byte_codec.ByteEncoder(path)
    assert [encoder.encode(w).tolist() for w in words * 2] == want * 2 and len(encoder.transducer.steps) < 30


def test_decoding_keeps_unfinished_characters():
    ranks = byte_codec.load_ranks(tokenizer_path(byte_codec.RANKS))
    decoder, smile = byte_codec.StreamDecoder(ranks), [ranks[bytes([b])] for b in "😀".encode()]
    assert list(decoder.decode(smile)) == ["", "", "", "😀", ""]
    assert "".join(decoder.decode(smile[:2])) == "�" and "".join(decoder.decode([smile[1], ranks[b"a"]])) == "�a"


def test_texts_survive_coding(docs):
    path = tokenizer_path(byte_codec.RANKS)
    encoded = byte_codec.encode_texts(docs, path)
    got = sorted(((r["doc_id"], r["text"]) for r in byte_codec.decode_texts(encoded, path).collect()), key=repr)
    assert got == sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), key=repr)
    assert sorted(((r["doc_id"], r["text"]) for r in byte_codec.encode_texts(docs, path, decoded=True).collect()), key=repr) == got


def test_empty_tables(spark, docs):
    none, path = docs.where("false"), tokenizer_path(byte_codec.RANKS)
    assert collocations.collocations(none).count() == resampling.resample(none, none).count() == 0
    assert byte_codec.decode_texts(byte_codec.encode_texts(none, path), path).count() == 0
    assert resampling.resample(docs, none).count() == docs.count()
