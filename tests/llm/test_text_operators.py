"""The text operators against brute force and round trips, on small made-up rows
with NULLs, empty and long texts, repeated rows and columns with clashing names."""

from __future__ import annotations

import os
import random
import re
import tempfile
import zlib

import numpy as np
import pytest

from sitesense.llm import (decontamination, license_scan, packing, page_text, quality_rules,
                           repeated_passages, simhash, token_counts, token_files, web_archive)
from sitesense.llm.common import arrow_uri
from sitesense.llm.encoding import TextEncoder, load_tokenizer, tokenizer_path

PIECES = ["a", "the", " ", "  ", "\n", "\t", "'s", "'re", "'", " 'll", "é", "日本語", "1234", "!", "\x1c", "\xa0",
          "<|endo", "<|endoftext|>", "Word.", "ing", "\r\n", "😀", "́"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(900)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = prose(60)
    texts = [None, "", "one", prose(80), prose(30) + " " + shared, shared + " " + prose(40), prose(6000),
             "x" * 5000, "same line\n" * 40, prose(120)]
    rows = [(i, t, 1, "clash") for i, t in enumerate([*texts, texts[3], texts[9] + " end"])]
    return spark.createDataFrame(rows, "doc_id long, text string, length long, hash string")


def texts_by_id(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_prefix_counts_equal_the_library():
    path = tokenizer_path(token_counts.TOKENIZER)
    counter, library, rng = token_counts.PrefixCounter(path), load_tokenizer(path), random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 9)))
        want = [len(library.encode(text[:i + 1], add_special_tokens=False).ids) for i in range(len(text))]
        assert np.cumsum(counter.increments(text), dtype=int).tolist() == want, text
    many = "a <|endoftext|>" * 3000
    assert counter.increments(many).sum() == len(library.encode(many, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", [packing.TOKENIZER, token_files.TOKENIZER])
def test_encoder_equals_the_library(name):
    path, rng = tokenizer_path(name), random.Random(2)
    encoder, library = TextEncoder(path), load_tokenizer(path)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))) for _ in range(600)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, encoder.dtype).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_encoder_forgets_long_chunks():
    encoder = TextEncoder(tokenizer_path(packing.TOKENIZER), chars=10_000)
    for i in range(40):
        encoder.encode([chr(0x4E00 + i) * 3000, "word"])
        assert sum(map(len, encoder.table)) <= 13_004


def test_token_files_round_trip(spark, docs):
    path, folder = tokenizer_path(token_files.TOKENIZER), tempfile.mkdtemp(prefix="token-files-")
    rows = sorted(token_files.read_token_files(token_files.write_token_files(docs, path, folder), folder).collect())
    library, start = load_tokenizer(path), 0
    for row, (doc_id, text) in zip(rows, sorted(texts_by_id(docs).items()), strict=True):
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing_places_every_token_once(docs):
    packed = packing.pack_documents(docs, tokenizer_path(packing.TOKENIZER), size=64).cache()
    encoder = TextEncoder(tokenizer_path(packing.TOKENIZER))
    rows, texts = packed.collect(), texts_by_id(docs)
    for doc_id, text in texts.items():
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert b"".join(r["ids"] for r in pieces) == encoder.encode([text])[0] + b"\x02\x00"
        assert all(r["length"] == 64 for r in pieces[1:])
    filled = {r["sequence_id"]: r["n_tokens"] for r in packing.packed_sequences(packed).collect()}
    for number, total in filled.items():
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == number), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at == total <= 64


def test_plan_covers_every_rank():
    rng = random.Random(3)
    for _ in range(50):
        counts = {rng.randint(1, 50): rng.randint(1, 40) for _ in range(12)}
        used: dict[tuple, int] = {}
        for length, first, last, sequence, offset in packing.plan_sequences(counts, 50):
            for rank in range(first, last + 1):
                assert used.setdefault((length, rank), sequence + rank - first) == sequence + rank - first
        assert len(used) == sum(counts.values())


def test_archives_round_trip(spark):
    # Made-up pages: two copies over 1,000 bytes, two short copies, NULLs and an odd URL.
    rows = [(1, "http://a/x y\n", "z" * 1500), (2, None, "z" * 1500), (3, "http://a/", "short"), (4, "http://a/", "short"),
            (5, "http://b/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="archives-")
    got = {r["page_id"]: r for r in web_archive.read_records(web_archive.write_archives(pages, folder), folder).collect()}
    assert [(got[i]["record_type"], got[i]["refers_to"]) for i in range(1, 6)] == [
        ("revisit", 2), *[("response", None)] * 4]
    assert all(got[i]["payload_bytes"] == len(h or "") and got[i]["url"] == u for i, u, h in rows)
    assert bytes(got[2]["payload"]) == b"z" * 1500 and len(os.listdir(folder)) >= 1


def test_repeated_passages_equal_brute_force(docs):
    places: dict[tuple, list] = {}
    for doc_id, text in texts_by_id(docs).items():
        words = text.split()
        for i in range(len(words) - 49):
            places.setdefault(tuple(words[i:i + 50]), []).append((doc_id, i))
    want = {p for found in places.values() if len(found) > 1 for p in found}
    passages = repeated_passages.repeated_passages(docs)
    assert {(r["doc_id"], i) for r in passages.collect() for i in range(r["begin"], r["end"] - 49)} == want
    cut = repeated_passages.without_repeats(docs, passages)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert repeated_passages.repeated_passages(cut).count() == 0


def test_text_outside_repeats_survives(spark):
    words = [f"w{i}" for i in range(700)]
    spans = {1: [(0, 100), (100, 200)], 2: [(10, 100), (99, 180), (20, 60)], 3: [(0, 50), (0, 50), (1, 51), (1, 51)],
             4: [(5, 60), (650, 700)]}
    docs = spark.createDataFrame([(i, " ".join(words)) for i in (*spans, 3)], "doc_id long, text string")
    passages = spark.createDataFrame([(i, b, e, False) for i, found in spans.items() for b, e in found],
                                     "doc_id long, begin long, end long, first boolean")
    for row in repeated_passages.without_repeats(docs, passages).collect():
        assert row["text"].split() == [w for i, w in enumerate(words) if not any(b <= i < e for b, e in spans[row["doc_id"]])]


def test_frequent_and_rare_hashes_give_the_same_rows(spark):
    rows = [(h, i, 0) for i, h in enumerate([5] * 40 + [6, 6, 7, 8, 8, 8])]
    suffixes = spark.createDataFrame(rows, "hash long, doc_id long, at long")
    want = sorted((i, 0, i in (0, 40, 43)) for h, i, _ in rows if h != 7)
    for frequent in (1, 2, 1000):
        assert sorted(map(tuple, repeated_passages.repeated(suffixes, frequent).collect())) == want


def test_document_groups_equal_brute_force(docs):
    texts = texts_by_id(docs)
    prints = {i: simhash.fingerprint(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            root[a] = min(root[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.group_documents(docs).collect()}
    assert got == {i: (prints[i], root[i]) for i in texts}


def test_leaks_with_replaced_values(spark):
    # Made-up questions: the same one with other values, and one whose names are mixed up.
    ask = ("Yesterday {} had {} apples and gave {} some apples so how many apples does {} have left after a day in total").format
    docs = spark.createDataFrame([(1, ask("Tom", 12, "Anna", "Tom")), (2, ask("Kim", 40, "Lee", "Kim")),
                                  (3, ask("Kim", 40, "Lee", "Lee")), (4, None), (5, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, ask("Tom", 12, "Anna", "Tom")), (8, None)], "item_id long, text string")
    assert {(r["doc_id"], r["altered"]) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(1, False), (2, True)}


def test_licenses(spark):
    # Made-up licence lines; the German word "mit" is no licence.
    rows = [(1, "Released under the MIT License."), (2, "GNU General Public License, version 3"), (3, "mit der Zeit"), (4, None)]
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(got[i]["labels"], got[i]["n_base"], got[i]["first_word"]) for i in range(1, 5)] == [
        ("mit", 1, 1), ("gpl-3", 0, None), ("", 0, None), ("", 0, None)]


@pytest.mark.parametrize("items", [
    # Made-up questions and lists of mostly numbers and names.
    {1: "What is 12 times 7 plus 30 minus 4", 2: "Tom Anna Kim Lee Max Eva Ida Jan Ben", 3: "3 14 15 92 65 35 89 79 32 38"},
    {1: "What is the sum of 12 and 7 and 30 4 5 66", 2: "Ask Tom Anna Kim Lee Max Eva Ida Jan Ben Ole Pia", 4: "Please add up 3 14 15 92 65 35 89 79 32 now"}])
def test_leaks_of_numbers_and_names_at_every_offset(spark, items):
    other = {i: re.sub(r"\d+", lambda m: str(int(m[0]) + 1), text) for i, text in items.items() if i in (1, 4)}
    cases = [(i, altered, f"{'so ' * n}{text} and so on it goes") for altered, texts in ((False, items), (True, other))
             for i, text in texts.items() for n in range(11)]
    docs = spark.createDataFrame([(n, text) for n, (_, _, text) in enumerate(cases)], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"], r["altered"]) for r in found.collect()}
    assert got == {(n, i, altered) for n, (i, altered, _) in enumerate(cases)}


def test_leaks_with_equal_values_and_added_words(spark):
    # Made-up questions.
    ask = ("On the way home {} bought {} apples and {} pears for the whole family{} and later on {} gave half of all the "
           "fruit to an old friend so how many pieces of fruit were left for the others").format
    docs = spark.createDataFrame([(1, ask("Kim Lee", 4, 4, "", "Kim Lee")), (2, ask("Kim Lee", 4, 6, " again", "Kim Lee")),
                                  (3, ask("Kim Lee", 4, 6, "", "Lee Kim"))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, ask("Tom Ray", 3, 5, "", "Tom Ray"))], "item_id long, text string")
    assert {r["doc_id"] for r in decontamination.find_leaks(docs, benchmark).collect()} == {1, 2}


def random_match(pattern, rng):
    """A random text that ``pattern`` matches."""
    def one(tokens):
        out = ""
        for kind, value in tokens:
            kind = str(kind)
            if kind == "LITERAL":
                out += chr(value)
            elif kind == "IN":
                kind, value = rng.choice(value)
                out += {"CATEGORY_SPACE": rng.choice(" \n"), "CATEGORY_DIGIT": "4"}.get(str(value)) or chr(value)
            elif kind in ("MAX_REPEAT", "MIN_REPEAT") and str(value[2][0][0]) != "NOT_LITERAL":
                out += "".join(one(value[2]) for _ in range(rng.randint(value[0], min(value[1], value[0] + 1))))
            elif kind == "SUBPATTERN":
                out += one(value[3])
            elif kind == "AT":
                out += " "
            elif kind == "BRANCH":
                out += one(rng.choice(value[1]))
        return out
    return one(re._parser.parse(pattern))


def test_keywords_pass_every_match(spark, monkeypatch):
    rng, texts = random.Random(6), []
    for rule in license_scan.rules():
        pattern = rule["pattern"].removeprefix("(?i)").removesuffix(r"(?![\p{L}])")
        texts += [random_match(pattern, rng) for _ in range(8)]
        for text in texts[-8:]:
            assert re.search(pattern, text, re.IGNORECASE) and re.search(rf"\b{rule['keyword']}", text, re.IGNORECASE), text
    # Made-up licence lines.
    tags = {"SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: ISC": "isc", "SPDX-License-Identifier: Zlib": "zlib",
            "SPDX-License-Identifier: CDDL-1.0": "cddl-1", "released under the WTFPL": "wtfpl", "released under CC0.": "cc0",
            "EUPL-1.2": "eupl-1.2", "0BSD": "bsd-0", "PSF License": "python-2", "in the\npublic\ndomain": ""}
    docs = spark.createDataFrame(list(enumerate([*tags, *rng.sample(texts, 300)])), "doc_id long, text string")
    labels = lambda: [r["labels"] for r in license_scan.scan_licenses(docs).orderBy("doc_id").collect()]
    gated = labels()
    assert gated[:len(tags)] == list(tags.values())
    monkeypatch.setattr(license_scan, "with_rules", lambda docs, table: docs.crossJoin(table))
    assert labels() == gated


def test_page_text(spark):
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><div class='ad'>buy</div><article><h1>Head &amp; line</h1>"
            "<p>First  <b>bold</b>.<br><p>Second {}</article><div id='comments'>me too</div><footer>end</footer>")
    pages = spark.createDataFrame([*((i, "http://a/", page.format(i)) for i in range(6)), (9, None, None)],
                                  "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(pages).collect()}
    assert got == {i: f"Head & line First bold. Second {i}" for i in range(6)} | {9: ""}


def extracted(spark, page, n=6):
    rows = [(i, "http://a/", page.replace("#", chr(97 + i))) for i in range(n)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r["text"] for r in page_text.extract_text(pages).orderBy("page_id").collect()]


def test_shared_paragraph_of_an_article_stays(spark):
    page = ("<div id=content><h1>Head #</h1><p>By our staff</p><figure>Caption #</figure><p>One #</p><p>Two #</p></div>")
    assert extracted(spark, page) == [f"Head {c} By our staff Caption {c} One {c} Two {c}" for c in "abcdef"]


@pytest.mark.parametrize("page", [
    "<div id=page class='sidebar-right'><article class='post type-post tag-politics'><p>Body #</p></article></div>",
    "<div id=page class='left-sidebar'><main class='search'><p>Body #</p></main></div>",
    "<div id=page class='header-fixed'><div><p>Body #</p></div><div class='site-footer'>End #</div></div>",
    "<article><p>Body #</p></article><div id=comments><article class=comment><p>Me too #</p></article></div>"])
def test_names_of_articles_and_page_wrappers(spark, page):
    assert extracted(spark, page) == [f"Body {c}" for c in "abcdef"]


def test_repeated_window_words_equal_brute_force():
    rng = random.Random(4)
    for size in (3, 8):
        for _ in range(200):
            words = [rng.choice("ab") for _ in range(rng.randint(0, 30))]
            windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
            want = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(size)}
            assert quality_rules.repeated_window_words(words, size) == len(want)


@pytest.mark.parametrize("operator", [simhash.group_documents, repeated_passages.repeated_passages,
                                      quality_rules.quality_statistics, license_scan.scan_licenses])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_page_text_is_the_same_for_any_number_of_pages(spark):
    # Made-up pages without telling names: a menu, an article with a fixed line, and an imprint.
    page = ("<div><ul><li>Home</li><li>News</li></ul></div><div><h1>Head #</h1><p>By our staff</p><p>One #</p></div>"
            "<div><table><tr><td>Imprint</td></tr></table></div>")
    for n in (2, 4, 5, 9):
        assert extracted(spark, page, n) == [f"Head {c} By our staff One {c}" for c in "abcdefghi"[:n]]


def test_pages_that_share_an_id_keep_their_content(spark):
    # Made-up pages: two contents under one id, each also on a later page.
    rows = [(1, "a" * 1000), (1, "b" * 1000), (2, "a" * 1000), (3, "c" * 1000), (1, "d" * 1000)]
    pages = spark.createDataFrame([(i, None, html) for i, html in rows], "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="archives-")
    got = web_archive.read_records(web_archive.write_archives(pages, folder), folder).collect()
    assert {bytes(r["payload"]).decode()[0] for r in got if r["payload"] is not None} == set("abcd")
    assert sorted((r["page_id"], r["refers_to"]) for r in got if r["refers_to"] is not None) == [(1, 2)]


def test_token_files_tell_negative_ids_from_missing_ones(spark):
    docs = spark.createDataFrame([(-1, "one"), (None, "two words"), (0, "zero"), (None, None)], "doc_id long, text string")
    folder = tempfile.mkdtemp(prefix="tokens-")
    parts = token_files.write_token_files(docs, tokenizer_path(token_files.TOKENIZER), folder)
    got = token_files.read_token_files(parts, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, None, -1, 0]


def test_short_items_are_found_word_for_word(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet first?"), (2, "12 apples"), (3, "?"), (4, None)],
                                      "item_id long, text string")
    docs = spark.createDataFrame([(1, "They asked: who wrote Hamlet first, and why"), (2, "who wrote Faust first"),
                                  (3, "12 apples"), (4, "12.5 apples"), (5, None), (None, "12 apples")],
                                 "doc_id long, text string")
    got = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["altered"]) for r in got) == [(1, 1, False), (3, 2, False)]


def test_folders_of_hadoop_s3_clients():
    assert arrow_uri("s3a://bucket/folder") == "s3://bucket/folder"
    assert arrow_uri("/shared/s3a://x") == "/shared/s3a://x"
