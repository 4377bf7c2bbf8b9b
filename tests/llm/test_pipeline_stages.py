"""Single stages of the path from documents to sequences, on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.mark.parametrize("counted", [True, False])
def test_repeated_passages_are_cut_with_and_without_lengths(spark, counted):
    shared, rows = prose(0, 80), [(1, prose(1, 60)), (2, prose(2, 50))]
    docs = spark.createDataFrame([(i, f"{text} {shared}") for i, text in rows], "doc_id long, text string")
    docs = docs.selectExpr("*", "length(text) AS n_chars") if counted else docs
    got = corpus_pipeline.distinct_passages(spark, docs, "")
    assert got.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in got.collect()}
    assert texts[1].split() == f"{rows[0][1]} {shared}".split() and texts[2].split() == rows[1][1].split()
    assert not counted or all(r["n_chars"] == len(r["text"]) for r in got.collect())


def test_quality_and_copies(spark):
    good = prose(3, 120)
    docs = spark.createDataFrame([(5, good), (4, good), (6, "too short"), (None, good), (7, prose(4, 120))],
                                 "doc_id long, text string")
    kept = corpus_pipeline.good_documents(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [4, 5, 7]
    assert sorted(r["doc_id"] for r in corpus_pipeline.distinct_documents(spark, kept, "").collect()) == [4, 7]
