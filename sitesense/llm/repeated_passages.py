"""Passages that occur at several places, found with a sparse suffix array.

Only suffixes that start at minimisers are kept: the word sequence with the smallest
hash in every stretch of 26. Any passage of 50 words holds such a start with at least
25 of its words after it. Suffixes are sorted by the hash of those words; neighbours
with equal ones are matches. Around each match, all 50-word windows are hashed and
sorted in the same way, which extends it left and right to its exact ends."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import map_rows, read_table, stored, texts_of

WORD = re.compile(r"\S+")
PASSAGE_WORDS = 50
# A hash with more than one row in this many is joined by broadcast.
FREQUENT = 1000
MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def window_hashes(text: str, size: int) -> np.ndarray:
    """A 64-bit hash of every window of ``size`` words."""
    from xxhash import xxh64_intdigest
    words = np.array([xxh64_intdigest(w.encode("utf-8", "replace")) for w in WORD.findall(text)], np.uint64)
    if len(words) < size:
        return np.empty(0, np.uint64)
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(MULTIPLIER) + words[i:i + len(out)]
    return out ^ (out >> np.uint64(31))


def suffix_starts(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Positions of the smallest hash in every stretch of ``reach`` windows."""
    if len(hashes) < reach:
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, reach)
    return np.unique(np.concatenate([views[i:i + 4096].argmin(axis=1) + np.arange(i, min(i + 4096, len(views)))
                                     for i in range(0, len(views), 4096)]))


def repeated(suffixes: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Rows of (hash, doc_id, at) whose hash occurs more than once, with ``first`` for
    the first place. Counts combine before the shuffle. Fewer than ``frequent`` hashes
    can each have more than that part of all rows; they are broadcast, so that the rows
    of a passage in a third of all documents stay where they are."""
    heads = stored(suffixes.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("head"))
                   .where("n > 1"), "repeated-hashes")
    often = F.col("n") * frequent > suffixes.count()
    top = F.broadcast(heads.where(often).drop("n"))
    rest = suffixes.join(top, "hash", "left_anti").join(heads.where(~often).drop("n"), "hash")
    return suffixes.join(top, "hash").unionByName(rest).select(
        "doc_id", "at", (F.struct("doc_id", "at") == F.col("head")).alias("first"))


def repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """All passages of at least ``words`` words that occur more than once: ``doc_id``,
    ``begin`` and ``end`` (words from 0, end excluded) and ``first``, true where the passage
    occurs for the first time in order of document and place. NULL, empty and shorter
    texts have none. Ids must be unique."""
    docs, half = texts_of(docs).where("doc_id is not null"), words // 2

    def sparse():
        def step(rows: dict) -> dict:
            hashes = [window_hashes(t, half) for t in rows["text"]]
            starts = [suffix_starts(h, words - half + 1) for h in hashes]
            return {"hash": np.concatenate([h[s] for h, s in zip(hashes, starts)]).astype(np.uint64).view(np.int64),
                    "doc_id": np.repeat(np.array(rows["doc_id"], np.int64), list(map(len, starts))),
                    "at": np.concatenate(starts).astype(np.int64)}
        return step

    def extended():
        def step(rows: dict) -> dict:
            out = {"hash": [], "doc_id": [], "at": []}
            for doc_id, text, places in zip(rows["doc_id"], rows["text"], rows["places"]):
                hashes = window_hashes(text, words)
                near = np.add.outer(np.array(places, np.int64), np.arange(half - words, 1)).ravel()
                near = np.unique(near[(near >= 0) & (near < len(hashes))])
                out["hash"].append(hashes[near])
                out["doc_id"].append(np.full(len(near), doc_id, np.int64))
                out["at"].append(near)
            return {k: np.concatenate(v) for k, v in out.items()} | {
                "hash": np.concatenate(out["hash"]).astype(np.uint64).view(np.int64)}
        return step

    schema = "hash long, doc_id long, at long"
    suffixes = stored(map_rows(docs, schema, sparse), "suffixes")
    # A document's places are bounded by its own length.
    places = repeated(suffixes).groupBy("doc_id").agg(F.collect_list("at").alias("places"))
    windows = stored(map_rows(docs.join(places, "doc_id"), schema, extended), "windows")
    order = Window.partitionBy("doc_id").orderBy("at")
    found = repeated(windows).withColumn("new", F.coalesce(
        (F.col("at") != F.lag("at").over(order) + 1) | (F.col("first") != F.lag("first").over(order)), F.lit(True)))
    return (found.withColumn("run", F.sum(F.col("new").cast("int")).over(order)).groupBy("doc_id", "run", "first")
            .agg(F.min("at").alias("begin"), (F.max("at") + words).alias("end")).select("doc_id", "begin", "end", "first"))


def without_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove every passage but its first occurrence from ``text``. Other columns and
    documents stay as they are; NULL texts stay NULL."""
    spans = passages.where("not first").groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("begin", "end")).alias("_spans"))

    @F.pandas_udf("string")
    def cut(texts, spans):
        def one(text, ranges):
            starts = [word.start() for word in WORD.finditer(text)] + [len(text)]
            kept, at = [], 0
            for begin, end in sorted((r["begin"], r["end"]) for r in ranges):
                kept.append(text[at:starts[begin]])
                at = max(at, starts[end])
            return "".join(kept) + text[at:]
        return texts.combine(spans, one)

    joined = docs.join(spans, docs["doc_id"] == spans["_id"], "left")
    changed = joined.where("_spans is not null").withColumn("text", cut("text", "_spans"))
    return joined.where("_spans is null").unionByName(changed).select(docs.columns)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
