"""Phrases whose words belong together: they stand next to each other far more often than
their parts' frequencies explain.

Only the longest windows are counted. At every word of a piece of text, the word and those
after it form one window, padded with NULL where the piece ends. A shorter phrase occurs
once for each window that starts with it, so that a ROLLUP over the windows' leading
columns gives its count, and at last the number of words. Tasks count their own windows
before anything is shuffled.

Windows with the same leading words, all but the last, meet in one place, so that rare
ones are cut down to their first word before the ROLLUP. Leading words that a sample shows
to be very common are spread over several places; only the layout depends on the sample."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import SLICE_ROWS, read_table, stored, word_blocks

MAX_WORDS = 3
MIN_COUNT = 10
# A phrase is dropped if a longer one makes up this percentage of its occurrences.
CONTAINED_PERCENT = 50
TOP = 2000
# Lower-case A-Z, write every mark that ends a piece as a full stop, and tabs as blanks.
PIECE_BYTES = bytes(b + 32 if 65 <= b <= 90 else 46 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b
                    for b in range(256))
# Characters of text whose windows a task counts together, about 4 million words.
COUNTED_CHARS = 24 << 20
# Rows of a record batch that a task hands back.
OUT_ROWS = 50_000
# Leading words with more than this share of a sample's windows are spread over so many places.
COMMON_SHARE, PLACES = 1 / 400, 64
SAMPLE = 0.01
# Parts that a language's phrases are ranked in before the best of each are compared.
RANKING_PARTS = 64


def padded_windows(texts: Iterable[str], size: int = MAX_WORDS) -> tuple[list[pa.Array], np.ndarray]:
    """The different windows of ``size`` words, one column per place, and how often each occurs."""
    ids: dict[bytes, int] = defaultdict()
    ids.default_factory = ids.__len__
    end, found = ids[b"."], []
    for text in texts:
        data = text.encode("utf-8", "replace").translate(PIECE_BYTES).replace(b".", b" . ")
        found += [np.array([*map(ids.__getitem__, words)], np.int32) for words in word_blocks(data)]
        found.append(np.array([end], np.int32))
    stream = np.concatenate([*found, np.full(size, end, np.int32)])
    found.clear()
    lead = [stream[i:len(stream) - size + i] for i in range(size)]
    for before, column in enumerate(lead[1:]):
        lead[before + 1] = np.where(lead[before] == end, end, column)
    lead = [column[lead[0] != end] for column in lead]
    # Windows are numbered column by column, so that the numbers stay small whatever the size.
    # ``steps`` turns them back into words.
    code, steps = lead[0].astype(np.int64), []
    for column in lead[1:-1]:
        known, code = np.unique(code * len(ids) + column, return_inverse=True)
        steps.append(known)
    code, n = np.unique(code * len(ids) + lead[-1], return_counts=True)
    places = []
    for known in [*reversed(steps), None]:
        code, last = np.divmod(code, len(ids))
        places.append(last)
        code = code if known is None else known[code]
    words = pa.array([None, *list(ids)[1:]], pa.binary()).cast(pa.string())
    return [words.take(pa.array(place)) for place in [code, *reversed(places)]], n


def window_counts(docs: DataFrame, size: int = MAX_WORDS) -> DataFrame:
    """``lang``, ``head`` (a window's words but the last of ``size``), ``last`` (NULL if a piece
    ends before) and ``n``, the window's count within one task."""
    def counted(texts: dict[str, list[str]]) -> Iterator[pa.RecordBatch]:
        for lang, own in texts.items():
            columns, n = padded_windows(own, size)
            head = pc.binary_join_element_wise(*columns[:-1], " ", null_handling="skip")
            table = pa.table({"lang": pa.repeat(lang, len(n)), "head": head, "last": columns[-1], "n": n})
            yield from table.to_batches(OUT_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = defaultdict(list), 0
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                for lang, text in zip(*batch.slice(at, SLICE_ROWS).to_pydict().values()):
                    texts[lang].append(text)
                    held += len(text)
                if held > COUNTED_CHARS:
                    yield from counted(texts)
                    texts, held = defaultdict(list), 0
        yield from counted(texts)

    own = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                      F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return own.mapInArrow(run, "lang string, head string, last string, n long")


def common_heads(docs: DataFrame, size: int = MAX_WORDS) -> list[str]:
    """Leading words of at least ``COMMON_SHARE`` of the windows in a sample, so a bounded number."""
    heads = stored(window_counts(docs.sample(SAMPLE, seed=1), size).groupBy("head").count(), "heads")
    total = heads.agg(F.sum("count")).first()[0] or 0
    return [row["head"] for row in heads.where(F.col("count") > total * COMMON_SHARE).collect()]


def phrase_counts(docs: DataFrame, size: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (words) and ``n`` of all phrases up to ``size`` words that
    occur at least ``min_count`` times. ``size`` 0 is the number of all words."""
    common = common_heads(docs, size)
    windows, home = window_counts(docs, size), ["lang", "head"]
    if common:
        home.append("place")
        windows = windows.withColumn("place", F.when(
            F.col("head").isin(common), F.pmod(F.xxhash64("last"), F.lit(PLACES))).otherwise(0))
    windows = windows.repartition(*home)
    # Both aggregates share one shuffle. For that they read the same columns, and no
    # condition on a key may move below it: hence one condition on ``n`` and ``last``, and
    # the count of ``last`` further down.
    whole = F.when(F.col("n") >= min_count, F.col("last").isNotNull())
    longest = windows.groupBy(*home, "last").agg(F.sum("n").alias("n")).where(whole).select(
        "lang", F.concat_ws(" ", "head", "last").alias("phrase"), F.lit(size).alias("size"), "n")

    names = [f"w{i + 1}" for i in range(size - 1)]
    words = F.split("head", " ")
    heads = windows.groupBy(*home).agg(F.sum("n").alias("n"), F.count("last").alias("whole")).where("whole >= 0")
    rare = (F.col("n") < min_count) & ~F.col("head").isin(common)
    leading = heads.select("lang", "n", words[0].alias("w1"), *(
        F.when(~rare, F.get(words, F.lit(i))).alias(name) for i, name in enumerate(names[1:], 1)))
    # The bits of the grouping id that are set are the trailing columns summed over.
    sums = leading.rollup("lang", *names).agg(
        F.sum("n").alias("n"), (size - 1 - F.bit_count(F.grouping_id())).alias("size"))
    phrase = F.concat_ws(" ", *names)
    # A window that the end of a piece cut short is no phrase of the full length.
    full = (F.col("size") > 0) & (F.col("n") >= min_count) & (F.size(F.array_compact(F.array(*names))) == F.col("size"))
    return longest.unionByName(sums.where((F.col("size") == 0) | full).select("lang", phrase.alias("phrase"), "size", "n"))


def scored(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with ``a``, their count, and ``l``, ``r`` and ``score`` of
    the cut into two parts that explains them best: 1,000,000 a² / (l r), rounded down."""
    parts = phrases.where("size > 0")
    cuts = parts.where("size > 1").select(
        "lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("left"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("right"))
    count = lambda name, alias: parts.select("lang", F.col("phrase").alias(name), F.col("n").alias(alias))
    both = cuts.join(count("left", "l"), ["lang", "left"]).join(count("right", "r"), ["lang", "right"])
    # Products pass 64 bits; decimals of 38 digits hold them for counts up to 10^15.
    exact = both.withColumn("score", F.expr(
        "(1000000 * cast(a as decimal(19, 0)) * cast(a as decimal(19, 0)))"
        " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"))
    return exact.groupBy("lang", "phrase", "size", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def contained(phrases: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``longer``, the count of the most frequent longer phrase that
    holds it, for all phrases of two words or more inside others."""
    words = phrases.where("size > 2").select("lang", "size", "n", F.split("phrase", " ").alias("words"))
    inner = words.select("lang", "n", "size", "words", F.explode(F.expr("sequence(2, size - 1)")).alias("m")).select(
        "lang", "n", "words", "m", F.explode(F.expr("sequence(1, size - m + 1)")).alias("start"))
    return inner.groupBy("lang", F.array_join(F.expr("slice(words, start, m)"), " ").alias("phrase")).agg(
        F.max("n").alias("longer"))


def collocations(docs: DataFrame, size: int = MAX_WORDS, min_count: int = MIN_COUNT,
                 contained_percent: int = CONTAINED_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a`` (its count),
    ``l`` and ``r`` (its parts' counts), ``n`` (all words of the language) and ``score``.

    Documents without a language count as ``und``; NULL and empty texts hold no words.
    Repeated rows count each time. Phrases that mostly occur inside a longer one are left
    out. Equal scores are ordered by count, then by the phrase's bytes."""
    phrases = stored(phrase_counts(docs, size, min_count), "phrases")
    free = scored(phrases).join(contained(phrases), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("a")))
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    # The best of each part first, so that no task ranks all phrases of a language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    best = free.withColumn("_part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    totals = phrases.where("size = 0").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
