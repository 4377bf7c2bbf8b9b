"""Resampling a corpus towards a target: draw documents that look like the target's texts,
with a chance that follows how much more likely their words are there.

Features are words and pairs of neighbouring words, counted in hashed buckets. The log
ratio of a bucket's share in the target and in the corpus is its gain; a document's weight
is the mean gain of its features. Adding Gumbel noise to the weights and taking the highest
sums draws without replacement, with chances in proportion to the weights' exponentials.

Each text is read once and kept as an array of buckets. The draw never sorts the corpus:
jobs that count rows halve the range of scores, then of ids at the tied score, until the
cutoff is known. Only the drawn rows are sorted, by ranges, to number them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import map_rows, read_table, stored, texts_of, word_blocks

BUCKETS = 10_000
SEED = 7
PERCENT = 25
MIN_WORDS = 20
# Lower-case A-Z, and make a blank of every other ASCII character that is no letter or digit.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# Halvings of the score range that one job makes at once.
HALVINGS = 4


def feature_buckets(text: str, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every word and of every pair of neighbours:
    the CRC-32 of its bytes modulo ``buckets``."""
    n_words, before, out = 0, [], []
    for words in word_blocks(text.encode("utf-8", "replace").translate(WORD_BYTES)):
        singles = list(map(crc32, words))
        # A CRC continues from that of the first word.
        pairs = map(crc32, [b" " + w for w in (words if before else words[1:])], before + singles)
        out += [np.array(singles, np.int64), np.fromiter(pairs, np.int64)]
        n_words, before = n_words + len(words), singles[-1:] or before
    return n_words, np.concatenate(out) % buckets


def bucketed(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words`` and ``features``, the buckets of a text's features as
    little-endian unsigned 32-bit integers."""
    def step(rows: dict) -> dict:
        found = [feature_buckets(text, buckets) for text in rows["text"]]
        return {"doc_id": rows["doc_id"], "n_words": [n for n, _ in found],
                "features": [f.astype("<u4").tobytes() for _, f in found]}
    return map_rows(texts_of(docs), "doc_id long, n_words long, features binary", lambda: step)


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features fall into each bucket. Tasks count into one array each, so that
    the driver receives ``buckets`` numbers whatever the input's size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for data in batch.column(0):
                total += np.bincount(np.frombuffer(data.as_buffer(), "<u4"), minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(buckets), "n": total})

    counts = np.zeros(buckets, np.int64)
    for row in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed share in the target and in the
    corpus, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(float(t + 1) * (all_corpus + n) / (float(s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())])


def weighted(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain of a document's
    features, rounded down (0 without features)."""
    def step(rows: dict) -> dict:
        found = [np.frombuffer(data, "<u4") for data in rows["features"]]
        return {"doc_id": rows["doc_id"], "n_words": rows["n_words"], "n_features": list(map(len, found)),
                "weight": [int(gains[f].sum()) // len(f) if len(f) else 0 for f in found]}
    return map_rows(features, "doc_id long, n_words long, n_features long, weight long", lambda: step)


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """1000 times a Gumbel-distributed number, rounded down, from a hash of the id. A NULL id
    counts as an empty one."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def smallest_reaching(rows: DataFrame, value: str, wanted: int) -> int:
    """The smallest number v with at least ``wanted`` rows of ``value`` <= v, by bisection:
    each job counts the rows up to the midpoints of the next ``HALVINGS`` halvings."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        parts = 1 << HALVINGS
        points = sorted({low + (high - low) * i // parts for i in range(parts)})
        counts = rows.agg(*(F.count_if(F.col(value) <= p) for p in points)).first()
        enough = [p for p, n in zip(points, counts) if n >= wanted]
        short = [p for p, n in zip(points, counts) if n < wanted]
        low, high = (short[-1] + 1 if short else low), (enough[0] if enough else high)
    return low


def ranked_draw(scores: DataFrame, eligible: Column, wanted: int) -> DataFrame:
    """``scores`` with ``rank``: 1, 2, 3... for the ``wanted`` eligible rows of highest
    ``score``, ties to the smaller ``doc_id``, and NULL for all others. Rows with a NULL id
    come first among ties; of rows that share score and id, any may be drawn."""
    none = F.lit(None).cast("long")
    if wanted < 1:
        return scores.withColumn("rank", none)
    least = -(1 << 63)
    keyed = scores.select("*", (-F.col("score")).alias("_loss"), F.coalesce("doc_id", F.lit(least)).alias("_id"))
    pool = keyed.where(eligible)
    loss = smallest_reaching(pool, "_loss", wanted)
    better = pool.where(F.col("_loss") < loss).count()
    last = smallest_reaching(pool.where(F.col("_loss") == loss), "_id", wanted - better)
    chosen = eligible & ((F.col("_loss") < loss) | ((F.col("_loss") == loss) & (F.col("_id") <= last)))
    # Ranges of the drawn rows are sorted on their own. A row's rank is its place in its range
    # after all rows of the ranges before.
    placed = stored(keyed.where(chosen).repartitionByRange("_loss", "_id").sortWithinPartitions(
        "_loss", "_id", "n_features", "weight").withColumn("_at", F.monotonically_increasing_id()), "drawn")
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    rank = F.col("_base") + place + 1
    # One row per range, so it can always be broadcast.
    drawn = placed.withColumn("_part", part).join(F.broadcast(bases), "_part").select(
        *scores.columns, F.when(rank <= wanted, rank).alias("rank"))
    return drawn.unionByName(keyed.where(~F.coalesce(chosen, F.lit(False))).select(*scores.columns, none.alias("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, favouring those
    whose words are frequent in ``target``.

    Returns for every document ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``
    (NULL if it is not drawn). NULL texts have no features. Repeated rows are separate
    documents with equal scores. An empty target gives every bucket its smoothed share."""
    features = stored(bucketed(docs, buckets), "features")
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(bucketed(
        target.select(F.lit(0).alias("doc_id"), "text"), buckets), buckets))
    scores = stored(weighted(features, gains).withColumn(
        "score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scores")
    long_enough = F.col("n_words") >= min_words
    wanted = percent * scores.where(long_enough).count() // 100
    return ranked_draw(scores, long_enough, wanted).select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn towards the benchmark's texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
