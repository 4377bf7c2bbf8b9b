"""Quality rules for documents: compression bands over plain text statistics.

Text that repeats itself compresses far better than prose, and encoded or random
data hardly at all. Each document's compression ratio (bytes before by bytes after
zstandard) must lie within limits for its length, since longer texts compress
better. The ratio of every fixed-size chunk has limits too, so that one bad part
of a long document is found. Documents that are too short or repeat their own
word sequences fail without regard to compression."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from .common import map_rows, read_table, texts_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30
CHUNK_BYTES = 4096
# Up to this many bytes, the lowest and highest accepted ratio. Short texts have
# no lower limit: the format's own bytes weigh too much.
BANDS = ((256, 0.0, 2.5), (1024, 1.1, 2.8), (4096, 1.4, 3.2), (65536, 1.45, 4.0), (1 << 62, 1.45, 5.0))
LEVEL = 3


def repeated_window_words(words: list[str], size: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``size`` words found at two or more places.
    Windows are compared exactly: numbers for words become numbers for windows of
    2, 4, 8... words, two overlapping ones giving any other size."""
    if len(words) <= size:
        return 0
    seen: dict[str, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)
    width = 1
    while width < size:
        step = min(width, size - width)
        pairs = ids[:-step] * (int(ids.max()) + 1) + ids[step:]
        distinct, ids = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            return 0
        width += step
    places = np.flatnonzero(np.bincount(ids)[ids] > 1)
    covers = np.zeros(len(words) + 1, np.int64)
    np.add.at(covers, places, 1)
    np.add.at(covers, places + size, -1)
    return int(np.count_nonzero(np.cumsum(covers)))


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def band(size: int) -> tuple[float, float]:
    """The accepted ratios for a text of ``size`` bytes."""
    return next((low, high) for most, low, high in BANDS if size <= most)


def quality_statistics(docs: DataFrame) -> DataFrame:
    """Statistics and verdict per document: word and symbol counts, repeated lines
    and word windows, the compression ratio of the whole text and the lowest and
    highest of its chunks, ``base_failed`` and ``kept``. A last chunk of less than half
    the chunk size is joined to the one before. NULL and empty texts have no words
    and fail. Every input row gives one row."""
    def start():
        import zstandard
        compressor = zstandard.ZstdCompressor(level=LEVEL)

        def ratio(data: bytes) -> float:
            return len(data) / len(compressor.compress(data)) if data else 0.0

        def statistics(text: str) -> tuple:
            words, data = WORD.findall(text), text.encode("utf-8", "replace")
            repeated = repeated_window_words(words)
            cuts = [*range(0, max(1, len(data) - CHUNK_BYTES // 2), CHUNK_BYTES), len(data)]
            chunks = [data[a:b] for a, b in zip(cuts, cuts[1:])]
            whole = ratio(data)
            parts = [ratio(c) for c in chunks] if len(chunks) > 1 else [whole]
            failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
            low, high = band(len(data))
            part_low, part_high = band(min(len(data), CHUNK_BYTES))
            kept = not failed and low <= whole <= high and part_low <= min(parts) and max(parts) <= part_high
            return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeated_lines(text),
                    repeated, failed, kept, whole, min(parts), max(parts))

        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                 "ratio", "lowest_chunk_ratio", "highest_chunk_ratio")
        return lambda rows: {"doc_id": rows["doc_id"],
                             **dict(zip(names, zip(*map(statistics, rows["text"]))))}

    return map_rows(texts_of(docs), "doc_id long, n_words long, word_chars long, n_symbols long, "
                    "n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, ratio double, "
                    "lowest_chunk_ratio double, highest_chunk_ratio double", start)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality_statistics(read_table(spark, tables_dir, "documents"))
