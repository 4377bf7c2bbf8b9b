"""Packing of tokenized documents into training sequences of a fixed length.

Documents are cut into pieces no longer than a sequence. The packing is planned
over the histogram of piece lengths, not over the pieces: best fit, longest
lengths first, puts whole runs of equally long pieces into equally filled
sequences. The plan therefore has a bounded size (some thousand runs for 1,024
tokens) for any number of documents. Pieces then take their planned place by a
join on their rank within their length."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import map_rows, read_table, stored, texts_of
from .encoding import crc32_of, tokenizer_path, worker_encoder

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """Each text's ids with the end id, cut into pieces of at most ``size``
    tokens. Only the first piece of a longer document may be shorter. ``task`` and
    ``nth`` number the pieces of each length within the task that made them."""
    def start():
        encoder, made = worker_encoder(tokenizer), {}
        end, task = np.array([end_id], encoder.dtype).tobytes(), TaskContext.get().partitionId()
        names = ("doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "nth")

        def step(rows: dict) -> dict:
            out = {name: [] for name in names}
            for doc_id, data in zip(rows["doc_id"], encoder.encode(rows["text"])):
                ids = np.frombuffer(data + end, encoder.dtype)
                cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    nth = made[b - a] = made.get(b - a, -1) + 1
                    row = (doc_id, piece, a, b - a, crc32_of(ids[a:b]), ids[a:b].tobytes(), task, nth)
                    for name, value in zip(names, row):
                        out[name].append(value)
            return out
        return step

    return map_rows(texts_of(docs), "doc_id long, piece int, start long, length long, "
                    "ids_crc32 long, ids binary, task long, nth long", start)


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple]:
    """Best fit over a length histogram. Returns runs ``(length, first_rank,
    last_rank, first_sequence, offset)``: the piece of rank r in its length goes to
    sequence ``first_sequence + r - first_rank``, at ``offset``."""
    runs: list[tuple] = []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: ranges of sequences
    free: list[int] = []  # the keys of room, in order
    opened = 0

    def keep(left: int, first: int, n: int) -> None:
        if left and n:
            if left not in room:
                room[left] = []
                insort(free, left)
            room[left].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, todo = 0, counts[length]
        while todo:
            at = bisect_left(free, length)
            if at == len(free):
                fit = size // length
                first, n = opened, -(-todo // fit)
                opened += n
                for k in range(fit):
                    take = min(n, todo)
                    if take < n:
                        keep(size - k * length, first + take, n - take)
                    if not take:
                        break
                    runs.append((length, rank, rank + take - 1, first, k * length))
                    rank, todo, n = rank + take, todo - take, take
                else:
                    k = fit
                if n and (k == fit or take):
                    keep(size - k * length, first, n)
                continue
            left = free[at]
            first, n = room[left].pop()
            if not room[left]:
                del room[left], free[at]
            take = min(n, todo)
            runs.append((length, rank, rank + take - 1, first, size - left))
            keep(left, first + take, n - take)
            keep(left - length, first, take)
            rank, todo = rank + take, todo - take
    return runs


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece of ``token_pieces`` a sequence and an offset there. All
    pieces are placed; sequences have no gaps and number from 0."""
    spark = pieces.sparkSession
    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    # At most one row per length reaches the driver.
    counts = {r["length"]: r["n"] for r in
              per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    plan = spark.createDataFrame(plan_sequences(counts, size), "run_length long, first_rank long, "
                                 "last_rank long, first_sequence long, offset long")
    rank = F.col("base") + F.col("nth")
    placed = pieces.join(bases, ["task", "length"]).join(
        F.broadcast(plan), (F.col("length") == F.col("run_length"))
        & rank.between(F.col("first_rank"), F.col("last_rank")))
    return placed.withColumn("sequence_id", F.col("first_sequence") + rank - F.col("first_rank"))


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens. One row per
    piece, with its ids (little-endian unsigned 16- or 32-bit integers). NULL and
    empty texts are a piece of one end id; repeated rows are packed as often as
    they occur."""
    pieces = stored(token_pieces(docs, tokenizer, size, end_id), "token-pieces")
    return pack_pieces(pieces, size).select("doc_id", "piece", "start", "length", "ids_crc32",
                                            "sequence_id", "offset", "ids")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The ids of every sequence, its pieces joined in order. A group is one
    sequence, so it never exceeds the sequence length."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(parts, F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"),
                          tokenizer_path(TOKENIZER)).drop("ids")
