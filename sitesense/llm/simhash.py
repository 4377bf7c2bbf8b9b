"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found through their bit counts. A
fingerprint is cut into 32 segments of two bits, each mapped to its number of set
bits. The Manhattan distance of two such vectors never exceeds the fingerprints' bit
distance. Within distance d, at least all but d of the grid's blocks of segments
therefore have equal counts: every fingerprint is put into one grid cell per choice of
such blocks, cells are joined, and the exact bit distance decides.

Equal fingerprints are one node from the start, so copies never form pairs."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_rows, read_table, stored, texts_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}
SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SEGMENTS = 32


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included: a bit is set if more
    than half of the shingles' hashes set it. Texts without words have 0."""
    from xxhash import xxh64_intdigest
    words = WORD.findall(text.translate(UPPER_TO_LOWER))
    if not words:
        return 0
    joined = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = np.array([xxh64_intdigest(s.encode("utf-8", "replace"), SEED) for s in joined], "<u8")
    ones = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer."""
    def start():
        return lambda rows: {"doc_id": rows["doc_id"], "bits": np.array(
            [fingerprint(t, size) for t in rows["text"]], np.uint64).view(np.int64)}
    return map_rows(texts_of(docs), "doc_id long, bits long", start)


def cells(bits: Column, distance: int) -> Column:
    """Grid cells of a fingerprint: the bit counts of all but ``distance`` of
    ``2 * distance`` blocks, for every choice of blocks."""
    low = 0x5555555555555555
    # The sum of each segment's two bits, without a carry into the sign.
    one, other = bits.bitwiseAND(F.lit(low)), F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(low))
    counts = one.bitwiseXOR(other).bitwiseOR(F.shiftleft(one.bitwiseAND(other), 1))
    blocks = max(2, 2 * distance)
    edges = [round(SEGMENTS * i / blocks) * 2 for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    return F.array(*(F.struct(F.lit(i).alias("choice"), counts.bitwiseAND(F.lit(signed(sum(chosen)))).alias("counts"))
                     for i, chosen in enumerate(combinations(masks, blocks - distance))))


def linked(nodes: DataFrame, distance: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of different fingerprints within ``distance`` bits."""
    placed = nodes.select("bits", F.explode(cells(F.col("bits"), distance)).alias("cell"))
    one, other = (placed.select(F.col("bits").alias(name), "cell.*") for name in ("a", "b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return one.join(other, ["choice", "counts"]).where(near).select("a", "b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for all nodes with an edge.
    Each round links every node's larger neighbours, then its smaller ones, to the
    smallest; components shrink to stars in logarithmically many rounds. Rounds are
    written to the shared checkpoint folder."""
    edges, before = stored(edges.select("a", "b"), "links"), None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def group_documents(docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest document id reachable over links of at most ``distance`` bits. NULL and empty
    texts share fingerprint 0. Every input row gives one row."""
    prints = stored(fingerprints(docs, size), "fingerprints")
    nodes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("least")), "nodes")
    roots = components(linked(nodes, distance))
    rooted = nodes.join(roots, nodes["bits"] == roots["node"], "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return prints.join(named.select("bits", "component_id"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return group_documents(read_table(spark, tables_dir, "documents"))
