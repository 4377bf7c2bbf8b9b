"""Neighbour features: previous and next fix, speed and activity per file.

Measurements of one upload file form a sequence ordered by state id. The
previous/next row is the adjacent row of the same file that survived the
extraction joins; exact copies of a row are adjacent to each other.

Skew. A plain ``Window.partitionBy("ID_FILE")`` sorts a whole file in one
task, and one file can hold a large share of all measurements. Instead each
file is cut into buckets of ``bucket_width`` consecutive state ids and the
window runs per ``(ID_FILE, bucket)``, which spreads a hot file over many
tasks. Only the first and last row of each bucket can miss a neighbour
inside its bucket; those rows (two per bucket) are collected into a small
boundary table, where a second window per file finds the neighbouring
bucket's edge row, and the result is joined back on ``(ID_FILE, bucket)``,
the partitioning the main window already has. The boundary table holds two
rows per non-empty bucket, a small fraction of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitesense.functions.columns import (
    DELAY_FILL,
    DELAY_LIMIT,
    MAX_ACTIVITY_GAP,
    MAX_BACKWARD_GAP,
    MAX_FIX_AGE,
    MAX_FORWARD_GAP,
    gps_delay,
    haversine_metres,
)

SEQUENCE_COLUMNS = ("LAG_LTIME", "LAG_SPEED", "LAG_LAT", "LAG_LON", "LAG_ACTIVITY",
                    "LEAD_LTIME", "LEAD_SPEED", "LEAD_ACTIVITY", "DISTANCE", "GPS_DELAY")

# Consecutive state ids per window bucket. A bucket is one window group
# (one task's sort), and the edge pass holds two rows per bucket of a file in
# one task. For a file of N states with dense ids both loads are balanced
# near a width of sqrt(N): 2^19 suits files of up to about 10^11 states,
# keeping each window group and each file's edge list below about a million
# rows.
DEFAULT_BUCKET_WIDTH = 1 << 19


def neighbours(df: DataFrame, carried: list[str], partition: str = "ID_FILE",
               order: str = "ID_STATE", bucket_width: int = DEFAULT_BUCKET_WIDTH
               ) -> DataFrame:
    """Add ``_PREV`` and ``_NEXT``: structs of ``carried`` from the adjacent
    rows of the same ``partition`` value ordered by ``order`` (NULL at the
    ends of a sequence), computed per id bucket as described above.

    ``order`` must be an integral column; rows that tie on it must be equal
    in ``carried`` for the result to be deterministic."""
    row = F.struct(*[F.col(c) for c in carried])
    bucket = F.expr(f"`{order}` div {int(bucket_width)}")
    w = Window.partitionBy(partition, "_BUCKET").orderBy(order)
    inner = (df.withColumn("_BUCKET", bucket)
             .withColumn("_ROW", row)
             .withColumn("_PREV_IN", F.lag("_ROW").over(w))
             .withColumn("_NEXT_IN", F.lead("_ROW").over(w)))

    # Edge rows of every bucket: the first (no previous row inside) and the
    # last (no next row inside).
    # The edge aggregate reads every input column (through ``_WHOLE``) so that
    # both branches need the same columns below the window: the planner then
    # sees one and the same shuffle twice and runs it once, instead of
    # computing the whole input again for a pruned copy.
    whole = F.struct(*[F.col(c) for c in df.columns], F.col("_ROW"))
    edges = (inner.where(F.col("_PREV_IN").isNull() | F.col("_NEXT_IN").isNull())
             .groupBy(partition, "_BUCKET")
             .agg(F.min_by(whole, F.col(order)).alias("_FIRST"),
                  F.max_by(whole, F.col(order)).alias("_LAST"))
             .select(partition, "_BUCKET", F.col("_FIRST._ROW").alias("_FIRST"),
                     F.col("_LAST._ROW").alias("_LAST")))
    wb = Window.partitionBy(partition).orderBy("_BUCKET")
    links = edges.select(partition, "_BUCKET",
                         F.lag("_LAST").over(wb).alias("_PREV_EDGE"),
                         F.lead("_FIRST").over(wb).alias("_NEXT_EDGE"))

    out = inner.join(links, [partition, "_BUCKET"], "left")
    return (out.withColumn("_PREV", F.coalesce("_PREV_IN", "_PREV_EDGE"))
            .withColumn("_NEXT", F.coalesce("_NEXT_IN", "_NEXT_EDGE"))
            .drop("_BUCKET", "_ROW", "_PREV_IN", "_NEXT_IN", "_PREV_EDGE", "_NEXT_EDGE"))


def _between(c: Column, low: int, high: int) -> Column:
    return (c >= low) & (c <= high)


def add_sequence_features(df: DataFrame, max_backward_gap: int = MAX_BACKWARD_GAP,
                          max_forward_gap: int = MAX_FORWARD_GAP,
                          max_fix_age: int = MAX_FIX_AGE,
                          max_activity_gap: int = MAX_ACTIVITY_GAP,
                          delay_limit: int = DELAY_LIMIT, delay_fill: int = DELAY_FILL,
                          bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Append the ten neighbour, distance and delay columns to extracted
    measurements.

    With ``s = STIME_SEC`` and ``age = s - LTIME_SEC``: the previous fix is
    used when ``s - prev.s`` is in [0, max_backward_gap] and both ages are in
    [0, max_fix_age]; the next fix when ``next.s - s`` is in
    [0, max_forward_gap] and both ages are in range. Activities of the
    neighbours are used when the gap is below ``max_activity_gap`` (negative
    gaps pass). DISTANCE is measured from the previous fix."""
    carried = ["STIME_SEC", "LTIME_SEC", "SPEED", "LAT", "LON", "ACTIVITY_STATE"]
    n = neighbours(df, carried, bucket_width=bucket_width)
    s, lt = F.col("STIME_SEC"), F.col("LTIME_SEC")
    prev, nxt = F.col("_PREV"), F.col("_NEXT")
    age = s - lt
    prev_age = prev["STIME_SEC"] - prev["LTIME_SEC"]
    next_age = nxt["STIME_SEC"] - nxt["LTIME_SEC"]
    back_gap = s - prev["STIME_SEC"]
    fwd_gap = nxt["STIME_SEC"] - s
    age_ok = _between(age, 0, max_fix_age)
    prev_fix = _between(back_gap, 0, max_backward_gap) & age_ok & _between(prev_age, 0, max_fix_age)
    next_fix = _between(fwd_gap, 0, max_forward_gap) & age_ok & _between(next_age, 0, max_fix_age)

    out = n.select(
        *[F.col(c) for c in df.columns],
        F.when(prev_fix, lt - prev["LTIME_SEC"]).alias("LAG_LTIME"),
        F.when(prev_fix, prev["SPEED"]).alias("LAG_SPEED"),
        F.when(prev_fix, prev["LAT"]).alias("LAG_LAT"),
        F.when(prev_fix, prev["LON"]).alias("LAG_LON"),
        F.when(back_gap < max_activity_gap, prev["ACTIVITY_STATE"]).alias("LAG_ACTIVITY"),
        F.when(next_fix, nxt["LTIME_SEC"] - lt).alias("LEAD_LTIME"),
        F.when(next_fix, nxt["SPEED"]).alias("LEAD_SPEED"),
        F.when(fwd_gap < max_activity_gap, nxt["ACTIVITY_STATE"]).alias("LEAD_ACTIVITY"),
    )
    return out.select(
        "*",
        haversine_metres("LAG_LAT", "LAG_LON", "LAT", "LON").alias("DISTANCE"),
        gps_delay("STIME_SEC", "LTIME_SEC", delay_limit, delay_fill).alias("GPS_DELAY"))
