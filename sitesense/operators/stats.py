"""Exact and approximate order statistics without gathering values.

``lower_medians`` finds the exact lower median of many columns with a few
aggregate passes: approximate quantile sketches (fixed size, mergeable)
bracket the target rank, exact counts confirm the bracket, and the search
repeats inside it until few enough candidates remain to rank them directly.
Only a handful of scalars per column ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def clean_value(c: str) -> Column:
    """The column as double with NULL and NaN removed (both NULL)."""
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def approx_lower_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10000
                         ) -> dict[str, tuple[float | None, int]]:
    """(median, value count) per column with ``percentile_approx``; the rank
    error is at most count/accuracy. One aggregate pass."""
    aggs = []
    for i, c in enumerate(cols):
        v = clean_value(c)
        aggs += [F.percentile_approx(v, 0.5, accuracy).alias(f"m{i}"), F.count(v).alias(f"n{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m{i}"], row[f"n{i}"]) for i, c in enumerate(cols)}


def lower_medians(df: DataFrame, cols: Sequence[str], direct_limit: int = 200000,
                  accuracy: int = 10000, max_rounds: int = 12) -> dict[str, tuple[float | None, int]]:
    """Exact lower median (the smallest value v with at least half of the
    non-NULL, non-NaN values at or below v) and value count per column.
    The median is None when a column has no values.

    Each round brackets the target rank of every unresolved column with two
    sketch quantiles a <= b and counts exactly how many candidates lie below
    and at each. The rank then falls on a or b (done) or strictly inside one
    of three open ranges, which becomes the new candidate set. Bounds are
    exclusive, so a value repeated many times never stalls the search."""
    values = df.select(*[clean_value(c).alias(f"v{i}") for i, c in enumerate(cols)])
    counts = values.agg(*[F.count(f"v{i}").alias(f"n{i}") for i in range(len(cols))]).first()
    answer: dict[int, float | None] = {}
    # Open interval (lo, hi), target rank inside it, candidate count.
    state: dict[int, list] = {}
    for i in range(len(cols)):
        n = counts[f"n{i}"]
        if n:
            state[i] = [None, None, math.ceil(n / 2), n]
        else:
            answer[i] = None

    def inside(i: int, lo, hi) -> Column:
        v = F.col(f"v{i}")
        cond = v.isNotNull()
        if lo is not None:
            cond = cond & (v > F.lit(lo))
        if hi is not None:
            cond = cond & (v < F.lit(hi))
        return cond

    for _ in range(max_rounds):
        wide = [i for i, st in state.items() if st[3] > direct_limit]
        if not wide:
            break
        aggs = []
        for i in wide:
            lo, hi, r, m = state[i]
            q, d = r / m, 2.0 / accuracy
            v = F.when(inside(i, lo, hi), F.col(f"v{i}"))
            aggs.append(F.percentile_approx(v, [max(0.0, q - d), min(1.0, q + d)], accuracy)
                        .alias(f"q{i}"))
        qs = values.agg(*aggs).first()
        aggs = []
        for i in wide:
            lo, hi, _, _ = state[i]
            a, b = qs[f"q{i}"]
            v, base = F.col(f"v{i}"), inside(i, lo, hi)
            aggs += [F.count_if(base & (v < F.lit(a))).alias(f"la{i}"),
                     F.count_if(base & (v <= F.lit(a))).alias(f"ea{i}"),
                     F.count_if(base & (v < F.lit(b))).alias(f"lb{i}"),
                     F.count_if(base & (v <= F.lit(b))).alias(f"eb{i}")]
        cs = values.agg(*aggs).first()
        for i in wide:
            lo, hi, r, m = state[i]
            a, b = qs[f"q{i}"]
            la, ea, lb, eb = (cs[f"{k}{i}"] for k in ("la", "ea", "lb", "eb"))
            if r <= la:
                state[i] = [lo, a, r, la]
            elif r <= ea:
                answer[i] = a
            elif r <= lb:
                state[i] = [a, b, r - ea, lb - ea]
            elif r <= eb:
                answer[i] = b
            else:
                state[i] = [b, hi, r - eb, m - eb]
        for i in list(state):
            if i in answer:
                del state[i]

    # Rank the few remaining candidates of each column directly, from one
    # scan: every row is unpacked into (column, value) pairs and only the
    # pairs inside their column's open interval are kept.
    if state:
        pairs = F.inline(F.array(*[F.struct(F.lit(i).alias("_I"), F.col(f"v{i}").alias("_V"))
                                   for i in state]))
        keep = None
        rank = None
        for i, (lo, hi, r, _) in state.items():
            v = F.col("_V")
            cond = (F.col("_I") == i) & v.isNotNull()
            if lo is not None:
                cond = cond & (v > F.lit(lo))
            if hi is not None:
                cond = cond & (v < F.lit(hi))
            keep = cond if keep is None else keep | cond
            rank = (F.when(F.col("_I") == i, F.lit(r)) if rank is None
                    else rank.when(F.col("_I") == i, F.lit(r)))
        cand = values.select(pairs).where(keep).withColumn("_R", rank)
        w = Window.partitionBy("_I").orderBy("_V")
        for row in (cand.withColumn("_K", F.row_number().over(w))
                    .where(F.col("_K") == F.col("_R")).select("_I", "_V").collect()):
            answer[row["_I"]] = row["_V"]
    return {c: (answer[i], counts[f"n{i}"]) for i, c in enumerate(cols)}
