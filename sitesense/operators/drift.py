"""Population stability index (PSI) between a baseline and a current
table, per feature.

Both tables are turned into long rows (FEATURE, NUM, CAT). Numeric features
are binned by the baseline's approximate deciles (one fixed-size sketch per
feature), categorical ones by value; NULL and NaN form their own bin. Bin
counts are partial aggregates, so the work per task is bounded however large
or skewed the tables are; only the per-feature bin table (features x bins
rows) is combined at the end.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NULL_BIN = "NULL"


def long_format(df: DataFrame, numeric: Mapping[str, str],
                categorical: Mapping[str, str]) -> DataFrame:
    """One row per input row and feature: FEATURE, NUM (double), CAT (string).
    The mappings go from feature name to the column holding it."""
    items = [F.struct(F.lit(name).alias("FEATURE"), F.col(col).cast("double").alias("NUM"),
                      F.lit(None).cast("string").alias("CAT")) for name, col in numeric.items()]
    items += [F.struct(F.lit(name).alias("FEATURE"), F.lit(None).cast("double").alias("NUM"),
                       F.col(col).cast("string").alias("CAT")) for name, col in categorical.items()]
    return df.select(F.inline(F.array(*items)))


def quantile_edges(baseline: DataFrame, bins: int = 10, accuracy: int = 10000) -> DataFrame:
    """FEATURE, EDGES: the baseline's inner quantile cut points per numeric
    feature (distinct, ascending)."""
    probs = [i / bins for i in range(1, bins)]
    num = F.col("NUM")
    return (baseline.where(num.isNotNull() & ~F.isnan(num))
            .groupBy("FEATURE")
            .agg(F.array_sort(F.array_distinct(F.percentile_approx(num, probs, accuracy)))
                 .alias("EDGES")))


def binned(long_rows: DataFrame, edges: DataFrame) -> DataFrame:
    """FEATURE, BIN for every long row: the number of edges below a numeric
    value, the value of a category, or NULL_BIN. The edge table has one row
    per numeric feature, so it is broadcast."""
    num = F.col("NUM")
    below = F.size(F.filter(F.col("EDGES"), lambda e: e < num))
    bin_ = (F.when(F.col("CAT").isNotNull(), F.concat(F.lit("="), F.col("CAT")))
            .when(num.isNull() | F.isnan(num), F.lit(NULL_BIN))
            .otherwise(F.concat(F.lit("#"), below.cast("string"))))
    return (long_rows.join(F.broadcast(edges), "FEATURE", "left")
            .select("FEATURE", bin_.alias("BIN")))


def psi_from_bins(baseline_bins: DataFrame, current_bins: DataFrame,
                  epsilon: float = 1e-4) -> DataFrame:
    """FEATURE, PSI, BASELINE_ROWS, CURRENT_ROWS from binned rows.
    PSI = sum over bins of (q - p) * ln(q / p), with p and q the baseline and
    current shares floored at ``epsilon`` so empty bins stay finite."""
    r = baseline_bins.groupBy("FEATURE", "BIN").agg(F.count(F.lit(1)).alias("_R"))
    c = current_bins.groupBy("FEATURE", "BIN").agg(F.count(F.lit(1)).alias("_C"))
    per_feature = Window.partitionBy("FEATURE")
    both = (r.join(c, ["FEATURE", "BIN"], "full")
            .fillna(0, subset=["_R", "_C"])
            .withColumn("_RT", F.sum("_R").over(per_feature))
            .withColumn("_CT", F.sum("_C").over(per_feature)))
    p = F.greatest(F.coalesce(F.try_divide("_R", "_RT"), F.lit(0.0)), F.lit(epsilon))
    q = F.greatest(F.coalesce(F.try_divide("_C", "_CT"), F.lit(0.0)), F.lit(epsilon))
    return (both.groupBy("FEATURE")
            .agg(F.sum((q - p) * F.log(q / p)).alias("PSI"),
                 F.first("_RT").alias("BASELINE_ROWS"), F.first("_CT").alias("CURRENT_ROWS")))


def population_stability(baseline: DataFrame, current: DataFrame, bins: int = 10,
                         epsilon: float = 1e-4, accuracy: int = 10000) -> DataFrame:
    """PSI per feature of two long-format tables (see :func:`long_format`)."""
    edges = quantile_edges(baseline, bins, accuracy)
    return psi_from_bins(binned(baseline, edges), binned(current, edges), epsilon)
