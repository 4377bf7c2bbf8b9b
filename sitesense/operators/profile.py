"""Profiling building blocks: counts per band, NULL counts, repeated rows.

All of them are single partial-then-final aggregates, so the work per task
is bounded whatever the skew of the grouped values: map-side combining
collapses a hot key to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def band_counts(spark: SparkSession, labelled: DataFrame, bands: Sequence[str],
                column: str = "BUCKET", count_name: str = "ROWS") -> DataFrame:
    """Rows per band label, every band of ``bands`` listed (0 when empty), in
    the order of ``bands``."""
    counts = labelled.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    names = spark.createDataFrame([(b, i) for i, b in enumerate(bands)],
                                  f"{column} string, _ORDER int")
    return (names.join(counts, column, "left")
            .select(column, F.coalesce(count_name, F.lit(0)).cast("long").alias(count_name),
                    "_ORDER")
            .orderBy("_ORDER").drop("_ORDER"))


def share_of_total(df: DataFrame, count: str = "ROWS", name: str = "SHARE") -> DataFrame:
    """Add ``count / sum(count)``. Only for small result tables (one row per
    band or group): the total is a window over the whole table."""
    total = F.sum(count).over(Window.partitionBy(F.lit(0)))
    return df.withColumn(name, F.try_divide(F.col(count).cast("double"), total))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: TABLE_NAME, COLUMN_NAME, ROWS, NULL_ROWS. NaN is a
    value, not NULL. One aggregate pass over the table."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_ROWS"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_N{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(f"_N{i}").alias("NULL_ROWS"))
                      for i, c in enumerate(cols)])
    return (agg.select(F.lit(table_name).alias("TABLE_NAME"), F.col("_ROWS").alias("ROWS"),
                       F.inline(pairs))
            .select("TABLE_NAME", "COLUMN_NAME", "ROWS", "NULL_ROWS"))


def repeated_rows(df: DataFrame, table_name: str, keys: Iterable[str]) -> DataFrame:
    """ROWS, DISTINCT_ROWS (equal rows once, NULL equal to NULL),
    EXTRA_COPIES and REPEATED_KEYS (key tuples seen in more than one row)."""
    keys = list(keys)
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_C"))
    per_key = whole.groupBy(*keys).agg(F.sum("_C").alias("_N"), F.count(F.lit(1)).alias("_D"))
    totals = per_key.agg(F.coalesce(F.sum("_N"), F.lit(0)).cast("long").alias("ROWS"),
                         F.coalesce(F.sum("_D"), F.lit(0)).cast("long").alias("DISTINCT_ROWS"),
                         F.count_if(F.col("_N") > 1).alias("REPEATED_KEYS"))
    return totals.select(F.lit(table_name).alias("TABLE_NAME"), "ROWS", "DISTINCT_ROWS",
                         (F.col("ROWS") - F.col("DISTINCT_ROWS")).alias("EXTRA_COPIES"),
                         "REPEATED_KEYS")


def outside_vocabulary(df: DataFrame, column: str, vocabulary: Iterable[str],
                       label: str) -> DataFrame:
    """COLUMN_NAME, RAW_VALUE, ROWS for values not in ``vocabulary`` (exact
    match), NULL included as its own value."""
    values = list(vocabulary)
    c = F.col(column)
    return (df.where(c.isNull() | ~c.isin(*values))
            .groupBy(c.alias("RAW_VALUE")).agg(F.count(F.lit(1)).alias("ROWS"))
            .select(F.lit(label).alias("COLUMN_NAME"), "RAW_VALUE", "ROWS"))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
