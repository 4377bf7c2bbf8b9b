"""Labelled examples: union, labels, reproducible sampling and splitting.

Sampling and splitting never use ``sample``/``randomSplit``: their result
depends on partitioning, so a retried task or a second pass (the evaluator
recomputing the test part) could pick other rows. Instead each row gets a
number in [0, 1) from a seeded hash of its key (``hash_unit``), and rows are
kept or assigned by comparing it with a rate. The same seed and rows give
the same result on any cluster, exact copies share their fate, and the
whole selection is a filter inside the scan stage, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesense.functions.columns import (
    binary_label,
    hash_unit,
    parse_label_time,
    timestamp_to_seconds,
)

DEFAULT_SAMPLE_SEED = 2021
DEFAULT_SPLIT_SEED = 42
TEST_FRACTION = 0.2


def tag_source(df: DataFrame, name: str, column: str = "SOURCE_TABLE") -> DataFrame:
    """Add the name of the table a row came from."""
    return df.withColumn(column, F.lit(name))


def union_sources(frames: Mapping[str, DataFrame], tag: str | None = None) -> DataFrame:
    """UNION ALL by column name, optionally tagging each row with its
    source's name in column ``tag``."""
    parts = [tag_source(df, name, tag) if tag else df for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replicate_rows(df: DataFrame, k: int) -> DataFrame:
    """Every row ``k + 1`` times, from one scan of the input."""
    if k < 0:
        raise ValueError("k must be at least 0")
    return (df.withColumn("_COPY", F.explode(F.sequence(F.lit(0), F.lit(int(k)))))
            .drop("_COPY"))


def label_examples(df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse the time text (NULL when unreadable), add its epoch seconds
    STIME_SEC, the binary label Y and WIFI_CONNECTED_INT (NULL kept)."""
    return (df.withColumn("STIME", parse_label_time("STIME", zone))
            .withColumn("STIME_SEC", timestamp_to_seconds("STIME"))
            .withColumn("Y", binary_label("ENV_LABEL"))
            .withColumn("WIFI_CONNECTED_INT", F.col("WIFI_CONNECTED").cast("int")))


# Keep-rates per source table and label, chosen so that indoor and outdoor
# examples balance: (table, labels or None for "any label", rate). The first
# matching entry wins; rows matching none are dropped, as are NULL labels of
# the tables whose entries list labels.
BALANCE_RATES: tuple[tuple[str, tuple[str, ...] | None, float], ...] = (
    ("env_indoor", None, 0.633),
    ("env_outdoor", None, 1.0),
    ("geo_labeled", ("i", "o"), 1.0),
    ("geo_labeled", ("v",), 0.009),
    ("man_labeled", ("METRO", "INDOOR"), 0.093),
    ("man_labeled", (), 1.0),
)


def keep_rate(source: Column, label: Column,
              rates: tuple[tuple[str, tuple[str, ...] | None, float], ...] = BALANCE_RATES
              ) -> Column:
    """The keep-rate of a row from its source table and label. An empty label
    tuple means "any other non-NULL label"."""
    expr = None
    for table, labels, rate in rates:
        if labels is None:
            cond = source == table
        elif labels:
            cond = (source == table) & label.isin(*labels)
        else:
            cond = (source == table) & label.isNotNull()
        expr = F.when(cond, F.lit(rate)) if expr is None else expr.when(cond, F.lit(rate))
    return expr.otherwise(F.lit(0.0))


def sample_by_rate(df: DataFrame, rate: Column, key: str = "ROW_ID",
                   seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    """Keep each row with probability ``rate`` by its seeded key hash."""
    return df.where(hash_unit(key, seed, "sample") < rate)


def balanced_sample(tables: Mapping[str, DataFrame], seed: int = DEFAULT_SAMPLE_SEED,
                    key: str = "ROW_ID", tag: str = "SOURCE_TABLE") -> DataFrame:
    """Union of the labelled tables, each row kept by its table's and
    label's rate, tagged with its source table."""
    union = union_sources(tables, tag)
    return sample_by_rate(union, keep_rate(F.col(tag), F.col("ENV_LABEL")), key, seed)


def split_part(key: str = "ROW_ID", seed: int = DEFAULT_SPLIT_SEED,
               test_fraction: float = TEST_FRACTION) -> Column:
    """'test' for about ``test_fraction`` of the keys, else 'train'."""
    return F.when(hash_unit(key, seed, "split") < test_fraction, F.lit("test")) \
        .otherwise(F.lit("train"))


def split_train_test(df: DataFrame, key: str = "ROW_ID", seed: int = DEFAULT_SPLIT_SEED,
                     test_fraction: float = TEST_FRACTION) -> tuple[DataFrame, DataFrame]:
    """The training and test parts; together they are exactly the input."""
    tagged = df.withColumn("_PART", split_part(key, seed, test_fraction))
    return (tagged.where(F.col("_PART") == "train").drop("_PART"),
            tagged.where(F.col("_PART") == "test").drop("_PART"))


def fold_column(key: str = "ROW_ID", seed: int = DEFAULT_SPLIT_SEED, folds: int = 10) -> Column:
    """Cross-validation fold 0..folds-1 from the key hash (copies share it)."""
    return F.floor(hash_unit(key, seed, "fold") * folds).cast("int")
