"""Reports over the four labelled tables: balance, time coverage, sampled
and enlarged training sets, and the reproducible train/test assignment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesense.functions.columns import parse_label_time, utc_wall_clock
from sitesense.operators.profile import share_of_total
from sitesense.operators.sampling import (
    DEFAULT_SAMPLE_SEED,
    DEFAULT_SPLIT_SEED,
    balanced_sample,
    label_examples,
    replicate_rows,
    split_part,
    union_sources,
)
from sitesense.sources.schema import validate_schema
from sitesense.sources.tables import LABELLED_COLUMNS, LABELLED_FIELDS, LABELLED_TABLES, Tables

# Field list of the sampled training extract.
TRAINING_EXTRACT_FIELDS = tuple(
    (n, "timestamp" if n == "STIME" else k) for n, k in LABELLED_FIELDS
) + (("STIME_SEC", "bigint"), ("Y", "int"), ("WIFI_CONNECTED_INT", "int"))


def all_examples(spark: SparkSession, tables_dir: str, tag: str | None = None) -> DataFrame:
    """All rows of the four labelled tables, copies included, by name."""
    return union_sources(Tables(spark, tables_dir).labelled_set(), tag)


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples per exact label, smallest count first."""
    return (all_examples(spark, tables_dir).groupBy("ENV_LABEL")
            .agg(F.count(F.lit(1)).alias("ROWS"))
            .orderBy(F.col("ROWS").asc(), F.col("ENV_LABEL").asc_nulls_first()))


def label_source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples per source table and exact label."""
    return (all_examples(spark, tables_dir, "SOURCE_TABLE").groupBy("SOURCE_TABLE", "ENV_LABEL")
            .agg(F.count(F.lit(1)).alias("ROWS")))


def distinct_rows(spark: SparkSession, tables_dir: str, table: str = "geo_labeled") -> DataFrame:
    """Each distinct row of one labelled table once (NULL equals NULL and NaN
    equals NaN, as in Spark's grouping)."""
    if table not in LABELLED_TABLES:
        raise ValueError(f"not a labelled table: {table}")
    return Tables(spark, tables_dir).labelled(table).dropDuplicates()


def label_time_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled table, empty ones included: rows, NULL times and
    unreadable time texts."""
    unreadable = F.col("STIME").isNotNull() & parse_label_time("STIME").isNull()
    counts = [table.agg(F.count(F.lit(1)).alias("ROWS"),
                        F.count_if(F.col("STIME").isNull()).alias("NULL_TIMES"),
                        F.count_if(unreadable).alias("UNPARSEABLE_TIMES"))
              .select(F.lit(name).alias("TABLE_NAME"), "*")
              for name, table in Tables(spark, tables_dir).labelled_set().items()]
    return reduce(DataFrame.unionByName, counts)


def label_time_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples per source table and UTC day of the parsed time."""
    ex = label_examples(all_examples(spark, tables_dir, "SOURCE_TABLE"))
    return (ex.select("SOURCE_TABLE", F.to_date(utc_wall_clock("STIME_SEC")).alias("DAY"))
            .groupBy("SOURCE_TABLE", "DAY").agg(F.count(F.lit(1)).alias("ROWS")))


def enlarged_training_set(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """All labelled rows, each ``k + 1`` times, columns unchanged."""
    return replicate_rows(all_examples(spark, tables_dir), k).select(*LABELLED_COLUMNS)


def balanced_examples(spark: SparkSession, tables_dir: str,
                      seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    """The balanced sample with labels and parsed times, tagged with
    SOURCE_TABLE."""
    return label_examples(balanced_sample(Tables(spark, tables_dir).labelled_set(), seed))


def balanced_training_set(spark: SparkSession, tables_dir: str,
                          seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    """The balanced training extract: 27 labelled columns with a parsed
    time, STIME_SEC, Y and WIFI_CONNECTED_INT, checked against its fields."""
    out = balanced_examples(spark, tables_dir, seed).select(
        *[n for n, _ in TRAINING_EXTRACT_FIELDS])
    return validate_schema(out, TRAINING_EXTRACT_FIELDS)


def training_class_balance(spark: SparkSession, tables_dir: str,
                           seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    """Sampled rows per source table and binary label, with their share."""
    counts = (balanced_examples(spark, tables_dir, seed).groupBy("SOURCE_TABLE", "Y")
              .agg(F.count(F.lit(1)).alias("ROWS")))
    return share_of_total(counts)


def train_test_split(spark: SparkSession, tables_dir: str,
                     seed: int = DEFAULT_SPLIT_SEED) -> DataFrame:
    """Every labelled row with its part, 'train' or 'test' (about 20%)."""
    ex = all_examples(spark, tables_dir, "SOURCE_TABLE")
    return ex.select("ROW_ID", "SOURCE_TABLE", split_part("ROW_ID", seed).alias("PART"))
