"""Helpers shared by the text operators: reading tables, storing intermediate
results in the cluster's shared folder, and streaming Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesense.session import join_path, new_work_dir

# Python tasks handle this many rows of a batch at a time, so that the Python
# objects made for a few long texts are gone before the next ones are made.
SLICE_ROWS = 128
# Bytes of a text that are cut into words at a time.
BLOCK = 1 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``tables_dir``."""
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def texts_of(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and the text, with NULL texts as empty ones, so that other
    columns of the input never clash with an operator's own."""
    return docs.select(F.col(key).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back. Later
    steps then survive lost executors and never compute ``df`` twice."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, schema: str, start: Callable[[], Callable[[dict], dict]],
             slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Stream ``df`` through Python in slices. ``start`` runs once per task and
    returns a function from a slice's columns (lists by name) to the result's
    columns (lists or arrays by name)."""
    target = df.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow = to_arrow_schema(target)
        step = start()
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                out = step(batch.slice(at, slice_rows).to_pydict())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, target)


def word_blocks(data: bytes, size: int = BLOCK) -> Iterator[list[bytes]]:
    """The blank-separated words of a text, a block at a time, so that the objects made for
    a very long text stay few."""
    at = 0
    while len(data) - at > size:
        end = data.find(b" ", at + size)
        if end < 0:
            break
        yield data[at:end].split()
        at = end
    yield data[at:].split()


def shared_files(folder: str):
    """The file system that holds ``folder`` and the folder's path in it, for
    files that Spark has no writer for. Works for local paths and URIs alike."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(arrow_uri(folder))


def arrow_uri(folder: str) -> str:
    """Arrow's name for a folder that Spark reaches through one of Hadoop's S3 clients."""
    return re.sub(r"^s3[an]://", "s3://", folder)
