"""Schema snapshots, schema contracts and drift reports.

A snapshot stores a table's field list as JSON text so that later runs can
check their output against it. Checks compare field names and types; extra
columns and column order are ignored, and nullability is compared only on
request because Parquet reads mark every column nullable.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """Raised when a DataFrame does not carry the expected fields."""


_SIMPLE_TYPES = {"bigint": T.LongType, "int": T.IntegerType, "string": T.StringType,
                 "double": T.DoubleType, "boolean": T.BooleanType, "timestamp": T.TimestampType,
                 "date": T.DateType}


def struct_of(fields: Iterable[tuple[str, str]]) -> T.StructType:
    """A nullable StructType from (name, simple type name) pairs."""
    return T.StructType([T.StructField(n, _SIMPLE_TYPES[k]()) for n, k in fields])


def write_schema(spark: SparkSession, schema: T.StructType, path: str) -> str:
    """Store ``schema`` as one line of JSON text at ``path``, overwriting."""
    spark.createDataFrame([(schema.json(),)], "schema string") \
        .coalesce(1).write.mode("overwrite").text(path)
    return path


def read_schema(spark: SparkSession, path: str) -> T.StructType:
    """Load a schema stored by :func:`write_schema`."""
    line = spark.read.text(path).first()
    if line is None:
        raise FileNotFoundError(f"no schema stored at {path}")
    return T.StructType.fromJson(json.loads(line[0]))


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per field: POSITION (1-based), FIELD_NAME, FIELD_TYPE."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "POSITION int, FIELD_NAME string, FIELD_TYPE string")


def schema_differences(actual: T.StructType, expected: T.StructType | Iterable[tuple[str, str]],
                       check_nullability: bool = False) -> list[tuple[str, str, str | None, str]]:
    """(field, expected type, actual type or None, status) for every expected
    field whose status is not OK. Status is MISSING or TYPE_CHANGED (or
    NULLABILITY_CHANGED when asked to compare nullability)."""
    have = {f.name: f for f in actual.fields}
    if isinstance(expected, T.StructType):
        wanted = [(f.name, f.dataType.simpleString(), f.nullable) for f in expected.fields]
    else:
        wanted = [(name, kind, None) for name, kind in expected]
    problems = []
    for name, kind, nullable in wanted:
        field = have.get(name)
        if field is None:
            problems.append((name, kind, None, "MISSING"))
        elif field.dataType.simpleString() != kind:
            problems.append((name, kind, field.dataType.simpleString(), "TYPE_CHANGED"))
        elif check_nullability and nullable is not None and field.nullable != nullable:
            problems.append((name, kind, kind, "NULLABILITY_CHANGED"))
    return problems


def validate_schema(df: DataFrame, expected: T.StructType | Iterable[tuple[str, str]],
                    check_nullability: bool = False) -> DataFrame:
    """Return ``df`` unchanged if it has every expected field with the
    expected type; raise :class:`SchemaMismatch` listing the differences
    otherwise. Only the schema is inspected; no data is read."""
    problems = schema_differences(df.schema, expected, check_nullability)
    if problems:
        raise SchemaMismatch("schema check failed: " + "; ".join(
            f"{name} expected {kind} got {got} ({status})" for name, kind, got, status in problems))
    return df
