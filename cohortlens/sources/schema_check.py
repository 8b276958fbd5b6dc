"""Validation of a raw record schema against the expected 23 columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlens.schema import RECORD_COLUMNS

CHECK_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("expected_type", T.StringType(), False),
    T.StructField("found_type", T.StringType(), True),
    T.StructField("found_position", T.IntegerType(), True),
    T.StructField("ok", T.BooleanType(), False),
])


def schema_rows(schema: T.StructType) -> list[tuple]:
    """One tuple per expected column: position, name, expected and found type and position, ok."""
    found = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(schema.fields)}
    rows = []
    for pos, (name, dtype) in enumerate(RECORD_COLUMNS, start=1):
        expected = dtype.simpleString()
        fpos, ftype = found.get(name, (None, None))
        rows.append((pos, name, expected, ftype, fpos, fpos == pos and ftype == expected))
    return rows


def check_record_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Report, as a DataFrame, how ``df``'s schema matches the expected columns."""
    return spark.createDataFrame(schema_rows(df.schema), CHECK_SCHEMA)


def require_record_schema(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, or raise if any expected column is missing, moved or retyped."""
    bad = [r for r in schema_rows(df.schema) if not r[5]]
    if bad:
        details = ", ".join(f"{r[1]} (expected {r[2]} at {r[0]}, found {r[3]} at {r[4]})" for r in bad)
        raise ValueError(f"record schema does not match: {details}")
    return df
