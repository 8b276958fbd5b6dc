"""Table readers.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers only declare the scan; Catalyst prunes columns and pushes filters
into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.schema import RECORD_NAMES, RECORD_SCHEMA, SOURCE_NAMES
from cohortlens.session import fresh_run_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read every Parquet file matching the given paths or glob patterns as one table with the columns of all."""
    return spark.read.option("mergeSchema", True).parquet(*paths)


def read_records_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw records from CSV files whose header has the source names or the cleaned ones.

    The schema is given rather than inferred (no extra pass over the
    files), and the header is checked against it, so a file whose columns
    are reordered or renamed fails instead of binding by position.
    """
    header = spark.read.option("header", True).csv(path).columns
    names = SOURCE_NAMES if header == SOURCE_NAMES else RECORD_NAMES
    schema = T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, RECORD_SCHEMA.fields)])
    rows = spark.read.option("header", True).option("enforceSchema", False).schema(schema).csv(path)
    return rows.toDF(*RECORD_NAMES)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw records from a ``.csv`` file or folder, or else from Parquet."""
    return read_records_csv(spark, path) if path.rstrip("/").lower().endswith(".csv") else spark.read.parquet(path)


#: Stands for a quoted empty field while CSV is read; it is no character of any text.
_EMPTY = "\uffff"


def read_delivery(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read raw records from CSV files, whatever their names: the records, and the lines that don't fit.

    Header names may be the source's or the cleaned ones, in any case; further columns are ignored, but a
    missing one is an error.  An empty field is null, a quoted one empty text; white space and
    line breaks in quotes stay as they are.  Lines with other columns or types come back whole in ``line``.
    """
    options = {"header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    known = {source.lower(): name for name, source in zip(RECORD_NAMES, SOURCE_NAMES)} | {name: name for name in RECORD_NAMES}
    header = spark.read.options(**options).csv(path).columns
    names = {known[h.lower()]: h for h in header if h.lower() in known}
    if missing := [name for name in RECORD_NAMES if name not in names]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    types = {h: RECORD_SCHEMA[name].dataType for name, h in names.items()}
    schema = T.StructType([T.StructField(h, types.get(h, T.StringType())) for h in header]).add("_line", T.StringType())
    rows = (spark.read.options(**options, emptyValue=_EMPTY, enforceSchema=False, mode="PERMISSIVE", columnNameOfCorruptRecord="_line")
            .schema(schema).csv(path))
    fields = [F.when(F.col(f"`{h}`") == _EMPTY, "").otherwise(F.col(f"`{h}`")) if types[h] == T.StringType() else F.col(f"`{h}`") for h in
              (names[name] for name in RECORD_NAMES)]
    parsed = fresh_run_dir(spark, "delivery")  # files are parsed once, however often the records are read
    rows.select(*[f.alias(name) for f, name in zip(fields, RECORD_NAMES)], F.col("_line").alias("line")).write.parquet(parsed)
    table = spark.read.parquet(parsed)
    return table.filter("line is null").drop("line"), table.filter("line is not null").select("line")
