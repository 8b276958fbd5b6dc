"""Validation and profiling of raw records and intake deliveries.

These reports find what the jobs cannot use (missing values, a wrong
schema) and expose dirty data (text variants, repeated and conflicting
records) before it skews a segmentation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.encoding import education_index, flag, income_index
from cohortlens.functions.time import hours_between, utc_date
from cohortlens.functions.validity import is_missing, problem_reasons
from cohortlens.operators.features import featurize
from cohortlens.plans.common import distinct_intake, intake, one_per_intake_id, records
from cohortlens.schema import NUMERIC_COLUMNS, RECORD_COLUMNS, RECORD_NAMES, RECORD_SCHEMA
from cohortlens.sources.models import published_stats
from cohortlens.sources.schema_check import check_record_schema
from cohortlens.session import output_folder
from cohortlens.sources.sinks import write_parquet
from cohortlens.sources.tables import read_table
from cohortlens.plans.reference_sql import (
    DISTINCT_INTAKE as _DI,
    RECORD_COLUMNS_SQL as _RC,
    encoded as _encoded,
    present as _present,
    stored_bounds as _stored_bounds,
    MENTAL_SCORE as _MENTAL,
    BACKGROUND_SCORE as _BACKGROUND,
)


def quarantine_student_records(spark: SparkSession, data_dir: str,
                               output_path: str | None = None) -> DataFrame:
    """Student records the train job cannot use, with every reason that applies, in order.

    The unusable records are written whole, with their reasons, to the side
    table at ``output_path`` (default a fresh folder under the checkpoint
    root) and read back from there.
    """
    flagged = records(spark, data_dir).withColumn("reasons", problem_reasons())
    bad = flagged.filter(F.size("reasons") > 0)
    path = output_folder(spark, output_path, "student_quarantine")
    write_parquet(bad, path)
    return spark.read.parquet(path).select("student_id", "reasons")


def intake_quarantine(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Distinct intake records that cannot be labelled, with every reason, in order.

    A null ``student_id`` is reported too (``missing_student_id``).  The
    quarantined records are written whole to the side table at
    ``output_path`` (default a fresh folder under the checkpoint root).
    """
    flagged = intake(spark, data_dir).withColumn(
        "reasons", problem_reasons(student_id_code="missing_student_id"))
    bad = one_per_intake_id(flagged.filter(F.size("reasons") > 0))
    path = output_folder(spark, output_path, "intake_quarantine")
    write_parquet(bad, path)
    return spark.read.parquet(path).select("intake_id", "student_id", "reasons")


CATEGORY_COLUMNS = ["gender", "department", "grade", "extracurricular_activities",
                    "internet_access_at_home", "parent_education_level", "family_income_level"]


def category_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every raw text value of each category column, with the code it encodes to.

    The seven columns are unpivoted into ``(column_name, value)`` pairs and
    counted in one grouped aggregate; codes are attached to the (few)
    distinct values afterwards.
    """
    pairs = records(spark, data_dir).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS
    ])))
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    code = (F.when(F.col("column_name").isin("extracurricular_activities", "internet_access_at_home"),
                   flag("value"))
            .when(F.col("column_name") == "parent_education_level", education_index("value"))
            .when(F.col("column_name") == "family_income_level", income_index("value")))
    return counts.withColumn("code", code.cast("int"))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NaN, range and mean of every numeric record column, in one aggregate pass."""
    df = records(spark, data_dir)
    types = dict(RECORD_COLUMNS)
    aggs = [F.count(F.lit(1)).alias("n")]
    specs = []
    for i, c in enumerate(NUMERIC_COLUMNS):
        is_double = types[c].typeName() == "double"
        val = F.when(~F.isnan(c), F.col(c)) if is_double else F.col(c)
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"null{i}"),
            (F.count_if(F.isnan(c)) if is_double else F.lit(0).cast("long")).alias(f"nan{i}"),
            F.min(val).cast("double").alias(f"min{i}"),
            F.max(val).cast("double").alias(f"max{i}"),
            F.avg(val).alias(f"avg{i}"),
        ]
        specs.append((i, c))
    agg = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("n").alias("n_rows"),
                 F.col(f"null{i}").alias("n_null"), F.col(f"nan{i}").alias("n_nan"),
                 F.col(f"min{i}").alias("min_value"), F.col(f"max{i}").alias("max_value"),
                 F.col(f"avg{i}").alias("mean_value"))
        for i, c in specs
    ])
    return agg.select(F.inline(rows))


def _repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose ``student_id`` occurs on two or more of them.

    Ids are counted alone, so only these few records are ever compared whole.
    """
    rows = records(spark, data_dir).select(*RECORD_NAMES).filter(F.col("student_id").isNotNull())
    several = rows.groupBy("student_id").count().filter("count > 1").select("student_id")
    return rows.join(several, "student_id", "left_semi")


def duplicate_student_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``student_id`` values on two or more records, with their number of distinct versions."""
    versions = _repeated(spark, data_dir).groupBy(*RECORD_NAMES).agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy("student_id").agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))


def dedupe_student_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with exact repeats removed; records differing in any column all stay."""
    return records(spark, data_dir).select(*RECORD_NAMES).distinct()


def schema_check_student_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the raw record schema matches the 23 expected columns, names and types.

    Jobs that read records call ``require_record_schema`` and fail on any
    row that is not ok.
    """
    return check_record_schema(spark, read_table(spark, data_dir, "student_records"))


def conflicting_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """For students with differing record versions, the columns whose values disagree.

    Versions are unpivoted to ``(student_id, column_name, value)`` with the
    value as text (the text form of a number is unique to it, once 0.0 is
    added to make the two zeros one, and NaN reads ``NaN``); distinct values are then counted per column, null counting as
    one value.
    """
    cols = [c for c in RECORD_NAMES if c != "student_id"]
    pairs = _repeated(spark, data_dir).select("student_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), (F.col(c) + 0.0 if isinstance(RECORD_SCHEMA[c].dataType, T.DoubleType) else F.col(c)).cast("string").alias("value"))
        for c in cols
    ])))
    distinct_values = pairs.distinct()
    counts = distinct_values.groupBy("student_id", "column_name").agg(
        (F.count("value") + F.max(F.col("value").isNull().cast("int"))).alias("n_values"))
    return counts.filter(F.col("n_values") > 1)


def intake_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, copies, distinct records and quarantined records of every intake file.

    Rows are first reduced to one per ``(batch_name, intake_id)``, so copies
    collapse before the batch totals are taken.
    """
    raw = read_table(spark, data_dir, "intake_records")
    problem = F.size(problem_reasons(student_id_code="missing_student_id")) > 0
    per_record = raw.groupBy("batch_name", "intake_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(problem.cast("int")).alias("bad"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
    )
    return (per_record.groupBy("batch_name").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        F.sum("bad").cast("long").alias("n_quarantined"),
        F.min("first").alias("first_received"),
        F.max("last").alias("last_received"),
    ).select("batch_name", "n_rows", "n_records", (F.col("n_rows") - F.col("n_records")).alias("n_copies"),
             "n_quarantined", "first_received", "last_received"))


def late_intake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival: records, records without submission time, late and early ones, and the longest lag."""
    df = distinct_intake(spark, data_dir)
    lag = hours_between("received_at", "submitted_at")
    return df.groupBy(utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("submitted_at").isNull()).alias("n_no_submit"),
        F.count_if(lag > 24).alias("n_late"),
        F.count_if(F.col("submitted_at") > F.col("received_at")).alias("n_ahead"),
        F.max(lag).alias("max_lag_hours"),
    )


def department_index_profile(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Per department: records, mean wellbeing and background index (published bounds), extracurricular share."""
    bounds, _ = published_stats(spark, data_dir, version)
    feats, _ = featurize(records(spark, data_dir), bounds)
    return feats.groupBy("department").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.when(~is_missing("mental_score"), F.col("mental_score"))).alias("avg_mental_score"),
        F.avg(F.when(~is_missing("background_score"), F.col("background_score"))).alias("avg_background_score"),
        F.avg(F.col("extracurricular_flag").cast("double")).alias("share_extracurricular"),
    )


# Reference SQL (DuckDB) of the reports above, over tables registered as views.

_REASONS = ("list_filter([" + ", ".join(
    f"CASE WHEN NOT {_present(c)} THEN '{code}' END" for code, c in [
        ("missing_total", "total_score"), ("missing_sleep", "sleep_hours_per_night"),
        ("missing_attendance", "attendance_percent"), ("missing_participation", "participation_score"),
        ("missing_study_hours", "study_hours_per_week")]) + "{extra}], lambda x: x IS NOT NULL)")

QUARANTINE_STUDENT_RECORDS_SQL = f"""SELECT student_id, reasons FROM (
  SELECT student_id, {_REASONS.format(extra='')} AS reasons FROM student_records) WHERE len(reasons) > 0"""

INTAKE_QUARANTINE_SQL = f"""SELECT intake_id, student_id, reasons FROM (
  SELECT intake_id, student_id,
    {_REASONS.format(extra=", CASE WHEN student_id IS NULL THEN 'missing_student_id' END")} AS reasons
  FROM {_DI}) WHERE len(reasons) > 0"""

CATEGORY_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n_rows, {code} AS code FROM student_records GROUP BY {c}"
    for c, code in [
        ("gender", "CAST(NULL AS INTEGER)"), ("department", "CAST(NULL AS INTEGER)"),
        ("grade", "CAST(NULL AS INTEGER)"),
        ("extracurricular_activities", "CASE WHEN extracurricular_activities = 'Yes' THEN 1 ELSE 0 END"),
        ("internet_access_at_home", "CASE WHEN internet_access_at_home = 'Yes' THEN 1 ELSE 0 END"),
        ("parent_education_level", "CASE parent_education_level WHEN 'High School' THEN 1 WHEN 'Bachelor''s' THEN 2 "
                                   "WHEN 'Master''s' THEN 3 WHEN 'PhD' THEN 4 ELSE 0 END"),
        ("family_income_level", "CASE family_income_level WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 "
                                "WHEN 'High' THEN 3 ELSE 0 END"),
    ])

_NUMERIC = [("age", False), ("attendance_percent", True), ("midterm_score", True), ("final_score", True),
            ("assignments_avg", True), ("quizzes_avg", True), ("participation_score", True),
            ("projects_score", True), ("total_score", True), ("study_hours_per_week", True),
            ("stress_level", False), ("sleep_hours_per_night", True)]

NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
  {f"count(*) FILTER (WHERE isnan({c}))" if dbl else "CAST(0 AS BIGINT)"} AS n_nan,
  CAST(min({f"CASE WHEN NOT isnan({c}) THEN {c} END" if dbl else c}) AS DOUBLE) AS min_value,
  CAST(max({f"CASE WHEN NOT isnan({c}) THEN {c} END" if dbl else c}) AS DOUBLE) AS max_value,
  avg({f"CASE WHEN NOT isnan({c}) THEN {c} END" if dbl else c}) AS mean_value FROM student_records"""
    for c, dbl in _NUMERIC)

DUPLICATE_STUDENT_REPORT_SQL = f"""SELECT student_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions FROM (
  SELECT {_RC}, count(*) AS n FROM student_records GROUP BY ALL) v
WHERE student_id IS NOT NULL GROUP BY student_id HAVING sum(n) >= 2"""

DEDUPE_STUDENT_RECORDS_SQL = f"SELECT DISTINCT {_RC} FROM student_records"

CONFLICTING_RECORD_FIELDS_SQL = f"""WITH v AS (SELECT DISTINCT {_RC} FROM student_records WHERE student_id IS NOT NULL),
m AS (SELECT student_id FROM v GROUP BY student_id HAVING count(*) >= 2),
p AS ({" UNION ALL ".join(
    f"SELECT v.student_id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM v JOIN m USING (student_id)"
    for c in _RC.split(", ")[1:])})
SELECT student_id, column_name,
  count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values
FROM p GROUP BY student_id, column_name HAVING n_values > 1"""

INTAKE_BATCH_SUMMARY_SQL = f"""WITH r AS (
  SELECT batch_name, intake_id, count(*) AS rows,
    max(CASE WHEN len({_REASONS.format(extra=", CASE WHEN student_id IS NULL THEN 'missing_student_id' END")}) > 0
        THEN 1 ELSE 0 END) AS bad,
    min(received_at) AS first, max(received_at) AS last
  FROM intake_records GROUP BY batch_name, intake_id)
SELECT batch_name, CAST(sum(rows) AS BIGINT) AS n_rows, count(*) AS n_records,
  CAST(sum(rows) - count(*) AS BIGINT) AS n_copies, CAST(sum(bad) AS BIGINT) AS n_quarantined,
  min(first) AS first_received, max(last) AS last_received
FROM r GROUP BY batch_name"""

LATE_INTAKE_ROWS_SQL = f"""SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS n_rows,
  count(*) FILTER (WHERE submitted_at IS NULL) AS n_no_submit,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(submitted_at) > 24 * 3600000000) AS n_late,
  count(*) FILTER (WHERE submitted_at > received_at) AS n_ahead,
  max((epoch_us(received_at) - epoch_us(submitted_at)) / 3600000000.0::DOUBLE) AS max_lag_hours
FROM {_DI} GROUP BY 1"""

DEPARTMENT_INDEX_PROFILE_SQL = f"""WITH enc AS ({_encoded("student_records")}),
bounds AS ({_stored_bounds()}),
f AS (SELECT enc.*, {_MENTAL} AS mental_score FROM enc),
g AS (SELECT f.*, {_BACKGROUND} AS background_score FROM f, bounds)
SELECT department, count(*) AS n_rows,
  avg(CASE WHEN {_present('mental_score')} THEN mental_score END) AS avg_mental_score,
  avg(CASE WHEN {_present('background_score')} THEN background_score END) AS avg_background_score,
  avg(CAST(xf AS DOUBLE)) AS share_extracurricular
FROM g GROUP BY department"""
