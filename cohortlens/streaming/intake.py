"""Streaming jobs over delivered intake records.

Every job reads the intake folder as a file stream with a fixed schema,
drops re-sent copies of an ``intake_id`` across micro-batches with the
streaming de-duplication operator (its keys live in the state store and
are restored with the checkpoint), labels records with the stored
statistics of a published model version (so a record's label never
depends on its micro-batch) and hands each micro-batch to a writer that is
safe to repeat: batch ``n`` always writes folder ``batch_id=n``, so a batch
replayed after a failure rewrites its own output and nothing else.

De-duplication keeps every ``intake_id`` seen, which is exact whatever the
delay between a record and its copy, and whatever the order of the files.
That state grows with the feed, so it is kept in RocksDB, on disk, unless
the session names a state store of its own.

A run keeps a copy of its model, so a later call that resumes it labels
with the same one, whatever has been published since.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.time import utc_date
from cohortlens.functions.validity import problem_reasons
from cohortlens.operators.upsert import KeyedTable
from cohortlens.plans.common import chosen_model, label_with_model, output_columns
from cohortlens.plans.predict import UPSERT_COLUMNS
from cohortlens.schema import INTAKE_SCHEMA
from cohortlens.session import fresh_run_dir
from cohortlens.sources.models import SegmentModel, load_saved_model, save_model
from cohortlens.sources.tables import table_path
from cohortlens.plans.predict import PREDICT_SEGMENTS_SQL, UPSERT_STUDENT_SEGMENTS_SQL
from cohortlens.plans.reference_sql import labelled as _labelled
from cohortlens.plans.validation import INTAKE_QUARANTINE_SQL


def stream_source(source: str) -> tuple[str, str | None]:
    """``(folder, file name filter)`` to stream a table from.

    A table is normally a folder that new files are added to; a table kept
    as one local file is streamed from its folder, filtered to its name.
    """
    local = source[len("file://"):] if source.startswith("file://") else (None if "://" in source else source)
    if local is not None and os.path.isfile(local):
        return os.path.dirname(source.rstrip("/")), os.path.basename(source.rstrip("/"))
    return source, None


def intake_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of intake records from ``source`` with copies of an ``intake_id`` dropped."""
    folder, name_filter = stream_source(source)
    reader = spark.readStream.schema(INTAKE_SCHEMA)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).dropDuplicates(["intake_id"])


def run_model(spark: SparkSession, run_dir: str, data_dir: str, version: int | None = None, model_path: str | None = None) -> SegmentModel:
    """The model of a run: the copy in its folder, or, for a new run, the chosen one, which is copied there."""
    try:
        model = load_saved_model(spark, f"{run_dir}/model")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        model = chosen_model(spark, data_dir, version, model_path)
        save_model(spark, model, f"{run_dir}/model", version=model.version)
    if version is not None and version != model.version:
        raise ValueError(f"the run in {run_dir} uses model version {model.version}, not {version}")
    return model


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_STATE = "org.apache.spark.sql.execution.streaming.state"


def _run(spark: SparkSession, query_builder, checkpoint: str, trigger_once: bool = True):
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if trigger_once else q
    # A query keeps the settings it starts with, so the session's own can be put back at once.
    provider = spark.conf.get(STATE_STORE)
    if provider.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE, f"{_STATE}.RocksDBStateStoreProvider")
    try:
        handle = q.start()
    finally:
        spark.conf.set(STATE_STORE, provider)
    if trigger_once:
        handle.awaitTermination()
        if handle.exception() is not None:
            raise handle.exception()
    return handle


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def _read_batches(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    try:
        return spark.read.parquet(folder).select(*columns)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def stream_predict_segments(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                            version: int | None = None, max_files_per_trigger: int | None = None,
                            model_path: str | None = None) -> DataFrame:
    """Label intake records as they arrive and append them to ``<run_dir>/predicted``.

    Unusable records go whole to ``<run_dir>/quarantine``.  Progress is
    kept in ``<run_dir>/checkpoint``: calling again with the same
    ``run_dir`` resumes where the last run stopped.  Returns the labelled
    table, which equals the batch predict job's.
    """
    run_dir = (run_dir or fresh_run_dir(spark, "stream_predict_segments")).rstrip("/")
    model = run_model(spark, run_dir, data_dir, version, model_path)
    stream = intake_stream(spark, table_path(data_dir, "intake_records"), max_files_per_trigger)
    out_cols = output_columns(["intake_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        # Both outputs come from one reading and de-duplication of the batch.
        batch.persist()
        try:
            kept, rejected = label_with_model(batch, model)
            _write_batch(kept.select(*out_cols), f"{run_dir}/predicted", batch_id)
            _write_batch(rejected.select(*[f.name for f in INTAKE_SCHEMA.fields]),
                         f"{run_dir}/quarantine", batch_id)
        finally:
            batch.unpersist()

    _run(spark, stream.writeStream.foreachBatch(write), f"{run_dir}/checkpoint")
    out = _read_batches(spark, f"{run_dir}/predicted", out_cols)
    return out if out is not None else spark.createDataFrame([], _empty_schema(spark, out_cols))


def _empty_schema(spark: SparkSession, cols: list[str]):
    known = {f.name: f.dataType for f in INTAKE_SCHEMA.fields}
    known.update({"score_cluster": T.IntegerType(), "background_cluster": T.IntegerType(),
                  "score_cluster_label": T.StringType(), "background_cluster_label": T.StringType(),
                  "reasons": T.ArrayType(T.StringType()), "day": T.DateType(), "n_rows": T.LongType()})
    return T.StructType([T.StructField(c, known[c], True) for c in cols])


def stream_intake_quarantine(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Split unusable intake records, whole and with their reasons, into ``<run_dir>/quarantine``."""
    run_dir = (run_dir or fresh_run_dir(spark, "stream_intake_quarantine")).rstrip("/")
    stream = intake_stream(spark, table_path(data_dir, "intake_records"), max_files_per_trigger)
    flagged = stream.withColumn("reasons", problem_reasons(student_id_code="missing_student_id"))
    bad = flagged.filter(F.size("reasons") > 0)

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{run_dir}/quarantine", batch_id)

    _run(spark, bad.writeStream.foreachBatch(write), f"{run_dir}/checkpoint")
    cols = ["intake_id", "student_id", "reasons"]
    out = _read_batches(spark, f"{run_dir}/quarantine", cols)
    return out if out is not None else spark.createDataFrame([], _empty_schema(spark, cols))


def stream_upsert_student_segments(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                                   version: int | None = None, max_files_per_trigger: int | None = None,
                                   model_path: str | None = None) -> DataFrame:
    """Keep ``<run_dir>/students`` at one current segment row per student as records arrive.

    Each micro-batch is merged into the keyed table (latest ``received_at``
    wins, ties to the greater ``intake_id``) under its batch id.
    """
    run_dir = (run_dir or fresh_run_dir(spark, "stream_upsert_student_segments")).rstrip("/")
    model = run_model(spark, run_dir, data_dir, version, model_path)
    stream = intake_stream(spark, table_path(data_dir, "intake_records"), max_files_per_trigger)
    table = KeyedTable(spark, f"{run_dir}/students", "student_id", ["received_at", "intake_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        kept, _ = label_with_model(batch, model)
        table.merge(kept.filter(F.col("student_id").isNotNull()).select(*UPSERT_COLUMNS), batch_id)

    _run(spark, stream.writeStream.foreachBatch(write), f"{run_dir}/checkpoint")
    out = table.read()
    return out if out is not None else spark.createDataFrame([], _empty_schema(spark, UPSERT_COLUMNS))


def stream_segment_counts_daily(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                                version: int | None = None, max_files_per_trigger: int | None = None,
                                model_path: str | None = None) -> DataFrame:
    """Running count of labelled records per UTC day of submission and background segment.

    A streaming aggregation keeps one counter per (day, segment) in the
    state store, so records arriving days late still land in their own
    day; each micro-batch's changed counters are merged into
    ``<run_dir>/daily_counts`` (the running count only grows, so the
    greater count wins).
    """
    run_dir = (run_dir or fresh_run_dir(spark, "stream_segment_counts_daily")).rstrip("/")
    model = run_model(spark, run_dir, data_dir, version, model_path)
    stream = intake_stream(spark, table_path(data_dir, "intake_records"), max_files_per_trigger)
    kept, _ = label_with_model(stream, model)
    counts = (kept.filter(F.col("submitted_at").isNotNull())
              .groupBy(utc_date("submitted_at").alias("day"), "background_cluster_label")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    table = KeyedTable(spark, f"{run_dir}/daily_counts", ["day", "background_cluster_label"], ["n_rows"])

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    _run(spark, counts.writeStream.outputMode("update").foreachBatch(write), f"{run_dir}/checkpoint")
    cols = ["day", "background_cluster_label", "n_rows"]
    out = table.read()
    return out.select(*cols) if out is not None else spark.createDataFrame([], _empty_schema(spark, cols))


# Reference SQL (DuckDB): a stream read to its end returns what the batch queries do.

STREAM_PREDICT_SEGMENTS_SQL = PREDICT_SEGMENTS_SQL
STREAM_INTAKE_QUARANTINE_SQL = INTAKE_QUARANTINE_SQL
STREAM_UPSERT_STUDENT_SEGMENTS_SQL = UPSERT_STUDENT_SEGMENTS_SQL
STREAM_SEGMENT_COUNTS_DAILY_SQL = _labelled() + """SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day,
  background_cluster_label, count(*) AS n_rows
FROM labelled WHERE submitted_at IS NOT NULL GROUP BY 1, 2"""
