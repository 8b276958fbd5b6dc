"""Shared steps of the jobs: reading, de-duplicating, featurizing and labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.features import featurize, usable_for_segments
from cohortlens.operators.segments import assign_segments
from cohortlens.schema import RECORD_NAMES
from cohortlens.sources.models import SegmentModel, latest_release, load_published_model, load_saved_model
from cohortlens.sources.schema_check import require_record_schema
from cohortlens.sources.tables import read_records, read_table

LABEL_COLUMNS = ["score_cluster", "background_cluster", "score_cluster_label", "background_cluster_label"]


def intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake records as delivered, re-sent copies included."""
    return read_table(spark, data_dir, "intake_records")


def one_per_intake_id(df: DataFrame) -> DataFrame:
    """Keep one row per ``intake_id``.

    Copies repeat an ``intake_id`` with identical content, so any row of a
    key represents it, and every per-row step (codes, indices, labels,
    filters) gives copies identical results.  Jobs therefore filter and
    label first and de-duplicate last, so the shuffle on ``intake_id``
    carries only the few columns a report needs, and only usable rows.
    The aggregate is partial before the shuffle, so a key sent many times
    moves one row per task.
    """
    return df.dropDuplicates(["intake_id"])


def distinct_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake records with re-sent copies removed: one row per ``intake_id``."""
    return one_per_intake_id(intake(spark, data_dir))


def records(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Raw student records; fails when a column is missing, moved or retyped.

    They come from the data folder's ``student_records`` table, or from the
    CSV or Parquet files at ``source``.
    """
    raw = read_records(spark, source) if source else read_table(spark, data_dir, "student_records")
    return require_record_schema(raw)


def published_model(spark: SparkSession, data_dir: str, version: int | None = None) -> SegmentModel:
    return load_published_model(spark, data_dir, version)


def chosen_model(spark: SparkSession, data_dir: str, version: int | None, model_path: str | None,
                 published_dir: str | None = None) -> SegmentModel:
    """The model that a train job saved at ``model_path``, or else a version published in ``published_dir`` or the data folder."""
    if model_path:
        return load_saved_model(spark, model_path)
    return published_model(spark, (latest_release(spark, published_dir) or published_dir) if published_dir else data_dir, version)


def label_with_model(df: DataFrame, model: SegmentModel, bounds=None,
                     with_distance: bool = False) -> tuple[DataFrame, DataFrame]:
    """Featurize ``df`` and split it into ``(labelled usable rows, unusable rows)``.

    ``bounds`` default to the model's stored bounds; pass batch bounds to
    score the way a whole-batch job does.
    """
    feats, _ = featurize(df, model.bounds if bounds is None else bounds)
    ok = usable_for_segments()
    kept = assign_segments(feats.filter(ok), model, with_distance)
    rejected = feats.filter(~ok)
    return kept, rejected


def labelled_intake(spark: SparkSession, data_dir: str, version: int | None = None,
                    with_distance: bool = False) -> tuple[DataFrame, SegmentModel]:
    """Usable distinct intake records labelled with published version ``version``."""
    model = published_model(spark, data_dir, version)
    kept, _ = label_with_model(intake(spark, data_dir), model, with_distance=with_distance)
    return one_per_intake_id(kept), model


def output_columns(prefix: list[str] | None = None) -> list[str]:
    return (prefix or []) + RECORD_NAMES + LABEL_COLUMNS
