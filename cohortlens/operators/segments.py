"""Labelling records with a stored segment model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.distance import add_nearest
from cohortlens.functions.labels import label_of
from cohortlens.schema import BACKGROUND_MODEL, MODEL_FEATURES, MODEL_LABELS, SCORE_MODEL
from cohortlens.sources.models import SegmentModel


def assign_model(df: DataFrame, model: SegmentModel, name: str,
                 with_distance: bool = False) -> DataFrame:
    """Add ``<name>`` (ordered cluster id), ``<name>_label`` and optionally ``<name>_distance``.

    Rows must hold the model's features complete; ties go to the lower id.
    """
    labels = MODEL_LABELS[name]
    cents = model.centroids[name]
    if len(cents) != len(labels):
        raise ValueError(f"{name} has {len(cents)} centroids but {len(labels)} labels")
    out = add_nearest(df, MODEL_FEATURES[name], cents, name,
                      f"{name}_distance" if with_distance else None)
    return out.withColumn(f"{name}_label", label_of(F.col(name), labels))


def assign_segments(df: DataFrame, model: SegmentModel, with_distance: bool = False) -> DataFrame:
    """Assign both models: score on ``[total_score]``, background on the five-value vector."""
    out = assign_model(df, model, SCORE_MODEL, with_distance)
    return assign_model(out, model, BACKGROUND_MODEL, with_distance)


def join_assignments(base: DataFrame, assignments: list[DataFrame], key: str = "student_id") -> DataFrame:
    """Inner-join records with per-key assignment tables, one after another.

    This is the join-back form of attaching cluster ids: rows with a null key
    drop out, and a key that appears ``n`` times on every side multiplies to
    ``n^(sides)`` rows.  The jobs themselves add ids as columns in place (one
    row out per row in); use this only where assignments come from
    elsewhere.
    """
    out = base
    for a in assignments:
        out = out.join(a, key, "inner")
    return out
