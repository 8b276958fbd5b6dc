"""The wellbeing (``mental_score``) and background indices.

Nothing is clamped or rounded.  Null inputs give null; NaN gives NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.schema import BACKGROUND_WEIGHT, MENTAL_WEIGHTS, SLEEP_TARGET_HOURS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sleep_term(hours: str | Column) -> Column:
    """Closeness to 8 hours of sleep: 0.3 at 8, 0 at 0 and 16, negative beyond."""
    h = _col(hours)
    return MENTAL_WEIGHTS["sleep"] * (SLEEP_TARGET_HOURS - F.abs(h - SLEEP_TARGET_HOURS)) / SLEEP_TARGET_HOURS


def attendance_term(percent: str | Column) -> Column:
    return MENTAL_WEIGHTS["attendance"] * (_col(percent) / 100)


def participation_term(score: str | Column) -> Column:
    """Reversed 1-10 scale: 0.3 at 1, 0 at 10."""
    return MENTAL_WEIGHTS["participation"] * ((10 - _col(score)) / 9)


def mental_score(
    sleep: str | Column = "sleep_hours_per_night",
    attendance: str | Column = "attendance_percent",
    participation: str | Column = "participation_score",
    extracurricular_flag: str | Column = "extracurricular_flag",
    internet_flag: str | Column = "internet_access",
) -> Column:
    """Sum of the sleep, attendance, participation and two flag terms, in that order."""
    return (
        sleep_term(sleep)
        + attendance_term(attendance)
        + participation_term(participation)
        + MENTAL_WEIGHTS["extracurricular"] * _col(extracurricular_flag)
        + MENTAL_WEIGHTS["internet"] * _col(internet_flag)
    )


def minmax(value: str | Column, low: float | None, high: float | None) -> Column:
    """``(v - low) / (high - low)`` with literal bounds.

    A zero range gives 0 (null and NaN inputs stay null and NaN); unknown
    bounds (an empty table) give null.
    """
    v = _col(value).cast("double")
    if low is None or high is None:
        return F.lit(None).cast("double")
    low, high = float(low), float(high)
    if high == low:
        return F.when(v.isNull(), F.lit(None).cast("double")).when(F.isnan(v), v).otherwise(F.lit(0.0))
    return (v - F.lit(low)) / F.lit(high - low)


def background_score(
    bounds: dict[str, tuple[float | None, float | None]],
    study_hours: str | Column = "study_hours_per_week",
    education_index: str | Column = "parent_education_level_index",
    income_index: str | Column = "family_income_level_index",
    extracurricular_flag: str | Column = "extracurricular_flag",
) -> Column:
    """Equal weights on min-max normalised study hours, education and income codes,
    plus the raw extracurricular flag.

    ``bounds`` maps each of ``study_hours_per_week``,
    ``parent_education_level_index`` and ``family_income_level_index`` to
    its ``(min, max)``.
    """
    w = BACKGROUND_WEIGHT
    terms = [
        w * minmax(study_hours, *bounds["study_hours_per_week"]),
        w * minmax(education_index, *bounds["parent_education_level_index"]),
        w * minmax(income_index, *bounds["family_income_level_index"]),
    ]
    return terms[0] + terms[1] + terms[2] + w * _col(extracurricular_flag)
