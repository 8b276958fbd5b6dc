"""Null-or-NaN tests and the ordered list of reasons a record is unusable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.schema import PROBLEM_CODES


def is_missing(c: str | Column) -> Column:
    """True when the value is null or NaN (never null itself)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)


def is_present(*cols: str | Column) -> Column:
    """True when every column is neither null nor NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(c)
    return cond


def problem_reasons(
    codes: list[tuple[str, str]] = PROBLEM_CODES,
    student_id_code: str | None = None,
) -> Column:
    """Array of the problem codes that apply to a row, in the given order.

    ``codes`` pairs a code with the column whose null or NaN value raises
    it.  With ``student_id_code`` set, a null ``student_id`` adds that code
    last.  A row without problems gets an empty array.
    """
    parts = [F.when(is_missing(col), F.lit(code)) for code, col in codes]
    if student_id_code is not None:
        parts.append(F.when(F.col("student_id").isNull(), F.lit(student_id_code)))
    return F.filter(F.array(*parts), lambda x: x.isNotNull())
