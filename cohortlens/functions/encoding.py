"""Integer codes for yes/no flags and ordered categories.

Matching is exact on the whole text: case, padding and Unicode form all
count, so dirty variants such as ``yes`` or ``Bachelor’s`` encode as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.schema import EDUCATION_CODES, FLAG_TRUE, INCOME_CODES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_code(c: str | Column, codes: dict[str, int], default: int = 0) -> Column:
    """Map exact text values to integer codes; anything else (null included) to ``default``."""
    c = _col(c)
    expr = None
    for text, code in codes.items():
        expr = F.when(c == text, code) if expr is None else expr.when(c == text, code)
    if expr is None:
        return F.lit(default).cast("int")
    return expr.otherwise(default).cast("int")


def flag(c: str | Column) -> Column:
    """1 when the text is exactly ``Yes``, else 0 (null included)."""
    return category_code(c, {FLAG_TRUE: 1})


def income_index(c: str | Column = "family_income_level") -> Column:
    return category_code(c, INCOME_CODES)


def education_index(c: str | Column = "parent_education_level") -> Column:
    return category_code(c, EDUCATION_CODES)
