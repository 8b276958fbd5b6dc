"""Column expressions: pure, JVM-side building blocks of every job."""

from cohortlens.functions.distance import add_nearest, nearest_struct, order_centroids, squared_distance
from cohortlens.functions.encoding import (
    category_code,
    education_index,
    flag,
    income_index,
)
from cohortlens.functions.indices import background_score, mental_score, minmax
from cohortlens.functions.labels import label_of
from cohortlens.functions.validity import is_missing, is_present, problem_reasons

__all__ = [
    "background_score",
    "category_code",
    "education_index",
    "flag",
    "income_index",
    "is_missing",
    "is_present",
    "label_of",
    "mental_score",
    "minmax",
    "add_nearest",
    "nearest_struct",
    "order_centroids",
    "squared_distance",
    "problem_reasons",
]
