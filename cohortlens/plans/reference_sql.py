"""Building blocks of the reference SQL that states, for DuckDB, what the queries return.

The query modules hold one ``<QUERY>_SQL`` constant per query beside its
Spark code; tests run each constant in DuckDB over the same tables
(registered as views under their table names) and compare.  Literals are
written as doubles and every sum is spelled in the same order as the Spark
expression, so the indices agree to the last bit.
"""

from __future__ import annotations

LATEST_VERSION = "(SELECT max(model_version) FROM cluster_models)"

RECORD_COLUMNS_SQL = (
    "student_id, first_name, last_name, email, gender, age, department, attendance_percent, "
    "midterm_score, final_score, assignments_avg, quizzes_avg, participation_score, projects_score, "
    "total_score, grade, study_hours_per_week, extracurricular_activities, internet_access_at_home, "
    "parent_education_level, family_income_level, stress_level, sleep_hours_per_night"
)


def present(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}))"


def _minmax(v: str, lo: str, hi: str) -> str:
    return (f"(CASE WHEN {hi} = {lo} THEN (CASE WHEN {v} IS NULL THEN NULL WHEN isnan({v}) THEN {v} ELSE 0.0::DOUBLE END) "
            f"ELSE ({v} - {lo}) / ({hi} - {lo}) END)")


def encoded(source: str) -> str:
    """Rows of ``source`` with the flag and category codes added."""
    return f"""SELECT *,
  CASE WHEN extracurricular_activities = 'Yes' THEN 1 ELSE 0 END AS xf,
  CASE WHEN internet_access_at_home = 'Yes' THEN 1 ELSE 0 END AS internet_access,
  CASE family_income_level WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 ELSE 0 END
    AS family_income_level_index,
  CASE parent_education_level WHEN 'High School' THEN 1 WHEN 'Bachelor''s' THEN 2
    WHEN 'Master''s' THEN 3 WHEN 'PhD' THEN 4 ELSE 0 END AS parent_education_level_index
FROM {source}"""


MENTAL_SCORE = (
    "(8.0::DOUBLE - abs(sleep_hours_per_night - 8.0::DOUBLE)) * 0.3::DOUBLE / 8.0::DOUBLE"
    " + (attendance_percent / 100.0::DOUBLE) * 0.3::DOUBLE"
    " + ((10.0::DOUBLE - participation_score) / 9.0::DOUBLE) * 0.3::DOUBLE"
    " + CAST(xf AS DOUBLE) * 0.05::DOUBLE + CAST(internet_access AS DOUBLE) * 0.05::DOUBLE"
)

BACKGROUND_SCORE = (
    f"{_minmax('study_hours_per_week', 'h_lo', 'h_hi')} * 0.25::DOUBLE"
    f" + {_minmax('CAST(parent_education_level_index AS DOUBLE)', 'e_lo', 'e_hi')} * 0.25::DOUBLE"
    f" + {_minmax('CAST(family_income_level_index AS DOUBLE)', 'f_lo', 'f_hi')} * 0.25::DOUBLE"
    " + CAST(xf AS DOUBLE) * 0.25::DOUBLE"
)


def stored_bounds(version: str = LATEST_VERSION) -> str:
    return f"""SELECT
  max(CASE WHEN feature = 'study_hours_per_week' THEN min_value END) AS h_lo,
  max(CASE WHEN feature = 'study_hours_per_week' THEN max_value END) AS h_hi,
  max(CASE WHEN feature = 'parent_education_level_index' THEN min_value END) AS e_lo,
  max(CASE WHEN feature = 'parent_education_level_index' THEN max_value END) AS e_hi,
  max(CASE WHEN feature = 'family_income_level_index' THEN min_value END) AS f_lo,
  max(CASE WHEN feature = 'family_income_level_index' THEN max_value END) AS f_hi
FROM feature_stats WHERE model_version = {version}"""


def table_bounds(source_encoded: str) -> str:
    """Bounds over all rows of an encoded relation, ignoring null and NaN."""
    return f"""SELECT
  min(CASE WHEN NOT isnan(study_hours_per_week) THEN study_hours_per_week END) AS h_lo,
  max(CASE WHEN NOT isnan(study_hours_per_week) THEN study_hours_per_week END) AS h_hi,
  CAST(min(parent_education_level_index) AS DOUBLE) AS e_lo, CAST(max(parent_education_level_index) AS DOUBLE) AS e_hi,
  CAST(min(family_income_level_index) AS DOUBLE) AS f_lo, CAST(max(family_income_level_index) AS DOUBLE) AS f_hi
FROM {source_encoded}"""


def centroids(version: str = LATEST_VERSION) -> str:
    """Score centroids ``s0..s2`` and background centroids ``b0..b2`` of a version, ordered."""
    return f"""WITH c AS (
  SELECT model_name, centroid,
         row_number() OVER (PARTITION BY model_name ORDER BY centroid) - 1 AS cid
  FROM cluster_models WHERE model_version = {version})
SELECT
  max(CASE WHEN model_name = 'score_cluster' AND cid = 0 THEN centroid[1] END) AS s0,
  max(CASE WHEN model_name = 'score_cluster' AND cid = 1 THEN centroid[1] END) AS s1,
  max(CASE WHEN model_name = 'score_cluster' AND cid = 2 THEN centroid[1] END) AS s2,
  max(CASE WHEN model_name = 'background_cluster' AND cid = 0 THEN centroid END) AS b0,
  max(CASE WHEN model_name = 'background_cluster' AND cid = 1 THEN centroid END) AS b1,
  max(CASE WHEN model_name = 'background_cluster' AND cid = 2 THEN centroid END) AS b2
FROM c"""


def _bg_sq(b: str, bs: str = "background_score") -> str:
    return (f"({bs} - {b}[1]) * ({bs} - {b}[1]) + (study_hours_per_week - {b}[2]) * (study_hours_per_week - {b}[2])"
            f" + (CAST(parent_education_level_index AS DOUBLE) - {b}[3]) * (CAST(parent_education_level_index AS DOUBLE) - {b}[3])"
            f" + (CAST(family_income_level_index AS DOUBLE) - {b}[4]) * (CAST(family_income_level_index AS DOUBLE) - {b}[4])"
            f" + (mental_score - {b}[5]) * (mental_score - {b}[5])")


def argmin3(d0: str, d1: str, d2: str) -> str:
    return f"(CASE WHEN {d0} <= {d1} AND {d0} <= {d2} THEN 0 WHEN {d1} <= {d2} THEN 1 ELSE 2 END)"


SCORE_LABEL = "(['low_score', 'normal_score', 'high_score'])[score_cluster + 1]"
BACKGROUND_LABEL = ("(['expanding_opportunities', 'growing_opportunities', 'abundant_opportunities'])"
                    "[background_cluster + 1]")

DISTINCT_INTAKE = "(SELECT * FROM intake_records QUALIFY row_number() OVER (PARTITION BY intake_id) = 1)"

USABLE = " AND ".join(present(c) for c in [
    "total_score", "background_score", "study_hours_per_week", "mental_score"])


def labelled_ctes(prefix: str = "", source: str = DISTINCT_INTAKE, version: str = LATEST_VERSION,
                  bounds: str | None = None, require_total: bool = True) -> str:
    """CTE definitions (without ``WITH``) ending in ``<prefix>labelled``.

    ``<prefix>labelled`` holds the usable rows of ``source`` with features,
    ordered cluster ids, labels and distances to the chosen centroids.
    """
    p = prefix
    bounds = bounds or stored_bounds(version)
    usable = USABLE if require_total else USABLE.replace(present("total_score") + " AND ", "")
    return f"""{p}enc AS ({encoded(source)}),
{p}bounds AS ({bounds}),
{p}cents AS ({centroids(version)}),
{p}feat AS (
  SELECT {p}enc.*, {MENTAL_SCORE} AS mental_score FROM {p}enc),
{p}feat2 AS (
  SELECT {p}feat.*, {BACKGROUND_SCORE} AS background_score FROM {p}feat, {p}bounds),
{p}dist AS (
  SELECT {p}feat2.*,
    abs(total_score - s0) AS sd0, abs(total_score - s1) AS sd1, abs(total_score - s2) AS sd2,
    {_bg_sq('b0')} AS bd0, {_bg_sq('b1')} AS bd1, {_bg_sq('b2')} AS bd2
  FROM {p}feat2, {p}cents WHERE {usable}),
{p}ids AS (
  SELECT {p}dist.*, {argmin3('sd0', 'sd1', 'sd2')} AS score_cluster,
    {argmin3('bd0', 'bd1', 'bd2')} AS background_cluster
  FROM {p}dist),
{p}labelled AS (
  SELECT {p}ids.*, {SCORE_LABEL} AS score_cluster_label, {BACKGROUND_LABEL} AS background_cluster_label,
    least(sd0, sd1, sd2) AS score_distance, sqrt(least(bd0, bd1, bd2)) AS background_distance
  FROM {p}ids)
"""


def labelled(source: str = DISTINCT_INTAKE, version: str = LATEST_VERSION, bounds: str | None = None,
             require_total: bool = True) -> str:
    """``WITH`` clause ending in ``labelled`` (see :func:`labelled_ctes`)."""
    return "WITH " + labelled_ctes("", source, version, bounds, require_total)


def batch_bounds_of(source: str) -> str:
    return table_bounds(f"({encoded(source)})")


LABEL_COLUMNS_SQL = "score_cluster, background_cluster, score_cluster_label, background_cluster_label"
