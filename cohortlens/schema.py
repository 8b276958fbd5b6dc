"""Record layout and the fixed constants of the segmentation.

The values below must stay exactly as written: they are the category codes,
index weights and segment labels the stored models were built with.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 columns of a raw student record, in source order, with Spark types.
RECORD_COLUMNS: list[tuple[str, T.DataType]] = [
    ("student_id", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("gender", T.StringType()),
    ("age", T.IntegerType()),
    ("department", T.StringType()),
    ("attendance_percent", T.DoubleType()),
    ("midterm_score", T.DoubleType()),
    ("final_score", T.DoubleType()),
    ("assignments_avg", T.DoubleType()),
    ("quizzes_avg", T.DoubleType()),
    ("participation_score", T.DoubleType()),
    ("projects_score", T.DoubleType()),
    ("total_score", T.DoubleType()),
    ("grade", T.StringType()),
    ("study_hours_per_week", T.DoubleType()),
    ("extracurricular_activities", T.StringType()),
    ("internet_access_at_home", T.StringType()),
    ("parent_education_level", T.StringType()),
    ("family_income_level", T.StringType()),
    ("stress_level", T.IntegerType()),
    ("sleep_hours_per_night", T.DoubleType()),
]
RECORD_NAMES: list[str] = [name for name, _ in RECORD_COLUMNS]
RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_COLUMNS])

# The same columns as the header of a source CSV file names them.
SOURCE_NAMES: list[str] = [
    "Student_ID", "First_Name", "Last_Name", "Email", "Gender", "Age", "Department", "Attendance (%)",
    "Midterm_Score", "Final_Score", "Assignments_Avg", "Quizzes_Avg", "Participation_Score", "Projects_Score",
    "Total_Score", "Grade", "Study_Hours_per_Week", "Extracurricular_Activities", "Internet_Access_at_Home",
    "Parent_Education_Level", "Family_Income_Level", "Stress_Level (1-10)", "Sleep_Hours_per_Night",
]

# Extra leading columns of an intake record (a delivered copy of a record).
INTAKE_PREFIX: list[tuple[str, T.DataType]] = [
    ("intake_id", T.LongType()),
    ("batch_name", T.StringType()),
    ("submitted_at", T.TimestampType()),
    ("received_at", T.TimestampType()),
]
INTAKE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in INTAKE_PREFIX + RECORD_COLUMNS]
)

NUMERIC_COLUMNS: list[str] = [
    n for n, t in RECORD_COLUMNS if isinstance(t, (T.IntegerType, T.DoubleType))
]

# Yes/no flags: only the exact text "Yes" counts as 1.
FLAG_TRUE = "Yes"
# Family income codes; any other text or null is 0.
INCOME_CODES: dict[str, int] = {"Low": 1, "Medium": 2, "High": 3}
# Parent education codes; "None", any other text or null is 0.
EDUCATION_CODES: dict[str, int] = {
    "None": 0,
    "High School": 1,
    "Bachelor's": 2,
    "Master's": 3,
    "PhD": 4,
}

# Wellbeing index weights: sleep, attendance, participation, extracurricular,
# internet access.  Sleep peaks at 8 hours; participation is on a 1-10 scale.
MENTAL_WEIGHTS = {"sleep": 0.3, "attendance": 0.3, "participation": 0.3,
                  "extracurricular": 0.05, "internet": 0.05}
SLEEP_TARGET_HOURS = 8.0
# Background index weight of each of its four terms.
BACKGROUND_WEIGHT = 0.25

# Segment labels by ordered cluster id 0, 1, 2.
SCORE_LABELS: list[str] = ["low_score", "normal_score", "high_score"]
BACKGROUND_LABELS: list[str] = [
    "expanding_opportunities",
    "growing_opportunities",
    "abundant_opportunities",
]

SCORE_MODEL = "score_cluster"
BACKGROUND_MODEL = "background_cluster"
MODEL_LABELS = {SCORE_MODEL: SCORE_LABELS, BACKGROUND_MODEL: BACKGROUND_LABELS}

# Feature sets, in vector order.
SCORE_FEATURES: list[str] = ["total_score"]
SCALED_FEATURES: list[str] = [
    "study_hours_per_week",
    "parent_education_level_index",
    "family_income_level_index",
    "mental_score",
]
BACKGROUND_FEATURES: list[str] = ["background_score"] + SCALED_FEATURES
MODEL_FEATURES = {SCORE_MODEL: SCORE_FEATURES, BACKGROUND_MODEL: BACKGROUND_FEATURES}
# Inputs of the background index that are min-max normalised.
BOUNDED_FEATURES: list[str] = [
    "study_hours_per_week",
    "parent_education_level_index",
    "family_income_level_index",
]

# Reasons a record cannot be labelled, in reporting order, with the column
# whose null or NaN value raises each one.
PROBLEM_CODES: list[tuple[str, str]] = [
    ("missing_total", "total_score"),
    ("missing_sleep", "sleep_hours_per_night"),
    ("missing_attendance", "attendance_percent"),
    ("missing_participation", "participation_score"),
    ("missing_study_hours", "study_hours_per_week"),
]

# k-means settings of both models.
KMEANS_K = 3
KMEANS_MAX_ITER = 20
KMEANS_TOL = 1e-4
KMEANS_SEED = 42
# Starts tried for a fit that does not settle within its iterations.
KMEANS_STARTS = 10
