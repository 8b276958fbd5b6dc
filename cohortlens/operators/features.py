"""Feature preparation: category codes, the two indices, bounds and scaling.

All of it is projection plus, where whole-table statistics are needed, one
global aggregate whose handful of numbers is collected and inlined as
literals.  A global aggregate is computed partially in every task, so it
neither shuffles the rows nor cares how skewed any key is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.encoding import education_index, flag, income_index
from cohortlens.functions.indices import background_score, mental_score
from cohortlens.functions.validity import is_present
from cohortlens.schema import BACKGROUND_FEATURES, BOUNDED_FEATURES, SCALED_FEATURES
from cohortlens.sources.models import Bounds, Scaler

# Integer-coded features, which cannot hold NaN.
_INT_FEATURES = {"parent_education_level_index", "family_income_level_index"}


def encode_categories(df: DataFrame) -> DataFrame:
    """Add the integer codes the indices use, leaving the source text columns as they are.

    ``extracurricular_flag`` and ``internet_access`` are 1 for the exact text
    ``Yes``; ``family_income_level_index`` and ``parent_education_level_index``
    follow the fixed category codes.
    """
    return df.withColumns({
        "extracurricular_flag": flag("extracurricular_activities"),
        "internet_access": flag("internet_access_at_home"),
        "family_income_level_index": income_index("family_income_level"),
        "parent_education_level_index": education_index("parent_education_level"),
    })


def add_mental_score(df: DataFrame) -> DataFrame:
    """Add ``mental_score``; needs the flag columns of :func:`encode_categories`."""
    return df.withColumn("mental_score", mental_score())


def _value(c: str) -> Column:
    # Null and NaN are both ignored by the bounds.
    return F.col(c) if c in _INT_FEATURES else F.when(~F.isnan(c), F.col(c))


def bounds_columns(features: list[str] = BOUNDED_FEATURES) -> list[Column]:
    """``<f>_min`` and ``<f>_max`` aggregates of each feature, ignoring null and NaN."""
    out = []
    for f in features:
        out.append(F.min(_value(f)).alias(f"{f}_min"))
        out.append(F.max(_value(f)).alias(f"{f}_max"))
    return out


def feature_bounds(df: DataFrame) -> DataFrame:
    """One-row table of the min-max bounds of the background index inputs.

    ``df`` must carry the codes of :func:`encode_categories`.
    """
    return df.agg(*bounds_columns())


def collect_bounds(df: DataFrame) -> Bounds:
    """The bounds of :func:`feature_bounds`, as a dict of ``(min, max)``."""
    row = feature_bounds(df).first()
    return {f: (row[f"{f}_min"], row[f"{f}_max"]) for f in BOUNDED_FEATURES}


def add_background_score(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Add ``background_score`` with the given bounds (stored, or from :func:`collect_bounds`)."""
    return df.withColumn("background_score", background_score(bounds))


def featurize(df: DataFrame, bounds: Bounds | None = None) -> tuple[DataFrame, Bounds]:
    """Codes, ``mental_score`` and ``background_score``.

    Without ``bounds`` they are taken from ``df`` itself (one aggregate pass
    over all its rows); with stored bounds a row's result does not depend
    on the other rows of the batch.
    """
    enc = add_mental_score(encode_categories(df))
    if bounds is None:
        bounds = collect_bounds(enc)
    return add_background_score(enc, bounds), bounds


def usable_for_scaling(df: DataFrame) -> Column:
    """The four scaled features are all present."""
    return is_present(*SCALED_FEATURES)


def usable_for_segments(df: DataFrame | None = None) -> Column:
    """``total_score`` and the five background-vector features are all present."""
    return is_present("total_score", *BACKGROUND_FEATURES)


SCALER_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("n", T.LongType(), False),
    T.StructField("mean", T.DoubleType(), True),
    T.StructField("stddev", T.DoubleType(), True),
])


def collect_scaler(df: DataFrame, features: list[str] = SCALED_FEATURES) -> tuple[int, Scaler]:
    """Row count, and mean and sample standard deviation of each feature, in one pass.

    ``df`` must already hold only usable rows.  A single row, or a constant
    feature, gives a deviation of 0.  No rows raises.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(features):
        aggs.append(F.avg(f).alias(f"m{i}"))
        aggs.append(F.stddev_samp(f).alias(f"s{i}"))
    row = df.agg(*aggs).first()
    n = int(row["n"])
    if n == 0:
        raise ValueError("cannot fit feature scaling on no rows")
    scaler = {}
    for i, f in enumerate(features):
        s = row[f"s{i}"]
        scaler[f] = (float(row[f"m{i}"]), 0.0 if s is None or n < 2 else float(s))
    return n, scaler


def collect_statistics(df: DataFrame) -> tuple[Bounds, int, Scaler]:
    """Bounds over all rows, and count, means and deviations over those usable for scaling, in one pass.

    ``df`` must carry the codes and ``mental_score``.  No usable row raises.
    """
    usable = usable_for_scaling(df)
    used = {f: F.when(usable, F.col(f)) for f in SCALED_FEATURES}
    row = df.agg(F.count_if(usable).alias("n"), *bounds_columns(SCALED_FEATURES),
                 *[F.avg(v).alias(f"{f}_mean") for f, v in used.items()],
                 *[F.stddev_samp(v).alias(f"{f}_stddev") for f, v in used.items()]).first()
    if not row["n"]:
        raise ValueError("cannot fit feature scaling on no rows")
    return ({f: (row[f"{f}_min"], row[f"{f}_max"]) for f in SCALED_FEATURES}, int(row["n"]),
            {f: (float(row[f"{f}_mean"]), float(row[f"{f}_stddev"] or 0.0)) for f in SCALED_FEATURES})


def scaler_frame(spark: SparkSession, n: int, scaler: Scaler) -> DataFrame:
    rows = [(f, i, n, m, s) for i, (f, (m, s)) in enumerate(scaler.items())]
    return spark.createDataFrame(rows, SCALER_SCHEMA)


def standardize(df: DataFrame, scaler: Scaler, outputs: dict[str, str] | None = None) -> DataFrame:
    """Add z-scores ``(x - mean) / stddev`` (0 where stddev is 0) with literal statistics.

    ``outputs`` maps a feature to the name of its z column (default ``z_<feature>``).
    """
    outputs = outputs or {f: f"z_{f}" for f in scaler}
    cols = {}
    for f, out in outputs.items():
        mean, std = scaler[f]
        if std == 0.0:
            cols[out] = F.when(F.col(f).isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
        else:
            cols[out] = (F.col(f) - F.lit(mean)) / F.lit(std)
    return df.withColumns(cols)
