"""The predict job and the reports built on labelled intake records.

Intake records are de-duplicated by ``intake_id``, featurized with the
stored statistics of a published model version (so a record's label never
depends on the other records of its batch), assigned to the nearest
ordered centroid of each model and labelled.  Records missing
``total_score`` or a background-vector input are set aside in a quarantine
table instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.distance import add_nearest
from cohortlens.functions.indices import background_score
from cohortlens.functions.validity import is_missing
from cohortlens.functions.time import utc_month
from cohortlens.operators.crosstab import cluster_crosstab
from cohortlens.operators.features import collect_bounds, encode_categories, featurize, usable_for_segments
from cohortlens.operators.segments import assign_model
from cohortlens.operators.silhouette import Clustering, mean_silhouettes
from cohortlens.operators.upsert import KeyedTable
from cohortlens.operators.running import running_totals
from cohortlens.plans.common import (
    LABEL_COLUMNS,
    chosen_model,
    intake,
    label_with_model,
    labelled_intake,
    one_per_intake_id,
    output_columns,
    published_model,
    records,
)
from cohortlens.plans.train import train_segments
from cohortlens.schema import (
    BACKGROUND_FEATURES,
    BACKGROUND_MODEL,
    MODEL_FEATURES,
    MODEL_LABELS,
    RECORD_NAMES,
    SCORE_MODEL,
)
from cohortlens.session import output_folder
from cohortlens.sources.models import load_published_model, model_from_tables
from cohortlens.sources.tables import read_delivery, read_table
from cohortlens.sources.sinks import read_crosstab, write_headerless_csv, write_parquet
from cohortlens.plans.reference_sql import (
    DISTINCT_INTAKE as _DI,
    LABEL_COLUMNS_SQL as _LC,
    LATEST_VERSION as _LV,
    RECORD_COLUMNS_SQL as _RC,
    batch_bounds_of as _bb,
    centroids as _cents,
    labelled as _labelled,
    labelled_ctes as _labelled_ctes,
    present as _present,
)


def predict_segments(spark: SparkSession, data_dir: str, version: int | None = None,
                     output_dir: str | None = None, model_path: str | None = None, published_dir: str | None = None) -> DataFrame:
    """Label each distinct intake record with published model ``version`` (default the newest).

    Published versions are those of the data folder or of ``published_dir``;
    with ``model_path`` the model that a train job saved there is used instead.

    One row per usable ``intake_id``: the id, the 23 source columns
    unchanged, both ordered cluster ids and their labels.  The
    labelled table is written to ``<output_dir>/predicted`` and unusable
    records, whole, to ``<output_dir>/quarantine``, each replacing what was
    there, and the written table is returned.  Without ``output_dir`` a
    fresh folder under the session's checkpoint root is used.
    """
    raw = intake(spark, data_dir)
    kept, rejected = label_with_model(raw, chosen_model(spark, data_dir, version, model_path, published_dir))
    return _write_predicted(one_per_intake_id(kept.select(*output_columns(["intake_id"]))),
                            one_per_intake_id(rejected.select(*raw.columns)), output_folder(spark, output_dir, "predict_segments"))


def _write_predicted(labelled: DataFrame, rejected: DataFrame, output_dir: str) -> DataFrame:
    """Write both tables, replacing old ones, and return the labelled one as written."""
    write_parquet(rejected, f"{output_dir}/quarantine")
    write_parquet(labelled, f"{output_dir}/predicted")
    return labelled.sparkSession.read.parquet(f"{output_dir}/predicted")


def predict_delivery(spark: SparkSession, data_dir: str, path: str, version: int | None = None, output_dir: str | None = None) -> DataFrame:
    """Label a delivery of raw records in CSV files with a published model version.

    Returns one row per usable record, repeats kept: the 23 columns, both ids and labels, as written to
    ``<output_dir>/predicted``.  Unusable records go to ``quarantine`` and lines that don't fit the columns
    or their types to ``malformed``.
    """
    rows, malformed = read_delivery(spark, path)
    kept, rejected = label_with_model(rows, published_model(spark, data_dir, version))
    out = output_folder(spark, output_dir, "predict_delivery")
    write_parquet(malformed, f"{out}/malformed")
    return _write_predicted(kept.select(*output_columns()), rejected.select(*RECORD_NAMES), out)


def predict_with_trained_model(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train on the student records, then label the intake with the model just saved.

    The train job writes to ``<output_dir>/train`` and the predict job to
    ``<output_dir>/predict``; no published model is read.
    """
    out = output_folder(spark, output_dir, "predict_with_trained_model")
    train_segments(spark, data_dir, f"{out}/train")
    return predict_segments(spark, data_dir, output_dir=f"{out}/predict", model_path=f"{out}/train/model")


def predict_segments_batch_stats(spark: SparkSession, data_dir: str, version: int | None = None,
                                 output_dir: str | None = None) -> DataFrame:
    """Label intake records with published centroids but bounds taken from the batch itself.

    This is the whole-batch scoring mode: the min-max bounds of the
    background index come from all distinct intake records (quarantined
    ones included), so a record's label can change when other records join
    the batch.  Copies are identical, so the bounds need no
    de-duplication.  The stored statistics are not read.
    """
    model = load_published_model(spark, data_dir, version, with_stats=False)
    raw = intake(spark, data_dir)
    bounds = collect_bounds(encode_categories(raw))
    kept, rejected = label_with_model(raw, model, bounds=bounds)
    return _write_predicted(one_per_intake_id(kept.select(*output_columns(["intake_id"]))), one_per_intake_id(rejected.select(*raw.columns)),
                            output_folder(spark, output_dir, "predict_segments_batch_stats"))


def intake_segment_crosstab(spark: SparkSession, data_dir: str, version: int | None = None,
                            output_path: str | None = None) -> DataFrame:
    """3 x 3 counts of labelled intake records by score and background cluster.

    The table is written as a headerless CSV (rows sorted by score cluster)
    to ``output_path`` (default a fresh folder under the checkpoint root)
    and returned as read back.
    """
    kept, _ = labelled_intake(spark, data_dir, version)
    path = output_folder(spark, output_path, "intake_segment_crosstab")
    write_headerless_csv(cluster_crosstab(kept), path, sort_by=["score_cluster_background_cluster"])
    return read_crosstab(spark, path)


def segment_sizes(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Records and share of all labelled records per segment, for both models, empty segments included."""
    kept, _ = labelled_intake(spark, data_dir, version)
    counts = [F.count(F.lit(1)).alias("total")]
    specs = []
    for name in (SCORE_MODEL, BACKGROUND_MODEL):
        for i, label in enumerate(MODEL_LABELS[name]):
            counts.append(F.count_if(F.col(name) == i).alias(f"{name}_{i}"))
            specs.append((name, i, label))
    agg = kept.agg(*counts)
    rows = F.array(*[
        F.struct(F.lit(name).alias("model_name"), F.lit(i).alias("cluster_id"),
                 F.lit(label).alias("label"), F.col(f"{name}_{i}").alias("n_rows"),
                 F.try_divide(F.col(f"{name}_{i}").cast("double"), F.col("total")).alias("share"))
        for name, i, label in specs
    ])
    return agg.select(F.inline(rows))


def _avg_present(c: str):
    return F.avg(F.when(~is_missing(c), F.col(c)))


def segment_profiles(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Means of key inputs and both indices per non-empty (score, background) segment pair."""
    kept, _ = labelled_intake(spark, data_dir, version)
    return kept.groupBy("score_cluster", "background_cluster").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("total_score").alias("avg_total_score"),
        F.avg("study_hours_per_week").alias("avg_study_hours"),
        F.avg("mental_score").alias("avg_mental_score"),
        F.avg("background_score").alias("avg_background_score"),
        _avg_present("attendance_percent").alias("avg_attendance"),
        _avg_present("sleep_hours_per_night").alias("avg_sleep_hours"),
    )


def _share_within(counts: DataFrame, group: str) -> DataFrame:
    # The window runs over already aggregated rows: a handful per group.
    w = Window.partitionBy(group)
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(w))


def department_segment_mix(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Split of each department's labelled intake across the score segments."""
    kept, _ = labelled_intake(spark, data_dir, version)
    counts = kept.groupBy("department", "score_cluster_label").agg(F.count(F.lit(1)).alias("n_rows"))
    return _share_within(counts, "department")


def grade_segment_crosstab(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Labelled intake records per recorded letter grade and score segment."""
    kept, _ = labelled_intake(spark, data_dir, version)
    return kept.groupBy("grade", "score_cluster", "score_cluster_label").agg(
        F.count(F.lit(1)).alias("n_rows"))


def monthly_segment_mix(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Background-segment mix of labelled intake per UTC month of submission."""
    kept, _ = labelled_intake(spark, data_dir, version)
    counts = (kept.filter(F.col("submitted_at").isNotNull())
              .groupBy(utc_month("submitted_at").alias("month"), "background_cluster_label")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    return _share_within(counts, "month")


def farthest_from_centroid_top100(spark: SparkSession, data_dir: str, version: int | None = None,
                                  n: int = 100) -> DataFrame:
    """The ``n`` labelled intake records farthest from their background centroid.

    A top-n report: Spark keeps the best ``n`` rows of every task and merges
    them, so no full sort happens; the final ranking runs over ``n`` rows.
    """
    kept, _ = labelled_intake(spark, data_dir, version, with_distance=True)
    top = (kept.select("intake_id", "student_id", "background_cluster",
                       F.col("background_cluster_distance").alias("distance"))
           .orderBy(F.col("distance").desc(), F.col("intake_id").asc())
           .limit(n))
    w = Window.orderBy(F.col("distance").desc(), F.col("intake_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "intake_id", "student_id", "background_cluster", "distance")


def stats_mode_disagreement(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Intake records whose background segment changes between stored and batch bounds.

    Both scorings are columns of one projection over the intake, so no join
    is needed; copies collapse after the filter.
    """
    model = published_model(spark, data_dir, version)
    raw = intake(spark, data_dir)
    batch_bounds = collect_bounds(encode_categories(raw))
    stored, _ = featurize(raw, model.bounds)
    both = (stored.withColumnRenamed("background_score", "stored_background_score")
            .withColumn("batch_background_score", background_score(batch_bounds)))
    feats = BACKGROUND_FEATURES[1:]
    ok = ~is_missing("total_score")
    for c in ["stored_background_score", "batch_background_score"] + feats:
        ok = ok & ~is_missing(c)
    both = add_nearest(both.filter(ok), ["stored_background_score"] + feats,
                       model.background_centroids, "stored_cluster")
    both = add_nearest(both, ["batch_background_score"] + feats,
                       model.background_centroids, "batch_cluster")
    return one_per_intake_id(
        both.select("intake_id", "stored_cluster", "batch_cluster",
                    "stored_background_score", "batch_background_score")
        .filter(F.col("stored_cluster") != F.col("batch_cluster")))


def assign_score_clusters(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Nearest published score centroid of every distinct intake record with a total score."""
    model = published_model(spark, data_dir, version)
    df = intake(spark, data_dir).filter(~is_missing("total_score"))
    out = assign_model(df, model, SCORE_MODEL, with_distance=True)
    return one_per_intake_id(out.select("intake_id", "score_cluster", "score_cluster_label",
                                        F.col("score_cluster_distance").alias("distance")))


def assign_background_clusters(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Nearest published background centroid of every distinct intake record with a complete vector."""
    model = published_model(spark, data_dir, version)
    feats, _ = featurize(intake(spark, data_dir), model.bounds)
    ok = F.lit(True)
    for c in BACKGROUND_FEATURES:
        ok = ok & ~is_missing(c)
    out = assign_model(feats.filter(ok), model, BACKGROUND_MODEL, with_distance=True)
    return one_per_intake_id(out.select("intake_id", "background_cluster", "background_cluster_label",
                                        F.col("background_cluster_distance").alias("distance")))


def stored_model_cost(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Within-cluster sum of squared distances and mean distance of each published model on the intake."""
    kept, model = labelled_intake(spark, data_dir, version, with_distance=True)
    aggs = [F.count(F.lit(1)).alias("n")]
    for name in (SCORE_MODEL, BACKGROUND_MODEL):
        d = F.col(f"{name}_distance")
        aggs += [F.sum(d * d).alias(f"{name}_cost"), F.avg(d).alias(f"{name}_mean")]
    agg = kept.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("model_name"), F.col("n").alias("n_rows"),
                 F.coalesce(F.col(f"{name}_cost"), F.lit(0.0)).alias("cost"),
                 F.col(f"{name}_mean").alias("mean_distance"))
        for name in (SCORE_MODEL, BACKGROUND_MODEL)
    ])
    return agg.select(F.inline(rows))


def segment_score_quantiles_approx(spark: SparkSession, data_dir: str, version: int | None = None,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of ``total_score`` per score segment.

    ``percentile_approx`` keeps a mergeable sketch per group, so a segment
    of any size is summarised without sorting it; the rank error is at most
    ``n / accuracy``.
    """
    kept, _ = labelled_intake(spark, data_dir, version)
    q = F.percentile_approx("total_score", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (kept.groupBy("score_cluster")
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
            .select("score_cluster", "n_rows",
                    *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])]))


def model_version_agreement(spark: SparkSession, data_dir: str, version_a: int | None = None,
                            version_b: int | None = None) -> DataFrame:
    """Records per (id under version A, id under version B) for each model.

    Only the background index depends on the version (through its stored
    bounds), so both labellings are columns of one projection over the
    intake; rows usable under both count once per ``intake_id``.
    """
    models = read_table(spark, data_dir, "cluster_models")
    stats = read_table(spark, data_dir, "feature_stats")
    if version_a is None:
        version_a = int(models.agg(F.min("model_version")).first()[0])
    ma = model_from_tables(models, stats, version_a)
    mb = model_from_tables(models, stats, version_b)
    feats, _ = featurize(intake(spark, data_dir), ma.bounds)
    feats = (feats.withColumnRenamed("background_score", "bg_a")
             .withColumn("bg_b", background_score(mb.bounds)))
    rest = BACKGROUND_FEATURES[1:]
    ok = ~is_missing("total_score")
    for c in ["bg_a", "bg_b"] + rest:
        ok = ok & ~is_missing(c)
    both = feats.filter(ok)
    both = add_nearest(both, ["total_score"], ma.score_centroids, "sa")
    both = add_nearest(both, ["total_score"], mb.score_centroids, "sb")
    both = add_nearest(both, ["bg_a"] + rest, ma.background_centroids, "ba")
    both = add_nearest(both, ["bg_b"] + rest, mb.background_centroids, "bb")
    pairs = one_per_intake_id(both.select("intake_id", "sa", "sb", "ba", "bb"))
    pairs = pairs.select(F.inline(F.array(
        F.struct(F.lit(SCORE_MODEL).alias("model_name"), F.col("sa").alias("cluster_a"), F.col("sb").alias("cluster_b")),
        F.struct(F.lit(BACKGROUND_MODEL).alias("model_name"), F.col("ba").alias("cluster_a"), F.col("bb").alias("cluster_b")),
    )))
    return pairs.groupBy("model_name", "cluster_a", "cluster_b").agg(F.count(F.lit(1)).alias("n_rows"))


def relabel_after_release(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Intake records whose segment is no longer the one they were given on arrival.

    On arrival the version trained last before ``received_at`` applied, now it is ``version`` (default
    the newest).  All labellings are columns of one projection over the intake.
    """
    models, stats = (read_table(spark, data_dir, name) for name in ("cluster_models", "feature_stats"))
    trained = models.groupBy("model_version").agg(F.unix_micros(F.max("trained_at")).alias("at")).orderBy("at", "model_version").collect()
    if version is None:
        version = max((r["model_version"] for r in trained), default=None)
    rows, _ = featurize(intake(spark, data_dir), model_from_tables(models, stats, version).bounds)
    rows = rows.filter(usable_for_segments())
    then = F.lit(None).cast("int")
    for r in trained:
        then = F.when(F.unix_micros("received_at") >= r["at"], r["model_version"]).otherwise(then)
    rows = rows.withColumn("version_then", then).filter("version_then is not null")
    clusters = {}
    for v in sorted({version, *(r["model_version"] for r in trained)}):
        model = model_from_tables(models, stats, v)
        rows = rows.withColumn("background_score", background_score(model.bounds))
        clusters[v] = []
        for name in (SCORE_MODEL, BACKGROUND_MODEL):
            clusters[v].append(f"{name}_{v}")
            rows = add_nearest(rows, MODEL_FEATURES[name], model.centroids[name], clusters[v][-1])
    names = []
    for i, name in enumerate((SCORE_MODEL, BACKGROUND_MODEL)):
        rows = rows.withColumns({f"{name}_then": F.coalesce(*[F.when(F.col("version_then") == v, F.col(c[i])) for v, c in clusters.items()]),
                                 f"{name}_now": F.col(clusters[version][i])})
        names.append(name)
    changed = rows.filter(" or ".join(f"{n}_then <> {n}_now" for n in names))
    return one_per_intake_id(changed.select("intake_id", "student_id", "received_at", "version_then", *[f"{n}_then" for n in names], *[f"{n}_now" for n in names]))


def segment_association(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """How strongly background segments go with score segments, overall and in each department.

    Nine rows per group, one for each pair of segments: its rows, those expected if the two had nothing to
    do with each other, their ratio, and the group's Cramér's V.  One aggregate counts all pairs of a department.
    """
    kept, _ = label_with_model(records(spark, data_dir), published_model(spark, data_dir, version))
    ids = range(len(MODEL_LABELS[SCORE_MODEL]))
    pairs = [(s, b) for s in ids for b in range(len(MODEL_LABELS[BACKGROUND_MODEL]))]
    cells = {p: f"n_{p[0]}_{p[1]}" for p in pairs}
    departments = kept.groupBy("department").agg(*[F.count_if((F.col(SCORE_MODEL) == s) & (F.col(BACKGROUND_MODEL) == b)).alias(c) for (s, b), c in cells.items()])
    whole = departments.agg(*[F.sum(c).alias(c) for c in cells.values()]).filter("n_0_0 is not null")
    groups = whole.select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("department"), *cells.values()).union(
        departments.select(F.lit("department"), "department", *cells.values()))

    def total(keep) -> Column:
        return sum((F.col(c) for p, c in cells.items() if keep(p)), F.lit(0)).cast("double")

    groups = groups.withColumns({"n": total(lambda p: True), **{f"s{i}": total(lambda p, i=i: p[0] == i) for i in ids},
                                 **{f"b{i}": total(lambda p, i=i: p[1] == i) for i in ids}})
    expected = {p: F.col(f"s{p[0]}") * F.col(f"b{p[1]}") / F.col("n") for p in pairs}
    differing = sum((F.when(e > 0, (F.col(cells[p]) - e) * (F.col(cells[p]) - e) / e).otherwise(0.0) for p, e in expected.items()), F.lit(0.0))
    occurring = F.least(*[sum(((F.col(f"{side}{i}") > 0).cast("int") for i in ids), F.lit(0)) for side in "sb"])
    groups = groups.withColumn("association", F.when(occurring > 1, F.least(F.lit(1.0), F.sqrt(differing / (F.col("n") * (occurring - 1))))))
    return groups.select("scope", "department", "association", F.inline(F.array(*[
        F.struct(F.lit(p[0]).alias(SCORE_MODEL), F.lit(p[1]).alias(BACKGROUND_MODEL), F.col(cells[p]).alias("n_rows"), e.alias("expected"),
                 F.try_divide(F.col(cells[p]).cast("double"), e).alias("ratio")) for p, e in expected.items()]))).select(
        "scope", "department", SCORE_MODEL, BACKGROUND_MODEL, "n_rows", "expected", "ratio", "association")


def score_student_records(spark: SparkSession, data_dir: str, version: int | None = None, output_dir: str | None = None,
                          model_path: str | None = None, published_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Label student records, one by one, with a model and its stored bounds.

    By default these are the training records and a published model; a
    saved model (``model_path``) and CSV or Parquet files (``source``) can
    take their place.  Labelled records go to ``<output_dir>/predicted`` and
    those with missing features to ``<output_dir>/quarantine``.
    """
    kept, rejected = label_with_model(records(spark, data_dir, source), chosen_model(spark, data_dir, version, model_path, published_dir))
    return _write_predicted(kept.select(*output_columns()), rejected.select(*RECORD_NAMES),
                            output_folder(spark, output_dir, "score_student_records"))


def student_segment_history(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """The periods during which a student's two published segments stayed the same.

    A period starts at the first record with its segments and ends where the
    next one starts; the last has no end.  Records are numbered per student
    in order of arrival, also across tasks, and each is compared with the
    one numbered before it; only the records that start a period are then
    brought together.
    """
    kept, _ = labelled_intake(spark, data_dir, version)
    rows = running_totals(kept.filter(F.col("student_id").isNotNull()).select("student_id", "received_at", "intake_id", *LABEL_COLUMNS),
                          ["student_id"], ["received_at", "intake_id"], {"n": F.lit(1).cast("long")})
    before = rows.select("student_id", (F.col("n") + 1).alias("n"), F.struct("score_cluster", "background_cluster").alias("before"))
    last = rows.groupBy("student_id").agg(F.max("n").alias("last"))
    starts = (rows.join(before, ["student_id", "n"], "left")
              .filter(~F.col("before").eqNullSafe(F.struct("score_cluster", "background_cluster"))).join(last, "student_id"))
    periods = Window.partitionBy("student_id").orderBy("n")
    return starts.select(
        "student_id", F.row_number().over(periods).alias("period"), F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(periods).alias("valid_to"), *LABEL_COLUMNS,
        (F.coalesce(F.lead("n").over(periods), F.col("last") + 1) - F.col("n")).alias("n_records"))


def segment_transitions(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Moves between published score segments for students in both training and intake.

    Students count when all their usable training rows share one score
    segment.  Both sides are reduced to at most a few rows per student
    before the join, so a student with very many records costs no more
    than one with a single record.
    """
    model = published_model(spark, data_dir, version)
    train, _ = label_with_model(records(spark, data_dir), model)
    start = (train.filter(F.col("student_id").isNotNull())
             .groupBy("student_id")
             .agg(F.min(SCORE_MODEL).alias("from_cluster"), F.max(SCORE_MODEL).alias("hi"))
             .filter(F.col("from_cluster") == F.col("hi"))
             .drop("hi"))
    arrived, _ = label_with_model(intake(spark, data_dir), model)
    arrived = one_per_intake_id(arrived.filter(F.col("student_id").isNotNull())
                                .select("intake_id", "student_id", SCORE_MODEL))
    moves = (arrived
             .groupBy("student_id", F.col(SCORE_MODEL).alias("to_cluster"))
             .agg(F.count(F.lit(1)).alias("n")))
    return (moves.join(start, "student_id")
            .groupBy("from_cluster", "to_cluster")
            .agg(F.sum("n").alias("n_rows")))


def upsert_student_segments(spark: SparkSession, data_dir: str, version: int | None = None,
                            table_path: str | None = None) -> DataFrame:
    """One current segment row per student: the latest received labelled intake record.

    Ties on ``received_at`` go to the greater ``intake_id``.  The labelled
    intake is merged into the keyed table at ``table_path`` (updating and
    inserting; default a new table under the checkpoint root) and the
    merged table is returned.
    """
    kept, _ = labelled_intake(spark, data_dir, version)
    updates = kept.filter(F.col("student_id").isNotNull()).select(*UPSERT_COLUMNS)
    table = KeyedTable(spark, output_folder(spark, table_path, "student_segments"), "student_id", ["received_at", "intake_id"])
    table.merge(updates)
    return table.read()


UPSERT_COLUMNS = ["student_id", "intake_id", "received_at", "score_cluster", "background_cluster",
                  "score_cluster_label", "background_cluster_label"]


SILHOUETTE_SCHEMA = "model_name string, n_rows bigint, silhouette double"


def segment_silhouette(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Mean silhouette (squared Euclidean) of each published model's segments on the intake."""
    kept, model = labelled_intake(spark, data_dir, version)
    specs = [Clustering(name, MODEL_FEATURES[name], name, len(model.centroids[name]))
             for name in (SCORE_MODEL, BACKGROUND_MODEL)]
    result = mean_silhouettes(kept, specs)
    return spark.createDataFrame([(s.name, *result[s.name]) for s in specs], SILHOUETTE_SCHEMA)


# Reference SQL (DuckDB) of the queries above, over tables registered as views.

PREDICT_SEGMENTS_SQL = _labelled() + f"SELECT intake_id, {_RC}, {_LC} FROM labelled"

PREDICT_SEGMENTS_BATCH_STATS_SQL = (_labelled(bounds=_bb("intake_records"))
                                    + f"SELECT intake_id, {_RC}, {_LC} FROM labelled")

INTAKE_SEGMENT_CROSSTAB_SQL = _labelled() + """SELECT CAST(s.id AS VARCHAR) AS score_cluster_background_cluster,
  CAST(count(l.intake_id) FILTER (WHERE l.background_cluster = 0) AS BIGINT) AS "0",
  CAST(count(l.intake_id) FILTER (WHERE l.background_cluster = 1) AS BIGINT) AS "1",
  CAST(count(l.intake_id) FILTER (WHERE l.background_cluster = 2) AS BIGINT) AS "2"
FROM (SELECT unnest([0, 1, 2]) AS id) s LEFT JOIN labelled l ON l.score_cluster = s.id
GROUP BY s.id"""

SEGMENT_SIZES_SQL = _labelled() + """, seg_ids AS (
  SELECT * FROM (VALUES ('score_cluster', 0, 'low_score'), ('score_cluster', 1, 'normal_score'),
    ('score_cluster', 2, 'high_score'), ('background_cluster', 0, 'expanding_opportunities'),
    ('background_cluster', 1, 'growing_opportunities'), ('background_cluster', 2, 'abundant_opportunities'))
    t(model_name, cluster_id, label))
SELECT i.model_name, i.cluster_id, i.label, CAST(count(l.intake_id) AS BIGINT) AS n_rows,
  count(l.intake_id) / (SELECT count(*) FROM labelled)::DOUBLE AS share
FROM seg_ids i LEFT JOIN labelled l
  ON (i.model_name = 'score_cluster' AND l.score_cluster = i.cluster_id)
  OR (i.model_name = 'background_cluster' AND l.background_cluster = i.cluster_id)
GROUP BY i.model_name, i.cluster_id, i.label"""

SEGMENT_PROFILES_SQL = _labelled() + f"""SELECT score_cluster, background_cluster, count(*) AS n_rows,
  avg(total_score) AS avg_total_score, avg(study_hours_per_week) AS avg_study_hours,
  avg(mental_score) AS avg_mental_score, avg(background_score) AS avg_background_score,
  avg(CASE WHEN {_present('attendance_percent')} THEN attendance_percent END) AS avg_attendance,
  avg(CASE WHEN {_present('sleep_hours_per_night')} THEN sleep_hours_per_night END) AS avg_sleep_hours
FROM labelled GROUP BY score_cluster, background_cluster"""

DEPARTMENT_SEGMENT_MIX_SQL = _labelled() + """SELECT department, score_cluster_label, count(*) AS n_rows,
  count(*) / sum(count(*)) OVER (PARTITION BY department) AS share
FROM labelled GROUP BY department, score_cluster_label"""

GRADE_SEGMENT_CROSSTAB_SQL = _labelled() + """SELECT grade, score_cluster, score_cluster_label, count(*) AS n_rows
FROM labelled GROUP BY grade, score_cluster, score_cluster_label"""

MONTHLY_SEGMENT_MIX_SQL = _labelled() + """SELECT CAST(date_trunc('month', timezone('UTC', submitted_at)) AS DATE) AS month,
  background_cluster_label, count(*) AS n_rows,
  count(*) / sum(count(*)) OVER (PARTITION BY CAST(date_trunc('month', timezone('UTC', submitted_at)) AS DATE)) AS share
FROM labelled WHERE submitted_at IS NOT NULL GROUP BY 1, 2"""

FARTHEST_FROM_CENTROID_TOP100_SQL = _labelled() + """SELECT CAST(row_number() OVER (ORDER BY background_distance DESC, intake_id) AS INTEGER) AS rank,
  intake_id, student_id, background_cluster, background_distance AS distance
FROM labelled ORDER BY background_distance DESC, intake_id LIMIT 100"""

ASSIGN_SCORE_CLUSTERS_SQL = f"""WITH cents AS ({_cents()}),
d AS (SELECT intake_id, abs(total_score - s0) AS sd0, abs(total_score - s1) AS sd1, abs(total_score - s2) AS sd2
      FROM {_DI}, cents WHERE {_present('total_score')}),
ids AS (SELECT *, CASE WHEN sd0 <= sd1 AND sd0 <= sd2 THEN 0 WHEN sd1 <= sd2 THEN 1 ELSE 2 END AS score_cluster FROM d)
SELECT intake_id, score_cluster, (['low_score', 'normal_score', 'high_score'])[score_cluster + 1] AS score_cluster_label,
  least(sd0, sd1, sd2) AS distance FROM ids"""

ASSIGN_BACKGROUND_CLUSTERS_SQL = _labelled(require_total=False) + """SELECT intake_id, background_cluster,
  background_cluster_label, background_distance AS distance FROM labelled"""

STORED_MODEL_COST_SQL = _labelled() + """SELECT 'score_cluster' AS model_name, count(*) AS n_rows,
  coalesce(sum(score_distance * score_distance), 0) AS cost, avg(score_distance) AS mean_distance FROM labelled
UNION ALL
SELECT 'background_cluster', count(*), coalesce(sum(background_distance * background_distance), 0),
  avg(background_distance) FROM labelled"""

SCORE_STUDENT_RECORDS_SQL = _labelled(source="student_records") + f"SELECT {_RC}, {_LC} FROM labelled"

UPSERT_STUDENT_SEGMENTS_SQL = _labelled() + """SELECT student_id, intake_id, received_at, score_cluster,
  background_cluster, score_cluster_label, background_cluster_label
FROM labelled WHERE student_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY received_at DESC, intake_id DESC) = 1"""

SEGMENT_TRANSITIONS_SQL = ("WITH " + _labelled_ctes("t_", source="student_records") + ", "
                           + _labelled_ctes("i_") + """, start AS (
  SELECT student_id, min(score_cluster) AS from_cluster FROM t_labelled WHERE student_id IS NOT NULL
  GROUP BY student_id HAVING min(score_cluster) = max(score_cluster))
SELECT s.from_cluster, i.score_cluster AS to_cluster, count(*) AS n_rows
FROM i_labelled i JOIN start s ON i.student_id = s.student_id GROUP BY 1, 2""")

STATS_MODE_DISAGREEMENT_SQL = ("WITH " + _labelled_ctes("s_", require_total=True) + ", "
                               + _labelled_ctes("b_", bounds=_bb("intake_records")) + """
SELECT s.intake_id, s.background_cluster AS stored_cluster, b.background_cluster AS batch_cluster,
  s.background_score AS stored_background_score, b.background_score AS batch_background_score
FROM s_labelled s JOIN b_labelled b ON s.intake_id = b.intake_id
WHERE s.background_cluster <> b.background_cluster""")

MODEL_VERSION_AGREEMENT_SQL = ("WITH " + _labelled_ctes("a_", version="(SELECT min(model_version) FROM cluster_models)")
                               + ", " + _labelled_ctes("b_", version=_LV) + """, pairs AS (
  SELECT a.score_cluster AS sa, b.score_cluster AS sb, a.background_cluster AS ba, b.background_cluster AS bb
  FROM a_labelled a JOIN b_labelled b ON a.intake_id = b.intake_id)
SELECT 'score_cluster' AS model_name, sa AS cluster_a, sb AS cluster_b, count(*) AS n_rows FROM pairs GROUP BY 2, 3
UNION ALL
SELECT 'background_cluster', ba, bb, count(*) FROM pairs GROUP BY 2, 3""")

SEGMENT_SILHOUETTE_SQL = _labelled() + """, v AS (
  SELECT 'score_cluster' AS model_name, intake_id, score_cluster AS c, [total_score] AS x FROM labelled
  UNION ALL
  SELECT 'background_cluster', intake_id, background_cluster,
    [background_score, study_hours_per_week, CAST(parent_education_level_index AS DOUBLE),
     CAST(family_income_level_index AS DOUBLE), mental_score] FROM labelled),
pd AS (
  SELECT a.model_name, a.intake_id, a.c AS ca, b.c AS cb,
    list_sum(list_transform(list_zip(a.x, b.x), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS d
  FROM v a JOIN v b ON a.model_name = b.model_name AND a.intake_id <> b.intake_id),
per AS (SELECT model_name, intake_id, ca, cb, avg(d) AS md FROM pd GROUP BY ALL),
s AS (
  SELECT v.model_name, v.intake_id,
    max(CASE WHEN per.cb = per.ca THEN per.md END) AS a, min(CASE WHEN per.cb <> per.ca THEN per.md END) AS b
  FROM v LEFT JOIN per ON v.model_name = per.model_name AND v.intake_id = per.intake_id
  GROUP BY v.model_name, v.intake_id)
SELECT model_name, count(*) AS n_rows,
  avg(CASE WHEN a IS NULL OR b IS NULL THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0
           ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM s GROUP BY model_name"""

STUDENT_SEGMENT_HISTORY_SQL = _labelled() + """, steps AS (
  SELECT *, coalesce(score_cluster = lag(score_cluster) OVER w AND background_cluster = lag(background_cluster) OVER w, false) AS same
  FROM labelled WHERE student_id IS NOT NULL WINDOW w AS (PARTITION BY student_id ORDER BY received_at, intake_id)),
periods AS (
  SELECT *, CAST(count(*) FILTER (WHERE NOT same) OVER (PARTITION BY student_id ORDER BY received_at, intake_id) AS INTEGER) AS period FROM steps)
SELECT student_id, period, min(received_at) AS valid_from,
  lead(min(received_at)) OVER (PARTITION BY student_id ORDER BY period) AS valid_to,
  any_value(score_cluster) AS score_cluster, any_value(background_cluster) AS background_cluster,
  any_value(score_cluster_label) AS score_cluster_label, any_value(background_cluster_label) AS background_cluster_label,
  count(*) AS n_records
FROM periods GROUP BY student_id, period"""
