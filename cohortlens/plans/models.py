"""Reports on the published models themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.labels import label_of
from cohortlens.schema import BACKGROUND_LABELS, BACKGROUND_MODEL, SCORE_LABELS, SCORE_MODEL
from cohortlens.sources.tables import read_table


def _ordered(models: DataFrame) -> DataFrame:
    # Arrays order lexicographically: first coordinate, ties by later ones.
    # The model table is small and of fixed size, so a window per model
    # version is cheap.
    w = Window.partitionBy("model_name", "model_version").orderBy("centroid", "cluster_index")
    return models.withColumn("cluster_id", (F.row_number().over(w) - 1).cast("int"))


def _label(model_name: Column, cluster_id: Column) -> Column:
    return (F.when(model_name == SCORE_MODEL, label_of(cluster_id, SCORE_LABELS))
            .when(model_name == BACKGROUND_MODEL, label_of(cluster_id, BACKGROUND_LABELS)))


def stored_model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published centroid with its stored index, its order-based id and that id's label."""
    ranked = _ordered(read_table(spark, data_dir, "cluster_models"))
    return ranked.select("model_name", "model_version", "cluster_index", "cluster_id",
                         _label(F.col("model_name"), F.col("cluster_id")).alias("label"), "centroid")


def score_cluster_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each published score model as two total_score cut points (midpoints of ordered centroids)."""
    ranked = _ordered(read_table(spark, data_dir, "cluster_models").filter(F.col("model_name") == SCORE_MODEL))
    c = {i: F.max(F.when(F.col("cluster_id") == i, F.col("centroid")[0])) for i in range(3)}
    return ranked.groupBy("model_version").agg(
        ((c[0] + c[1]) / 2).alias("lower_boundary"),
        ((c[1] + c[2]) / 2).alias("upper_boundary"),
    )


def euclidean(a: Column, b: Column) -> Column:
    """Euclidean distance between two equal-length double arrays."""
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))


def centroid_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance each ordered centroid moved between consecutive published versions."""
    ranked = _ordered(read_table(spark, data_dir, "cluster_models"))
    w = Window.partitionBy("model_name", "cluster_id").orderBy("model_version")
    moved = (ranked.withColumn("from_version", F.lag("model_version").over(w))
             .withColumn("prev", F.lag("centroid").over(w))
             .filter(F.col("from_version").isNotNull()))
    return moved.select("model_name", "from_version", F.col("model_version").alias("to_version"),
                        "cluster_id", euclidean(F.col("prev"), F.col("centroid")).alias("distance"))


# Reference SQL (DuckDB) of the reports above, over tables registered as views.
_RANKED = """(SELECT *, CAST(row_number() OVER (PARTITION BY model_name, model_version
                                                ORDER BY centroid, cluster_index) - 1 AS INTEGER) AS cluster_id
             FROM cluster_models)"""

STORED_MODEL_CATALOG_SQL = f"""SELECT model_name, model_version, cluster_index, cluster_id,
  CASE model_name WHEN 'score_cluster' THEN (['low_score', 'normal_score', 'high_score'])[cluster_id + 1]
    WHEN 'background_cluster' THEN
      (['expanding_opportunities', 'growing_opportunities', 'abundant_opportunities'])[cluster_id + 1] END AS label,
  centroid
FROM {_RANKED}"""

SCORE_CLUSTER_BOUNDARIES_SQL = f"""SELECT model_version,
  (max(CASE WHEN cluster_id = 0 THEN centroid[1] END) + max(CASE WHEN cluster_id = 1 THEN centroid[1] END)) / 2
    AS lower_boundary,
  (max(CASE WHEN cluster_id = 1 THEN centroid[1] END) + max(CASE WHEN cluster_id = 2 THEN centroid[1] END)) / 2
    AS upper_boundary
FROM {_RANKED} WHERE model_name = 'score_cluster' GROUP BY model_version"""

CENTROID_DRIFT_SQL = f"""WITH r AS {_RANKED},
p AS (SELECT *, lag(model_version) OVER w AS from_version, lag(centroid) OVER w AS prev FROM r
      WINDOW w AS (PARTITION BY model_name, cluster_id ORDER BY model_version))
SELECT model_name, from_version, model_version AS to_version, cluster_id,
  sqrt(list_sum(list_transform(list_zip(prev, centroid), lambda x: (x[1] - x[2]) * (x[1] - x[2])))) AS distance
FROM p WHERE from_version IS NOT NULL"""
