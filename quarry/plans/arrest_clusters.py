"""Arrest time clusters: k-means on (hour, weekday, month) of arrests, with examples and
offence-type counts per cluster.

The fit runs MLlib k-means on the persisted three-column point table until the centres
stop moving, so every centre is the mean of its points. Clusters are renumbered by sorted
centre, and points are assigned by an explicit nearest-centre expression (ties go to the
smaller number), so scoring the full table is a single map-only pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import first_n_per_group, rank_within
from quarry.plans.incidents import load_current

AXES = ["hour", "weekday", "month"]


def arrest_points(current: DataFrame) -> DataFrame:
    """Arrests with a parseable date: id, primary_type and the three time coordinates."""
    return (current.where(F.col("arrest") & F.col("occurred").isNotNull())
            .select("id", "primary_type",
                    F.hour("occurred").cast("int").alias("hour"),
                    F.dayofweek("occurred").cast("int").alias("weekday"),
                    F.month("occurred").cast("int").alias("month")))


def fit_centres(points: DataFrame, k: int = 5, seed: int = 1, max_iter: int = 300) -> list[tuple]:
    """k-means centres sorted by (hour, weekday, month); the list index is the cluster number.

    The fit reads each combination of hour, weekday and month once, weighted by its arrests.
    Only ``k`` centres come back to the driver. A fit that has not settled after ``max_iter``
    rounds raises an error.
    """
    weighted = points.groupBy(*AXES).agg(F.count(F.lit(1)).cast("double").alias("_weight"))
    vec = VectorAssembler(inputCols=AXES, outputCol="_v").transform(weighted)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_v", weightCol="_weight").fit(vec)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means did not settle within {max_iter} rounds")
    return sorted(tuple(float(x) for x in c) for c in model.clusterCenters())


def nearest(centres: list[tuple]) -> Column:
    """Number of the nearest centre in squared Euclidean distance; ties to the smaller number."""
    dist = [reduce(lambda a, b: a + b, [(F.col(ax) - F.lit(c[i])) ** 2 for i, ax in enumerate(AXES)])
            for c in centres]
    best = F.least(*dist)
    expr = F.lit(len(centres) - 1)
    for i in reversed(range(len(centres) - 1)):
        expr = F.when(dist[i] == best, F.lit(i)).otherwise(expr)
    return expr.cast("int")


def assign(points: DataFrame, centres: list[tuple]) -> DataFrame:
    return points.withColumn("cluster", nearest(centres))


def cluster_summary(assigned: DataFrame) -> DataFrame:
    """Per cluster: centre (mean of its points) and size."""
    return assigned.groupBy("cluster").agg(
        *[F.avg(ax).alias(ax) for ax in AXES], F.count(F.lit(1)).alias("size"))


def cluster_examples(assigned: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` arrests with the smallest ids in each cluster (per-group limit before the shuffle)."""
    return first_n_per_group(assigned, ["cluster"], [F.col("id")], n) \
        .select("cluster", "id", *AXES, "primary_type")


def cluster_categories(assigned: DataFrame) -> DataFrame:
    """Every offence type in each cluster with its count, most frequent first."""
    counts = assigned.groupBy("cluster", "primary_type").agg(F.count(F.lit(1)).alias("arrests"))
    ranked = rank_within(counts, ["cluster"], [F.col("arrests").desc(), F.col("primary_type")])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def clustered_arrests(spark: SparkSession, data_dir: str) -> DataFrame:
    points = arrest_points(load_current(spark, data_dir)).persist()
    return assign(points, fit_centres(points))


def report_lines(assigned: DataFrame) -> DataFrame:
    """One text report: centres and sizes, then examples, then category counts (``pos``, ``line``)."""
    centres = cluster_summary(assigned).select(
        (F.col("cluster").cast("long") * 1_000_000).alias("pos"),
        F.format_string("cluster %d centre hour %.4f weekday %.4f month %.4f size %d",
                        "cluster", "hour", "weekday", "month", "size").alias("line"))
    examples = cluster_examples(assigned).select(
        (F.lit(10_000_000_000) + F.col("cluster").cast("long") * 1_000_000
         + F.row_number().over(Window.partitionBy("cluster").orderBy("id"))).alias("pos"),
        F.format_string("example cluster %d id %d hour %d weekday %d month %d %s", "cluster", "id",
                        "hour", "weekday", "month", "primary_type").alias("line"))
    cats = cluster_categories(assigned).select(
        (F.lit(20_000_000_000) + F.col("cluster").cast("long") * 1_000_000 + F.col("rank")).alias("pos"),
        F.format_string("category cluster %d rank %d %s %d", "cluster", "rank", "primary_type",
                        "arrests").alias("line"))
    return centres.unionByName(examples).unionByName(cats)


# --------------------------------------------------------------------------------------
# Jobs


def arrest_time_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_summary(clustered_arrests(spark, data_dir)) \
        .select("cluster", "hour", "weekday", "month", "size")


def arrest_cluster_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_examples(clustered_arrests(spark, data_dir))


def arrest_cluster_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_categories(clustered_arrests(spark, data_dir))


def arrest_cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustered_arrests(spark, data_dir).select("id", *AXES, "cluster")
