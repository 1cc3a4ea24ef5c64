"""Meters grouped by how their consumption spreads over the week."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.session import materialize


def weekday_shapes(daily: DataFrame) -> DataFrame:
    """Each meter's ``shape``: its mean on every weekday from Monday, divided by the mean of the seven.

    Meters that lack a weekday, or whose mean is not above 0, have no shape and are left out.
    """
    means = F.array(*(F.avg(F.when(F.weekday("date") == d, F.col("kwh"))) for d in range(7)))
    total = F.aggregate("_means", F.lit(0.0), lambda a, x: a + x)
    return (daily.groupBy("meter_id").agg(means.alias("_means")).withColumn("_mean", total / 7).where("_mean > 0")
                 .select("meter_id", F.transform("_means", lambda x: x / F.col("_mean")).alias("shape")))


def group_shapes(shapes: DataFrame, k: int = 6, searches: int = 5) -> DataFrame:
    """``shapes`` split into ``k`` groups of like ones, with the ``distance`` to the group's mean shape.

    k-means runs ``searches`` times from different starts and the tightest result counts. With no more than ``k``
    distinct shapes, each is a group of its own. Rows are placed and sorted by meter first, so that a
    repeated run starts from the same meters.
    """
    rows = materialize(shapes.repartition("meter_id").sortWithinPartitions("meter_id"))
    distinct = rows.select("shape").distinct()
    if distinct.limit(k + 1).count() <= k:
        numbers = distinct.withColumn("group_no", F.row_number().over(Window.orderBy("shape")))
        return rows.join(numbers, "shape").select("meter_id", "group_no", "shape", F.lit(0.0).alias("distance"))
    points = rows.withColumn("features", array_to_vector("shape"))
    models = [KMeans(k=k, seed=seed, maxIter=200, tol=0.0).fit(points) for seed in range(1, searches + 1)]
    # A start that leaves a group empty gives fewer groups and is passed over while there is another.
    best = min(models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost))
    centres = F.array(*(F.array(*map(F.lit, map(float, c))) for c in best.clusterCenters()))
    gaps = F.zip_with("shape", F.element_at(centres, F.col("group_no")), lambda a, b: (a - b) * (a - b))
    return (best.transform(points).withColumn("group_no", F.col("prediction") + 1)
                .select("meter_id", "group_no", "shape", F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda a, x: a + x)).alias("distance")))
