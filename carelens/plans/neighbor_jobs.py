"""Similar provider-years: approximate nearest neighbours within each year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import kmeans as km
from carelens.operators.neighbors import approximate_neighbors
from carelens.plans.profile_jobs import panel_for_passes


def scaled_by_year(points: DataFrame, columns=km.POINT_COLUMNS) -> DataFrame:
    """Divide each coordinate by its sample standard deviation within the year (0 leaves it)."""
    sds = points.groupBy("year").agg(*[F.stddev_samp(c).alias(f"sd_{c}") for c in columns])
    # One row per year: a few rows whatever the number of providers.
    joined = points.join(F.broadcast(sds), "year")
    return joined.select("npi", "year", *[
        F.when(F.coalesce(F.col(f"sd_{c}"), F.lit(0.0)) > 0, F.col(c) / F.col(f"sd_{c}"))
        .otherwise(F.col(c)).alias(c) for c in columns])


def similar_providers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each provider-year's five most similar provider-years of the same year."""
    pts = scaled_by_year(km.points(panel_for_passes(spark, data_dir))).checkpoint(eager=True)
    return approximate_neighbors(pts, "year", "npi", km.POINT_COLUMNS, k=k)
