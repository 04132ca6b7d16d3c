"""The nearest measuring site of every place and year, exactly and without comparing all pairs.

The cube around the earth is cut into cells, each into 64 smaller ones, level
by level.  A place first meets the few coarse cells that hold sites.  A cell
stays only while it may hold the nearest site: while its nearest possible point
is no farther than the farthest possible point of some other cell.  The cells
that stay are replaced by their smaller ones, and after the last level by their
sites.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.operators.enrich import distinct_readings
from carelens.operators.joins import join_counted, materialize
from carelens.sources.schemas import AIR_MONITOR_KEY

EARTH_RADIUS_KM = 6371.0
# Four levels end at cells about 50 km wide.
LEVELS = 4
# Far above the rounding error of a distance between unit vectors; about 6 mm on the ground.
_SLACK = 1e-9
_AXES = ("x", "y", "z")


def usable_place(latitude: str, longitude: str) -> Column:
    """True where coordinates are present and on the globe; NaN is on neither side of a limit."""
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180),
                      F.lit(False))


def site_annual_means(readings: DataFrame, parameter: str) -> DataFrame:
    """Yearly mean of a pollutant at each place with readings, copies once.

    A site is a pair of coordinates, whatever instruments stand there.  Null and
    NaN readings are left out, and so are sites without any other.
    Columns: year, site_latitude, site_longitude, mean.
    """
    needed = (readings.where(F.col("parameter_name") == F.lit(parameter))
              .select(*AIR_MONITOR_KEY, "latitude", "longitude", "arithmetic_mean"))
    measured = (F.col("arithmetic_mean").isNotNull() & ~F.isnan("arithmetic_mean")
                & usable_place("latitude", "longitude"))
    return (distinct_readings(needed).where(measured)
            .groupBy(F.year("date_local").alias("year"), F.col("latitude").alias("site_latitude"),
                     F.col("longitude").alias("site_longitude"))
            .agg(F.avg("arithmetic_mean").alias("mean")))


def great_circle_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Distance along the great circle between two places given in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = (F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b)
            * F.pow(F.sin((F.radians(lng2) - F.radians(lng1)) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _unit_vector(latitude: str, longitude: str) -> list[Column]:
    lat, lng = F.radians(latitude), F.radians(longitude)
    return [(F.cos(lat) * F.cos(lng)).alias("x"), (F.cos(lat) * F.sin(lng)).alias("y"),
            F.sin(lat).alias("z")]


def _cell(level: int) -> Column:
    """The cell of a unit vector: its place on each axis, 4 ** level of them."""
    n = 4 ** level
    return F.struct(*(F.least(F.floor((F.col(a) + 1) * (n / 2)), F.lit(n - 1)).cast("int").alias(a)
                      for a in _AXES))


def nearest_sites(places: DataFrame, sites: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The nearest site of each (zip5, year); ties go to the smaller latitude, then longitude.

    ``places`` has zip5, year, lat and lng; ``sites`` is what
    ``site_annual_means`` returns.  All places of a year start in one cell, but
    each meets at most 64 cells there.  Sites are broadcast only after they are
    counted.  Of a ZIP with several places the one nearest to a site counts.
    Places in years without sites have no row.
    Columns: zip5, year, site_latitude, site_longitude, distance_km, mean.
    """
    sites, count = materialize(sites.select(
        "*", *_unit_vector("site_latitude", "site_longitude")))
    key = ["year", "cell"]
    per_place = Window.partitionBy("zip5", "year")
    found = (places.where(usable_place("lat", "lng")).repartition("zip5", "year")
             .select("zip5", "year", "lat", "lng", *_unit_vector("lat", "lng"),
                     F.struct(*(F.lit(0).alias(a) for a in _AXES)).alias("cell")))
    for level in range(1, levels + 1):
        width = 2 / 4 ** level
        reach = width * math.sqrt(3) / 2 + _SLACK
        smaller = sites.select("year", _cell(level - 1).alias("cell"),
                               _cell(level).alias("inner")).distinct()
        away = F.sqrt(sum(F.pow(F.col(a) - ((F.col("inner")[a] + 0.5) * width - 1), 2)
                          for a in _AXES))
        found = (join_counted(found, smaller, count, key)
                 .withColumn("away", away)
                 .withColumn("least", F.min("away").over(per_place))
                 .where(F.col("away") - reach <= F.col("least") + reach)
                 .select("zip5", "year", "lat", "lng", *_AXES, F.col("inner").alias("cell")))
    inside = sites.select("year", _cell(levels).alias("cell"), "site_latitude", "site_longitude",
                          "mean")
    distance = great_circle_km("lat", "lng", "site_latitude", "site_longitude")
    best = F.min(F.struct(distance.alias("distance_km"), "site_latitude", "site_longitude", "mean"))
    return (join_counted(found.drop(*_AXES), inside, count, key)
            .groupBy("zip5", "year").agg(best.alias("best"))
            .select("zip5", "year", "best.site_latitude", "best.site_longitude",
                    "best.distance_km", "best.mean"))
