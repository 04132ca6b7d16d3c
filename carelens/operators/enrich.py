"""Area enrichment: ZIP income, county air-quality means and their ZIP spread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.keys import county_code_of, zip5_of_int
from carelens.operators.dedupe import drop_copies
from carelens.sources.schemas import AIR_MONITOR_KEY

CARBON_MONOXIDE = "Carbon monoxide"


def zip_income_means(income: DataFrame) -> DataFrame:
    """Mean of the income field per ZIP and year.

    Every bracket row weighs the same (the rows are already aggregates, so
    this is not income per person).  Columns: zip5, year, avg_income,
    brackets, returns.
    """
    return (income
            .withColumn("zip5", zip5_of_int("zipcode"))
            .groupBy("zip5", "year")
            .agg(F.avg("a00100").alias("avg_income"),
                 F.count(F.lit(1)).alias("brackets"),
                 F.sum("n1").alias("returns")))


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Daily readings with re-sent copies removed.

    Copies agree on every column.  The shuffle is keyed on whole rows,
    which include the monitor and day, so it spreads evenly even when one
    county holds many monitors.
    """
    return drop_copies(readings)


def county_annual_means(readings: DataFrame, parameter: str | None = None,
                        value: str = "arithmetic_mean") -> DataFrame:
    """Yearly mean reading per county and pollutant, copies once.

    Each daily row weighs the same and sample durations are pooled.  The
    aggregation is partial per map task, so a county holding a large share
    of the readings adds one small row per task to the shuffle.
    Columns: state_name, county_code, year, parameter_name, mean, readings.
    """
    if parameter is not None:
        readings = readings.where(F.col("parameter_name") == F.lit(parameter))
    needed = readings.select(*AIR_MONITOR_KEY, "state_name", "parameter_name", value)
    return (distinct_readings(needed)
            .withColumn("year", F.year("date_local"))
            .groupBy("state_name", "county_code", "year", "parameter_name")
            .agg(F.avg(value).alias("mean"), F.count(value).alias("readings")))


def crosswalk_counties(crosswalk: DataFrame) -> DataFrame:
    """ZIPs with their county keys; ZIPs without a county are left out."""
    return (crosswalk.where(F.col("county_fips").isNotNull())
            .select(zip5_of_int("zip").alias("zip5"), "state_name", "county_fips",
                    county_code_of("county_fips").alias("county_code")))


def spread_to_zips(county_means: DataFrame, crosswalk: DataFrame,
                   value: str = "mean") -> DataFrame:
    """Give every ZIP of a county the county's value, unweighted.

    Matches on exact state name and county_code = county_fips mod 1000.
    Columns: zip5, year, state_name, county_fips, parameter_name, ``value``.
    The broadcast side is bounded by construction: crosswalk ZIPs are unique
    and only those with a five-digit zip5 are kept, so it holds at most
    100,000 rows of three short columns whatever the data volume.
    """
    zips = crosswalk_counties(crosswalk).where(F.col("zip5").isNotNull())
    means = county_means.where(F.col(value).isNotNull())
    return (means.join(F.broadcast(zips), ["state_name", "county_code"], "inner")
            .select("zip5", "year", "state_name", "county_fips", "parameter_name", value))
