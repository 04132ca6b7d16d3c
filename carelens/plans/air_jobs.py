"""Air-quality jobs: county means, their ZIP spread and the enriched panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.keys import zip5_of_int, zip5_of_text
from carelens.operators.enrich import (CARBON_MONOXIDE, county_annual_means,
                                       distinct_readings, spread_to_zips, zip_income_means)
from carelens.operators.joins import join_counted, join_dimension, materialize
from carelens.operators.nearest_site import nearest_sites, site_annual_means
from carelens.operators.provider import in_cohort
from carelens.operators.profile import value_counts
from carelens.operators.stats import pearson
from carelens.plans.panel_store import load_panel
from carelens.plans.sqlparts import (COUNTY_MEANS_CTE, CO_ZIP_CTE, WITH_PANEL,
                                     WITH_PANEL_AIR, zip5_of_int_sql)
from carelens.session import workspace
from carelens.sources.schemas import AIR_MONITOR_KEY, STUDY_YEARS
from carelens.sources.tables import read_table
from carelens.store import write_and_read

DEFAULT_HAP_POLLUTANT = "Benzene"


def co_county_means(readings: DataFrame) -> DataFrame:
    """Yearly county means of every pollutant in the readings, as co_mean."""
    return county_annual_means(readings).withColumnRenamed("mean", "co_mean")


def co_zip_means(readings: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Carbon monoxide yearly county means spread to ZIPs (zip5, year, ..., co_mean)."""
    means = county_annual_means(readings, CARBON_MONOXIDE)
    return (spread_to_zips(means, crosswalk, "mean")
            .select("zip5", "year", "state_name", "county_fips", F.col("mean").alias("co_mean")))


def hap_zip_means(readings: DataFrame, crosswalk: DataFrame, pollutant: str) -> DataFrame:
    """One hazardous pollutant's yearly county means spread to ZIPs, as hap_mean."""
    means = county_annual_means(readings, pollutant)
    return (spread_to_zips(means, crosswalk, "mean")
            .select("zip5", "year", "parameter_name", "county_fips",
                    F.col("mean").alias("hap_mean")))


def load_panel_air(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """The panel with the same-year county CO mean of the provider's ZIP (not written)."""
    panel = panel if panel is not None else load_panel(spark, data_dir)
    zip_co = co_zip_means(read_table(spark, data_dir, "co_daily"),
                          read_table(spark, data_dir, "zip_crosswalk"))
    return join_dimension(panel, zip_co.select("zip5", "year", "co_mean"), ["zip5", "year"])


def load_panel_hap(spark: SparkSession, data_dir: str, pollutant: str) -> DataFrame:
    """The panel with one hazardous pollutant's same-year county mean (not written)."""
    zip_hap = hap_zip_means(read_table(spark, data_dir, "hap_daily"),
                            read_table(spark, data_dir, "zip_crosswalk"), pollutant)
    return join_dimension(load_panel(spark, data_dir), zip_hap.select("zip5", "year", "hap_mean"),
                          ["zip5", "year"])


def co_annual_county_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean CO reading per county and pollutant, copies counted once."""
    return (co_county_means(read_table(spark, data_dir, "co_daily"))
            .orderBy(F.col("county_code").desc(), "state_name", "year", "parameter_name"))


CO_ANNUAL_COUNTY_MEANS_SQL = f"WITH {COUNTY_MEANS_CTE}\nSELECT * FROM co_county"


def co_zip_annual_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's yearly CO mean given to every ZIP of the county."""
    return co_zip_means(read_table(spark, data_dir, "co_daily"),
                        read_table(spark, data_dir, "zip_crosswalk"))


CO_ZIP_ANNUAL_MEANS_SQL = f"WITH {COUNTY_MEANS_CTE},\n{CO_ZIP_CTE}\nSELECT * FROM co_zip"


def hap_zip_annual_means(spark: SparkSession, data_dir: str,
                         pollutant: str = DEFAULT_HAP_POLLUTANT) -> DataFrame:
    """A hazardous pollutant's yearly county mean given to every ZIP of the county."""
    return hap_zip_means(read_table(spark, data_dir, "hap_daily"),
                         read_table(spark, data_dir, "zip_crosswalk"), pollutant)


HAP_ZIP_CTE = f"""hap_zip AS (
  SELECT {zip5_of_int_sql('z.zip')} AS zip5, m.year, m.parameter_name, z.county_fips, m.hap_mean
  FROM (SELECT state_name, county_code, CAST(year(date_local) AS INTEGER) AS year, parameter_name,
               avg(arithmetic_mean) AS hap_mean
        FROM (SELECT DISTINCT * FROM hap_daily WHERE parameter_name = 'Benzene')
        GROUP BY 1, 2, 3, 4) m
  JOIN zip_crosswalk z ON z.state_name = m.state_name AND m.county_code = z.county_fips % 1000
  WHERE m.hap_mean IS NOT NULL AND z.county_fips IS NOT NULL AND z.zip BETWEEN 0 AND 99999
)"""

HAP_ZIP_ANNUAL_MEANS_SQL = f"WITH {HAP_ZIP_CTE}\nSELECT * FROM hap_zip"


def provider_panel_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel enriched with its county's same-year CO mean, written by year.

    The readings are scanned once for all years; rows whose ZIP has no
    county, or whose county had no reading that year, drop.
    """
    enriched = load_panel_air(spark, data_dir)
    written = write_and_read(enriched, workspace(spark, data_dir, "provider_panel_air"), ["year"])
    return written.select("npi", "year", "zip5", "co_mean")


PROVIDER_PANEL_AIR_SQL = WITH_PANEL_AIR + "SELECT npi, year, zip5, co_mean FROM panel_air"


def provider_nearest_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel enriched with the same-year CO mean of the monitor nearest to the ZIP.

    Providers in counties without a monitor stay in the study: no panel row is
    lost, and ``distance_km`` tells how far the reading was taken.  The site is
    null where the ZIP has no place or no monitor measured that year.
    """
    panel = load_panel(spark, data_dir)
    # At most 100,000 five-digit ZIPs, whatever the data volume.
    zips = (read_table(spark, data_dir, "zip_crosswalk")
            .select(zip5_of_int("zip").alias("zip5"), "lat", "lng").where(F.col("zip5").isNotNull()))
    places = panel.select("zip5", "year").distinct().join(F.broadcast(zips), "zip5")
    sites = site_annual_means(read_table(spark, data_dir, "co_daily"), CARBON_MONOXIDE)
    nearest = nearest_sites(places, sites).withColumnRenamed("mean", "co_mean")
    enriched = join_dimension(panel, nearest, ["zip5", "year"], "left")
    written = write_and_read(enriched, workspace(spark, data_dir, "provider_nearest_air"), ["year"])
    return written.select("npi", "year", "zip5", "site_latitude", "site_longitude", "distance_km",
                          "co_mean")


PROVIDER_NEAREST_AIR_SQL = WITH_PANEL + f""",
sites AS (
  SELECT CAST(year(date_local) AS INTEGER) AS year, latitude, longitude, avg(arithmetic_mean) AS co_mean
  FROM (SELECT DISTINCT * FROM co_daily WHERE parameter_name = 'Carbon monoxide')
  WHERE arithmetic_mean IS NOT NULL AND NOT isnan(arithmetic_mean)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  GROUP BY 1, 2, 3),
places AS (SELECT {zip5_of_int_sql('zip')} AS zip5, lat, lng FROM zip_crosswalk
           WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180),
pairs AS (
  SELECT z.zip5, s.*, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(s.latitude - z.lat) / 2), 2)
           + cos(radians(z.lat)) * cos(radians(s.latitude))
           * pow(sin(radians(s.longitude - z.lng) / 2), 2)))) AS distance_km
  FROM places z CROSS JOIN sites s),
nearest AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (
    PARTITION BY zip5, year ORDER BY distance_km, latitude, longitude) = 1)
SELECT p.npi, p.year, p.zip5, n.latitude AS site_latitude, n.longitude AS site_longitude,
       n.distance_km, n.co_mean
FROM panel p LEFT JOIN nearest n ON n.zip5 = p.zip5 AND n.year = p.year"""


def provider_panel_hap(spark: SparkSession, data_dir: str,
                       pollutant: str = DEFAULT_HAP_POLLUTANT) -> DataFrame:
    """The panel enriched with one hazardous pollutant's same-year county mean."""
    enriched = load_panel_hap(spark, data_dir, pollutant)
    written = write_and_read(enriched, workspace(spark, data_dir, "provider_panel_hap"), ["year"])
    return written.select("npi", "year", "zip5", "hap_mean")


PROVIDER_PANEL_HAP_SQL = (WITH_PANEL + "," + HAP_ZIP_CTE +
                          "\nSELECT p.npi, p.year, p.zip5, h.hap_mean FROM panel p "
                          "JOIN hap_zip h ON h.zip5 = p.zip5 AND h.year = p.year")


def co_sample_duration_counts(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Readings per sample duration as delivered, most frequent first (top 100)."""
    return value_counts(read_table(spark, data_dir, "co_daily"), "sample_duration", top)


CO_SAMPLE_DURATION_COUNTS_SQL = """
SELECT sample_duration, count(*) AS count FROM co_daily GROUP BY 1
ORDER BY count DESC, sample_duration ASC NULLS LAST LIMIT 100"""


def hap_parameter_counts(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Readings per hazardous pollutant as delivered, top 100 by count."""
    return value_counts(read_table(spark, data_dir, "hap_daily"), "parameter_name", top)


HAP_PARAMETER_COUNTS_SQL = """
SELECT parameter_name, count(*) AS count FROM hap_daily GROUP BY 1
ORDER BY count DESC, parameter_name ASC NULLS LAST LIMIT 100"""


def co_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after the reading date CO rows arrive, per year.

    Copies agree on every column, so distinct (monitor key, arrival) pairs
    are the distinct readings; only those columns are shuffled.
    """
    raw = read_table(spark, data_dir, "co_daily")
    readings = distinct_readings(raw.select(*AIR_MONITOR_KEY, "loaded_at"))
    delay = F.datediff(F.to_date("loaded_at"), F.col("date_local"))
    return (readings.select(F.year("date_local").alias("year"), delay.alias("delay_days"))
            .groupBy("year")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("delay_days") > 7).alias("late"),
                 F.count_if(F.col("delay_days") > 90).alias("very_late"),
                 F.max("delay_days").alias("max_delay_days")))


CO_LATE_ARRIVALS_SQL = """
SELECT CAST(year(date_local) AS INTEGER) AS year, count(*) AS readings,
       count(*) FILTER (WHERE d > 7) AS late, count(*) FILTER (WHERE d > 90) AS very_late,
       CAST(max(d) AS INTEGER) AS max_delay_days
FROM (SELECT *, date_diff('day', date_local, CAST(loaded_at AS DATE)) AS d
      FROM (SELECT DISTINCT * FROM co_daily))
GROUP BY 1"""


def _study_year_grid(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(y,) for y in STUDY_YEARS], "year int")


def co_monitor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study year: counties measured, ZIPs reached, panel rows kept with CO.

    The readings are scanned once: the CO county means are checkpointed
    (one row per county and year) and every count derives from them.
    """
    co = read_table(spark, data_dir, "co_daily")
    crosswalk = read_table(spark, data_dir, "zip_crosswalk")
    means, _ = materialize(county_annual_means(co, CARBON_MONOXIDE).where(F.col("mean").isNotNull()))
    county = means.groupBy("year").agg(
        F.count_distinct("state_name", "county_code").alias("counties"))
    zip_co, zip_rows = materialize(spread_to_zips(means, crosswalk, "mean").select("zip5", "year"))
    zips = zip_co.groupBy("year").agg(F.count(F.lit(1)).alias("zips"))
    flagged = join_counted(load_panel(spark, data_dir).select("zip5", "year"),
                           zip_co.withColumn("has_air", F.lit(True)), zip_rows,
                           ["zip5", "year"], "left")
    rows = flagged.groupBy("year").agg(F.count(F.lit(1)).alias("panel_rows"),
                                       F.count("has_air").alias("air_rows"))
    out = (_study_year_grid(spark).join(county, "year", "left").join(zips, "year", "left")
           .join(rows, "year", "left")
           .select("year",
                   *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                     for c in ("counties", "zips", "panel_rows", "air_rows")]))
    return out.withColumn("air_share", F.when(F.col("panel_rows") > 0,
                                              F.col("air_rows") / F.col("panel_rows")))


CO_MONITOR_COVERAGE_SQL = WITH_PANEL_AIR + """,
years AS (SELECT unnest([2012, 2013, 2014, 2015, 2016]) AS year),
c AS (SELECT year, count(DISTINCT (state_name, county_code)) AS n FROM co_county
      WHERE parameter_name = 'Carbon monoxide' AND co_mean IS NOT NULL GROUP BY 1),
z AS (SELECT year, count(*) AS n FROM co_zip GROUP BY 1),
p AS (SELECT year, count(*) AS n FROM panel GROUP BY 1),
a AS (SELECT year, count(*) AS n FROM panel_air GROUP BY 1)
SELECT CAST(y.year AS INTEGER) AS year, coalesce(c.n, 0) AS counties, coalesce(z.n, 0) AS zips,
       coalesce(p.n, 0) AS panel_rows, coalesce(a.n, 0) AS air_rows,
       CASE WHEN coalesce(p.n, 0) > 0 THEN coalesce(a.n, 0) / p.n END AS air_share
FROM years y LEFT JOIN c USING (year) LEFT JOIN z USING (year) LEFT JOIN p USING (year)
LEFT JOIN a USING (year)"""


STAGES = ["raw", "current", "cohort", "zip", "income", "air"]


def enrichment_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider-year rows surviving each filter and join, per study year.

    One scan of the deliveries: a window over (npi, year) both counts a
    key's delivered rows and picks its newest version, so raw and current
    counts come from the same shuffle.  The current rows are then flagged
    (cohort, usable ZIP, income match, CO match) with left joins on keys
    that are unique on the dimension side, and one aggregation counts every
    stage.
    """
    providers = read_table(spark, data_dir, "provider_years").select(
        "npi", "year", "loaded_at", "source_file", "zip", "country", "mpi")
    key = Window.partitionBy("npi", "year")
    newest = key.orderBy(F.col("loaded_at").desc_nulls_last(),
                         F.col("source_file").desc_nulls_last())
    current = (providers
               .select("year", "zip", in_cohort().alias("in_cohort"),
                       F.count(F.lit(1)).over(key).alias("delivered"),
                       F.row_number().over(newest).alias("version"))
               .where(F.col("version") == 1)
               .withColumn("zip5", zip5_of_text("zip")))
    income = (zip_income_means(read_table(spark, data_dir, "zip_income"))
              .select("zip5", "year", F.lit(True).alias("has_income")))
    zip_co = (co_zip_means(read_table(spark, data_dir, "co_daily"),
                           read_table(spark, data_dir, "zip_crosswalk"))
              .select("zip5", "year", F.lit(True).alias("has_air")))
    flagged = join_dimension(join_dimension(current, income, ["zip5", "year"], "left"),
                             zip_co, ["zip5", "year"], "left")
    cohort = F.coalesce(F.col("in_cohort"), F.lit(False))
    usable = cohort & F.col("zip5").isNotNull()
    matched = usable & F.col("has_income").isNotNull()
    counts = flagged.groupBy("year").agg(
        F.sum("delivered").alias("raw"),
        F.count(F.lit(1)).alias("current"), F.count_if(cohort).alias("cohort"),
        F.count_if(usable).alias("zip"), F.count_if(matched).alias("income"),
        F.count_if(matched & F.col("has_air").isNotNull()).alias("air"))
    wide = _study_year_grid(spark).join(counts, "year", "left")
    stack = "stack(6, " + ", ".join(f"'{s}', `{s}`" for s in STAGES) + ") AS (stage, rows)"
    return (wide.select("year", F.expr(stack))
            .select("year", "stage", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


ENRICHMENT_ROW_LOSS_SQL = WITH_PANEL_AIR + """,
years AS (SELECT unnest([2012, 2013, 2014, 2015, 2016]) AS year),
stages AS (SELECT * FROM (VALUES ('raw', 1), ('current', 2), ('cohort', 3), ('zip', 4),
                                 ('income', 5), ('air', 6)) s(stage, pos)),
counts AS (
  SELECT year, 'raw' AS stage, count(*) AS n FROM provider_years GROUP BY 1
  UNION ALL SELECT year, 'current', count(*) FROM current_py GROUP BY 1
  UNION ALL SELECT year, 'cohort', count(*) FROM current_py WHERE country = 'US' AND mpi = 'Y' GROUP BY 1
  UNION ALL SELECT year, 'zip', count(*) FROM current_py
            WHERE country = 'US' AND mpi = 'Y' AND zip5 IS NOT NULL GROUP BY 1
  UNION ALL SELECT year, 'income', count(*) FROM panel GROUP BY 1
  UNION ALL SELECT year, 'air', count(*) FROM panel_air GROUP BY 1)
SELECT CAST(y.year AS INTEGER) AS year, s.stage, coalesce(c.n, 0) AS rows
FROM years y CROSS JOIN stages s LEFT JOIN counts c ON c.year = y.year AND c.stage = s.stage"""


def income_risk_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, Pearson correlation of ZIP mean income and provider risk score."""
    panel = load_panel(spark, data_dir).where(
        F.col("avg_hcc_risk_score").isNotNull() & F.col("avg_income").isNotNull())
    return panel.groupBy("year").agg(F.count(F.lit(1)).alias("rows"),
                                     pearson("avg_income", "avg_hcc_risk_score").alias("correlation"))


INCOME_RISK_CORRELATION_SQL = WITH_PANEL + """
SELECT year, count(*) AS rows,
       CASE WHEN count(*) >= 2 AND var_pop(avg_income) > 0 AND var_pop(avg_hcc_risk_score) > 0
            THEN corr(avg_income, avg_hcc_risk_score) END AS correlation
FROM panel WHERE avg_hcc_risk_score IS NOT NULL AND avg_income IS NOT NULL GROUP BY year"""


def co_risk_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, Pearson correlation of county CO mean and provider risk score."""
    enriched = load_panel_air(spark, data_dir).where(F.col("avg_hcc_risk_score").isNotNull())
    return enriched.groupBy("year").agg(F.count(F.lit(1)).alias("rows"),
                                        pearson("co_mean", "avg_hcc_risk_score").alias("correlation"))


CO_RISK_CORRELATION_SQL = WITH_PANEL_AIR + """
SELECT year, count(*) AS rows,
       CASE WHEN count(*) >= 2 AND var_pop(co_mean) > 0 AND var_pop(avg_hcc_risk_score) > 0
            THEN corr(co_mean, avg_hcc_risk_score) END AS correlation
FROM panel_air WHERE avg_hcc_risk_score IS NOT NULL GROUP BY year"""


def hap_risk_correlation(spark: SparkSession, data_dir: str,
                         pollutant: str = DEFAULT_HAP_POLLUTANT) -> DataFrame:
    """Per year, Pearson correlation of a pollutant's county mean and provider risk score."""
    measured = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("avg_hcc_risk_score", "hap_mean")]
    enriched = load_panel_hap(spark, data_dir, pollutant).where(measured[0] & measured[1])
    return enriched.groupBy("year").agg(F.count(F.lit(1)).alias("rows"),
                                        pearson("hap_mean", "avg_hcc_risk_score").alias("correlation"))


HAP_RISK_CORRELATION_SQL = WITH_PANEL + "," + HAP_ZIP_CTE + """
SELECT p.year, count(*) AS rows,
       CASE WHEN count(*) >= 2 AND var_pop(hap_mean) > 0 AND var_pop(avg_hcc_risk_score) > 0
            THEN corr(hap_mean, avg_hcc_risk_score) END AS correlation
FROM panel p JOIN hap_zip h ON h.zip5 = p.zip5 AND h.year = p.year
WHERE avg_hcc_risk_score IS NOT NULL AND NOT isnan(avg_hcc_risk_score) AND NOT isnan(hap_mean)
GROUP BY p.year"""


def county_air_panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers, mean risk score and CO mean per county and year of the CO-enriched panel.

    The county comes from the ZIP's crosswalk row (state name and FIPS code).
    The county-level view of the enriched panel: where monitored air and
    provider risk can be compared side by side.
    """
    co = read_table(spark, data_dir, "co_daily")
    crosswalk = read_table(spark, data_dir, "zip_crosswalk")
    zip_co = co_zip_means(co, crosswalk)
    enriched = join_dimension(load_panel(spark, data_dir),
                              zip_co.select("zip5", "year", "state_name", "county_fips", "co_mean"),
                              ["zip5", "year"])
    return (enriched.groupBy("state_name", "county_fips", "year")
            .agg(F.count(F.lit(1)).alias("provider_years"),
                 F.avg("avg_hcc_risk_score").alias("mean_risk"),
                 F.avg("total_submitted_charges").alias("mean_charges"),
                 F.max("co_mean").alias("co_mean")))


COUNTY_AIR_PANEL_SUMMARY_SQL = WITH_PANEL_AIR.replace(
    "SELECT p.*, c.co_mean FROM panel p", "SELECT p.*, c.state_name, c.county_fips, c.co_mean FROM panel p") + """
SELECT state_name, county_fips, year, count(*) AS provider_years, avg(avg_hcc_risk_score) AS mean_risk,
       avg(total_submitted_charges) AS mean_charges, max(co_mean) AS co_mean
FROM panel_air GROUP BY state_name, county_fips, year"""
