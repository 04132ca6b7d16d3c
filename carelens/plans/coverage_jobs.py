"""Who and what the panel covers: years per provider, access per county, conditions per state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.keys import zip5_of_int
from carelens.operators.provider import current_provider_years, in_cohort
from carelens.plans.panel_store import load_panel
from carelens.plans.sqlparts import CURRENT_CTE, WITH_PANEL, zip5_of_int_sql
from carelens.sources.schemas import PROVIDER_MEASURES, STUDY_YEARS
from carelens.sources.tables import read_table

CONDITIONS = [name for name, _ in PROVIDER_MEASURES if name.startswith("pct_")]


def panel_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` panel rows by provider and year; each task keeps only its first ``n``."""
    return load_panel(spark, data_dir).orderBy("npi", "year").limit(n)


PANEL_PREVIEW_SQL = WITH_PANEL + "SELECT * FROM panel ORDER BY npi, year LIMIT 5"


def provider_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study years of each provider in the panel, its first gap and the rows after gaps.

    Those rows are the ones that year-over-year jobs leave out.
    """
    years = F.col("years")
    per_provider = (load_panel(spark, data_dir).where(F.col("year").isin(*STUDY_YEARS))
                    .groupBy("npi").agg(F.sort_array(F.collect_set("year")).alias("years")))
    every = F.sequence(F.array_min(years), F.array_max(years))
    lost = F.filter(years, lambda y: (y > F.array_min(years)) & ~F.array_contains(years, y - 1))
    return per_provider.select("npi", "years", F.size(years).alias("years_present"),
                               F.array_min(F.array_except(every, years)).alias("first_gap"),
                               F.size(lost).alias("lost_rows"))


PROVIDER_YEAR_COVERAGE_SQL = WITH_PANEL + """,
y AS (SELECT npi, year, lag(year) OVER (PARTITION BY npi ORDER BY year) AS before
      FROM panel WHERE year BETWEEN 2012 AND 2016)
SELECT npi, list(year ORDER BY year) AS years, CAST(count(*) AS INTEGER) AS years_present,
       min(before + 1) FILTER (WHERE before < year - 1) AS first_gap,
       CAST(count(*) FILTER (WHERE before < year - 1) AS INTEGER) AS lost_rows
FROM y GROUP BY npi"""


def county_provider_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participating providers per 10,000 residents for every county and study year.

    Providers are counted per ZIP before they meet the crosswalk, so a ZIP
    with very many of them is no hot key.
    """
    places = (read_table(spark, data_dir, "zip_crosswalk").where(F.col("county_fips").isNotNull())
              .select(zip5_of_int("zip").alias("zip5"), "county_fips", "population"))
    current = current_provider_years(read_table(spark, data_dir, "provider_years"))
    per_zip = (current.where(in_cohort() & F.col("zip5").isNotNull())
               .groupBy("zip5", "year").agg(F.count(F.lit(1)).alias("n")))
    providers = (per_zip.join(places.select("zip5", "county_fips"), "zip5")
                 .groupBy("county_fips", "year").agg(F.sum("n").alias("n")))
    counties = (places.groupBy("county_fips").agg(F.sum("population").alias("population"))
                .withColumn("year", F.explode(F.array(*(F.lit(y) for y in STUDY_YEARS)))))
    counted = F.coalesce("n", F.lit(0).cast("bigint"))
    return (counties.join(providers, ["county_fips", "year"], "left")
            .select("county_fips", "year", "population", counted.alias("providers"),
                    F.when(F.col("population") != 0, 10000 * counted / F.col("population"))
                    .alias("per_10k")))


COUNTY_PROVIDER_ACCESS_SQL = f"""WITH {CURRENT_CTE},
place AS (SELECT {zip5_of_int_sql('zip')} AS zip5, county_fips, population
          FROM zip_crosswalk WHERE county_fips IS NOT NULL),
county AS (SELECT county_fips, CAST(sum(population) AS BIGINT) AS population FROM place GROUP BY 1),
seen AS (SELECT p.county_fips, c.year, count(DISTINCT c.npi) AS n
         FROM current_py c JOIN place p ON p.zip5 = c.zip5
         WHERE c.country = 'US' AND c.mpi = 'Y' GROUP BY 1, 2)
SELECT k.county_fips, y.year, k.population, coalesce(s.n, 0) AS providers,
       CASE WHEN k.population <> 0 THEN 10000 * coalesce(s.n, 0) / k.population END AS per_10k
FROM county k CROSS JOIN (SELECT unnest([2012, 2013, 2014, 2015, 2016]) AS year) y
LEFT JOIN seen s ON s.county_fips = k.county_fips AND s.year = y.year"""


def state_condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of beneficiaries with each chronic condition, per state and year.

    Providers weigh by their beneficiaries, and count only for conditions
    they report.  One aggregation covers all conditions.
    """
    people = F.col("unique_beneficiaries").cast("bigint")

    def sums(column: str):
        return F.struct(F.lit(column.removeprefix("pct_")).alias("condition"),
                        F.count(column).alias("providers"),
                        F.sum(F.when(F.col(column).isNotNull(), people)).alias("beneficiaries"),
                        F.sum(F.col(column) * people).alias("weighted")).alias(column)

    rows = (load_panel(spark, data_dir).groupBy("state", "year").agg(*(sums(c) for c in CONDITIONS))
            .select("state", "year", F.inline(F.array(*CONDITIONS))))
    return (rows.where(F.col("providers") > 0)
            .select("state", "year", "condition", "providers", "beneficiaries",
                    F.when(F.col("beneficiaries") != 0, F.col("weighted") / F.col("beneficiaries"))
                    .alias("prevalence")))


_PREVALENCE_ROWS = "\nUNION ALL ".join(
    f"SELECT state, year, '{c[4:]}' AS condition, {c} AS pct, unique_beneficiaries AS n FROM panel"
    for c in CONDITIONS)

STATE_CONDITION_PREVALENCE_SQL = WITH_PANEL + f""",
r AS ({_PREVALENCE_ROWS})
SELECT state, year, condition, count(*) AS providers, CAST(sum(n) AS BIGINT) AS beneficiaries,
       CASE WHEN sum(n) <> 0 THEN sum(pct * n) / sum(n) END AS prevalence
FROM r WHERE pct IS NOT NULL GROUP BY state, year, condition"""
