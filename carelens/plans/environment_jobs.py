"""Links between the environment and health: pollutants against conditions, and risk factors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.missing import is_missing
from carelens.operators.enrich import county_annual_means, crosswalk_counties
from carelens.operators.joins import join_dimension
from carelens.operators.stats import pearson
from carelens.plans.air_jobs import load_panel_air
from carelens.plans.coverage_jobs import CONDITIONS
from carelens.plans.panel_store import load_panel
from carelens.plans.sqlparts import WITH_PANEL, zip5_of_int_sql
from carelens.sources.tables import read_table

RISK_SCORE = "avg_hcc_risk_score"
RISK_FACTORS = ("co_mean", "avg_income", "avg_beneficiary_age")


def county_prevalence(panel: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Share of beneficiaries with each condition, one row per county and year.

    Providers weigh by their beneficiaries and are summed per ZIP first, so a
    ZIP with very many of them adds one row per task.
    """
    people = F.col("unique_beneficiaries").cast("bigint")
    sums = [s for c in CONDITIONS for s in (
        F.sum(F.col(c) * people).alias(f"{c}_with"),
        F.sum(F.when(F.col(c).isNotNull(), people)).alias(f"{c}_all"))]
    per_zip = panel.groupBy("zip5", "year").agg(*sums)
    zips = crosswalk_counties(crosswalk).select("zip5", "state_name", "county_code")
    return (join_dimension(per_zip, zips, ["zip5"]).groupBy("state_name", "county_code", "year")
            .agg(*(F.try_divide(F.sum(f"{c}_with"), F.sum(f"{c}_all")).alias(c) for c in CONDITIONS)))


def pollutant_condition_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every air pollutant with every chronic condition over counties and years.

    The readings are scanned once, and one aggregation of the counties
    covers all pairs: a screen for factors worth a study of their own.
    """
    prevalence = county_prevalence(load_panel(spark, data_dir),
                                   read_table(spark, data_dir, "zip_crosswalk"))
    readings = read_table(spark, data_dir, "co_daily").unionByName(
        read_table(spark, data_dir, "hap_daily"))
    means = (county_annual_means(readings).where(F.col("mean").isNotNull() & ~F.isnan("mean"))
             .select("state_name", "county_code", "year", "parameter_name", "mean"))
    cells = F.array(*(F.struct(F.lit(c.removeprefix("pct_")).alias("condition"),
                               F.col(c).alias("share")) for c in CONDITIONS))
    return (means.join(prevalence, ["state_name", "county_code", "year"])
            .select("parameter_name", "mean", F.inline(cells)).where(F.col("share").isNotNull())
            .groupBy("parameter_name", "condition")
            .agg(F.count("*").alias("county_years"), pearson("mean", "share").alias("correlation")))


_COUNTY_SUMS = "\nUNION ALL ".join(
    f"SELECT z.state_name, z.county_fips % 1000 AS county_code, p.year, '{c[4:]}' AS condition, "
    f"sum({c} * unique_beneficiaries) / "
    f"nullif(sum(unique_beneficiaries) FILTER (WHERE {c} IS NOT NULL), 0) AS share "
    "FROM panel p JOIN zips z ON z.zip5 = p.zip5 GROUP BY 1, 2, 3" for c in CONDITIONS)

POLLUTANT_CONDITION_SCREEN_SQL = WITH_PANEL + f""",
zips AS (SELECT {zip5_of_int_sql('zip')} AS zip5, state_name, county_fips FROM zip_crosswalk
         WHERE county_fips IS NOT NULL),
prevalence AS ({_COUNTY_SUMS}),
means AS (SELECT state_name, county_code, year(date_local) AS year, parameter_name,
                 avg(arithmetic_mean) AS mean
          FROM (SELECT * FROM co_daily UNION SELECT * FROM hap_daily) GROUP BY 1, 2, 3, 4)
SELECT parameter_name, condition, count(*) AS county_years,
       CASE WHEN count(*) > 1 AND var_pop(mean) > 0 AND var_pop(share) > 0
            THEN corr(mean, share) END AS correlation
FROM means JOIN prevalence USING (state_name, county_code, year)
WHERE mean IS NOT NULL AND share IS NOT NULL GROUP BY 1, 2"""


def fit_effects(rows: int, covariance: np.ndarray) -> dict | None:
    """Least-squares effects of factors on a score, from their covariances (the score last).

    None when the rows don't determine every effect.  Factors are brought to
    one scale first, so that units don't matter.
    """
    spread = np.sqrt(np.diag(covariance))
    factors = spread[:-1]
    if rows < len(spread) or not (factors > 0).all():
        return None
    scaled = covariance[:-1, :-1] / np.outer(factors, factors)
    if np.linalg.eigvalsh(scaled).min() < 1e-10:
        return None
    per_spread = np.linalg.solve(scaled, covariance[:-1, -1] / factors)
    found = {"effect": (per_spread / factors).tolist(), "standardized": None, "r_squared": None}
    if spread[-1] > 0:
        found["standardized"] = (per_spread / spread[-1]).tolist()
        found["r_squared"] = float(per_spread @ (covariance[:-1, -1] / factors) / spread[-1] ** 2)
    return found


def factor_effects(df: DataFrame, factors: tuple[str, ...], score: str) -> DataFrame:
    """Per year, the effect of each factor on the score with the other factors held fixed.

    One aggregation gives the covariances of each year; only those, one short
    row per year, are solved on Spark's driver.  Rows missing any value drop.
    """
    spark, columns = df.sparkSession, [*factors, score]
    for c in columns:
        df = df.where(~is_missing(c, df.schema[c].dataType))
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    years = df.groupBy("year").agg(F.count("*").alias("rows"), *(
        F.covar_pop(columns[i], columns[j]).alias(f"c{i}_{j}") for i, j in pairs)).collect()
    out = []
    for r in years:
        covariance = np.zeros((len(columns), len(columns)))
        for i, j in pairs:
            covariance[i, j] = covariance[j, i] = r[f"c{i}_{j}"]
        found = fit_effects(r["rows"], covariance)
        for k, factor in enumerate(factors):
            out.append((r["year"], factor, r["rows"], found and found["effect"][k],
                        found and found["standardized"] and found["standardized"][k],
                        found and found["r_squared"]))
    return spark.createDataFrame(out, "year int, factor string, rows bigint, effect double, "
                                      "standardized_effect double, r_squared double")


def risk_factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How provider risk scores move with carbon monoxide, ZIP income and beneficiary age."""
    return factor_effects(load_panel_air(spark, data_dir), RISK_FACTORS, RISK_SCORE)
