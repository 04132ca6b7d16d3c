"""Provider-delivery jobs: current versions, the panel and delivery audits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.keys import zip5_of_text, zip_form
from carelens.operators.enrich import zip_income_means
from carelens.operators.joins import join_dimension
from carelens.operators.provider import current_provider_years, in_cohort
from carelens.plans.current_store import merge_deliveries
from carelens.plans.panel_store import write_panel
from carelens.plans.sqlparts import (CURRENT_CTE, INCOME_CTE, WITH_PANEL, zip5_of_int_sql,
                                     zip5_sql)
from carelens.session import workspace
from carelens.sources.tables import read_table
from carelens.store import new_run

log = logging.getLogger(__name__)

CURRENT_COLUMNS = ["npi", "year", "source_file", "loaded_at", "total_submitted_charges",
                   "total_allowed_amount", "total_payment_amount", "medical_submitted_charges",
                   "medical_payment_amount", "avg_hcc_risk_score", "zip5"]


def provider_year_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new deliveries into the table of one row per provider and year, newest winning.

    The full winning rows (every input column plus zip5) are kept partitioned
    by year; the result lists the version and charge columns.  Merging the
    same deliveries again, or in another order, gives the same table, since
    the winner of a key depends only on its versions.
    """
    current, files = merge_deliveries(spark, data_dir)
    log.info("merged %d new delivery files", files)
    return current.select(*CURRENT_COLUMNS)


PROVIDER_YEAR_CURRENT_SQL = f"WITH {CURRENT_CTE}\nSELECT {', '.join(CURRENT_COLUMNS)} FROM current_py"


def provider_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the cohort's provider-year panel with ZIP mean income.

    The panel is written partitioned by year, with a signature of its inputs
    so later jobs reuse it.  Row counts after each filter and join are
    collected while it is written (no extra passes), logged, and written
    beside it.
    """
    stages: dict = {}
    result = write_panel(spark, data_dir, observe=stages)
    counts = [(name, int(obs.get.get("rows", 0))) for name, obs in stages.items()]
    log.info("provider panel rows by stage: %s", counts)
    (spark.createDataFrame(counts, "stage string, rows bigint").coalesce(1)
        .write.mode("errorifexists")
        .json(new_run(workspace(spark, data_dir, "provider_panel_stage_counts"))))
    return result


PROVIDER_PANEL_SQL = WITH_PANEL + "SELECT * FROM panel"


def zip_mean_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean income field per ZIP and year, every bracket row weighing the same."""
    return zip_income_means(read_table(spark, data_dir, "zip_income"))


ZIP_MEAN_INCOME_SQL = f"WITH {INCOME_CTE}\nSELECT zip5, year, avg_income, brackets, returns FROM income_means"


def provider_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider-years delivered in more than one version.

    First version: earliest loaded_at, ties to the smallest source_file.
    Last version: the one the current table keeps.  One shuffle: rows are
    clustered by (npi, year), which also serves the per-version dedupe.
    """
    versions = (read_table(spark, data_dir, "provider_years")
                .select("npi", "year", "source_file", "loaded_at", "total_submitted_charges")
                .repartition("npi", "year")
                .dropDuplicates(["npi", "year", "source_file"]))
    order = F.struct("loaded_at", "source_file")
    return (versions.groupBy("npi", "year")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"),
                 F.min_by("total_submitted_charges", order).alias("first_total_charges"),
                 F.max_by("total_submitted_charges", order).alias("last_total_charges"))
            .where(F.col("versions") >= 2)
            .withColumn("change_ratio",
                        F.when(F.col("first_total_charges") != 0,
                               F.col("last_total_charges") / F.col("first_total_charges"))))


PROVIDER_RESTATEMENTS_SQL = """
SELECT npi, year, count(*) AS versions, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at,
       arg_min(total_submitted_charges, (loaded_at, source_file)) AS first_total_charges,
       arg_max(total_submitted_charges, (loaded_at, source_file)) AS last_total_charges,
       CASE WHEN arg_min(total_submitted_charges, (loaded_at, source_file)) <> 0
            THEN arg_max(total_submitted_charges, (loaded_at, source_file))
                 / arg_min(total_submitted_charges, (loaded_at, source_file)) END AS change_ratio
FROM (SELECT DISTINCT npi, year, source_file, loaded_at, total_submitted_charges FROM provider_years)
GROUP BY npi, year HAVING count(*) >= 2
"""


def provider_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows per year and file, with distinct rows and providers.

    Rows of one file that agree on npi are copies of each other, so distinct
    rows are counted per (year, file, npi) after a map-side partial count.
    """
    per_npi = (read_table(spark, data_dir, "provider_years")
               .groupBy("year", "source_file", "npi").agg(F.count(F.lit(1)).alias("n")))
    return (per_npi.groupBy("year", "source_file")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.count("npi").alias("providers")))


PROVIDER_ROW_COUNTS_SQL = """
SELECT p.year, p.source_file, p.rows, d.distinct_rows, p.providers
FROM (SELECT year, source_file, count(*) AS rows, count(DISTINCT npi) AS providers
      FROM provider_years GROUP BY ALL) p
JOIN (SELECT year, source_file, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM provider_years) GROUP BY ALL) d
  ON d.year IS NOT DISTINCT FROM p.year AND d.source_file IS NOT DISTINCT FROM p.source_file
"""


def cohort_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current provider-years before and after the US participation filter."""
    current = current_provider_years(read_table(spark, data_dir, "provider_years"))
    us = F.col("country") == F.lit("US")
    return (current.groupBy("year")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(in_cohort()).alias("kept"),
                 F.count_if(~F.coalesce(us, F.lit(False))).alias("not_us"),
                 F.count_if(F.coalesce(us, F.lit(False))
                            & ~F.coalesce(F.col("mpi") == F.lit("Y"), F.lit(False)))
                 .alias("not_participating")))


COHORT_FILTER_COUNTS_SQL = f"""WITH {CURRENT_CTE}
SELECT year, count(*) AS total,
       count(*) FILTER (WHERE country = 'US' AND mpi = 'Y') AS kept,
       count(*) FILTER (WHERE country IS DISTINCT FROM 'US') AS not_us,
       count(*) FILTER (WHERE country = 'US' AND mpi IS DISTINCT FROM 'Y') AS not_participating
FROM current_py GROUP BY year"""


def zip_form_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw provider ZIP text by form, with how many give a usable ZIP."""
    rows = read_table(spark, data_dir, "provider_years").select("zip")
    return (rows.groupBy(zip_form("zip").alias("form"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count(zip5_of_text("zip")).alias("usable")))


ZIP_FORM_COUNTS_SQL = f"""
SELECT form, count(*) AS rows, count(zip5) AS usable FROM (
  SELECT CASE WHEN zip IS NULL THEN 'null'
              WHEN regexp_matches(t, '^[0-9]{{5}}$') THEN 'five'
              WHEN regexp_matches(t, '^[0-9]{{9}}$') THEN 'nine'
              WHEN regexp_matches(t, '^[0-9]{{5}}-[0-9]{{4}}$') THEN 'hyphen'
              WHEN regexp_matches(t, '^([0-9]{{1,4}}|[0-9]{{6,8}})$') THEN 'short'
              ELSE 'other' END AS form, zip5
  FROM (SELECT zip, regexp_replace(zip, '^\\s+|\\s+$', '', 'g') AS t, {zip5_sql('zip')} AS zip5
        FROM provider_years))
GROUP BY form"""


def unmatched_provider_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort provider ZIPs with no income row that year (the rows the panel loses)."""
    current = current_provider_years(read_table(spark, data_dir, "provider_years"))
    cohort = current.where(in_cohort() & F.col("zip5").isNotNull()).select("zip5", "year")
    income_keys = (zip_income_means(read_table(spark, data_dir, "zip_income"))
                   .select("zip5", "year").where(F.col("zip5").isNotNull()))
    missing = join_dimension(cohort, income_keys, ["zip5", "year"], "left_anti")
    return missing.groupBy("zip5", "year").agg(F.count(F.lit(1)).alias("providers"))


UNMATCHED_PROVIDER_ZIPS_SQL = f"""WITH {CURRENT_CTE}
SELECT zip5, year, count(*) AS providers FROM current_py c
WHERE country = 'US' AND mpi = 'Y' AND zip5 IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM zip_income i
                  WHERE i.year = c.year AND {zip5_of_int_sql('i.zipcode')} = c.zip5)
GROUP BY zip5, year"""
