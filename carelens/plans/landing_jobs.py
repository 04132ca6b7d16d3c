"""Landing jobs over the raw tables, and the landing-folder listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.session import workspace
from carelens.sources import landing
from carelens.sources.csv_lines import load_files, number_lines
from carelens.sources.files import list_all_files
from carelens.sources.schemas import (INCOME_CSV_FIELDS, PROVIDER_CSV_FIELDS, STUDY_YEARS,
                                      provider_delivery_fields)
from carelens.sources.tables import read_table, table_path


def _read_checked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    landing.check_layout(spark, table_path(data_dir, name), name)
    return read_table(spark, data_dir, name)


def ingest_provider_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land provider deliveries: valid, deduplicated, with a five-digit ZIP.

    Rows with a year outside 2012-2016 or an impossible npi go to
    quarantine with a reason.  The landed table keeps every input column
    plus zip5, partitioned by year and delivery file.
    """
    rows = _read_checked(spark, data_dir, "provider_years")
    landed = landing.land_providers(rows, workspace(spark, data_dir, "landed", "provider_years"),
                                    workspace(spark, data_dir, "quarantine", "provider_years"))
    return landed.select("npi", "year", "source_file", "loaded_at", "zip", "zip5")


INGEST_PROVIDER_YEARS_SQL = """
SELECT DISTINCT npi, year, source_file, loaded_at, zip,
       CASE WHEN regexp_matches(z2, '^[0-9]{1,5}$') THEN lpad(z2, 5, '0')
            WHEN regexp_matches(z2, '^[0-9]{6,9}$') THEN substr(lpad(z2, 9, '0'), 1, 5) END AS zip5
FROM (SELECT *, CASE WHEN regexp_matches(t, '^[0-9]{5}-[0-9]{4}$') THEN replace(t, '-', '')
                     ELSE t END AS z2
      FROM (SELECT *, regexp_replace(zip, '^\\s+|\\s+$', '', 'g') AS t FROM provider_years))
WHERE year BETWEEN 2012 AND 2016 AND npi BETWEEN 1000000000 AND 2999999999"""


def ingest_zip_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the ZIP income rows with a five-digit text key, partitioned by year."""
    rows = _read_checked(spark, data_dir, "zip_income")
    return landing.land_income(rows, workspace(spark, data_dir, "landed", "zip_income"),
                               workspace(spark, data_dir, "quarantine", "zip_income"))


INGEST_ZIP_INCOME_SQL = """
SELECT *, CASE WHEN zipcode BETWEEN 0 AND 99999 THEN lpad(CAST(zipcode AS VARCHAR), 5, '0') END
       AS zip5
FROM zip_income WHERE agi_stub BETWEEN 1 AND 6 AND year BETWEEN 2012 AND 2016"""


def ingest_zip_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the crosswalk: text ZIP key, integer state and county codes."""
    rows = _read_checked(spark, data_dir, "zip_crosswalk")
    return landing.land_crosswalk(rows, workspace(spark, data_dir, "landed", "zip_crosswalk"),
                                  workspace(spark, data_dir, "quarantine", "zip_crosswalk"))


INGEST_ZIP_CROSSWALK_SQL = """
SELECT CASE WHEN zip BETWEEN 0 AND 99999 THEN lpad(CAST(zip AS VARCHAR), 5, '0') END AS zip5,
       zip, state_id, state_name, county_fips, county_name, population,
       CAST(county_fips // 1000 AS INTEGER) AS state_code,
       CAST(county_fips % 1000 AS INTEGER) AS county_code
FROM zip_crosswalk WHERE county_fips IS NOT NULL"""


def ingest_co_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land daily CO readings, copies dropped, partitioned by year."""
    return landing.land_readings(_read_checked(spark, data_dir, "co_daily"),
                                 workspace(spark, data_dir, "landed", "co_daily"))


INGEST_CO_DAILY_SQL = "SELECT DISTINCT *, CAST(year(date_local) AS INTEGER) AS year FROM co_daily"


def ingest_hap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land daily hazardous-pollutant readings, copies dropped, partitioned by year."""
    return landing.land_readings(_read_checked(spark, data_dir, "hap_daily"),
                                 workspace(spark, data_dir, "landed", "hap_daily"))


INGEST_HAP_DAILY_SQL = "SELECT DISTINCT *, CAST(year(date_local) AS INTEGER) AS year FROM hap_daily"


def load_provider_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly provider CSV files, each by its own header, into one table.

    All columns are written, with the file and its year; the result lists
    identity, charges and score.
    """
    return _load_providers(read_table(spark, data_dir, "csv_lines"), data_dir)


def load_provider_folder(spark: SparkSession, data_dir: str, by_position: bool = False) -> DataFrame:
    """Like ``load_provider_csv``, from the CSV files in a folder.

    With ``by_position`` the columns are named by where they stand in the
    layout of their year, whatever the header calls them.
    """
    names = {year: [n for n, _ in provider_delivery_fields(year) if n != "year"]
             for year in STUDY_YEARS}
    return _load_providers(number_lines(spark, data_dir), data_dir, names if by_position else None)


def _load_providers(lines: DataFrame, data_dir: str, by_position: dict | None = None) -> DataFrame:
    spark = lines.sparkSession
    loaded = load_files(lines, "provider", PROVIDER_CSV_FIELDS, ["npi"],
                        workspace(spark, data_dir, "landed", "provider_csv"),
                        workspace(spark, data_dir, "rejected", "provider_csv"), by_position)
    return loaded.select("file_name", "line_no", "year", "npi", "last_name", "first_name",
                         "credentials", "zip", "provider_type", "total_submitted_charges",
                         "medical_submitted_charges", "avg_hcc_risk_score")


def load_income_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly ZIP income CSV files into one table, the year taken from the file name."""
    return _load_income(read_table(spark, data_dir, "csv_lines"), data_dir)


def load_income_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``load_income_csv``, from the CSV files in a folder."""
    return _load_income(number_lines(spark, data_dir), data_dir)


def _load_income(lines: DataFrame, data_dir: str) -> DataFrame:
    spark = lines.sparkSession
    return load_files(lines, "income", INCOME_CSV_FIELDS,
                      [name for name, _ in INCOME_CSV_FIELDS],
                      workspace(spark, data_dir, "landed", "income_csv"),
                      workspace(spark, data_dir, "rejected", "income_csv"))


def list_landing_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Files below the landing folder (by default the input folder) with sizes and times."""
    return list_all_files(spark, folder or data_dir)
