"""Streaming jobs over the raw tables of an input folder.

Each call processes what has arrived since the last one (available-now
trigger) and returns the resulting table.  Progress and table lie in one folder
per input folder under the shared checkpoint folder, so a stopped job goes on
where it was.  Pointing the library functions at
a landing folder with a processing-time trigger runs them continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.plans.sqlparts import CURRENT_CTE
from carelens.session import workspace
from carelens.sources.schemas import AIR_DAILY_FIELDS, struct
from carelens.sources.tables import table_path
from carelens.streaming import readings, upsert

CURRENT_COLUMNS = ["npi", "year", "source_file", "loaded_at", "total_submitted_charges",
                   "total_allowed_amount", "total_payment_amount", "medical_submitted_charges",
                   "medical_payment_amount", "avg_hcc_risk_score", "zip5"]


# Part of the progress folders' names; a stream whose plan changes starts afresh.
STREAM_LAYOUT = "layout2"


def _run_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return workspace(spark, data_dir, "streams", STREAM_LAYOUT, name)


def _files_of(data_dir: str, name: str) -> str:
    """A pattern for a table's path; as such it matches a single file and a folder of files alike."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def co_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land arriving CO readings continuously: copies dropped, partitioned by year."""
    run = _run_dir(spark, data_dir, "co_ingest")
    stream = readings.reading_stream(spark, _files_of(data_dir, "co_daily"))
    readings.start_ingest(stream, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    schema = struct(AIR_DAILY_FIELDS + [("year", "int")])
    return spark.read.schema(schema).parquet(f"{run}/table")


def co_stream_annual_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep yearly county CO means current as readings arrive, late ones included."""
    run = _run_dir(spark, data_dir, "co_means")
    stream = readings.reading_stream(spark, _files_of(data_dir, "co_daily"))
    rollup = readings.county_means_rollup(stream)
    readings.start_rollup(rollup, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return readings.read_rollup(spark, f"{run}/table", rollup.schema)


def hap_stream_parameter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep per-pollutant, per-year reading counts current as readings arrive."""
    run = _run_dir(spark, data_dir, "hap_counts")
    stream = readings.reading_stream(spark, _files_of(data_dir, "hap_daily"))
    rollup = readings.parameter_counts_rollup(stream)
    readings.start_rollup(rollup, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return readings.read_rollup(spark, f"{run}/table", rollup.schema)


def provider_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge provider deliveries into the current provider-year table as they land."""
    run = _run_dir(spark, data_dir, "provider_upsert")
    stream = upsert.provider_stream(spark, _files_of(data_dir, "provider_years"))
    upsert.start_upsert(stream, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return upsert.read_current(spark, f"{run}/table").select(*CURRENT_COLUMNS)


# Reference statements: once everything has arrived, each stream's table
# equals the batch result over the whole input.
PROVIDER_STREAM_UPSERT_SQL = (f"WITH {CURRENT_CTE}\nSELECT " + ", ".join(CURRENT_COLUMNS)
                              + " FROM current_py")

CO_STREAM_INGEST_SQL = "SELECT DISTINCT *, CAST(year(date_local) AS INTEGER) AS year FROM co_daily"

CO_STREAM_ANNUAL_MEANS_SQL = """
SELECT state_name, county_code, CAST(year(date_local) AS INTEGER) AS year, parameter_name,
       avg(arithmetic_mean) AS co_mean, count(arithmetic_mean) AS readings
FROM (SELECT DISTINCT * FROM co_daily) GROUP BY 1, 2, 3, 4"""

HAP_STREAM_PARAMETER_COUNTS_SQL = """
SELECT parameter_name, CAST(year(date_local) AS INTEGER) AS year, count(*) AS readings,
       count(arithmetic_mean) AS with_value
FROM (SELECT DISTINCT * FROM hap_daily) GROUP BY 1, 2"""
