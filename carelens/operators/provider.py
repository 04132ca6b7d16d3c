"""Provider deliveries: versions, cohort and the provider-year panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.keys import zip5_of_text
from carelens.operators.dedupe import latest_per_key
from carelens.operators.enrich import zip_income_means
from carelens.operators.joins import join_dimension
from carelens.sources.schemas import panel_measure_names

PROVIDER_YEAR = ["npi", "year"]
VALID_NPI = (1_000_000_000, 2_999_999_999)
VALID_YEARS = (2012, 2016)


def with_zip5(providers: DataFrame) -> DataFrame:
    """Adds zip5, the normalised five-digit ZIP of the raw zip text."""
    return providers.withColumn("zip5", zip5_of_text("zip"))


def current_provider_years(providers: DataFrame) -> DataFrame:
    """One row per (npi, year): the latest delivery wins.

    Latest ``loaded_at`` first, then the greatest ``source_file`` (byte
    order).  Exact copies collapse to one row.  Every input column is kept
    and ``zip5`` is added.
    """
    return with_zip5(latest_per_key(providers, PROVIDER_YEAR, ["loaded_at", "source_file"]))


def in_cohort() -> Column:
    """US providers with the participation flag; null fails both tests."""
    return (F.col("country") == F.lit("US")) & (F.col("mpi") == F.lit("Y"))


def panel_columns() -> list[str]:
    """Columns of the panel, in order."""
    return (["npi", "year", "zip5", "state", "entity_code", "provider_type"]
            + panel_measure_names() + ["avg_income"])


def _tap(df: DataFrame, observe: dict | None, name: str) -> DataFrame:
    """Attach a row counter that is filled by whichever action runs the plan."""
    if observe is None:
        return df
    from pyspark.sql import Observation
    observe[name] = Observation(f"panel_{name}")
    return df.observe(observe[name], F.count(F.lit(1)).alias("rows"))


def provider_panel(providers: DataFrame, income: DataFrame,
                   observe: dict | None = None) -> DataFrame:
    """The cohort's current provider-years with the same-year ZIP mean income.

    Rows without a usable ZIP, or whose ZIP has no income rows that year,
    drop (inner join).  ``observe`` (optional) receives an ``Observation``
    per stage (current, cohort, zip, income) so row counts are collected by
    the action that runs the plan, without extra passes.
    """
    current = _tap(current_provider_years(providers), observe, "current")
    cohort = _tap(current.where(in_cohort()), observe, "cohort")
    with_zip = _tap(cohort.where(F.col("zip5").isNotNull()), observe, "zip")
    income_means = zip_income_means(income).select("zip5", "year", "avg_income")
    joined = join_dimension(with_zip, income_means, ["zip5", "year"], "inner")
    return _tap(joined.select(*panel_columns()), observe, "income")


def valid_delivery_row() -> Column:
    """A delivered row with a study year and a possible npi."""
    return (F.col("year").between(*VALID_YEARS)
            & F.col("npi").between(*VALID_NPI))


def quarantine_reason() -> Column:
    """Why a delivered row is not valid."""
    return (F.when(F.col("year").isNull(), F.lit("year missing"))
             .when(~F.col("year").between(*VALID_YEARS), F.lit("year outside 2012-2016"))
             .when(F.col("npi").isNull(), F.lit("npi missing"))
             .when(~F.col("npi").between(*VALID_NPI), F.lit("npi outside the valid range")))
