"""Landing raw deliveries as typed, deduplicated, partitioned tables.

Invalid rows are written to a quarantine table with a reason instead of
being dropped silently.  Each landing writes a new run of the table and
readers take the newest complete run, so a rerun (after a stop, or of the
same deliveries) never adds a row twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.keys import county_code_of, state_code_of, zip5_of_int
from carelens.operators.dedupe import drop_copies
from carelens.operators.provider import quarantine_reason, valid_delivery_row, with_zip5
from carelens.sources.files import list_files, storage_of
from carelens.sources.schemas import table_schema
from carelens.store import write_and_read, write_run


def layout_fault(found: list[str], wanted: list[str]) -> str | None:
    """How a file's columns differ from the declared ones; None when they are the same."""
    if len(found) != len(wanted):
        missing = [c for c in wanted if c not in found]
        return f"expected {len(wanted)} columns, found {len(found)}" \
            + (f"; missing: {', '.join(missing)}" if missing else "")
    for i, (f, w) in enumerate(zip(found, wanted), start=1):
        if f != w:
            return f"column {i} is '{f}', expected '{w}'"
    return None


def check_layout(spark: SparkSession, path: str, name: str) -> None:
    """Fail, naming the file, when any file's own columns differ from the declared layout.

    Tasks read only the files' footers; of all faults the first by path is reported.
    """
    wanted = table_schema(name).fieldNames()

    def faults(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for file in batch["path"].to_pylist():
                storage, inner = storage_of(file)
                fault = layout_fault(pq.read_schema(inner, filesystem=storage).names, wanted)
                if fault:
                    found.append((file, fault))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], "string") for k in (0, 1)], ["path", "fault"])

    first = (list_files(spark, path).select("path").mapInArrow(faults, "path string, fault string")
             .orderBy("path").first())
    if first:
        raise ValueError(f"{first['path']}: {first['fault']}")


def _quarantine(df: DataFrame, valid, reason, base: str) -> None:
    write_run(df.where(~F.coalesce(valid, F.lit(False))).withColumn("reason", reason), base)


def land_providers(rows: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Land provider rows: valid rows deduplicated, plus zip5, by year and file."""
    valid = valid_delivery_row()
    _quarantine(rows, valid, quarantine_reason(), quarantine)
    landed = with_zip5(drop_copies(rows.where(valid)))
    return write_and_read(landed, target, ["year", "source_file"])


def land_income(rows: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Land income rows: valid brackets and years, plus zip5, by year."""
    valid = F.col("agi_stub").between(1, 6) & F.col("year").between(2012, 2016)
    reason = (F.when(~F.coalesce(F.col("year").between(2012, 2016), F.lit(False)),
                     F.lit("year outside 2012-2016"))
               .otherwise(F.lit("income bracket outside 1-6")))
    _quarantine(rows, valid, reason, quarantine)
    landed = rows.where(valid).withColumn("zip5", zip5_of_int("zipcode"))
    return write_and_read(landed, target, ["year"])


def land_crosswalk(rows: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Land the crosswalk with text ZIP keys and integer state and county codes."""
    total, distinct = rows.agg(F.count(F.lit(1)), F.count_distinct("zip")).first()
    if total != distinct:
        raise ValueError("zip_crosswalk: zip is missing or repeated in "
                         f"{total - distinct} rows")
    valid = F.col("county_fips").isNotNull()
    _quarantine(rows, valid, F.lit("no county"), quarantine)
    landed = rows.where(valid).select(
        zip5_of_int("zip").alias("zip5"), "zip", "state_id", "state_name", "county_fips",
        "county_name", "population", state_code_of("county_fips").alias("state_code"),
        county_code_of("county_fips").alias("county_code"))
    return write_and_read(landed, target)


def land_readings(rows: DataFrame, target: str) -> DataFrame:
    """Land daily readings: copies dropped, year added, partitioned by year."""
    landed = drop_copies(rows).withColumn("year", F.year("date_local"))
    return write_and_read(landed, target, ["year"])
