"""Reading delivered CSV files with declared layouts.

Each yearly file is read with the layout of its year.  Spark checks the
header row of every file against the declared column names and count
(``enforceSchema`` off) and fails naming the file; malformed rows fail the
read instead of turning into nulls.  Lineage (file name and modification
time) comes from the file source's metadata column.
"""

from __future__ import annotations

import csv as pycsv
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.sources.schemas import (PROVIDER_FIELDS, ZIP_INCOME_FIELDS,
                                      provider_delivery_fields, struct)

PROVIDER_FILE = re.compile(r"provider_(\d{4})[^/]*\.csv$")
INCOME_FILE = re.compile(r"(?:zip_income|income)_(\d{4})[^/]*\.csv$")


def read_csv(spark: SparkSession, path: str, fields: list[tuple[str, str]]) -> DataFrame:
    """A CSV file whose header names match ``fields``; a mismatch fails naming the file."""
    return (spark.read.schema(struct(fields))
            .option("header", "true").option("enforceSchema", "false")
            .option("mode", "FAILFAST").csv(path))


def read_csv_by_position(spark: SparkSession, path: str, fields: list[tuple[str, str]],
                         raw_header: list[str] | None = None) -> DataFrame:
    """A CSV file whose own header names differ: columns take ``fields`` by position.

    The header's width must equal the number of fields, and when
    ``raw_header`` is given the header must be exactly that; otherwise the
    read fails naming the file.  Rows of another width fail the read.
    """
    first = spark.read.text(path).first()
    header = next(pycsv.reader([first.value])) if first else []
    if len(header) != len(fields):
        raise ValueError(f"{path}: expected {len(fields)} columns, found {len(header)}")
    if raw_header is not None and header != list(raw_header):
        wrong = next(i for i, (a, b) in enumerate(zip(header, raw_header)) if a != b)
        raise ValueError(f"{path}: column {wrong + 1} is '{header[wrong]}', "
                         f"expected '{raw_header[wrong]}'")
    return (spark.read.schema(struct(fields))
            .option("header", "true").option("enforceSchema", "true")
            .option("mode", "FAILFAST").csv(path))


def year_of_file(path: str, pattern: re.Pattern) -> int:
    """The year in a delivered file's name; fails naming the file without one."""
    m = pattern.search(path)
    if not m:
        raise ValueError(f"{path}: file name carries no year")
    return int(m.group(1))


def read_provider_delivery(spark: SparkSession, path: str, by_position: bool = False,
                           raw_header: list[str] | None = None) -> DataFrame:
    """One provider file in the common layout, with source_file and loaded_at.

    Files before 2014 lack the standardized payment columns; they come back
    as nulls.  The year column is taken from the file name.  With
    ``by_position`` the file keeps its own header names and columns are
    named by position after a width (and optional header) check.
    """
    year = year_of_file(path, PROVIDER_FILE)
    fields = provider_delivery_fields(year)
    if by_position:
        df = read_csv_by_position(spark, path, fields, raw_header)
    else:
        df = read_csv(spark, path, fields)
    lineage = {"source_file": F.col("_metadata.file_name"),
               "loaded_at": F.col("_metadata.file_modification_time").cast("timestamp_ntz"),
               "year": F.lit(year)}
    present = set(df.columns)
    cols = []
    for name, kind in PROVIDER_FIELDS:
        if name in lineage:
            cols.append(lineage[name].alias(name))
        elif name in present:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).cast(kind).alias(name))
    return df.select(*cols)


def read_provider_deliveries(spark: SparkSession, paths: list[str],
                             by_position: bool = False) -> DataFrame:
    """Several yearly provider files, each read with its own layout, stacked by name."""
    return union_all([read_provider_delivery(spark, p, by_position) for p in paths])


def read_income_file(spark: SparkSession, path: str) -> DataFrame:
    """One yearly income file; the year comes from the file name."""
    year = year_of_file(path, INCOME_FILE)
    fields = [f for f in ZIP_INCOME_FIELDS if f[0] != "year"]
    df = read_csv(spark, path, fields)
    return df.select(F.lit(year).alias("year"), *[n for n, _ in fields])


def read_income_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Several yearly income files, each taking its year from its name."""
    return union_all([read_income_file(spark, p) for p in paths])


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
