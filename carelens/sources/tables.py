"""Readers for the landed parquet tables, always with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carelens.sources.schemas import table_schema


def table_path(data_dir: str, name: str) -> str:
    """Path of a raw table below the input folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(table_schema(name)).parquet(table_path(data_dir, name))
