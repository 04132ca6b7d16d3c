"""Listing a landing folder as a table of files."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.joins import materialize


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data file below ``folder`` at any depth: path, length, modified.

    The binary-file source lists files in parallel and skips hidden and empty
    ones; only metadata columns are selected, so file contents are never read.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path", "length",
                    F.col("modificationTime").cast("timestamp_ntz").alias("modified")))


def storage_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark reports it, and the path within it, for Python tasks."""
    if re.match(r"(file:)?/", path):
        return fs.LocalFileSystem(), re.sub(r"^(file:)?/+", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What lies directly in each folder."""
    for folder in (f for batch in batches for f in batch["path"].to_pylist()):
        storage, inner = storage_of(folder)
        found = storage.get_file_info(fs.FileSelector(inner))
        for start in range(0, len(found), 10_000):
            part = found[start:start + 10_000]
            yield pa.RecordBatch.from_pydict({
                "path": [f"{folder.rstrip('/')}/{f.base_name}" for f in part],
                "folder": [f.type == fs.FileType.Directory for f in part],
                "length": pa.array([f.size or 0 for f in part], "int64"),
                "ms": pa.array([(f.mtime_ns or 0) // 1_000_000 for f in part], "int64")})


def list_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``list_files``, with empty and hidden files and those in hidden folders.

    Folders are listed level by level by Spark tasks, so only the number of
    folders on a level reaches Spark's driver, never a list of files.
    """
    jvm = spark.sparkContext._jvm
    top = jvm.org.apache.hadoop.fs.Path(folder)
    storage = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    level = spark.createDataFrame([(storage.makeQualified(top).toString(),)], "path string")
    levels = []
    while not levels or not level.isEmpty():
        found, _ = materialize(level.repartition("path").mapInArrow(
            _list_folders, "path string, folder boolean, length long, ms long"))
        levels.append(found.where(~F.col("folder")))
        level = found.where("folder").select("path")
    return reduce(DataFrame.unionAll, levels).select(
        "path", "length", F.timestamp_millis("ms").cast("timestamp_ntz").alias("modified"))
