"""Files that tasks write and read in the shared working folder.

Paths are those Spark uses (``file:/...``, ``s3a://...``, ``hdfs://...`` or a
plain path); pyarrow opens them from Python tasks.  A file appears under its
final name only when it is complete, so a task that runs again after a lost
executor replaces its own file with the same content.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from contextlib import contextmanager

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carelens.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the shared working folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/carelens/{name}-{uuid.uuid4().hex}"


def partitions(spark: SparkSession) -> int:
    """Number of parts to deal work into: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def extended(schema: StructType, added: dict[str, str]) -> StructType:
    """A schema with further columns, given by name and type."""
    new = StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in added.items()))
    return StructType([*schema.fields, *new.fields])


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared working folder and read again."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path and the path within it."""
    if not re.match(r"[a-z0-9]+:/", path):
        return fs.LocalFileSystem(), path
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


@contextmanager
def new_file(path: str):
    """An output stream whose content appears at ``path`` when the block ends without an error."""
    store, target = open_path(path)
    store.create_dir(os.path.dirname(target), recursive=True)
    attempt = f"{target}.{uuid.uuid4().hex}"
    with store.open_output_stream(attempt, compression=None) as out:
        yield out
    store.move(attempt, target)


def save_array(path: str, values: np.ndarray) -> None:
    """Write an array's bytes as a file."""
    with new_file(path) as out:
        out.write(np.ascontiguousarray(values).tobytes())


def map_array(path: str, dtype: np.dtype | str) -> np.ndarray:
    """Memory-map a file of one dtype.

    On an object store the file is first copied to the worker's own disk and
    unlinked at once, so the space is free again when the mapping ends.
    """
    store, source = open_path(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(source, dtype, "r") if os.path.getsize(source) else np.zeros(0, dtype)
    with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(source) as stream:
        while block := stream.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy.name, dtype, "r") if copy.tell() else np.zeros(0, dtype)
