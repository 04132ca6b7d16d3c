"""Writing job outputs without ever replacing earlier files.

Every write goes to a new run folder below the output's base folder
(``run-<UTC time>-<id>``); once everything in it has committed, a marker
folder ``run-<...>.done`` is written beside it.  Readers take the newest run
with a marker, so a stopped run is never read, and a rerun writes a fresh
complete run: no row is ever added twice and nothing an earlier run made is
removed.  Expiring old runs is left to the storage's retention rules.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

_DONE = re.compile(r"^(.*/(?:run-\d{8}T\d{12}-|attempt-)[0-9a-f]{8})\.done/part-[^/]*$")

# Fewer rows than this are not worth a task of their own when rows are widened.
ROWS_PER_WIDENING_TASK = 10_000


def new_run(base: str) -> str:
    """A new, not yet existing run folder below ``base``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def mark_done(spark: SparkSession, path: str, note: str = "") -> None:
    """Declare the run or attempt at ``path`` complete."""
    write_text(spark, f"{path}.done", note)


def _done_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Runs or attempts whose marker matches the glob ``pattern`` (markers only are listed)."""
    try:
        files = spark.read.format("binaryFile").load(pattern).select("path").collect()
    except AnalysisException:
        return []
    return [m.group(1) for (p,) in files if (m := _DONE.match(p))]


def latest_run(spark: SparkSession, base: str) -> str | None:
    """The newest complete run folder below ``base``, or None."""
    runs = _done_paths(spark, f"{base.rstrip('/')}/run-*.done/part-*.txt")
    return max(runs) if runs else None


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new table at ``path``, which must not exist yet.

    The rows of each partition are gathered in few tasks first, those of a
    large one split again.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table_back(spark: SparkSession, path: str, schema: StructType,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Read a written table with the schema it was written with."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or schema.fieldNames()))


def write_run(df: DataFrame, base: str, partition_by: Sequence[str] = (),
              note: str = "") -> str:
    """Write ``df`` as a new complete run below ``base``; returns the run folder."""
    path = new_run(base)
    write_table(df, path, partition_by)
    mark_done(df.sparkSession, path, note)
    return path


def write_and_read(df: DataFrame, base: str, partition_by: Sequence[str] = (),
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as a new run and return the written table (lineage cut at the write)."""
    schema = df.schema
    path = write_run(df, base, partition_by)
    return read_table_back(df.sparkSession, path, schema, columns or schema.fieldNames())


def widen_and_read(rows: DataFrame, widen: Callable[[DataFrame], DataFrame],
                   base: str) -> DataFrame:
    """Write ``widen(rows)`` as a new run partitioned by year, and return the written table.

    For a ``widen`` that makes many rows of each.  A partitioned write would
    sort all of them by year; here each of the few years is written by
    itself, so they go to the files as they are made.
    """
    spark, schema = rows.sparkSession, widen(rows).schema
    path = new_run(base)
    years = rows.groupBy("year").count().collect()
    for year, n in years:
        part = rows.where(F.col("year").eqNullSafe(F.lit(year)))
        tasks = min(-(-n // ROWS_PER_WIDENING_TASK), spark.sparkContext.defaultParallelism)
        if tasks > 1:
            part = part.repartition(tasks)
        folder = "__HIVE_DEFAULT_PARTITION__" if year is None else year
        widen(part).drop("year").write.mode("errorifexists").parquet(f"{path}/year={folder}")
    if not years:
        write_table(widen(rows), path, ["year"])
    mark_done(spark, path)
    return read_table_back(spark, path, schema)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """A one-line text file at a new ``path``."""
    (spark.createDataFrame([(text,)], "value string").coalesce(1)
        .write.mode("errorifexists").text(path))


def batch_attempt_path(base: str, batch_id: int, kind: str = "batch") -> str:
    """A new attempt folder for one streaming batch (or snapshot) id."""
    return f"{base.rstrip('/')}/{kind}={batch_id:012d}/attempt-{uuid.uuid4().hex[:8]}"


def complete_batches(spark: SparkSession, base: str, kind: str = "batch") -> dict[int, str]:
    """One complete attempt folder per id written below ``base`` (``kind=<id>/attempt-...``)."""
    out: dict[int, str] = {}
    pattern = f"{base.rstrip('/')}/{kind}=*/attempt-*.done/part-*.txt"
    for path in _done_paths(spark, pattern):
        m = re.search(rf"/{kind}=(\d{{12}})/attempt-[0-9a-f]{{8}}$", path)
        if m:
            out[int(m.group(1))] = max(out.get(int(m.group(1)), ""), path)
    return out


def batch_done(spark: SparkSession, base: str, batch_id: int) -> bool:
    """Whether batch ``batch_id`` below ``base`` has a complete attempt (lists that batch only)."""
    pattern = f"{base.rstrip('/')}/batch={batch_id:012d}/attempt-*.done/part-*.txt"
    return bool(_done_paths(spark, pattern))
