"""Merging provider deliveries into the current provider-year table as they land.

Each micro-batch is reduced to its newest row per (npi, year) and added to
the table as that batch's own folder; the current
table is the newest version of every key over all batches, so a newer
delivery always wins and an older one arriving later never replaces it.
Writes are append-only: a replayed batch that already completed is
skipped, and nothing written earlier is rewritten or removed.  Every few
batches the current table is written as a snapshot, so reading it costs the
snapshot plus the batches after it, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carelens.operators.dedupe import latest_per_key
from carelens.operators.provider import with_zip5
from carelens.sources.schemas import PROVIDER_FIELDS, struct
from carelens.store import (batch_attempt_path, batch_done, complete_batches, mark_done,
                            write_table)

KEY = ["npi", "year"]
# Batches between snapshots of the current table.
COMPACT_EVERY = 20
NEWEST_FIRST = ["loaded_at", "source_file"]


def provider_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Arriving delivery files that the path pattern ``source`` matches, with the declared schema."""
    reader = spark.readStream.schema(struct(PROVIDER_FIELDS))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def merge_batch(batch: DataFrame, table: str, batch_id: int,
                compact_every: int = COMPACT_EVERY) -> None:
    """Add one batch's newest version of each (npi, year) to ``table``.

    A batch that already completed (a replay after a restart) is skipped;
    an interrupted attempt is ignored by readers and written again.  Every
    ``compact_every`` batches the current table is also written as a
    snapshot, so readers need only the snapshot and the batches after it.
    """
    spark = batch.sparkSession
    if not batch_done(spark, table, batch_id):
        winners = with_zip5(latest_per_key(batch, KEY, NEWEST_FIRST))
        path = batch_attempt_path(table, batch_id)
        write_table(winners, path)
        mark_done(spark, path)
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact(spark, table, batch_id)


def compact(spark: SparkSession, table: str, upto: int) -> None:
    """Write the current table as of batch ``upto`` as a new snapshot (nothing is removed)."""
    if upto in complete_batches(spark, table, "snapshot"):
        return
    current = _current(spark, table, upto)
    path = batch_attempt_path(table, upto, "snapshot")
    write_table(current, path)
    mark_done(spark, path)


def _current(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    schema = struct(PROVIDER_FIELDS + [("zip5", "string")])
    snapshots = {k: v for k, v in complete_batches(spark, table, "snapshot").items()
                 if upto is None or k <= upto}
    start = max(snapshots) if snapshots else -1
    paths = [snapshots[start]] if snapshots else []
    paths += [p for k, p in sorted(complete_batches(spark, table).items())
              if k > start and (upto is None or k <= upto)]
    if not paths:
        return spark.createDataFrame([], schema)
    return latest_per_key(spark.read.schema(schema).parquet(*paths), KEY, NEWEST_FIRST)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current table: the newest snapshot merged with the batches written after it."""
    return _current(spark, table)


def start_upsert(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                 interval: str = "1 minute") -> StreamingQuery:
    """Start merging arriving deliveries into ``table``, progress kept in ``checkpoint``."""
    writer = (stream.writeStream.foreachBatch(lambda df, batch_id: merge_batch(df, table, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)
    return writer.start()
