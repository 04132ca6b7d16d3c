"""Streaming jobs over daily air readings.

A re-sent copy equals its original in the monitor key and the arrival time, so
copies are dropped on these.  Files may arrive in any order, so no reading is
ever too late: the keys seen are kept without a time limit, in RocksDB on disk,
and grow with the distinct readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelens.sources.schemas import AIR_DAILY_FIELDS, AIR_MONITOR_KEY, struct
from carelens.store import (batch_attempt_path, batch_done, complete_batches, mark_done,
                            write_table)


def reading_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Arriving reading files that the path pattern ``source`` matches, with the declared schema."""
    reader = spark.readStream.schema(struct(AIR_DAILY_FIELDS))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def distinct_arrivals(stream: DataFrame) -> DataFrame:
    """Drop re-sent copies, whatever order the files arrive in."""
    return stream.dropDuplicates([*AIR_MONITOR_KEY, "loaded_at"])


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)


def start_ingest(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                 interval: str = "1 minute") -> StreamingQuery:
    """Append distinct readings to a parquet table partitioned by year.

    The file sink commits each micro-batch in its metadata log, so a batch
    re-run after a failure is not appended twice.
    """
    rows = distinct_arrivals(stream).withColumn("year", F.year("date_local"))
    writer = (rows.writeStream.format("parquet").partitionBy("year")
              .option("path", target).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return _trigger(writer, available_now, interval).start()


def _write_each_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_done(spark, target, batch_id):
            return
        path = batch_attempt_path(target, batch_id)
        write_table(batch, path)
        mark_done(spark, path)
    return write


def start_rollup(rollup: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                 interval: str = "1 minute") -> StreamingQuery:
    """Keep a small result table (one row per group) current.

    Each micro-batch writes the whole result, which is bounded by the number
    of groups rather than by the readings, into its own batch folder; a
    replayed batch that already completed is skipped.  ``read_rollup``
    returns the newest result.
    """
    writer = (rollup.writeStream.outputMode("complete")
              .foreachBatch(_write_each_batch(target))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def read_rollup(spark: SparkSession, target: str, schema) -> DataFrame:
    """The newest complete result written by ``start_rollup``."""
    batches = complete_batches(spark, target)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batches[max(batches)])


def county_means_rollup(stream: DataFrame) -> DataFrame:
    """Yearly county mean and count of non-null readings, copies once."""
    return (distinct_arrivals(stream).withColumn("year", F.year("date_local"))
            .groupBy("state_name", "county_code", "year", "parameter_name")
            .agg(F.avg("arithmetic_mean").alias("co_mean"),
                 F.count("arithmetic_mean").alias("readings")))


def parameter_counts_rollup(stream: DataFrame) -> DataFrame:
    """Distinct readings, and those with a value, per pollutant and year."""
    return (distinct_arrivals(stream).withColumn("year", F.year("date_local"))
            .groupBy("parameter_name", "year")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count("arithmetic_mean").alias("with_value")))
