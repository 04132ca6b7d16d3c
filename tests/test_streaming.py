"""Streams stopped and restarted part-way end with the batch result.

Arrival files are written by the tests from small made-up readings and
deliveries, including re-sent copies and very late readings.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from carelens.operators.enrich import county_annual_means
from carelens.operators.provider import current_provider_years
from carelens.sources.schemas import AIR_DAILY_FIELDS, PROVIDER_FIELDS, struct
from carelens.streaming import jobs, readings, upsert


def _reading(site, day, loaded, value, county=1):
    base = {n: None for n, _ in AIR_DAILY_FIELDS}
    base.update(state_code=6, county_code=county, site_num=site, parameter_code=42101, poc=1,
                parameter_name="Carbon monoxide", sample_duration="1 HOUR",
                date_local=day, arithmetic_mean=value, state_name="California",
                loaded_at=loaded)
    return tuple(base[n] for n, _ in AIR_DAILY_FIELDS)


def _arrivals():
    t0 = dt.datetime(2014, 1, 1)
    batches = []
    for b in range(4):
        rows = [_reading(s, dt.date(2013, 12, 20 + b), t0 + dt.timedelta(days=b, hours=s), 1.0 + s + b)
                for s in range(3)]
        rows.append(rows[0])  # a re-sent copy in the same delivery
        batches.append(rows)
    # a reading two years late, and a null value
    batches[3].append(_reading(9, dt.date(2012, 1, 5), t0 + dt.timedelta(days=3, hours=5), 7.0, 2))
    batches[3].append(_reading(8, dt.date(2012, 1, 6), t0 + dt.timedelta(days=3, hours=6), None, 2))
    return batches


def _write_batch(spark, folder, i, rows):
    spark.createDataFrame(rows, struct(AIR_DAILY_FIELDS)).coalesce(1) \
        .write.mode("overwrite").parquet(os.path.join(folder, f"part-{i:03d}"))


def test_ingest_restart_equals_batch(spark, tmp_path):
    source, table, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(source)
    batches = _arrivals()
    for i, rows in enumerate(batches[:2]):
        _write_batch(spark, source, i, rows)
    stream = readings.reading_stream(spark, source + "/*", max_files=1)
    readings.start_ingest(stream, table, ck).awaitTermination()
    for i, rows in enumerate(batches[2:], start=2):
        _write_batch(spark, source, i, rows)
    readings.start_ingest(readings.reading_stream(spark, source + "/*", max_files=1),
                          table, ck).awaitTermination()
    readings.start_ingest(readings.reading_stream(spark, source + "/*", max_files=1),
                          table, ck).awaitTermination()
    got = spark.read.parquet(table)
    everything = spark.createDataFrame([r for b in batches for r in b], struct(AIR_DAILY_FIELDS))
    want = everything.dropDuplicates().withColumn("year", F.year("date_local"))
    assert got.count() == want.count() == 14
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_county_means_restart_equals_batch(spark, tmp_path):
    source, table, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(source)
    batches = _arrivals()
    for i, rows in enumerate(batches):
        _write_batch(spark, source, i, rows)
        rollup = readings.county_means_rollup(readings.reading_stream(spark, source + "/*", max_files=1))
        readings.start_rollup(rollup, table, ck).awaitTermination()
    got = sorted(tuple(r) for r in readings.read_rollup(spark, table, rollup.schema).collect())
    everything = spark.createDataFrame([r for b in batches for r in b], struct(AIR_DAILY_FIELDS))
    want = sorted(tuple(r) for r in county_annual_means(everything)
                  .withColumnRenamed("mean", "co_mean").collect())
    assert got == want


def _delivery(npi, year, source_file, loaded, charges):
    base = {n: None for n, _ in PROVIDER_FIELDS}
    base.update(npi=npi, year=year, source_file=source_file, loaded_at=loaded,
                total_submitted_charges=charges, zip="02115", country="US", mpi="Y")
    return tuple(base[n] for n, _ in PROVIDER_FIELDS)


def test_upsert_keeps_newest_and_replays_cleanly(spark, tmp_path):
    source, table, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(source)
    t = dt.datetime(2015, 3, 1)
    batches = [
        [_delivery(1000000001, 2014, "provider_2014.csv", t, 10.0),
         _delivery(1000000002, 2014, "provider_2014.csv", t, 20.0)],
        [_delivery(1000000001, 2014, "provider_2014_r1.csv", t + dt.timedelta(days=30), 11.0),
         _delivery(1000000003, 2015, "provider_2015.csv", t + dt.timedelta(days=30), 30.0)],
        [_delivery(1000000002, 2014, "provider_2014_late.csv", t, 21.0),
         _delivery(1000000001, 2014, "provider_2014.csv", t, 10.0)],
    ]
    schema = struct(PROVIDER_FIELDS)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/part-{i:03d}")
        upsert.start_upsert(upsert.provider_stream(spark, source + "/*", max_files=1),
                            table, ck).awaitTermination()
    cols = ["npi", "year", "source_file", "total_submitted_charges", "zip5"]
    got = sorted(tuple(r) for r in upsert.read_current(spark, table).select(*cols).collect())
    # a replay of a completed batch is skipped; the same rows as a new batch change nothing
    upsert.merge_batch(spark.createDataFrame(batches[1], schema), table, 1)
    upsert.merge_batch(spark.createDataFrame(batches[0], schema), table, 99)
    again = upsert.read_current(spark, table)
    want = current_provider_years(spark.createDataFrame([r for b in batches for r in b], schema))
    assert got == sorted(tuple(r) for r in want.select(*cols).collect())
    assert sorted(tuple(r) for r in again.select(*cols).collect()) == got
    assert (1000000002, 2014, "provider_2014_late.csv", 21.0, "02115") in got


def test_upsert_snapshots_give_the_same_table(spark, tmp_path):
    table = str(tmp_path / "out")
    t = dt.datetime(2015, 3, 1)
    schema = struct(PROVIDER_FIELDS)
    batches = [[_delivery(1000000000 + (i % 4), 2014, f"provider_2014_{i:02d}.csv",
                          t + dt.timedelta(days=i), float(i))] for i in range(7)]
    for i, rows in enumerate(batches):
        upsert.merge_batch(spark.createDataFrame(rows, schema), table, i, compact_every=3)
    assert sorted(upsert.complete_batches(spark, table, "snapshot")) == [2, 5]
    got = sorted(tuple(r) for r in upsert.read_current(spark, table)
                 .select("npi", "source_file", "total_submitted_charges").collect())
    assert got == [(1000000000, "provider_2014_04.csv", 4.0),
                   (1000000001, "provider_2014_05.csv", 5.0),
                   (1000000002, "provider_2014_06.csv", 6.0),
                   (1000000003, "provider_2014_03.csv", 3.0)]


def test_streams_read_tables_of_many_files_in_any_order(spark, data_root, tmp_path):
    """Readings delivered newest first, in files of their own, give the batch result; so does a second call."""
    readings_in = spark.read.parquet(f"{data_root}/sf0.001/co_daily.parquet")
    cuts = readings_in.selectExpr("cast(cast(loaded_at as timestamp) as long) t").approxQuantile("t", [0.25, 0.5, 0.75], 0)
    arrived = F.col("loaded_at").cast("timestamp").cast("long")
    for low, high in reversed(list(zip([0, *cuts], [*cuts, 1 << 40]))):
        readings_in.where((arrived >= low) & (arrived < high)).coalesce(1) \
            .write.mode("append").parquet(f"{tmp_path}/co_daily.parquet")
    want = sorted(map(tuple, county_annual_means(readings_in).collect()))
    for _ in range(2):
        got = sorted(map(tuple, jobs.co_stream_annual_means(spark, str(tmp_path)).collect()))
        assert [r[:4] + r[5:] for r in got] == [r[:4] + r[5:] for r in want]
        assert jobs.co_stream_ingest(spark, str(tmp_path)).count() == readings_in.distinct().count()
