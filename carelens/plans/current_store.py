"""The current provider-year table, into which only new delivery files are merged.

Rows live in slots: a year and a share of the provider ids.  Every merge writes
a new run holding just the slots that the new files touch, with a record of all
files merged so far and of the run in which each slot now lies.  Slots that
nothing touched stay where they are and are not read.  Without new files a
rerun reads no delivery at all.

Nothing written earlier is changed, so a merge that stops half-way leaves the
table as it was.  A delivery file that was replaced or withdrawn makes the
table start afresh.  Once the slots lie in many runs, all move to the next one.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.dedupe import latest_per_key
from carelens.operators.provider import PROVIDER_YEAR, with_zip5
from carelens.session import workspace
from carelens.sources.files import list_files
from carelens.sources.schemas import PROVIDER_FIELDS, struct
from carelens.sources.tables import read_table, table_path
from carelens.store import latest_run, mark_done, new_run, write_table

NEWEST_FIRST = ["loaded_at", "source_file"]
FIELDS = [*PROVIDER_FIELDS, ("zip5", "string")]
# Delivered bytes per slot of a year, and runs over which slots may lie.
SLOT_BYTES = 1 << 30
MOST_RUNS = 20

_FILE = ["path", "length", "modified"]


def _slot(shares: int) -> Column:
    """The slot of a provider-year."""
    share = F.pmod(F.xxhash64("npi"), F.lit(shares)).cast("string")
    return F.concat_ws("-", F.coalesce(F.col("year").cast("string"), F.lit("none")), share)


def _slots_of(spark: SparkSession, places: dict[str, str], slots: set[str]) -> DataFrame:
    """The rows of some slots; Spark lists the runs and reads only the folders of these slots."""
    by_run = defaultdict(list)
    for slot in sorted(slots & places.keys()):
        by_run[places[slot]].append(slot)
    schema, names = struct([*FIELDS, ("slot", "string")]), [name for name, _ in FIELDS]
    parts = [spark.read.schema(schema).parquet(f"{run}/rows").where(F.col("slot").isin(found))
             .select(*names) for run, found in sorted(by_run.items())]
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], struct(FIELDS))


def merge_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Merge the delivery files that are new; returns the current table and their number."""
    base = workspace(spark, data_dir, "provider_year_slots")
    files = list_files(spark, table_path(data_dir, "provider_years"))
    run, places, shares, new = latest_run(spark, base), {}, 0, files
    if run:
        merged = spark.read.parquet(f"{run}/files")
        if merged.join(files, _FILE, "left_anti").isEmpty():
            new = files.join(merged, _FILE, "left_anti")
            rows = spark.read.parquet(f"{run}/places").collect()
            places, shares = {r["slot"]: r["run"] for r in rows}, rows[0]["shares"] if rows else 0
    count, size = new.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    if run and not count:
        return _slots_of(spark, places, set(places)), 0

    shares = shares or 1 + size // SLOT_BYTES
    if places:
        delivered = spark.read.schema(struct(PROVIDER_FIELDS)).parquet(
            *(r["path"] for r in new.select("path").toLocalIterator()))
    else:
        delivered = read_table(spark, data_dir, "provider_years")
    touched = {r["slot"] for r in delivered.select(_slot(shares).alias("slot")).distinct().collect()}
    if len(set(places.values())) >= MOST_RUNS:
        touched |= places.keys()
    rows = with_zip5(delivered)
    if touched & places.keys():
        rows = rows.unionByName(_slots_of(spark, places, touched))
    winners = latest_per_key(rows, PROVIDER_YEAR, NEWEST_FIRST)

    run = new_run(base)
    write_table(winners.withColumn("slot", _slot(shares)), f"{run}/rows", ["year", "slot"])
    files.write.parquet(f"{run}/files")
    places |= dict.fromkeys(touched, run)
    (spark.createDataFrame([(slot, place, shares) for slot, place in places.items()],
                           "slot string, run string, shares long")
     .coalesce(1).write.parquet(f"{run}/places"))
    mark_done(spark, run)
    return _slots_of(spark, places, set(places)), count
