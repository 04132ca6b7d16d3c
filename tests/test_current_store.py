"""Merging deliveries file by file gives what merging all of them at once gives."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carelens.operators.provider import current_provider_years
from carelens.plans import current_store
from carelens.sources.tables import read_table


@pytest.fixture
def deliveries(spark, data_root, tmp_path):
    """A landing folder, and a function that delivers a part of the rows as one more file."""
    rows = read_table(spark, os.path.join(data_root, "sf0.001"), "provider_years").toArrow()
    folder = tmp_path / "in" / "provider_years.parquet"
    folder.mkdir(parents=True)

    def deliver(part, name=None):
        pq.write_table(rows.filter(pa.array(part)),
                       folder / f"{name or len(os.listdir(folder))}.parquet")
    return str(tmp_path / "in"), rows.select(["year", "loaded_at"]).to_pandas(), deliver


def expected(spark, data_dir):
    return sorted(map(str, current_provider_years(read_table(spark, data_dir, "provider_years"))
                      .select(*(name for name, _ in current_store.FIELDS)).collect()))


def merged(spark, data_dir):
    table, files = current_store.merge_deliveries(spark, data_dir)
    return sorted(map(str, table.collect())), files


@pytest.mark.parametrize("most_runs", [20, 2])
def test_merging_file_by_file_in_any_order(spark, deliveries, monkeypatch, most_runs):
    monkeypatch.setattr(current_store, "SLOT_BYTES", 20_000)
    monkeypatch.setattr(current_store, "MOST_RUNS", most_runs)
    data_dir, source, deliver = deliveries
    late = source["loaded_at"].rank(method="first", ascending=False) % 4
    for k in (2, 0, 3, 1):
        deliver(late == k)
        assert merged(spark, data_dir) == (expected(spark, data_dir), 1)
    assert merged(spark, data_dir) == (expected(spark, data_dir), 0)


def test_only_touched_slots_move_and_old_deliveries_are_not_read(spark, deliveries):
    data_dir, source, deliver = deliveries
    deliver(source["year"] < 2016)
    before = current_store.merge_deliveries(spark, data_dir)[0].inputFiles()
    deliver(source["year"] == 2016)
    after = current_store.merge_deliveries(spark, data_dir)[0].inputFiles()
    assert set(before) < set(after) and all("year=2016" in f for f in set(after) - set(before))
    # A rerun reads the table alone.
    again, files = current_store.merge_deliveries(spark, data_dir)
    assert files == 0 and sorted(again.inputFiles()) == sorted(after)


def test_a_replaced_delivery_starts_the_table_afresh(spark, deliveries):
    data_dir, source, deliver = deliveries
    deliver(source["year"] < 2014, "a")
    deliver(source["year"] >= 2014, "b")
    merged(spark, data_dir)
    deliver(source["year"] == 2015, "b")
    assert merged(spark, data_dir) == (expected(spark, data_dir), 2)


def test_a_merge_that_stopped_leaves_the_table_as_it_was(spark, deliveries, monkeypatch):
    data_dir, source, deliver = deliveries
    deliver(source["year"] < 2014)
    merged(spark, data_dir)
    deliver(source["year"] >= 2014)

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as context:
        context.setattr(current_store, "mark_done", stop)
        with pytest.raises(RuntimeError):
            merged(spark, data_dir)
    assert merged(spark, data_dir) == (expected(spark, data_dir), 1)
