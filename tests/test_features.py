import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from carelens.operators.features import LeakError, check_no_leak, encoder_pipeline, fit_encoder
from carelens.plans import feature_jobs, panel_store
from carelens.store import widen_and_read


def test_index_order_and_dropped_last(spark):
    df = spark.createDataFrame([("c", 1.0), ("c", 2.0), ("b", 3.0), ("a", 4.0), (None, 5.0)],
                               "cat string, x double")
    model, slots = fit_encoder(df, ["cat"], ["x"])
    assert slots == ["cat=c", "cat=a", "x"]
    rows = model.transform(df).select("cat", vector_to_array("features").alias("v")).collect()
    got = sorted((r.cat, r.v) for r in rows)
    assert got == [("a", [0.0, 1.0, 4.0]), ("b", [0.0, 0.0, 3.0]),
                   ("c", [1.0, 0.0, 1.0]), ("c", [1.0, 0.0, 2.0])]


def test_single_category_has_no_slot(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "cat string, x double")
    model, slots = fit_encoder(df, ["cat"], ["x"])
    assert slots == ["x"]
    rows = model.transform(df).select(vector_to_array("features").alias("v")).collect()
    assert sorted(r.v for r in rows) == [[1.0], [2.0]]


def test_leak_guard():
    with pytest.raises(LeakError):
        check_no_leak(["services_count", "avg_hcc_risk_score"])
    with pytest.raises(LeakError):
        encoder_pipeline(["entity_code"], ["tier"])


def test_feature_rows_are_not_sorted_by_year(spark, data_root, monkeypatch):
    data_dir = os.path.join(data_root, "sf0.001")
    panel = panel_store.load_panel(spark, data_dir)

    def sorts(*_):
        raise AssertionError("a partitioned write sorts every feature row")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", sorts)
    flat = feature_jobs.encode_provider_features(spark, data_dir)
    slots = flat.select("slot").distinct().count()
    kept = panel.where("entity_code IS NOT NULL AND provider_type IS NOT NULL")
    got = flat.groupBy("year").count().collect()
    assert {r[0]: r[1] for r in got} == {y: n * slots for y, n in kept.groupBy("year").count().collect()}


@pytest.mark.parametrize("years", [[2012, 2013, None], []])
def test_widened_rows_are_partitioned_by_year(spark, tmp_path, years):
    rows = spark.createDataFrame([(i, y) for i, y in enumerate(years)], "npi long, year int")
    widen = lambda df: df.select("npi", "year", F.explode(F.sequence(F.lit(0), F.lit(2))).alias("slot"))
    table = widen_and_read(rows, widen, str(tmp_path / "out"))
    want = {(i, y, s) for i, y in enumerate(years) for s in range(3)}
    assert table.columns == ["npi", "year", "slot"]
    assert table.count() == len(want) and set(map(tuple, table.collect())) == want
