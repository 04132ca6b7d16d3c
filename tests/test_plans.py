"""Physical plans: no Python in the hot path, no Cartesian product, one scan of the readings."""

import os

from carelens.plans import air_jobs, panel_store
from carelens.store import latest_run


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_plans_stay_in_the_jvm(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for df in (panel_store.build_panel(spark, data_dir),
               air_jobs.load_panel_air(spark, data_dir, panel_store.build_panel(spark, data_dir))):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_readings_scanned_once_with_pushed_filter(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = _plan(air_jobs.co_zip_annual_means(spark, data_dir))
    assert plan.count("co_daily.parquet") == 1
    assert "EqualTo(parameter_name,Carbon monoxide)" in plan
    assert "SortAggregate" not in plan


def test_current_versions_keep_one_shuffle(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = _plan(panel_store.build_panel(spark, data_dir))
    assert plan.count("Exchange hashpartitioning") == 1


def test_row_loss_scans_deliveries_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = _plan(air_jobs.enrichment_row_loss(spark, data_dir))
    assert plan.count("provider_years.parquet") == 1


def test_stored_panel_is_reused_and_refreshed(spark, data_root, tmp_path):
    import shutil
    src = os.path.join(data_root, "sf0.001")
    data_dir = str(tmp_path / "in")
    os.makedirs(data_dir)
    for name in ("provider_years", "zip_income"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), data_dir)
    first = panel_store.load_panel(spark, data_dir)
    assert "provider_years.parquet" not in _plan(first)
    rows = first.count()
    again = panel_store.load_panel(spark, data_dir)
    assert "provider_years.parquet" not in _plan(again)
    assert again.count() == rows > 0
    # a re-delivered input (new modification time) makes the next job rebuild
    before = panel_store.panel_base(spark, data_dir, panel_store.input_signature(spark, data_dir))
    path = os.path.join(data_dir, "provider_years.parquet")
    os.utime(path, (1, 1))
    after = panel_store.panel_base(spark, data_dir, panel_store.input_signature(spark, data_dir))
    assert after != before
    assert latest_run(spark, after) is None
    rebuilt = panel_store.load_panel(spark, data_dir)
    assert rebuilt.count() == rows
    assert latest_run(spark, after) is not None
    assert latest_run(spark, before) is not None


def test_panel_never_shuffles_providers_by_zip(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = _plan(panel_store.build_panel(spark, data_dir))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning(zip5" not in plan


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    from pyspark.sql import functions as F
    from carelens.operators.joins import join_counted
    # one hot key holding a third of the fact rows, plus keys missing on either side
    fact = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("00001")).otherwise(
            F.lpad((F.col("id") % 50).cast("string"), 5, "0")).alias("zip5"),
        (F.col("id") % 5 + 2012).cast("int").alias("year"), F.col("id"))
    dim = spark.range(45).select(F.lpad(F.col("id").cast("string"), 5, "0").alias("zip5"),
                                 F.lit(2014).alias("year"), (F.col("id") * 1.5).alias("v"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for how in ("inner", "left", "left_anti"):
            plain = fact.join(dim, ["zip5", "year"], how)
            salted = join_counted(fact, dim, 10 ** 9, ["zip5", "year"], how)
            assert "Broadcast" not in _plan(salted)
            assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_null_safe_salted_join_matches_null_groups(spark):
    from carelens.operators.joins import join_counted
    fact = spark.createDataFrame([(None, 1), ("a", 2), ("a", 3), (None, 4), ("b", 5)],
                                 "k string, v int")
    dim = spark.createDataFrame([(None, 10.0), ("a", 20.0)], "k string, m double")
    small = join_counted(fact, dim, 2, ["k"], "inner", null_safe=True)
    salted = join_counted(fact, dim, 10 ** 9, ["k"], "inner", null_safe=True)
    want = [(None, 1, 10.0), (None, 4, 10.0), ("a", 2, 20.0), ("a", 3, 20.0)]
    def key(r):
        return (r[0] or "", r[1])
    assert sorted(map(tuple, small.collect()), key=key) == sorted(want, key=key)
    assert sorted(map(tuple, salted.collect()), key=key) == sorted(want, key=key)
