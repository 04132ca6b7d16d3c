from carelens.operators.dedupe import drop_copies, latest_per_key


def test_latest_per_key_orders_by_time_then_file(spark):
    rows = [(1, 2014, "a.csv", "2015-01-01 00:00:00", 10.0),
            (1, 2014, "b.csv", "2016-01-01 00:00:00", 20.0),
            (1, 2014, "c.csv", "2016-01-01 00:00:00", 30.0),
            (2, 2014, "a.csv", "2015-01-01 00:00:00", 40.0),
            (2, 2014, "a.csv", "2015-01-01 00:00:00", 40.0)]
    df = spark.createDataFrame(rows, "npi bigint, year int, f string, t string, v double") \
        .selectExpr("npi", "year", "f", "CAST(t AS TIMESTAMP_NTZ) AS t", "v")
    got = sorted((r.npi, r.f, r.v) for r in latest_per_key(df, ["npi", "year"], ["t", "f"]).collect())
    assert got == [(1, "c.csv", 30.0), (2, "a.csv", 40.0)]
    again = latest_per_key(df.unionByName(df).repartition(3), ["npi", "year"], ["t", "f"])
    assert sorted((r.npi, r.f, r.v) for r in again.collect()) == got


def test_drop_copies_treats_nan_as_equal(spark):
    df = spark.createDataFrame([(1, float("nan")), (1, float("nan")), (1, 2.0)], "k int, v double")
    assert drop_copies(df).count() == 2
