import math

from carelens.operators import profile as prof


def test_fill_missing_numeric_only(spark):
    # null and NaN in numbers become 0; text stays null
    df = spark.createDataFrame([(1, float("nan"), "a"), (None, 1.0, None), (2, 2.0, "b")],
                               "i int, d double, s string")
    got = [tuple(r) for r in prof.fill_missing(df).collect()]
    assert got == [(1, 0.0, "a"), (0, 1.0, None), (2, 2.0, "b")]


def test_complete_cases(spark):
    df = spark.createDataFrame([(1, float("nan"), "a"), (None, 1.0, None), (2, 2.0, "b")],
                               "i int, d double, s string")
    assert tuple(prof.complete_case_count(df).first()) == (3, 1)


def test_sparse_columns_boundary(spark):
    rows = [(None if i < 3 else i, None if i < 4 else i) for i in range(10)]
    df = spark.createDataFrame(rows, "a int, b int")
    got = {r.column_name: r.missing_share for r in prof.sparse_columns(df, 0.30).collect()}
    assert got == {"b": 0.4}


def test_missing_profile_rounds_half_even(spark):
    rows = [(None,)] + [(1,)] * 15
    df = spark.createDataFrame(rows, "a int")
    r = prof.missing_profile(df).first()
    assert (r.column_name, r.missing, r.percent) == ("a", 1, 6.2)


def test_missing_summary_counts_nan(spark):
    df = spark.createDataFrame([(1.0, 1), (float("nan"), 2)], "x double, y int")
    assert tuple(prof.missing_summary(df).first()) == (2, 1, 2)


def test_histogram_last_bin_holds_max(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 10]], "v double")
    h = {r.bin: r for r in prof.histogram(df, "v", 5).collect()}
    assert sum(r.rows for r in h.values()) == 6
    assert h[5].rows == 1 and math.isclose(h[5].upper, 10.0)
    assert h[1].rows == 2 and h[1].lower == 0.0


def test_histogram_constant(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (None,)], "v double")
    rows = prof.histogram(df, "v", 20).collect()
    assert [(r.bin, r.lower, r.upper, r.rows) for r in rows] == [(1, 2.0, 2.0, 2)]


def test_column_roles(spark):
    df = spark.createDataFrame([(1, 2.0, "x", True)], "a bigint, b double, c string, d boolean")
    assert prof.column_roles(df) == [("a", 1, "numeric"), ("b", 2, "numeric"),
                                     ("c", 3, "categorical"), ("d", 4, "other")]
