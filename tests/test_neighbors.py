"""Neighbours on small invented points, against all distances."""

import numpy as np

from carelens.operators.neighbors import approximate_neighbors


def test_neighbors_of_equal_and_spread_points(spark):
    rng = np.random.default_rng(3)
    # One group of spread points with many equal ones among them, and one with two rows.
    points = np.vstack([rng.lognormal(0, 2, (150, 2)), np.ones((100, 2)), [[0, 0], [3, 4]]])
    rows = [(1 if i < 250 else 2, i, *map(float, p)) for i, p in enumerate(points)]
    df = spark.createDataFrame(rows, "part int, id long, x double, y double")
    got = approximate_neighbors(df, "part", "id", ["x", "y"]).toPandas()

    assert (got.id != got.neighbor_id).all()
    assert np.allclose(got.distance, np.linalg.norm(
        points[got.id.to_numpy()] - points[got.neighbor_id.to_numpy()], axis=1))
    assert (got[got.part == 1].groupby("id")["rank"].apply(list).map(
        lambda r: sorted(r) == [1, 2, 3, 4, 5])).all()
    small = got[got.part == 2].sort_values("id")
    assert small[["id", "neighbor_id", "distance"]].values.tolist() == [[250, 251, 5], [251, 250, 5]]

    every = np.linalg.norm(points[:250, None] - points[None, :250], axis=2)
    np.fill_diagonal(every, np.inf)
    fifth = got[(got.part == 1) & (got["rank"] == 5)].set_index("id").distance.sort_index()
    assert np.isclose(fifth, np.sort(every, axis=1)[:, 4]).mean() >= 0.95


def test_no_points_have_no_neighbors(spark):
    df = spark.createDataFrame([], "part int, id long, x double")
    assert approximate_neighbors(df, "part", "id", ["x"]).count() == 0
