import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.llm import hard_negatives
from llm.corpus import clashing

SCHEMA = "vec_id long, label int, embedding array<float>"


def vectors(n=300, width=8, seed=2):
    """Invented vectors around a few directions, with copies, gaps and odd components."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, width))
    rows = []
    for i in range(n):
        v = centres[rng.integers(4)] + rng.normal(size=width) * 0.7
        rows.append([i, int(rng.integers(4)), (v / np.linalg.norm(v)).astype(np.float32).tolist()])
    for i in range(60, 110):
        rows[i][2] = rows[50][2]
    for i, v in ((11, None), (23, [None] * width), (30, [float("nan")] * width),
                 (31, [float("inf")] + [0.0] * (width - 1)), (40, [0.0] * width), (41, [1.0])):
        rows[i][2] = v
    rows[12][1] = None
    return [tuple(r) for r in rows]


def brute_force(rows, every):
    kept = {i: (label, [int(np.floor(256 * float(x))) for x in v]) for i, label, v in rows
            if label is not None and v is not None and len(v) == 8
            and all(x is not None and np.isfinite(x) for x in v)}
    found = []
    for a in (i for i in kept if i % every == 0):
        label, v = kept[a]
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (_, w) in kept.items()
                        if i != a)
        same = [(-s, i) for s, i in scores if kept[i][0] == label][:5]
        for positive, p in same:
            range_ = [(-s, i) for s, i in scores if kept[i][0] != label
                      and 30 * positive <= -100 * s <= 90 * positive][:10]
            found += [(a, p, r, i, positive, s) for r, (s, i) in enumerate(range_, start=1)]
    return sorted(found)


@pytest.mark.parametrize("small", [False, True])
def test_equals_comparing_every_two_rows(spark, monkeypatch, small):
    if small:
        for name, value in (("BLOCK_ROWS", 40), ("SPAN_BLOCKS", 2), ("MEMBERS", 10)):
            monkeypatch.setattr(hard_negatives, name, value)
    rows = vectors()
    df = clashing(spark.createDataFrame(rows + rows[:9], SCHEMA)).repartition(5)
    found = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(r) for r in found) == brute_force(rows, 10)


def test_empty_tables_and_lonely_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(0, 1, [1.0, 0.0]), (1, 2, [1.0, 0.5])], SCHEMA)
    assert hard_negatives.mine_hard_negatives(one, F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(one, F.lit(False)).count() == 0


def test_a_member_stops_where_the_bound_certifies_it():
    """With one clear direction, most of the list is never scored."""
    rng = np.random.default_rng(1)
    near = np.array([100, 0, 0, 0]) + rng.integers(-3, 4, (20, 4))
    far = np.array([-100, 0, 0, 0]) + rng.integers(-3, 4, (5000, 4))
    block = np.concatenate([near, far]).astype(float)
    cluster = hard_negatives.Cluster(np.array([-1]), np.array([0]), near[:1], np.array([[-np.inf]]),
                                     np.array([[np.inf]]), 5, True)
    scored = []
    keep = cluster._keep
    cluster._keep = lambda found: (scored.append(len(found)), keep(found))
    cluster.walk(np.arange(len(block)), np.zeros(len(block), int), block)
    best = np.argsort(-(block @ near[0]), kind="stable")[:5]
    assert sorted(cluster.found["id"]) == sorted(best) and len(scored) <= 2
