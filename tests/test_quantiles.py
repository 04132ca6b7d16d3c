import random

import pytest
from hypothesis import given, settings, strategies as st
from carelens.operators.quantiles import approx_cuts, exact_cuts, tier_of

TERTILES = [(1, 3), (2, 3)]


def _brute(values, a, b):
    v = sorted(values)
    n = len(v)
    k = max(1, -(-n * a // b))
    return v[k - 1]


def test_tertile_fixtures(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5, 6]] + [(None,)], "s double")
    n, cuts = exact_cuts(df, "s", TERTILES)
    assert (n, cuts) == (6, [2.0, 4.0])
    tiers = [r[0] for r in df.select(tier_of("s", cuts)).collect()]
    assert tiers == [0, 1, 1, 2, 2, 2, None]


def test_tertiles_with_ties_leave_a_tier_empty(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 1, 1, 1, 2, 3, 4]], "s double")
    _, cuts = exact_cuts(df, "s", TERTILES)
    assert cuts == [1.0, 2.0]
    tiers = [r[0] for r in df.select(tier_of("s", cuts)).collect()]
    assert 0 not in tiers


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=40), min_size=1, max_size=200))
def test_exact_cuts_match_brute_force(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "s double")
    _, cuts = exact_cuts(df, "s", TERTILES)
    assert cuts == [_brute(values, 1, 3), _brute(values, 2, 3)]


def test_approx_cuts_rank_error(spark):
    rng = random.Random(3)
    values = [round(rng.lognormvariate(0, 1), 3) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    cuts = approx_cuts(df, "s", [1 / 3, 2 / 3], 10_000)
    n = len(values)
    for cut, (a, b) in zip(cuts, TERTILES):
        assert cut in set(values)
        exact = _brute(values, a, b)
        rank = sum(v <= cut for v in values)
        exact_rank = sum(v <= exact for v in values)
        assert abs(rank - exact_rank) <= 0.001 * n


def test_narrowing_rounds_reach_the_exact_cut(spark, monkeypatch):
    from carelens.operators import quantiles
    monkeypatch.setattr(quantiles, "MAX_BRACKET_VALUES", 5)
    rng = random.Random(11)
    values = [float(rng.randint(0, 5000)) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    _, cuts = quantiles.exact_cuts(df, "s", TERTILES)
    assert cuts == [_brute(values, 1, 3), _brute(values, 2, 3)]


def test_heavily_repeated_values_need_no_narrowing(spark, monkeypatch):
    from carelens.operators import quantiles
    monkeypatch.setattr(quantiles, "MAX_BRACKET_VALUES", 5)
    passes = []
    count = quantiles._count_brackets
    monkeypatch.setattr(quantiles, "_count_brackets", lambda *a: passes.append(1) or count(*a))
    monkeypatch.setattr(quantiles, "_narrow", lambda *a: pytest.fail("narrowed"))
    values = [1.0] * 4000 + [2.0] * 4000 + [float(v) for v in range(3, 1000)]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    _, cuts = quantiles.exact_cuts(df, "s", TERTILES)
    assert cuts == [_brute(values, 1, 3), _brute(values, 2, 3)]
    assert len(passes) == 1
