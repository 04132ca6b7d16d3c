import math
import random

import pytest

from carelens.operators.drift import largest_gaps

SCHEMA = "year int, a double, b int"


def brute_force(rows, k, year):
    """The largest gap between both years' shares over every value."""
    now, before = ([r[k] for r in rows if r[0] == y and r[k] is not None
                    and not math.isnan(r[k])] for y in (year, year - 1))
    if not now or not before:
        return None
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    return max(abs(share(now, x) - share(before, x)) for x in now + before)


def test_gaps_equal_comparing_shares_at_every_value(spark):
    rng = random.Random(1)
    rows = [(2012 + i % 3, rng.choice([1.5, 1.5, -2.0, rng.gauss(0, 3) + i % 3, math.nan, None]),
             rng.choice([None, 0, 0, 0, rng.randrange(40)])) for i in range(900)]
    rows += [(2015, None, 3), (2016, 1.0, 3), (None, 5.0, 5)]
    found = {(r["feature"], r["year"]): r["drift"] for r in
             largest_gaps(spark.createDataFrame(rows, SCHEMA), ["a", "b"], range(2012, 2017)).collect()}
    rows = rows[:-1]
    for k, name in ((1, "a"), (2, "b")):
        for year in range(2013, 2017):
            want = brute_force(rows, k, year)
            assert found[name, year] == (want if want is None else pytest.approx(want))


def test_known_gap_and_empty_columns(spark):
    rows = [(2012, v, None) for v in (1.0, 1.0, 2.0, 2.0)] + [(2013, float(v), None) for v in (1, 2, 3, 4)]
    found = largest_gaps(spark.createDataFrame(rows, SCHEMA), ["a", "b"], [2012, 2013]).collect()
    assert [tuple(r) for r in found] == [("a", 2013, 0.5)]
    assert largest_gaps(spark.createDataFrame([], SCHEMA), ["a"], [2012, 2013]).collect() == []
