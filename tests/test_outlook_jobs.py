"""Forecasts and effects against their laws and against plain least squares."""

import math
import os
import statistics

import numpy as np
import pytest

from carelens.plans import environment_jobs, forecast_jobs
from carelens.plans.panel_store import load_panel


def test_effects_equal_least_squares(spark):
    rng = np.random.default_rng(3)
    rows = []
    for year in (2012, 2013):
        x = rng.normal(size=(60, 3)) * [1, 30_000, 5] + [0, 60_000, 70]
        y = x @ [0.3, 1e-5, -0.1] + rng.normal(size=60)
        rows += [(year, *map(float, r), float(s)) for r, s in zip(x, y)]
    rows += [(2012, None, 1.0, 2.0, 3.0), (2012, 1.0, math.nan, 2.0, 3.0)]
    # Too few rows, a constant factor, two factors that move together, and a constant score.
    rows += [(2014, float(i), float(i * i), 1.0 / (i + 1), 1.0) for i in range(3)]
    rows += [(2015, 1.0, float(i), float(i * i), float(i)) for i in range(9)]
    rows += [(2016, float(i), 2.0 * i, float(i * i), float(i)) for i in range(9)]
    rows += [(2017, float(i), float(i * i), float(i ** 3), 7.0) for i in range(9)]
    df = spark.createDataFrame(rows, "year int, a double, b double, c double, y double")
    found = {(r["year"], r["factor"]): r for r in
             environment_jobs.factor_effects(df, ("a", "b", "c"), "y").collect()}
    for year in (2012, 2013):
        data = np.array([r[1:] for r in rows if r[0] == year][:60])
        inputs = np.column_stack([np.ones(60), data[:, :3]])
        fitted = np.linalg.lstsq(inputs, data[:, 3], rcond=None)[0]
        left = ((data[:, 3] - inputs @ fitted) ** 2).sum()
        for k, name in enumerate("abc"):
            r = found[year, name]
            assert r["rows"] == 60 and r["effect"] == pytest.approx(fitted[k + 1], rel=1e-6)
            assert r["standardized_effect"] == pytest.approx(
                fitted[k + 1] * data[:, k].std() / data[:, 3].std(), rel=1e-6)
            assert r["r_squared"] == pytest.approx(1 - left / (60 * data[:, 3].var()), rel=1e-6)
    for year in (2014, 2015, 2016):
        assert found[year, "a"]["effect"] is None and found[year, "a"]["r_squared"] is None
    assert found[2017, "a"]["effect"] == pytest.approx(0)
    assert found[2017, "a"]["standardized_effect"] is None


def test_payment_forecast_beats_the_median(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    panel = load_panel(spark, data_dir)
    rows = forecast_jobs.forecast_provider_payments(spark, data_dir).collect()
    assert len(rows) == panel.where("year in (2015, 2016)").count()
    assert all(r["forecast"] >= 0 and math.isfinite(r["forecast"]) for r in rows)
    targets = [r["next"] for r in forecast_jobs.with_next_year(panel, "total_payment_amount", "next")
               .where("year <= 2014 and next is not null").collect()]
    middle = statistics.median(targets)
    known = [r for r in rows if r["actual"] is not None and r["actual"] >= 0]
    error = lambda guess: statistics.fmean(
        abs(math.log1p(guess(r)) - math.log1p(r["actual"])) for r in known)
    assert known and error(lambda r: r["forecast"]) < 0.9 * error(lambda r: middle)


def test_rising_risk_ranks_those_that_rose_first(spark, data_root):
    rows = forecast_jobs.rising_risk_providers(spark, os.path.join(data_root, "sf0.01")).collect()
    assert all(0 <= r["probability"] <= 1 and r["score"] < r["cut"] for r in rows)
    known = [r for r in rows if r["year"] == 2015 and r["rose"] is not None]
    rose, stayed = ([r["probability"] for r in known if r["rose"] is x] for x in (True, False))
    assert np.mean(np.subtract.outer(rose, stayed) > 0) > 0.7


def test_nothing_from_the_last_year_enters_training(spark, data_root, monkeypatch):
    """With the last year's payments and scores changed, the forecasts of 2015 stay the same."""
    from pyspark.sql import functions as F
    data_dir = os.path.join(data_root, "sf0.001")
    panel = load_panel(spark, data_dir)
    later = lambda c: F.when(F.col("year") == 2016, F.col(c) * 7 + 5).otherwise(F.col(c)).alias(c)
    changed = panel.withColumns({c: later(c) for c in ("total_payment_amount", "avg_hcc_risk_score")})
    found = []
    for version in (panel, changed):
        monkeypatch.setattr(forecast_jobs, "load_panel", lambda *_, version=version: version)
        found.append([{r["npi"]: round(r[value], 6) for r in job(spark, data_dir).collect()
                       if r["year"] == 2015} for job, value in (
            (forecast_jobs.forecast_provider_payments, "forecast"),
            (forecast_jobs.rising_risk_providers, "probability"))])
    assert found[0] == found[1]


def test_forecasts_without_any_known_outcome(spark, data_root, monkeypatch):
    data_dir = os.path.join(data_root, "sf0.001")
    last = load_panel(spark, data_dir).where("year = 2015")
    monkeypatch.setattr(forecast_jobs, "load_panel", lambda *_: last)
    rows = forecast_jobs.forecast_provider_payments(spark, data_dir).collect()
    now = {r["npi"]: r["total_payment_amount"] for r in last.collect()}
    assert rows and all(r["forecast"] == pytest.approx(max(now[r["npi"]], 0)) for r in rows)
    assert {r["probability"] for r in
            forecast_jobs.rising_risk_providers(spark, data_dir).collect()} == {0.0}
