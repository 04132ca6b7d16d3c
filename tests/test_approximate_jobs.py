"""Approximate jobs stay within their stated error of the exact answer."""

import os

import numpy as np
import pytest
from carelens.plans import profile_jobs
from carelens.plans.panel_store import load_panel
from oracle import duck


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_charge_percentiles_rank_error(spark, folder):
    panel = load_panel(spark, folder).select("provider_type", "total_submitted_charges").toPandas()
    got = profile_jobs.charge_percentiles_approx(spark, folder).toPandas()
    for _, r in got.iterrows():
        if r.provider_type is None:
            vals = panel[panel.provider_type.isna()].total_submitted_charges
        else:
            vals = panel[panel.provider_type == r.provider_type].total_submitted_charges
        vals = np.sort(vals.to_numpy())
        n = len(vals)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = vals[max(1, int(np.ceil(q * n))) - 1]
            rank = np.searchsorted(vals, v, side="right")
            exact_rank = np.searchsorted(vals, exact, side="right")
            assert v in vals and abs(rank - exact_rank) <= 0.01 * n + 1e-9


def test_distinct_providers_within_five_percent(spark, folder):
    exact = {(r[0], r[1]): r[3] for r in
             duck(folder).execute(profile_jobs.DISTINCT_PROVIDERS_EXACT_SQL).fetchall()}
    got = profile_jobs.distinct_providers_approx(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.providers - exact[(r.state, r.year)]) <= 0.05 * exact[(r.state, r.year)]


def test_approximate_tiers_rank_error(spark, folder):
    exact = profile_jobs.risk_tiers(spark, folder).toPandas()
    approx = profile_jobs.risk_tiers_approx(spark, folder).toPandas()
    scores = np.sort(exact.avg_hcc_risk_score.to_numpy())
    n = len(scores)
    for col in ("cut1", "cut2"):
        c, e = approx[col].iloc[0], exact[col].iloc[0]
        assert c in scores
        rank = np.searchsorted(scores, c, side="right")
        assert abs(rank - np.searchsorted(scores, e, side="right")) <= 0.001 * n
        assert approx[col].nunique() == 1
