"""Laws of the jobs that have no reference statement."""

import math
import os

import numpy as np
import pytest

from carelens.functions.missing import is_missing
from carelens.operators import profile as prof
from carelens.operators.sampling import keyed_sample
from carelens.plans import feature_jobs, profile_jobs, risk_jobs
from carelens.plans.panel_store import load_panel


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


def _metrics(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.model, {})[r.metric] = r.value
    return out


def test_clean_panel_has_no_sparse_columns_or_numeric_gaps(spark, small):
    panel = load_panel(spark, small)
    clean = profile_jobs.clean_panel(spark, small)
    sparse = set(prof.sparse_column_names(panel))
    assert sparse and not sparse & set(clean.columns)
    assert clean.count() == panel.count()
    for f in clean.schema.fields:
        if f.name in prof.numeric_columns(clean) and f.name != "avg_hcc_risk_score":
            assert clean.where(is_missing(f.name, f.dataType)).count() == 0, f.name


def test_column_roles_follow_the_schema(spark, small):
    roles = {r.column_name: (r.position, r.role)
             for r in profile_jobs.panel_column_roles(spark, small).collect()}
    panel = load_panel(spark, small)
    assert list(roles) == panel.columns
    assert roles["npi"] == (1, "numeric") and roles["zip5"][1] == "categorical"


def test_feature_table_slots(spark, small):
    flat = feature_jobs.encode_provider_features(spark, small).toPandas()
    per_row = flat.groupby(["npi", "year"])
    names = per_row.feature.apply(tuple)
    assert names.nunique() == 1
    slots = names.iloc[0]
    assert not {"npi", "year", "avg_hcc_risk_score"} & set(slots)
    assert list(slots[:1])[0].startswith("entity_code=")
    onehot = flat[flat.feature.str.startswith("provider_type=")].groupby(["npi", "year"]).value.sum()
    assert onehot.isin([0.0, 1.0]).all()
    panel = load_panel(spark, small).toPandas().set_index(["npi", "year"])
    numeric = flat[flat.feature == "services_count"].set_index(["npi", "year"]).value
    assert np.allclose(numeric.sort_index(), panel.loc[numeric.index, "services_count"]
                       .fillna(0).sort_index())


def test_confusion_matrix_matches_accuracy(spark, small):
    metrics = _metrics(risk_jobs.classify_risk_logistic(spark, small))["logistic"]
    table = risk_jobs.risk_confusion_matrix(spark, small).collect()
    total = sum(r.low + r.medium + r.high for r in table)
    diag = sum((r.low, r.medium, r.high)[r.actual] for r in table)
    assert total == metrics["test_rows"]
    assert math.isclose(diag / total, metrics["accuracy"], rel_tol=1e-9)


def test_learnable_tiers_beat_the_majority(spark, medium):
    logistic = _metrics(risk_jobs.classify_risk_logistic(spark, medium))["logistic"]
    forests = _metrics(risk_jobs.classify_risk_forest_sweep(spark, medium))
    table = risk_jobs.risk_confusion_matrix(spark, medium).collect()
    majority = max(r.low + r.medium + r.high for r in table) / logistic["test_rows"]
    assert logistic["accuracy"] > majority
    assert forests["forest_10_10"]["accuracy"] > majority
    assert {m["train_rows"] for m in forests.values()} == {logistic["train_rows"]}
    for m in forests.values():
        assert math.isclose(m["weighted_recall"], m["accuracy"], rel_tol=1e-9)


def test_top_features_match_importances(spark, small):
    imp = risk_jobs.forest_feature_importances(spark, small).toPandas()
    top = risk_jobs.top_risk_features(spark, small).toPandas()
    want = imp.sort_values(["importance", "slot"], ascending=[False, True]).head(5)
    assert list(top.feature) == list(want.feature)
    assert list(top["rank"]) == [1, 2, 3, 4, 5]


def test_air_comparison_laws(spark, small):
    m = _metrics(risk_jobs.compare_air_enrichment(spark, small))
    assert m["with_co"]["train_rows"] == m["without_co"]["train_rows"]
    assert m["with_co"]["test_rows"] == m["without_co"]["test_rows"]
    assert 0 <= m["with_co"]["co_importance"] <= 1


def test_next_year_and_neural_laws(spark, small):
    nxt = _metrics(risk_jobs.predict_next_year_tier(spark, small))["forest_next_year"]
    assert math.isclose(nxt["weighted_recall"], nxt["accuracy"], rel_tol=1e-9)
    neural = _metrics(risk_jobs.risk_classifier_neural(spark, small))["neural"]
    logistic = _metrics(risk_jobs.classify_risk_logistic(spark, small))["logistic"]
    assert neural["train_rows"] == logistic["train_rows"]
    assert neural["test_rows"] == logistic["test_rows"]
    assert all(0 <= neural[k] <= 1 for k in ("accuracy", "weighted_f1", "weighted_precision"))
