"""Laws of the fitted-model jobs, on the smallest tables."""

import math
import os

import pytest
from pyspark.sql import functions as F
from carelens.plans import risk_jobs
from carelens.plans.panel_store import load_panel


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _by_cluster(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r.cluster, []).append(r)
    return sorted(groups.items())


def test_logistic_metrics_laws(spark, small):
    m = {r.metric: r.value for r in risk_jobs.classify_risk_logistic(spark, small).collect()}
    assert math.isclose(m["weighted_recall"], m["accuracy"], rel_tol=1e-9)
    assert all(0 <= m[k] <= 1 for k in ("accuracy", "weighted_f1", "weighted_precision"))
    assert m["train_rows"] > m["test_rows"] > 0


def test_importances_are_named_and_normalised(spark, small):
    rows = risk_jobs.forest_feature_importances(spark, small).collect()
    names = [r.feature for r in rows]
    assert not {"avg_hcc_risk_score", "npi", "year", "tier", "label"} & set(names)
    total = sum(r.importance for r in rows)
    assert total == 0 or math.isclose(total, 1.0, rel_tol=1e-9)


def test_saved_model_scores_are_probabilities(spark, small):
    risk_jobs.classify_risk_logistic(spark, small)
    rows = risk_jobs.score_providers_saved_model(spark, small).collect()
    assert rows
    for r in rows:
        probs = [r.p_low, r.p_medium, r.p_high]
        assert math.isclose(sum(probs), 1.0, rel_tol=1e-9)
        assert r.predicted_tier == max(range(3), key=lambda i: (probs[i], -i))


def test_training_partitions_are_bounded_by_rows(spark, monkeypatch):
    monkeypatch.setattr(risk_jobs, "ROWS_PER_PARTITION", 500, raising=False)
    panel = spark.range(10_000).select(
        "id", F.col("id").alias("npi"), F.lit(2014).alias("year"),
        F.concat(F.lit("e"), F.col("id") % 2).alias("entity_code"),
        F.concat(F.lit("t"), F.col("id") % 3).alias("provider_type"),
        (F.col("id") % 97 / 50).alias("avg_hcc_risk_score"),
        (F.col("id") % 89).cast("double").alias("services_count")).drop("id")

    def partitions(shape):
        prepared = risk_jobs.prepare_rows(shape, sparse=set())
        try:
            return prepared.train.select("npi").rdd.glom().map(lambda p: [r.npi for r in p]).collect()
        finally:
            prepared.release()

    dealt = partitions(panel.coalesce(1))
    assert 7_500 < sum(map(len, dealt)) < 8_500
    assert max(map(len, dealt)) < 650  # 500 on average at most, dealt by hash
    # seeded fits draw by partition and position: the files' layout must not matter
    assert dealt == partitions(panel.orderBy(F.desc("npi")))


def test_enriched_panel_is_kept_in_partitions_bounded_by_rows(spark, small, monkeypatch):
    monkeypatch.setattr(risk_jobs, "ROWS_PER_PARTITION", 20, raising=False)
    panel = load_panel(spark, small)
    frame, kept = type(panel), []
    checkpoint = frame.checkpoint

    def noted(df, eager=True):
        out = checkpoint(df, eager)
        if {"npi", "co_mean"} <= set(out.columns):
            kept.append(out.rdd.getNumPartitions())
        return out

    monkeypatch.setattr(frame, "checkpoint", noted)
    values = {(r.model, r.metric): r.value
              for r in risk_jobs.compare_air_enrichment(spark, small).collect()}
    assert len(kept) == 1 and kept[0] >= panel.count() / 20
    for metric in ("train_rows", "test_rows"):
        assert values["with_co", metric] == values["without_co", metric] > 0


def test_network_passes_carry_no_plan_and_share_no_memory(spark, monkeypatch):
    panel = spark.range(400).select(
        F.col("id").alias("npi"), F.lit(2014).alias("year"),
        F.concat(F.lit("e"), F.col("id") % 2).alias("entity_code"),
        F.concat(F.lit("t"), F.col("id") % 3).alias("provider_type"),
        (F.col("id") % 97 / 50).alias("avg_hcc_risk_score"),
        (F.col("id") % 89).cast("double").alias("services_count"))
    prepare_rows, kept, seen = risk_jobs.prepare_rows, [], []

    def prepare(*args):
        kept.append(prepare_rows(*args))
        return kept[0]

    class Reached(Exception):
        pass

    def fit(self, rows):
        seen.append((rows._jdf.queryExecution().optimizedPlan().toString(),
                     kept[0].train.storageLevel.useMemory, rows.count()))
        raise Reached

    monkeypatch.setattr(risk_jobs, "panel_for_passes", lambda *args: panel)
    monkeypatch.setattr(risk_jobs, "prepare_rows", prepare)
    monkeypatch.setattr(risk_jobs.MultilayerPerceptronClassifier, "fit", fit)
    with pytest.raises(Reached):
        risk_jobs.risk_classifier_neural(spark, "unused")
    [(plan, encoded_in_memory, rows)] = seen
    assert "InMemoryRelation" not in plan and "LogicalRDD" in plan
    assert not encoded_in_memory
    assert rows == kept[0].counts()[0] > 250
