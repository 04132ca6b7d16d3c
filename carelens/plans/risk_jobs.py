"""Risk-tier classification: split, label, encode, train, evaluate and explain.

Every model follows the same protocol: rows with a score are split by
provider (a keyed draw on npi, so a provider's years never straddle the
split), tier cuts and encoders are fitted on training rows only, test rows
with an unseen category drop, and metrics come from one aggregation of the
confusion counts.  Models are saved with the names of their feature slots.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (LogisticRegression, MultilayerPerceptronClassifier,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.operators import profile as prof
from carelens.operators.evaluate import (confusion_counts, confusion_table, weighted_metrics)
from carelens.operators.features import (CATEGORICAL, check_no_leak, fit_encoder,
                                         numeric_feature_columns, prepare)
from carelens.operators.quantiles import exact_cuts, tier_of
from carelens.operators.sampling import keyed_split
from carelens.plans.models import load_latest, model_base, save_model
from carelens.plans.profile_jobs import (RISK_TIERS_CTE, SCORE, TERTILES, TIER_NAMES,
                                         panel_for_passes, risk_tiers_frame)
from carelens.plans.sqlparts import WITH_PANEL
from carelens.session import workspace
from carelens.store import write_and_read

SEED = 1234
SPLIT_SEED = 1234
TRAIN_WEIGHT = 0.8
FOREST_SIZES = [(1, 1), (4, 5), (10, 10)]
METRIC_SCHEMA = "model string, metric string, value double"
# A fit keeps about 2 KB of each encoded row, twenty times what the row takes in
# the panel's files, so partitions are sized by rows and not by file size.
ROWS_PER_PARTITION = 50_000


@dataclass
class Prepared:
    """Encoded training and test rows plus what is needed to reproduce them."""
    train: DataFrame
    test: DataFrame
    encoder: PipelineModel
    slots: list[str]
    numeric: list[str]
    cuts: list[float]
    extra: dict = field(default_factory=dict)

    def counts(self) -> tuple[int, int]:
        """Rows used for training and testing, counted once."""
        if "counts" not in self.extra:
            self.extra["counts"] = (self.train.count(), self.test.count())
        return self.extra["counts"]

    def release(self) -> None:
        self.train.unpersist()
        self.test.unpersist()


def in_even_partitions(df: DataFrame, rows: int) -> DataFrame:
    """``df``, of about ``rows`` rows, in equal partitions of at most ``ROWS_PER_PARTITION``.

    Every pass of a fit waits for its largest partition, so their number is a
    multiple of the tasks that run at once.  Rows are dealt and sorted by key:
    seeded fits draw by partition and position, and so repeat.  A table that
    fits into one partition stays as it is.
    """
    if rows <= ROWS_PER_PARTITION:
        return df
    at_once = df.sparkSession.sparkContext.defaultParallelism
    waves = -(-rows // (ROWS_PER_PARTITION * at_once))
    return df.repartition(waves * at_once, "npi", "year").sortWithinPartitions("npi", "year")


def encoded_sides(encoder: PipelineModel, train: DataFrame, test: DataFrame, label: Column,
                  train_rows: int) -> tuple[DataFrame, DataFrame]:
    """Training and test rows with features and label, persisted for the passes of a fit."""
    return tuple(in_even_partitions(encoder.transform(side).select("npi", "year", "features", label),
                                    train_rows).persist(StorageLevel.MEMORY_AND_DISK)
                 for side in (train, test))


def prepare_rows(panel: DataFrame, extra_numeric: tuple[str, ...] = (),
                 exclude_numeric: tuple[str, ...] = (),
                 sparse: set[str] | None = None) -> Prepared:
    """Split, label and encode the scored panel rows.

    Sparse columns (over 30% missing in the panel, or the given ``sparse``
    set) are left out; the remaining numeric columns, except the row keys,
    the score and anything in ``exclude_numeric``, follow the one-hot blocks.
    """
    sparse = set(prof.sparse_column_names(panel)) if sparse is None else set(sparse)
    kept = panel.drop(*[c for c in sparse if c not in extra_numeric])
    scored = kept.where(F.col(SCORE).isNotNull())
    numeric = [c for c in numeric_feature_columns(scored, exclude_numeric)
               if c not in extra_numeric] + list(extra_numeric)
    check_no_leak(numeric)
    split = keyed_split(scored, "npi", TRAIN_WEIGHT, SPLIT_SEED)
    rows = prepare(split, numeric).where(
        F.col("entity_code").isNotNull() & F.col("provider_type").isNotNull())
    train_raw = rows.where(F.col("split") == "train")
    test_raw = rows.where(F.col("split") == "test")
    train_rows, cuts = exact_cuts(train_raw, SCORE, TERTILES)
    label = tier_of(SCORE, cuts).cast("double").alias("label")
    encoder, slots = fit_encoder(train_raw, CATEGORICAL, numeric)
    train, test = encoded_sides(encoder, train_raw, test_raw, label, train_rows)
    return Prepared(train, test, encoder, slots, numeric, cuts)


def metrics_rows(name: str, predictions: DataFrame, train_rows: int, test_rows: int) -> DataFrame:
    """Weighted metrics of the predictions plus row counts, as (model, metric, value)."""
    metrics = weighted_metrics(confusion_counts(predictions))
    spark = predictions.sparkSession
    counts = spark.createDataFrame([("train_rows", float(train_rows)),
                                    ("test_rows", float(test_rows))], "metric string, value double")
    return metrics.unionByName(counts).select(F.lit(name).alias("model"), "metric", "value")


def _info(prepared: Prepared) -> dict:
    return {"slots": prepared.slots, "numeric": prepared.numeric, "cuts": prepared.cuts}


def _save_bundle(spark: SparkSession, data_dir: str, name: str, prepared: Prepared, model) -> None:
    """Save the fitted encoder stages and classifier as one pipeline, with slot names."""
    save_model(spark, PipelineModel(stages=list(prepared.encoder.stages) + [model]),
               model_base(spark, data_dir, name), _info(prepared))


def _save_forests(spark: SparkSession, data_dir: str, prepared: Prepared, models: dict) -> None:
    """Save the shared encoder once, then each forest with the slot names it was trained on."""
    save_model(spark, prepared.encoder, model_base(spark, data_dir, "risk_forest_encoder"),
               _info(prepared))
    for name, model in models.items():
        save_model(spark, model, model_base(spark, data_dir, f"risk_{name}"), _info(prepared))


def _evaluate(name: str, model, prepared: Prepared) -> DataFrame:
    predictions = model.transform(prepared.test)
    return metrics_rows(name, predictions, *prepared.counts())


def _logistic(prepared: Prepared):
    return LogisticRegression(maxIter=10, regParam=0.0, family="multinomial").fit(prepared.train)


def classify_risk_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-class logistic regression for the risk tier, without label leakage.

    The fitted encoders and model are saved with their slot names and cuts;
    row counts of both sides are reported with the metrics.
    """
    prepared = prepare_rows(panel_for_passes(spark, data_dir))
    try:
        model = _logistic(prepared)
        _save_bundle(spark, data_dir, "risk_logistic", prepared, model)
        return _evaluate("logistic", model, prepared).checkpoint(eager=True)
    finally:
        prepared.release()


def risk_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual tiers by predicted tiers for the logistic model on test rows.

    The saved model is used when present, so the matrix belongs to the model
    whose metrics were reported.
    """
    prepared = prepare_rows(panel_for_passes(spark, data_dir))
    try:
        saved = load_latest(spark, PipelineModel.load, model_base(spark, data_dir, "risk_logistic"))
        model = saved[0].stages[-1] if saved is not None else _logistic(prepared)
        counts = confusion_counts(model.transform(prepared.test))
        return confusion_table(counts, TIER_NAMES).checkpoint(eager=True)
    finally:
        prepared.release()


def _forest(prepared: Prepared, depth: int, trees: int) -> RandomForestClassificationModel:
    # Caching each row's node id (checkpointed every 10 rounds) spares deep
    # trees from re-walking every tree for every row at each level.
    return RandomForestClassifier(maxDepth=depth, numTrees=trees, impurity="gini", seed=SEED,
                                  cacheNodeIds=True, checkpointInterval=10).fit(prepared.train)


def classify_risk_forest_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forests of three sizes on one split; accuracy and F1 compared. Each is saved."""
    prepared = prepare_rows(panel_for_passes(spark, data_dir))
    try:
        models = {f"forest_{d}_{t}": _forest(prepared, d, t) for d, t in FOREST_SIZES}
        _save_forests(spark, data_dir, prepared, models)
        results = [_evaluate(name, model, prepared) for name, model in models.items()]
        out = results[0]
        for r in results[1:]:
            out = out.unionByName(r)
        return out.checkpoint(eager=True)
    finally:
        prepared.release()


def _forest_4_5(spark: SparkSession, data_dir: str) -> tuple[RandomForestClassificationModel, list]:
    saved = load_latest(spark, RandomForestClassificationModel.load,
                        model_base(spark, data_dir, "risk_forest_4_5"))
    if saved is not None:
        return saved[0], saved[1]["slots"]
    prepared = prepare_rows(panel_for_passes(spark, data_dir))
    try:
        model = _forest(prepared, 4, 5)
        _save_forests(spark, data_dir, prepared, {"forest_4_5": model})
        return model, prepared.slots
    finally:
        prepared.release()


def _importances(spark: SparkSession, data_dir: str) -> list[tuple[int, str, float]]:
    """(slot, feature, importance) of the depth-4, five-tree forest, one per vector slot."""
    model, slots = _forest_4_5(spark, data_dir)
    imp = model.featureImportances.toArray()
    return [(i, slots[i], float(imp[i])) for i in range(len(slots))]


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named, normalised impurity importances of the depth-4, five-tree forest."""
    return spark.createDataFrame(_importances(spark, data_dir),
                                 "slot int, feature string, importance double")


def top_risk_features(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five most important features of the depth-4, five-tree forest.

    The importances are one value per feature slot of the model, so they
    are ranked where the model is, not by a window over a table.
    """
    ranked = sorted(_importances(spark, data_dir), key=lambda r: (-r[2], r[0]))[:k]
    return spark.createDataFrame([(i + 1, f, v) for i, (_, f, v) in enumerate(ranked)],
                                 "rank int, feature string, importance double")


def compare_air_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the county CO mean improve the risk forest?  Same rows, same split.

    Both forests train on the scored rows of the CO-enriched panel with the
    feature slots of the panel encoding (sparse columns judged on the whole
    panel); the second also sees co_mean.  Reports both metric sets and
    co_mean's importance.
    """
    from carelens.plans.air_jobs import load_panel_air
    panel = panel_for_passes(spark, data_dir)
    sparse = set(prof.sparse_column_names(panel))
    panel_air = in_even_partitions(load_panel_air(spark, data_dir, panel),
                                   panel.count()).checkpoint(eager=True)
    without = prepare_rows(panel_air, exclude_numeric=("co_mean",), sparse=sparse)
    try:
        m0 = _forest(without, 4, 5)
        out = _evaluate("without_co", m0, without)
    finally:
        without.release()
    with_co = prepare_rows(panel_air, extra_numeric=("co_mean",), sparse=sparse)
    try:
        m1 = _forest(with_co, 4, 5)
        out = out.unionByName(_evaluate("with_co", m1, with_co))
        co_slot = with_co.slots.index("co_mean")
        co_imp = float(m1.featureImportances.toArray()[co_slot])
        extra = spark.createDataFrame([("with_co", "co_importance", co_imp)], METRIC_SCHEMA)
        return out.unionByName(extra).checkpoint(eager=True)
    finally:
        with_co.release()


def predict_next_year_tier(spark: SparkSession, data_dir: str, test_year: int = 2015) -> DataFrame:
    """Predict next year's risk tier from this year's record.

    Pairs are a provider's year y with its scored year y + 1, found by a
    window over each provider's few years (one shuffle, no self-join).  Training pairs have y before
    ``test_year``; test pairs have y = ``test_year``.  The label cuts come
    from training labels; this year's score is a feature.
    """
    panel = panel_for_passes(spark, data_dir)
    w = Window.partitionBy("npi").orderBy("year")
    pairs = (panel.withColumn("next_year", F.lead("year").over(w))
             .withColumn("next_score", F.lead(SCORE).over(w))
             .where((F.col("next_year") == F.col("year") + 1) & F.col("next_score").isNotNull()
                    & (F.col("year") <= test_year))
             .drop("next_year"))
    sparse = set(prof.sparse_column_names(panel))
    kept = pairs.drop(*sparse)
    numeric = [c for c in numeric_feature_columns(kept) if c != "next_score"] + ["this_score"]
    kept = kept.withColumn("this_score", F.col(SCORE))
    check_no_leak(numeric)
    rows = prepare(kept, numeric).where(
        F.col("entity_code").isNotNull() & F.col("provider_type").isNotNull())
    train_raw = rows.where(F.col("year") < test_year)
    test_raw = rows.where(F.col("year") == test_year)
    train_rows, cuts = exact_cuts(train_raw, "next_score", TERTILES)
    label = tier_of("next_score", cuts).cast("double").alias("label")
    encoder, slots = fit_encoder(train_raw, CATEGORICAL, numeric)
    train, test = encoded_sides(encoder, train_raw, test_raw, label, train_rows)
    prepared = Prepared(train, test, encoder, slots, numeric, cuts)
    try:
        model = _forest(prepared, 4, 5)
        _save_bundle(spark, data_dir, "risk_forest_next_year", prepared, model)
        return _evaluate("forest_next_year", model, prepared).checkpoint(eager=True)
    finally:
        prepared.release()


def risk_classifier_neural(spark: SparkSession, data_dir: str, hidden: int = 16) -> DataFrame:
    """A one-hidden-layer perceptron for the risk tier, features scaled to unit deviation.

    The fit keeps its own copy of the rows for its hundreds of short passes.
    The scaled rows are checkpointed first, so that no task of a pass carries
    the plan that made them, and the encoded ones leave the memory to that copy.
    """
    prepared = prepare_rows(panel_for_passes(spark, data_dir))
    try:
        scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=False,
                                withStd=True).fit(prepared.train)
        scaled = scaler.transform(prepared.train).select("scaled", "label").checkpoint(eager=True)
        prepared.counts()
        prepared.train.unpersist()
        width = len(prepared.slots)
        mlp = MultilayerPerceptronClassifier(layers=[width, hidden, 3], seed=SEED, maxIter=200,
                                             featuresCol="scaled")
        model = mlp.fit(scaled)
        save_model(spark, PipelineModel(stages=list(prepared.encoder.stages) + [scaler, model]),
                   model_base(spark, data_dir, "risk_neural"), _info(prepared))
        predictions = model.transform(scaler.transform(prepared.test))
        return metrics_rows("neural", predictions, *prepared.counts()).checkpoint(eager=True)
    finally:
        prepared.release()


def score_providers_saved_model(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Score one year's panel rows with the saved logistic model (never refitted).

    If no model has been saved yet, the logistic job runs once to train and
    save it.  Rows whose categories the encoders do not know are skipped.
    Scores are written partitioned by year.
    """
    base = model_base(spark, data_dir, "risk_logistic")
    saved = load_latest(spark, PipelineModel.load, base)
    if saved is None:
        classify_risk_logistic(spark, data_dir)
        saved = load_latest(spark, PipelineModel.load, base)
    model, info = saved
    panel = panel_for_passes(spark, data_dir).where(F.col("year") == year)
    rows = prepare(panel, info["numeric"]).where(
        F.col("entity_code").isNotNull() & F.col("provider_type").isNotNull())
    p = vector_to_array("probability")
    scored = model.transform(rows).select(
        "npi", "year", F.col("prediction").cast("int").alias("predicted_tier"),
        p[0].alias("p_low"), p[1].alias("p_medium"), p[2].alias("p_high"))
    return write_and_read(scored, workspace(spark, data_dir, "risk_scores"), ["year"],
                          ["npi", "year", "predicted_tier", "p_low", "p_medium", "p_high"])


def _persistence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    tiers = risk_tiers_frame(panel_for_passes(spark, data_dir))
    w = Window.partitionBy("npi").orderBy("year")
    return (tiers.select("npi", "year", "tier", F.lag("year").over(w).alias("prev_year"),
                         F.lag("tier").over(w).alias("prev_tier"))
            .where(F.col("prev_year") == F.col("year") - 1)
            .select("npi", "year", F.col("tier").alias("label"),
                    F.col("prev_tier").alias("prediction")))


def risk_tier_persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted metrics of predicting this year's tier as last year's tier."""
    pairs = _persistence_pairs(spark, data_dir).checkpoint(eager=True)
    metrics = weighted_metrics(confusion_counts(pairs))
    return metrics.unionByName(pairs.agg(F.lit("pairs").alias("metric"),
                                         F.count(F.lit(1)).cast("double").alias("value")))


def persistence_confusion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual tiers by last-year tiers, zero-filled."""
    return confusion_table(confusion_counts(_persistence_pairs(spark, data_dir)), TIER_NAMES)


_PAIRS_CTE = WITH_PANEL + RISK_TIERS_CTE + """,
pairs AS (SELECT a.tier AS actual, b.tier AS predicted
          FROM tiers a JOIN tiers b ON b.npi = a.npi AND b.year = a.year - 1),
cc AS (SELECT actual, predicted, count(*) AS n FROM pairs GROUP BY ALL),
cls AS (SELECT a.c, a.n_c, coalesce(p.p_c, 0) AS p_c, coalesce(t.tp, 0) AS tp
        FROM (SELECT actual AS c, sum(n) AS n_c FROM cc GROUP BY 1) a
        LEFT JOIN (SELECT predicted AS c, sum(n) AS p_c FROM cc GROUP BY 1) p USING (c)
        LEFT JOIN (SELECT actual AS c, n AS tp FROM cc WHERE actual = predicted) t USING (c)),
per AS (SELECT *, CASE WHEN p_c > 0 THEN tp / p_c ELSE 0 END AS pr, tp / n_c AS rc FROM cls)
"""

RISK_TIER_PERSISTENCE_BASELINE_SQL = _PAIRS_CTE + """
SELECT 'accuracy' AS metric, sum(tp) / sum(n_c) AS value FROM per
UNION ALL SELECT 'weighted_f1', sum(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END * n_c)
                                / sum(n_c) FROM per
UNION ALL SELECT 'weighted_precision', sum(pr * n_c) / sum(n_c) FROM per
UNION ALL SELECT 'weighted_recall', sum(rc * n_c) / sum(n_c) FROM per
UNION ALL SELECT 'pairs', CAST(count(*) AS DOUBLE) FROM pairs"""

PERSISTENCE_CONFUSION_TABLE_SQL = _PAIRS_CTE + """
SELECT actual, CASE actual WHEN 0 THEN 'Low' WHEN 1 THEN 'Medium' ELSE 'High' END AS actual_name,
       count(*) FILTER (WHERE predicted = 0) AS low, count(*) FILTER (WHERE predicted = 1) AS medium,
       count(*) FILTER (WHERE predicted = 2) AS high
FROM pairs GROUP BY actual"""
