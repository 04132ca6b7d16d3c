import math

from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from carelens.operators.evaluate import confusion_counts, confusion_table, weighted_metrics

MATRIX = [[3, 1, 0], [1, 2, 0], [1, 2, 0]]


def _rows(spark):
    rows = [(float(a), float(p)) for a, line in enumerate(MATRIX)
            for p, n in enumerate(line) for _ in range(n)]
    return spark.createDataFrame(rows, "label double, prediction double")


def test_weighted_metrics_fixture(spark):
    got = {r.metric: r.value for r in weighted_metrics(confusion_counts(_rows(spark))).collect()}
    assert math.isclose(got["accuracy"], 0.5)
    assert math.isclose(got["weighted_f1"], 0.416667, abs_tol=1e-6)
    assert math.isclose(got["weighted_precision"], 0.36)
    assert math.isclose(got["weighted_recall"], 0.5)


def test_agrees_with_spark_evaluator(spark):
    df = _rows(spark)
    got = {r.metric: r.value for r in weighted_metrics(confusion_counts(df)).collect()}
    names = {"accuracy": "accuracy", "weighted_f1": "f1",
             "weighted_precision": "weightedPrecision", "weighted_recall": "weightedRecall"}
    for ours, theirs in names.items():
        want = MulticlassClassificationEvaluator(metricName=theirs).evaluate(df)
        assert math.isclose(got[ours], want, rel_tol=1e-9)


def test_confusion_table(spark):
    rows = confusion_table(confusion_counts(_rows(spark)), ["Low", "Medium", "High"]).collect()
    got = sorted(tuple(r) for r in rows)
    assert got == [(0, "Low", 3, 1, 0), (1, "Medium", 1, 2, 0), (2, "High", 1, 2, 0)]
