"""Classification metrics from confusion counts, computed by Spark.

Classes are weighted by their share of actual rows; a class that is never
predicted has precision 0.  The definitions agree with
``MulticlassClassificationEvaluator`` (accuracy, f1, weightedPrecision,
weightedRecall).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.joins import materialize

METRICS = ["accuracy", "weighted_f1", "weighted_precision", "weighted_recall"]


def confusion_counts(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """Rows per (actual, predicted) class."""
    return (df.groupBy(F.col(label).cast("int").alias("actual"),
                       F.col(pred).cast("int").alias("predicted"))
            .agg(F.count(F.lit(1)).alias("n")))


def weighted_metrics(counts: DataFrame) -> DataFrame:
    """accuracy, weighted_f1, weighted_precision, weighted_recall as (metric, value).

    The few counts are computed once, so the rows behind them are scored once.
    """
    counts, _ = materialize(counts)
    actual = counts.groupBy(F.col("actual").alias("c")).agg(F.sum("n").alias("n_c"))
    predicted = counts.groupBy(F.col("predicted").alias("c")).agg(F.sum("n").alias("p_c"))
    tp = counts.where(F.col("actual") == F.col("predicted")).select(
        F.col("actual").alias("c"), F.col("n").alias("tp"))
    per = (actual.join(predicted, "c", "left").join(tp, "c", "left")
           .fillna(0, ["p_c", "tp"])
           .withColumn("precision", F.when(F.col("p_c") > 0, F.col("tp") / F.col("p_c"))
                       .otherwise(F.lit(0.0)))
           .withColumn("recall", F.col("tp") / F.col("n_c"))
           .withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                    2 * F.col("precision") * F.col("recall")
                                    / (F.col("precision") + F.col("recall")))
                       .otherwise(F.lit(0.0))))
    total = F.sum("n_c")
    wide = per.agg((F.sum("tp") / total).alias("accuracy"),
                   (F.sum(F.col("f1") * F.col("n_c")) / total).alias("weighted_f1"),
                   (F.sum(F.col("precision") * F.col("n_c")) / total).alias("weighted_precision"),
                   (F.sum(F.col("recall") * F.col("n_c")) / total).alias("weighted_recall"))
    stack = "stack(4, " + ", ".join(f"'{m}', `{m}`" for m in METRICS) + ") AS (metric, value)"
    return wide.select(F.expr(stack))


def confusion_table(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Actual classes as rows, predicted classes as columns, zero-filled."""
    classes = list(range(len(names)))
    cols = [n.lower() for n in names]
    name_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("actual") + 1)
    wide = counts.groupBy("actual").pivot("predicted", classes).agg(F.sum("n"))
    return wide.select(F.col("actual").cast("int"), name_of.alias("actual_name"),
                       *[F.coalesce(F.col(str(c)), F.lit(0)).cast("bigint").alias(n)
                         for c, n in zip(classes, cols)])
