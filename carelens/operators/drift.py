"""How far distributions moved from one year to the next, without sorting a column in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.missing import is_missing
from carelens.operators.joins import join_dimension, materialize


def _value_counts(df: DataFrame, columns: Sequence[str], years: Sequence[int]) -> DataFrame:
    """How often each year has each value: feature, value and one count per year (n2012, ...).

    Counted in part before the shuffle, so a value that a third of the rows
    share adds one row per task.
    """
    value = lambda c: F.when(~is_missing(c, df.schema[c].dataType), F.col(c).cast("double"))
    cells = F.array(*(F.struct(F.lit(c).alias("feature"), value(c).alias("value")) for c in columns))
    return (df.select("year", F.inline(cells)).where(F.col("value").isNotNull())
            .groupBy("feature", "value")
            .agg(*(F.count_if(F.col("year") == y).alias(f"n{y}") for y in years)))


def largest_gaps(df: DataFrame, columns: Sequence[str], years: Sequence[int]) -> DataFrame:
    """For each column and year but the first, the largest gap to the year before it.

    A gap is the difference between both years' shares of values up to some
    number (the Kolmogorov-Smirnov distance when at its largest).  Distinct
    values are dealt into ranges; counts run within a range and start from the
    totals of the ranges before it.  Columns: feature, year, drift, which is
    null when either year has no value; columns without any value are absent.
    """
    counts = [f"n{y}" for y in years]
    # The ranges are fixed by writing them: a recomputed range could have other borders.
    ranged, _ = materialize(_value_counts(df, columns, years)
                            .repartitionByRange("feature", "value")
                            .withColumn("range", F.spark_partition_id()))
    all_ranges = Window.partitionBy("feature")
    earlier = all_ranges.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (ranged.groupBy("feature", "range").agg(*(F.sum(n).alias(n) for n in counts))
              .select("feature", "range",
                      *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"before_{n}")
                        for n in counts),
                      *(F.sum(n).over(all_ranges).alias(f"all_{n}") for n in counts)))
    so_far = (Window.partitionBy("feature", "range").orderBy("value")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    share = lambda n: F.try_divide(F.col(f"before_{n}") + F.sum(n).over(so_far), F.col(f"all_{n}"))
    shares = (join_dimension(ranged, totals, ["feature", "range"])
              .select("feature", *(share(n).alias(n) for n in counts)))
    gaps = [F.struct(F.lit(y).alias("year"), F.max(F.abs(F.col(f"n{y}") - F.col(f"n{before}")))
                     .alias("drift")) for before, y in zip(years, years[1:])]
    return (shares.groupBy("feature").agg(F.array(*gaps).alias("gaps"))
            .select("feature", F.inline("gaps")))
