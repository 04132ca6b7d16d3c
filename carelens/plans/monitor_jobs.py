"""Watching the data itself: drift of the panel's columns and completeness of deliveries."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.missing import is_missing, zero_if_missing
from carelens.operators.drift import largest_gaps
from carelens.operators.profile import column_roles
from carelens.plans.panel_store import load_panel
from carelens.plans.sqlparts import WITH_PANEL
from carelens.sources.schemas import STUDY_YEARS, panel_measure_names
from carelens.sources.tables import read_table


def panel_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each numeric panel column moved from one year to the next, and how much is missing.

    A saved risk model suits a new year as long as the drift of its features stays small.
    """
    panel = load_panel(spark, data_dir)
    features = [name for name, _, role in column_roles(panel)
                if role == "numeric" and name not in ("npi", "year")]
    missing = [F.struct(F.lit(c).alias("feature"),
                        F.count_if(is_missing(c, panel.schema[c].dataType)).alias("missing"))
               for c in features]
    per_year = (panel.groupBy("year").agg(F.count("*").alias("rows"), F.array(*missing).alias("m"))
                .select("year", "rows", F.inline("m")))
    wanted = spark.createDataFrame(list(product(features, list(STUDY_YEARS)[1:])),
                                   "feature string, year int")
    return (wanted.join(per_year, ["feature", "year"], "left")
            .join(largest_gaps(panel, features, list(STUDY_YEARS)), ["feature", "year"], "left")
            .select("feature", "year", (F.col("missing") / F.col("rows")).alias("missing_share"),
                    "drift"))


_FEATURES = [*panel_measure_names(), "avg_income"]
_CELLS = "\nUNION ALL ".join(f"SELECT '{c}' AS feature, year, CAST({c} AS DOUBLE) AS v FROM panel"
                             for c in _FEATURES)

PANEL_FEATURE_DRIFT_SQL = WITH_PANEL + f""",
cell AS (SELECT feature, year, CASE WHEN NOT isnan(v) THEN v END AS v FROM ({_CELLS})),
have AS (SELECT feature, year, count(*) AS n, count(v) AS present FROM cell GROUP BY 1, 2),
point AS (SELECT DISTINCT feature, v FROM cell WHERE v IS NOT NULL),
pair AS (SELECT p.feature, p.v, y.year FROM point p
         CROSS JOIN (SELECT unnest([2012, 2013, 2014, 2015, 2016]) AS year) y),
seen AS (SELECT feature, year, v, count(*) AS n FROM cell WHERE v IS NOT NULL GROUP BY 1, 2, 3),
share AS (SELECT a.feature, a.year, a.v,
                 sum(coalesce(s.n, 0)) OVER (PARTITION BY a.feature, a.year ORDER BY a.v) / h.present
                 AS share
          FROM pair a LEFT JOIN seen s USING (feature, year, v)
          JOIN have h ON h.feature = a.feature AND h.year = a.year AND h.present > 0),
gap AS (SELECT b.feature, b.year, max(abs(b.share - a.share)) AS drift
        FROM share a JOIN share b ON a.feature = b.feature AND a.v = b.v AND b.year = a.year + 1
        GROUP BY 1, 2)
SELECT f.feature, CAST(y.year AS INTEGER) AS year, (h.n - h.present) / h.n AS missing_share, g.drift
FROM (SELECT unnest({_FEATURES!r}) AS feature) f
CROSS JOIN (SELECT unnest([2013, 2014, 2015, 2016]) AS year) y
LEFT JOIN have h ON h.feature = f.feature AND h.year = y.year
LEFT JOIN gap g ON g.feature = f.feature AND g.year = y.year"""


def provider_data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers and payments known by the end of each month after a year's first delivery.

    Every version of a provider-year changes the totals by its difference to
    the version before it, so one pass over the deliveries gives all months;
    a copy changes nothing.
    """
    versions = Window.partitionBy("npi", "year").orderBy("loaded_at", "source_file")
    paid = zero_if_missing("total_payment_amount")
    changes = (read_table(spark, data_dir, "provider_years")
               .select("npi", "year", "loaded_at", "source_file", paid.alias("paid"))
               .select("year", F.trunc("loaded_at", "month").alias("month"),
                       F.when(F.row_number().over(versions) == 1, 1).otherwise(0).alias("first"),
                       (F.col("paid") - F.coalesce(F.lag("paid").over(versions), F.lit(0.0)))
                       .alias("change"))
               .groupBy("year", "month")
               .agg(F.sum("first").alias("first"), F.sum("change").alias("change")))
    months = changes.groupBy("year").agg(F.explode(F.sequence(
        F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("year").orderBy("month")
    whole = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0))).over(so_far)
    return (months.join(changes, ["year", "month"], "left")
            .select("year", "month", running("first").alias("providers"),
                    running("change").alias("total_payment"))
            .withColumn("payment_share", F.try_divide(
                "total_payment", F.last("total_payment").over(whole))))


PROVIDER_DATA_COMPLETENESS_SQL = """WITH span AS (
  SELECT year, unnest(generate_series(date_trunc('month', min(loaded_at)),
                                      date_trunc('month', max(loaded_at)), INTERVAL 1 MONTH))
         AS month
  FROM provider_years GROUP BY year),
state AS (
  SELECT s.year, s.month, p.npi, p.total_payment_amount AS paid
  FROM span s JOIN provider_years p
    ON p.year = s.year AND p.loaded_at < s.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY s.year, s.month, p.npi
                             ORDER BY p.loaded_at DESC, p.source_file DESC) = 1),
total AS (
  SELECT year, month, count(*) AS providers,
         sum(CASE WHEN isnan(paid) THEN 0 ELSE paid END) AS total_payment
  FROM state GROUP BY 1, 2)
SELECT year, CAST(month AS DATE) AS month, providers, total_payment,
       total_payment / nullif(last_value(total_payment) OVER (
         PARTITION BY year ORDER BY month
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS payment_share
FROM total"""
