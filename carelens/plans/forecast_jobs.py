"""Looking a year ahead: payments of every provider, and who is about to become high-risk.

Models learn from provider-years whose outcome a year later was known by 2015,
and are applied to 2015 and 2016.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.missing import zero_if_missing
from carelens.operators.joins import materialize
from carelens.operators.quantiles import exact_cuts
from carelens.plans.models import model_base, save_model
from carelens.plans.panel_store import load_panel

TRAIN_YEARS = (2012, 2013, 2014)
FORECAST_YEARS = (2015, 2016)
RISK_SCORE = "avg_hcc_risk_score"

# Amounts and counts span many orders of magnitude and enter as logarithms.
AMOUNTS = ["total_payment_amount", "total_submitted_charges", "total_allowed_amount",
           "services_count", "unique_beneficiaries", "hcpcs_count", "medical_payment_amount",
           "drug_payment_amount", "bene_dual_eligible", "avg_income"]
LEVELS = [RISK_SCORE, "avg_beneficiary_age", "pct_kidney", "pct_heart_failure", "pct_diabetes"]


def log_amount(column: str) -> Column:
    """ln(1 + amount); missing and negative amounts are 0."""
    return F.log1p(F.greatest(zero_if_missing(column), F.lit(0.0)))


def with_next_year(panel: DataFrame, column: str, name: str) -> DataFrame:
    """The panel with a column's value in the same provider's next year; null without one."""
    following = panel.select("npi", (F.col("year") - 1).alias("year"), F.col(column).alias(name))
    return panel.join(following, ["npi", "year"], "left")


def with_features(rows: DataFrame) -> DataFrame:
    """``rows`` with a vector of amounts, levels and, per level, whether it is missing."""
    known = lambda c: F.when(F.isnan(F.col(c).cast("double")), 0.0).otherwise(
        F.when(F.col(c).isNull(), 0.0).otherwise(1.0))
    inputs = {f"f_{c}": log_amount(c) for c in AMOUNTS} \
        | {f"f_{c}": zero_if_missing(c) for c in LEVELS} \
        | {f"f_known_{c}": known(c) for c in LEVELS}
    return (VectorAssembler(inputCols=list(inputs), outputCol="features")
            .transform(rows.withColumns(inputs)).drop(*inputs))


def forecast_provider_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's total payments expected next year, from this year's record.

    A linear model of the logarithms; forecasts stay between 0 and the largest
    payment seen in training.  Without any training pair the forecast is this
    year's payment.
    """
    rows = with_next_year(load_panel(spark, data_dir), "total_payment_amount", "actual")
    rows, _ = materialize(with_features(rows).select(
        "npi", "year", "actual", "features", log_amount("total_payment_amount").alias("now")))
    train = rows.where(F.col("year").isin(*TRAIN_YEARS) & (F.col("actual") >= 0)
                       & ~F.isnan("actual")).withColumn("label", F.log1p("actual"))
    pairs, most = train.agg(F.count("*"), F.max("label")).first()
    ahead = rows.where(F.col("year").isin(*FORECAST_YEARS))
    if pairs:
        model = LinearRegression(regParam=1e-4).fit(train)
        save_model(spark, model, model_base(spark, data_dir, "payment_forecast"),
                   {"largest_log_payment": most})
        ahead = model.transform(ahead).withColumn(
            "now", F.greatest(F.least("prediction", F.lit(most)), F.lit(0.0)))
    return ahead.select("npi", "year", (F.col("year") + 1).alias("target_year"), "actual",
                        F.expm1("now").alias("forecast"))


def rising_risk_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of each provider below the high risk tier to enter it next year.

    The tier begins at the upper tertile of all scores up to 2015.  Without
    both outcomes in the training years the chance is the share that rose.
    """
    score = F.when(~F.isnan(RISK_SCORE), F.col(RISK_SCORE))
    panel = load_panel(spark, data_dir).withColumn("score", score)
    _, (cut,) = exact_cuts(panel.where(F.col("year").between(2012, 2015)), "score", [(2, 3)])
    rows = with_next_year(panel, "score", "next_score").where(F.col("score") < F.lit(cut))
    rows, _ = materialize(with_features(rows).select(
        "npi", "year", "score", F.lit(cut).cast("double").alias("cut"),
        (F.col("next_score") >= F.lit(cut)).alias("rose"), "features"))
    train = rows.where(F.col("year").isin(*TRAIN_YEARS) & F.col("rose").isNotNull()).withColumn(
        "label", F.col("rose").cast("double"))
    known, rose = train.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    ahead = rows.where(F.col("year").isin(*FORECAST_YEARS))
    chance = F.lit(rose / max(known, 1))
    if 0 < rose < known:
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(train)
        save_model(spark, model, model_base(spark, data_dir, "rising_risk"), {"cut": cut})
        ahead, chance = model.transform(ahead), vector_to_array("probability")[1]
    return ahead.select("npi", "year", "score", "cut", "rose", chance.alias("probability"))
