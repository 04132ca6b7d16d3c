"""Feature encoding with pyspark.ml, with the slot names kept beside the model.

Categorical columns are indexed by falling frequency (ties by text) and
one-hot encoded with the last category dropped; numeric columns follow in
table order with null and NaN read as 0.  The label, its source and the row
keys are never features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from carelens.functions.missing import zero_if_missing

CATEGORICAL = ["entity_code", "provider_type"]
NEVER_FEATURES = {"npi", "year", "avg_hcc_risk_score", "tier", "label"}


class LeakError(ValueError):
    """A label, its source or a row key was passed as a feature."""


def numeric_feature_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns usable as features: never the keys, the score or a label."""
    skip = NEVER_FEATURES | set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in skip]


def check_no_leak(features: Sequence[str], forbidden: Sequence[str] = ()) -> None:
    """Raise LeakError when a label, its source or a row key is among the features."""
    bad = sorted((set(features) & (NEVER_FEATURES | set(forbidden))))
    if bad:
        raise LeakError(f"not allowed as features: {bad}")


def prepare(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Numeric inputs as doubles with null and NaN read as 0."""
    return df.withColumns({c: zero_if_missing(c) for c in numeric})


def encoder_pipeline(categorical: Sequence[str], numeric: Sequence[str],
                     output: str = "features") -> Pipeline:
    """Indexers and one-hot encoders for the categories, then the vector assembler."""
    check_no_leak(list(numeric))
    idx = [f"{c}__idx" for c in categorical]
    vec = [f"{c}__vec" for c in categorical]
    stages = []
    if categorical:
        stages.append(StringIndexer(inputCols=list(categorical), outputCols=idx,
                                    handleInvalid="skip", stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True))
    stages.append(VectorAssembler(inputCols=vec + list(numeric), outputCol=output,
                                  handleInvalid="error"))
    return Pipeline(stages=stages)


def slot_names(model: PipelineModel, categorical: Sequence[str],
               numeric: Sequence[str]) -> list[str]:
    """Names of the vector slots: 'col=category' for one-hot slots, then numerics."""
    names: list[str] = []
    if categorical:
        labels = model.stages[0].labelsArray
        for col, values in zip(categorical, labels):
            names += [f"{col}={v}" for v in values[:-1]]
    return names + list(numeric)


def fit_encoder(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str]):
    """Fit indexers on ``train``; returns (model, slot names).

    A column of n categories has n - 1 slots, so one with a single category has none.
    """
    if categorical:
        counts = train.agg(*(F.count_distinct(c) for c in categorical)).first()
        categorical = [c for c, n in zip(categorical, counts) if n > 1]
    model = encoder_pipeline(categorical, numeric).fit(train)
    return model, slot_names(model, categorical, numeric)


def flatten_slots(encoded: DataFrame, names: Sequence[str], keys: Sequence[str] = ("npi", "year"),
                  features: str = "features") -> DataFrame:
    """One row per (key, slot): slot index, feature name and value (zeros included)."""
    name_array = F.array(*[F.lit(n) for n in names])
    return (encoded.select(*keys, F.posexplode(vector_to_array(features)).alias("slot", "value"))
            .select(*keys, F.col("slot").cast("int").alias("slot"),
                    F.element_at(name_array, F.col("slot") + 1).alias("feature"), "value"))
