"""Repeatable sampling and provider-keyed train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.hashing import keyed_fraction


def keyed_sample(df: DataFrame, keys: list[str], fraction: float = 0.1,
                 seed: int = 42) -> DataFrame:
    """Bernoulli sample: rows whose keyed draw h is below ``fraction`` (adds column h)."""
    return (df.withColumn("h", keyed_fraction(seed, *keys))
            .where(F.col("h") < F.lit(fraction)))


def keyed_split(df: DataFrame, key: str = "npi", weight: float = 0.8,
                seed: int = 1234) -> DataFrame:
    """Adds split = 'train' or 'test' from a draw on ``key`` alone.

    All rows sharing the key fall on the same side, so a provider's years
    never straddle training and test data.
    """
    h = keyed_fraction(seed, key)
    return df.withColumn("split", F.when(h < F.lit(weight), F.lit("train")).otherwise(F.lit("test")))
