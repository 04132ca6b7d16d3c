"""Feature table, keyed sample and provider split over the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import profile as prof
from carelens.operators.features import (CATEGORICAL, fit_encoder, flatten_slots,
                                         numeric_feature_columns, prepare)
from carelens.operators.sampling import keyed_sample as sample_rows, keyed_split
from carelens.plans.models import model_base, save_model
from carelens.plans.profile_jobs import panel_for_passes
from carelens.plans.panel_store import load_panel
from carelens.plans.sqlparts import WITH_PANEL
from carelens.session import workspace
from carelens.store import widen_and_read


def encode_provider_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the panel into feature slots, one row per (npi, year, slot).

    Sparse columns are dropped; entity_code and provider_type are one-hot
    encoded (frequency order, last category dropped), then the remaining
    numeric columns follow with gaps read as 0.  The encoders are saved with
    their slot names, and the flat table is written partitioned by year.
    """
    panel = panel_for_passes(spark, data_dir)
    kept = panel.drop(*prof.sparse_column_names(panel)).where(
        F.col("entity_code").isNotNull() & F.col("provider_type").isNotNull())
    numeric = numeric_feature_columns(kept)
    rows = prepare(kept, numeric)
    encoder, slots = fit_encoder(rows, CATEGORICAL, numeric)
    save_model(spark, encoder, model_base(spark, data_dir, "panel_encoder"),
               {"slots": slots, "numeric": numeric})
    return widen_and_read(rows, lambda part: flatten_slots(encoder.transform(part), slots),
                          workspace(spark, data_dir, "provider_features"))


def keyed_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                 seed: int = 42) -> DataFrame:
    """A repeatable 10% sample of panel rows, the same on any partitioning."""
    return sample_rows(load_panel(spark, data_dir), ["npi", "year"], fraction, seed).select(
        "npi", "year", "h")


_HASH = "CAST(('0x' || substr(md5({text}), 1, 8)) AS UBIGINT) / 4294967296.0"

KEYED_SAMPLE_SQL = WITH_PANEL + f"""
SELECT npi, year, h FROM (SELECT npi, year, {_HASH.format(text="'42:' || npi || ':' || year")} AS h
                          FROM panel) WHERE h < 0.1"""


def provider_split(spark: SparkSession, data_dir: str, weight: float = 0.8,
                   seed: int = 1234) -> DataFrame:
    """Train/test side of each panel row, drawn per provider (80/20)."""
    return keyed_split(load_panel(spark, data_dir), "npi", weight, seed).select(
        "npi", "year", "split")


PROVIDER_SPLIT_SQL = WITH_PANEL + f"""
SELECT npi, year, CASE WHEN {_HASH.format(text="'1234:' || npi")} < 0.8 THEN 'train' ELSE 'test' END
       AS split FROM panel"""
