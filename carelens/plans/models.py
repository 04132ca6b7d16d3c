"""Where fitted models live: each save is a new run holding the model and its info.

A run folder holds ``model/`` (the Spark ML model) and ``info/`` (JSON such as
slot names and tier cuts); the run is marked complete after both are written.
Loading takes the newest complete run; nothing saved earlier is replaced.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from carelens.plans.panel_store import input_signature
from carelens.session import workspace
from carelens.store import latest_run, mark_done, new_run, write_text

# Version of the layout of saved models; bumped whenever what is stored under
# a model name changes, so models saved in an older layout are never loaded.
MODEL_LAYOUT = 3


def model_base(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder holding the saved runs of one named model, fitted on the inputs as they are now.

    The folder's name carries the signature of the panel's inputs, so after a new
    delivery no model of earlier data is found.
    """
    signature = hashlib.sha1(input_signature(spark, data_dir).encode()).hexdigest()[:16]
    return workspace(spark, data_dir, "models", f"layout{MODEL_LAYOUT}", signature, name)


def save_model(spark: SparkSession, model, base: str, info: dict | None = None) -> str:
    """Save ``model`` and ``info`` as a new run below ``base``; returns the run folder."""
    run = new_run(base)
    model.write().save(f"{run}/model")
    write_text(spark, f"{run}/info", json.dumps(info or {}))
    mark_done(spark, run)
    return run


def load_latest(spark: SparkSession, loader: Callable, base: str):
    """(model, info) of the newest complete run below ``base``, or None if there is none."""
    run = latest_run(spark, base)
    if run is None:
        return None
    info = json.loads(spark.read.text(f"{run}/info").first()[0])
    return loader(f"{run}/model"), info
