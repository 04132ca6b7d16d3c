"""The provider-year panel, built once per input and shared by the jobs.

Building the panel means a window over every provider delivery, the largest
input.  The panel job writes it, partitioned by year, together with a
signature: the size and modification time of every input file plus a
fingerprint of the code that defines the panel.  Panels live in a folder
named by a digest of their signature, so other jobs find a panel built from
the current inputs and code, or build one; a changed delivery or a changed
rule is never served stale, and no earlier panel is replaced.
"""

from __future__ import annotations

import hashlib
import inspect
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelens.functions import keys as key_rules
from carelens.operators import dedupe, enrich, joins, provider
from carelens.session import workspace
from carelens.sources import schemas
from carelens.sources.files import list_files
from carelens.sources.tables import read_table, table_path
from carelens.store import latest_run, read_table_back, write_run

PANEL_INPUTS = ["provider_years", "zip_income"]
_RULES = [key_rules, provider, enrich, dedupe, joins, schemas]


def panel_schema() -> StructType:
    """Declared schema of the written panel."""
    types = dict(schemas.PROVIDER_FIELDS)
    fields = [(n, "double" if n == "avg_income" else types.get(n, "string"))
              for n in provider.panel_columns()]
    fields = [(n, "string" if n == "zip5" else t) for n, t in fields]
    return schemas.struct(fields)


def _code_fingerprint() -> str:
    digest = hashlib.sha1()
    for module in _RULES:
        digest.update(inspect.getsource(module).encode())
    return digest.hexdigest()


def input_signature(spark: SparkSession, data_dir: str) -> str:
    """Inputs and code in a few numbers: per input, its file count, bytes and a
    hash of every (path, size, modification time), combined in Spark so the
    file list never reaches the driver."""
    parts = []
    for name in PANEL_INPUTS:
        r = (list_files(spark, table_path(data_dir, name))
             .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
                  F.bit_xor(F.xxhash64("path", "length", "modified")).alias("hash"))
             .first())
        parts.append([name, r["files"], r["bytes"], r["hash"]])
    return json.dumps({"inputs": parts, "code": _code_fingerprint()})


def panel_base(spark: SparkSession, data_dir: str, signature: str) -> str:
    """Folder of the panels built from inputs and code with this signature."""
    digest = hashlib.sha1(signature.encode()).hexdigest()[:16]
    return workspace(spark, data_dir, "provider_panel", digest)


def build_panel(spark: SparkSession, data_dir: str, observe: dict | None = None) -> DataFrame:
    """The panel computed from the raw tables (a plan; nothing is written)."""
    return provider.provider_panel(read_table(spark, data_dir, "provider_years"),
                                   read_table(spark, data_dir, "zip_income"), observe)


def write_panel(spark: SparkSession, data_dir: str, observe: dict | None = None) -> DataFrame:
    """Build the panel, write it by year as a new run, and return the written table."""
    signature = input_signature(spark, data_dir)
    path = write_run(build_panel(spark, data_dir, observe), panel_base(spark, data_dir, signature),
                     ["year"], note=signature)
    return read_table_back(spark, path, panel_schema())


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written panel for the current inputs and code; built and written if there is none."""
    run = latest_run(spark, panel_base(spark, data_dir, input_signature(spark, data_dir)))
    if run is not None:
        return read_table_back(spark, run, panel_schema())
    return write_panel(spark, data_dir)
