"""Embedding columns as matrices of whole numbers.

Whole numbers make scores and distances exact, so results do not depend on how
rows are dealt to tasks.  A component x becomes floor(SCALE * x); those beyond
``LARGEST`` count as that, which keeps all sums within 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256
LARGEST = 1 << 23


def is_finite(column: str) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    return F.col(column).isNotNull() & F.forall(column, finite)


def whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a column, all finite and of one width, one per row of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST)
    return scaled.astype(np.int64).reshape(-1, width)
