"""Small statistical aggregates with explicit null rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: str, y: str) -> Column:
    """Pearson correlation; null with fewer than two rows or zero variance.

    Built from population covariance and variances with a guarded division,
    because ``corr`` raises on a zero variance under ANSI arithmetic.
    """
    vx, vy = F.var_pop(x), F.var_pop(y)
    ok = (F.count(F.lit(1)) >= 2) & (vx > 0) & (vy > 0)
    return F.when(ok, F.try_divide(F.covar_pop(x, y), F.sqrt(vx * vy)))
