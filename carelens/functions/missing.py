"""Missing-value tests: null everywhere, and NaN in floating-point columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def is_missing(name: str, dtype: DataType) -> Column:
    """True where the column is null, or NaN for floating-point columns."""
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def zero_if_missing(c: Column | str) -> Column:
    """A double column with null and NaN read as 0."""
    c = F.col(c) if isinstance(c, str) else c
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d), F.lit(0.0)).otherwise(d)
