"""Keyed pseudo-random numbers that do not depend on partitioning.

``sample`` and ``randomSplit`` change with the number and order of input
partitions.  Hashing the row's key with a seed gives the same draw on any
cluster size and in any engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2 ** 32)


def keyed_fraction(seed: int | str, *keys: Column | str) -> Column:
    """Uniform draw in [0, 1): first 8 hex digits of md5('seed:k1:k2...') / 2^32."""
    parts = [F.lit(str(seed))] + [(F.col(k) if isinstance(k, str) else k).cast("string")
                                  for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_TWO_32)
