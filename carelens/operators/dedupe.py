"""Re-sent copies and versioned deliveries.

Both are keyed operations: one shuffle on the key, with no group larger than
the number of versions of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per set of identical rows.

    Planned as a hash aggregation keyed on every column, partial per task, so
    copies collapse before the shuffle and nothing is sorted.
    Spark's grouping treats NaN as equal to NaN, as copies require.
    """
    return df.distinct()


def latest_per_key(df: DataFrame, key: Sequence[str],
                   newest_first: Sequence[str]) -> DataFrame:
    """Keep the newest row of each key.

    ``newest_first`` lists the ordering columns; the row with the greatest
    values wins.  A ``row_number() = 1`` filter lets Spark insert a partial
    group limit before the shuffle, so copies and superseded versions are
    discarded map-side.
    """
    order = [F.col(c).desc_nulls_last() for c in newest_first]
    w = Window.partitionBy(*key).orderBy(*order)
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))
