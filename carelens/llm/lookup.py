"""Tables from words to numbers that workers memory-map instead of loading.

Words are stored as sorted 64-bit hashes in files of bounded size, so a table
may grow with the corpus while a worker's own memory does not.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.files import map_array, new_folder, save_array, written

FILE_WORDS = 1 << 21
_SEED = 42  # Spark's xxhash64 starts from this seed.


@dataclass(frozen=True)
class Lookup:
    """Where a table's files lie and which of them hold any word."""
    folder: str
    parts: int
    filled: frozenset[int]

    def find(self, words: Sequence[str]) -> np.ndarray:
        """The number of each word, NaN for unknown ones."""
        hashes = np.array([xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass"), _SEED)
                           for w in words], np.uint64).view(np.int64)
        out = np.full(len(hashes), np.nan)
        part = hashes % self.parts
        for k in np.unique(part).tolist():
            if k in self.filled:
                keys, values = _mapped(f"{self.folder}/{k}")
                mine = np.flatnonzero(part == k)
                at = np.minimum(np.searchsorted(keys, hashes[mine]), len(keys) - 1)
                out[mine] = np.where(keys[at] == hashes[mine], values[at], np.nan)
        return out


@lru_cache(maxsize=4096)
def _mapped(path: str) -> tuple[np.ndarray, np.ndarray]:
    return map_array(f"{path}-keys", np.int64), map_array(f"{path}-values", np.float64)


def save_lookup(table: DataFrame, name: str) -> Lookup:
    """Store the columns ``word`` (each once) and ``value``, a whole or decimal number."""
    spark = table.sparkSession
    table = written(table.select(F.xxhash64("word").alias("hash"),
                                 F.col("value").cast("double")), name)
    parts = 1 + table.count() // FILE_WORDS
    folder = new_folder(spark, name)

    def save(group: pa.Table) -> pa.Table:
        keys = group["hash"].to_numpy()
        order = np.argsort(keys)
        part = int(keys[0] % parts)
        save_array(f"{folder}/{part}-keys", keys[order])
        save_array(f"{folder}/{part}-values", group["value"].to_numpy()[order])
        return pa.table({"part": pa.array([part], "int32")})

    filled = (table.withColumn("part", F.pmod("hash", F.lit(parts)).cast("int")).groupBy("part")
              .applyInArrow(save, "part int").collect())
    return Lookup(folder, parts, frozenset(r["part"] for r in filled))
