"""Approximate nearest neighbours within a group, without all-pairs joins.

Points are ordered along several randomly shifted Z-order (Morton) curves.
Points close in space tend to be close on at least one curve, so the rows
within ``window`` positions of a row on any curve are its candidates.  Spark
deals each curve to tasks by ranges; the key breaks ties, so many equal points
are spread over tasks too.  A task computes distances where the rows meet and
passes on the best ``k`` of each row; the best of all curves are kept.

The grid has ``2 * BITS`` bits a coordinate, fine enough to order the dense
part of heavy-tailed data.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 15


def _morton(qs: Sequence[Column]) -> Column:
    """Interleave the low BITS bits of each quantised coordinate into one bigint."""
    d = len(qs)
    code = F.lit(0).cast("bigint")
    for b in range(BITS):
        for i, q in enumerate(qs):
            bit = F.shiftright(q, b).bitwiseAND(F.lit(1)).cast("bigint")
            code = code + F.shiftleft(bit, b * d + i)
    return code


def _best_of_window(rows: pa.Table, first: int, last: int, k: int, window: int) -> pa.RecordBatch:
    """The ``k`` nearest of the rows around each row from ``first`` up to ``last``.

    The columns are the group, the key and the coordinates.
    """
    group, key, *coords = (c.to_numpy() for c in rows.columns)
    point = np.column_stack(coords)
    me = np.arange(first, last)[:, None]
    other = me + np.concatenate([np.arange(-window, 0), np.arange(1, window + 1)])
    inside = (other >= 0) & (other < len(key))
    other = np.where(inside, other, me)
    inside &= group[other] == group[me]
    distance = np.sqrt(((point[other] - point[me]) ** 2).sum(-1))
    distance[~inside] = np.inf
    best = np.lexsort((key[other], distance))[:, :k]
    found = np.take_along_axis(inside, best, 1)
    mine = np.broadcast_to(me, best.shape)[found]
    return pa.RecordBatch.from_arrays(
        [pa.array(group[mine]), pa.array(key[mine]),
         pa.array(np.take_along_axis(distance, best, 1)[found]),
         pa.array(key[np.take_along_axis(other, best, 1)[found]])],
        [*rows.column_names[:2], "distance", "neighbor"])


def _search_curve(k: int, window: int):
    """Search sorted rows batch by batch; memory holds a batch and the rows around it."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, done = None, 0
        for batch in batches:
            new = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rows, new]) if rows is not None else new
            ready = rows.num_rows - window
            if ready > done:
                yield _best_of_window(rows, done, ready, k, window)
                start = max(0, ready - window)
                rows, done = rows.slice(start), ready - start
        if rows is not None and rows.num_rows > done:
            yield _best_of_window(rows, done, rows.num_rows, k, window)
    return search


def approximate_neighbors(df: DataFrame, group: str, key: str, coords: Sequence[str],
                          k: int = 5, curves: int = 4, window: int = 32,
                          seed: int = 7) -> DataFrame:
    """(group, key, rank, neighbor_key, distance) for up to ``k`` neighbours per row.

    ``coords`` are up to four columns, already scaled and without nulls;
    distances are Euclidean over them.  Group and key are numbers without nulls.
    """
    rng = random.Random(seed)
    ends = df.agg(*(F.min(c).alias(f"lo_{c}") for c in coords),
                  *(F.max(c).alias(f"hi_{c}") for c in coords)).first()
    span = max((ends[f"hi_{c}"] or 0.0) - (ends[f"lo_{c}"] or 0.0) for c in coords) or 1.0
    cells = 2 ** (2 * BITS)
    types = {f.name: f.dataType.simpleString() for f in df.schema}
    found = None
    for _ in range(curves):
        qs = [F.least(F.floor((F.col(c) - F.lit(ends[f"lo_{c}"] or 0.0)
                               + F.lit(rng.random() * span)) / F.lit(2 * span) * F.lit(cells)),
                      F.lit(cells - 1)).cast("bigint") for c in coords]
        order = [group, "high", "low", key]
        best = (df.select(group, key, *(F.col(c).cast("double").alias(c) for c in coords),
                          _morton([F.shiftright(q, BITS) for q in qs]).alias("high"),
                          _morton(qs).alias("low"))
                .repartitionByRange(*order).sortWithinPartitions(*order)
                .drop("high", "low")
                .mapInArrow(_search_curve(k, window),
                            f"{group} {types[group]}, {key} {types[key]}, distance double, "
                            f"neighbor {types[key]}"))
        found = best if found is None else found.unionByName(best)
    # At most curves * k candidates per row meet here.
    return (found.groupBy(group, key)
            .agg(F.slice(F.array_sort(F.collect_set(F.struct("distance", "neighbor"))), 1, k)
                 .alias("near"))
            .select(group, key, F.posexplode("near").alias("at", "near"))
            .select(group, key, (F.col("at") + 1).cast("int").alias("rank"),
                    F.col("near.neighbor").alias(f"neighbor_{key}"),
                    F.col("near.distance").alias("distance")))
