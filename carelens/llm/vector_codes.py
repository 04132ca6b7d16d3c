"""Compressing vectors to short codes: per part, the number of the nearest codebook entry.

Vectors are cut into equal parts, each with a codebook of up to 64 entries that
a few rounds of averaging fit to all rows.  The nearest entry is found exactly
by slicing and intersecting.  In every dimension the entries' coordinates are
sorted, and each place in that order carries a bit mask of the entries before
it.  A radius around a point selects a range of places per dimension; the
masks of the ranges, combined by AND, name the only entries that can lie
within the radius.  Points whose nearest candidate lies beyond the radius are
looked up again with a wider one.

Every round sums parts per entry in each task before shuffling, so frequent
vectors are no hot group, and only the codebooks reach the driver.

Results for odd input: rows without a vector, with a null or non-finite
component, or with another number of components than the first row are left
out; a vector that cannot be cut evenly is filled up with zeros; repeated rows
each get their code; fewer rows than entries give smaller codebooks; an empty
table gives no rows; columns named like the added ones are replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.files import extended
from carelens.llm.vectors import is_finite, whole_numbers

PARTS = 16
ENTRIES = 64
ROUNDS = 2


class Slices:
    """One part's entries with the bit masks of their sorted coordinates."""

    def __init__(self, entries: np.ndarray) -> None:
        if len(entries) > 64:
            raise ValueError("a codebook holds at most 64 entries")
        self.entries = entries
        self.sorted = np.sort(entries, axis=0)
        bits = np.uint64(1) << np.argsort(entries, axis=0).astype(np.uint64)
        self.before = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64),
                                      np.bitwise_or.accumulate(bits, axis=0)])
        self.radius = self._usual_gap()

    def _usual_gap(self) -> float:
        """Half of all entries have another one within this distance."""
        apart = ((self.entries[:, None] - self.entries[None]) ** 2).sum(axis=2).astype(np.float64)
        apart[apart == 0] = np.inf
        gaps = np.sqrt(apart.min(axis=1, initial=np.inf))
        return max(1.0, float(np.median(gaps))) if np.isfinite(gaps).all() else 1.0

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Per point, a mask of the entries that differ by at most the radius in every dimension."""
        mask = np.full(len(points), ~np.uint64(0))
        for d in range(points.shape[1]):
            low = np.searchsorted(self.sorted[:, d], points[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], points[:, d] + radius, "right")
            mask &= self.before[high, d] ^ self.before[low, d]
        return mask

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each point's nearest entry, the lower one of ties, and the squared distance."""
        found = np.zeros(len(points), np.int64)
        squared = np.zeros(len(points), np.int64)
        radius = np.full(len(points), self.radius)
        open_ = np.arange(len(points))
        while len(open_):
            masks = self.within(points[open_], radius[open_])
            bits = np.unpackbits(masks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, entry = np.nonzero(bits)
            apart = ((points[open_[row]] - self.entries[entry]) ** 2).sum(axis=1)
            first = np.flatnonzero(np.diff(row, prepend=-1))
            best = np.minimum.reduceat(apart * 64 + entry, first) if len(first) else apart
            some = open_[row[first]]
            found[some], squared[some] = best % 64, best // 64
            sure = squared[some] <= radius[some] ** 2
            radius[open_] *= 2
            radius[some] = np.ceil(np.sqrt(squared[some]))
            open_ = np.setdiff1d(open_, some[sure], assume_unique=True)
        return found, squared


def _parts(column: pa.Array, width: int, parts: int) -> np.ndarray:
    """Vectors of a column by part: an array of parts, rows and components."""
    rows = whole_numbers(column, width)
    rows = np.pad(rows, ((0, 0), (0, -width % parts)))
    return rows.reshape(len(rows), parts, -1).transpose(1, 0, 2)


def _sum_parts(width: int, codebooks: np.ndarray):
    """A mapInArrow function adding up the parts nearest to each entry over a task's rows."""
    parts, size, depth = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [Slices(entries) for entries in codebooks]
        sums = np.zeros((parts, size, depth + 1), np.int64)
        for batch in batches:
            for p, points in enumerate(_parts(batch["embedding"], width, parts)):
                entry = slices[p].nearest(points)[0]
                for d in range(depth):
                    sums[p, :, d] += np.bincount(entry, points[:, d], size).astype(np.int64)
                sums[p, :, depth] += np.bincount(entry, minlength=size)
        part, entry = np.nonzero(sums[:, :, depth])
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), *map(pa.array, sums[part, entry].T)],
            ["part", "entry", *(f"s{d}" for d in range(depth)), "n"])
    return add


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> tuple[int, np.ndarray]:
    """The vectors' width and a codebook per part, fitted to all rows.

    Codebooks start as the parts of the rows with the smallest ``vec_id``.
    Each round moves every entry to the rounded-down mean of its parts.
    """
    usable = vectors.filter(is_finite("embedding")).select("vec_id", "embedding")
    first = usable.orderBy("vec_id", "embedding").limit(1).first()
    width = len(first["embedding"]) if first else 0
    usable = usable.filter(F.size("embedding") == width)
    start = usable.orderBy("vec_id", "embedding").limit(entries).toArrow()["embedding"]
    codebooks = _parts(start.combine_chunks(), width, parts) if width \
        else np.zeros((parts, min(entries, len(start)), 0), np.int64)
    depth = codebooks.shape[2]
    if not depth:
        return width, codebooks
    names = [*(f"s{d}" for d in range(depth)), "n"]
    for _ in range(rounds):
        sums = (usable.select("embedding").mapInArrow(
            _sum_parts(width, codebooks),
            "part long, entry long, " + ", ".join(f"{c} long" for c in names))
            .groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in names)).collect())
        codebooks = codebooks.copy()
        for row in sums:
            codebooks[row["part"], row["entry"]] = [row[c] // row["n"] for c in names[:-1]]
    return width, codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, width: int, codebooks: np.ndarray) -> DataFrame:
    """Usable rows with ``code`` (one byte per part) and ``error`` (squared distances summed)."""
    added = {"code": "binary", "error": "bigint"}
    usable = (vectors.drop(*added)
              .filter(is_finite("embedding") & (F.size("embedding") == width)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [Slices(entries) for entries in codebooks]
        for batch in batches:
            if not batch.num_rows:
                continue
            codes = np.zeros((batch.num_rows, len(codebooks)), np.uint8)
            errors = np.zeros(batch.num_rows, np.int64)
            if width:
                for p, points in enumerate(_parts(batch["embedding"], width, len(codebooks))):
                    codes[:, p], apart = slices[p].nearest(points)
                    errors += apart
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tobytes() for c in codes], "binary"),
                 pa.array(errors)], [*batch.schema.names, *added])

    return usable.mapInArrow(encode, extended(usable.schema, added))
