"""Mining hard negatives: rows of other labels that score close to an anchor's positives.

A score is the inner product of two vectors.  Anchors that point in similar
directions form clusters.  By the angle between a candidate and the cluster's
centre, and the widest angle of any member, no member can score higher with
that candidate than a bound.  Each cluster sorts the candidates by this bound
once; all members walk the same list, many rows at a time, and each stops where
the bound certifies that nothing further can enter its result.  The search is
exact.

Candidates are written once, in blocks, to the shared working folder.  A task
takes a piece of one cluster and a span of blocks, so it holds neither all
anchors nor all candidates, whatever share of the rows one vector has.  Only
each anchor's best rows per span are shuffled.

Results for odd input: rows without a label or vector, with a null or
non-finite component, or with another number of components than the row of
the smallest ``vec_id`` take no part; rows with one ``vec_id`` count once (the
smallest label, then vector); an anchor without positives, and a positive
without rows in its range, give no rows; an empty table gives none; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.files import open_path, written
from carelens.llm.vectors import is_finite, whole_numbers

POSITIVES = 5
NEGATIVES = 10
# A negative's score as a percentage of the positive's.
LEAST, MOST = 30, 90

BLOCK_ROWS = 1 << 16
SPAN_BLOCKS = 64
MEMBERS = 256
# Anchors from which the clusters' directions are fitted, and the most directions.
SAMPLE = 20_000
DIRECTIONS = 128

_FOUND = np.dtype([("slot", "<i8"), ("id", "<i8"), ("score", "<f8")])


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; a zero vector stays zero."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def fit_directions(sample: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """Up to ``count`` directions that rows of the sample cluster around."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    rows = _unit(sample.astype(np.float64))
    centres = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, _unit(sums), centres)
    return centres


class Cluster:
    """Anchors with similar directions and, per anchor, ranges of scores to fill.

    ``low`` and ``high`` have a row per anchor and a column per range; the best
    ``take`` rows of each range are kept, from the same label or from others.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
                 low: np.ndarray, high: np.ndarray, take: int, same_label: bool) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors.astype(np.float64)
        self.high, self.take, self.same_label = high, take, same_label
        # Below its floor a score cannot enter a range any more.
        self.floor = np.where(low <= high, low, np.inf)
        self.length = np.linalg.norm(self.vectors, axis=1)
        units = _unit(self.vectors)
        self.centre = _unit(units.mean(axis=0, keepdims=True))[0]
        self.widest = float(np.arccos(np.clip(units @ self.centre, -1, 1)).max())
        self.found = np.zeros(0, _FOUND)

    def bounds(self, vectors: np.ndarray) -> np.ndarray:
        """The most that each vector can score with a member of length one."""
        length = np.linalg.norm(vectors, axis=1)
        angle = np.arccos(np.clip(vectors @ self.centre / np.maximum(length, 1e-30), -1, 1))
        # The small addition covers rounding.
        return length * (np.cos(np.maximum(angle - self.widest, 0)) + 1e-6)

    def walk(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Take the best of a block into the ranges."""
        bounds = self.bounds(vectors)
        order = np.argsort(-bounds, kind="stable")
        at, width = 0, 64
        while at < len(order):
            active = np.flatnonzero(self.length * bounds[order[at]] >= self.floor.min(axis=1))
            if not len(active):
                return
            some = order[at:at + width]
            scores = self.vectors[active] @ vectors[some].T
            fits = ((self.labels[active, None] == labels[some]) == self.same_label) \
                & (self.ids[active, None] != ids[some])
            hits = []
            for j in range(self.floor.shape[1]):
                row, column = np.nonzero(fits & (scores >= self.floor[active, j, None])
                                         & (scores <= self.high[active, j, None]))
                hit = np.empty(len(row), _FOUND)
                hit["slot"] = active[row] * self.floor.shape[1] + j
                hit["id"], hit["score"] = ids[some[column]], scores[row, column]
                hits.append(hit)
            self._keep(np.concatenate([self.found, *hits]))
            at, width = at + width, min(2 * width, 4096)

    def _keep(self, found: np.ndarray) -> None:
        """Keep the best of each range, ties by smaller id, and raise the floors of full ones."""
        found = found[np.lexsort((found["id"], -found["score"], found["slot"]))]
        first = np.searchsorted(found["slot"], found["slot"])
        rank = np.arange(len(found)) - first
        self.found = found[rank < self.take]
        last = found[rank == self.take - 1]
        self.floor.reshape(-1)[last["slot"]] = last["score"]


def _blocks(files: list[str], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of one file after the other."""
    for file in files:
        store, path = open_path(file)
        table = pq.read_table(path, filesystem=store, columns=["vec_id", "label", "vector"],
                              partitioning=None)
        vectors = table["vector"].combine_chunks().flatten().to_numpy()
        yield (table["vec_id"].to_numpy(), table["label"].to_numpy(),
               vectors.astype(np.float64).reshape(-1, width))


def _search(anchors: DataFrame, files: list[str], width: int, take: int, same_label: bool,
            ) -> DataFrame:
    """The best rows per anchor and range: ``anchor_id``, ``slot``, ``rank``, ``id``, ``score``.

    ``anchors`` holds its ranges in the columns ``low`` and ``high``.
    """
    spans = [files[i:i + SPAN_BLOCKS] for i in range(0, len(files), SPAN_BLOCKS)]

    def search(table: pa.Table) -> pa.Table:
        ranges = [np.array(table[c].to_pylist(), np.float64) for c in ("low", "high")]
        ids = table["vec_id"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        cluster = Cluster(ids, table["label"].to_numpy(), vectors, *ranges, take, same_label)
        for block in _blocks(spans[table["span"][0].as_py()], width):
            cluster.walk(*block)
        anchor, slot = np.divmod(cluster.found["slot"], ranges[0].shape[1])
        return pa.table({"anchor_id": ids[anchor], "slot": slot, "id": cluster.found["id"],
                         "score": cluster.found["score"].astype(np.int64)})

    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return (anchors.withColumn("span", F.explode(F.sequence(F.lit(0), F.lit(len(spans) - 1))))
            .groupBy("cluster", "piece", "span")
            .applyInArrow(search, "anchor_id long, slot long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= take))


def _clustered(anchors: DataFrame, width: int) -> DataFrame:
    """Anchors with the cluster they point to and a piece of it small enough for one task."""
    count = anchors.count()
    sample = anchors.select("vector").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()
    rows = sample["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    centres = fit_directions(rows, min(DIRECTIONS, 1 + 4 * count // MEMBERS))
    share = np.bincount(np.argmax(_unit(rows.astype(np.float64)) @ centres.T, axis=1),
                        minlength=len(centres)) / max(len(rows), 1)
    pieces = np.ceil(np.maximum(share * count, 1) / MEMBERS).astype(np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, width)
            nearest = np.argmax(vectors @ centres.T, axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nearest), pa.array(pieces[nearest])],
                [*batch.schema.names, "cluster", "pieces"])

    return (anchors.mapInArrow(assign, "vec_id long, label long, vector array<int>, "
                                       "cluster long, pieces long")
            .withColumn("piece", F.pmod(F.xxhash64("vec_id"), "pieces")))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST,
                        ) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives in a range of scores.

    ``vectors`` has ``vec_id``, a whole-number ``label`` and ``embedding``.
    Positives are an anchor's highest-scoring other rows of its label.
    Negatives have another label and score between ``least`` and ``most``
    percent of the positive.  Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    usable = vectors.filter(is_finite("embedding") & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding",
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    about = usable.agg(F.count("*").alias("rows"),
                       F.min_by(F.size("embedding"), "vec_id").alias("width")).first()
    width = about["width"] or 0

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = whole_numbers(batch["embedding"], width).astype(np.int32)
            offsets = np.arange(0, whole.size + 1, width, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], batch["is_anchor"],
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(whole.ravel()))],
                ["vec_id", "label", "is_anchor", "vector"])

    if not width:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, "
                                         "negative_id long, positive_score long, "
                                         "negative_score long")
    # All copies of a row meet in one task, which keeps the smallest.
    rows = written(
        usable.filter(F.size("embedding") == width)
        .mapInArrow(scale, "vec_id long, label long, is_anchor boolean, vector array<int>")
        .repartition(-(-about["rows"] // BLOCK_ROWS), "vec_id")
        .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
        .select("vec_id", "row.*"), "candidates")
    files = sorted(rows.inputFiles())
    anchors = written(_clustered(
        rows.filter("is_anchor").select("vec_id", "label", "vector"), width), "anchors")

    everything = [F.array(F.lit(x)).alias(c) for c, x in (("low", float("-inf")),
                                                         ("high", float("inf")))]
    best = written(_search(anchors.select("*", *everything), files, width, positives, True)
                   .select("anchor_id", F.col("id").alias("positive_id"),
                           F.col("score").alias("positive_score"), "rank"), "positives")

    # One range per positive; an anchor with fewer positives has empty ones.
    scores = F.array(*(F.max(F.when(F.col("rank") == r, F.col("positive_score")))
                       for r in range(1, positives + 1)))
    limit = lambda way, percent, missing: F.transform("scores", lambda s: F.coalesce(
        way(s * percent / F.lit(100)).cast("double"), F.lit(missing)))
    ranges = best.groupBy("anchor_id").agg(scores.alias("scores")).select(
        F.col("anchor_id").alias("vec_id"), limit(F.ceil, least, float("inf")).alias("low"),
        limit(F.floor, most, float("-inf")).alias("high"))
    found = _search(anchors.join(ranges, "vec_id"), files, width, negatives, False)
    return (found.withColumnRenamed("rank", "place")
            .join(best.withColumn("slot", F.col("rank") - 1), ["anchor_id", "slot"])
            .select("anchor_id", "positive_id", F.col("place").alias("rank"),
                    F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
