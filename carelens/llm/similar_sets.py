"""Exact joining of texts whose word shingles overlap, by a size-aware heavy-light method.

A text's set is its distinct runs of five words; two sets are linked when their
Jaccard similarity reaches the threshold.  Shingles have one global order,
rarest first by a fixed-size frequency sketch, in which linked sets must share
one of their first shingles.

* Small (light) sets are keyed by every pair of shingles from such a prefix:
  more keys, but hardly any chance matches.
* Large (heavy) sets are keyed by single shingles, whose lists are scanned.

The boundary is where the keys of the pairs would cost more than scanning
the lists, worked out from the number and length of both.

Most sets that share a key do so by chance.  Their sizes, and how many shingles
each has left from the shared one on, bound the overlap they can reach; sets
without a possible partner on a key are dropped there, before any text moves.
The others are not paired with each other.  The most typical set of a key
leads, all others are sent to it, and each leader's group is checked with
inverted lists: against the leader first, then only those not linked to
it against the rest.  Groups beyond ``GROUP_SHINGLES`` are checked in blocks,
so no task holds an unbounded group.  Equal sets count once throughout.

Results for odd input: a null text or one without words has an empty set and
links with nothing; repeated ids link with each other; an empty table gives no
rows; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.files import map_array, new_folder, save_array, written
from carelens.llm.text import mix, pieces, shingles, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80
GROUP_SHINGLES = 2_000_000

# Keys are dealt into shards by how many shingles all sets have.
SHARD_SHINGLES = 1_000_000

SKETCH = 1 << 22
SLICE = 1 << 16

# Longest text considered for pair keys, and the cost of a list entry against that of a key.
LIGHT_BYTES = 1500
LIST_COST = 1.0

_OWNER = np.dtype([("set", "<i8"), ("typical", "<u4"), ("size", "<u4")])


def prefix_length(size: int, keys: int = 1, percent: int = PERCENT) -> int:
    """Length of the prefix in which linked sets share at least ``keys`` shingles."""
    return size + (-size * percent // 100) + keys


def linked(overlap: np.ndarray, a: int, b: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Whether sets of sizes a and b with this overlap reach the threshold, in whole numbers."""
    return 100 * overlap >= percent * (a + b - overlap)


def _sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted shingle hashes of each text."""
    for i, _, data, starts in pieces(column):
        for k, found in enumerate(shingles(*word_hashes(data, starts), SHINGLE_WORDS)):
            yield i + k, found


def signature(found: np.ndarray) -> int:
    """A number that only equal sets share."""
    return int(mix(found).sum(dtype=np.uint64).view(np.int64))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and signature of every set, then this task's shingle counts as slices."""
    counts = np.zeros(SKETCH, np.uint32)
    names = ["doc_id", "n_shingles", "signature", "slice", "counts"]
    for batch in batches:
        sizes, signatures, waiting = [], [], []
        for _, found in _sets(batch["text"]):
            sizes.append(len(found))
            signatures.append(signature(found) if len(found) else None)
            waiting.append(found)
            if len(waiting) > 500:
                _add(counts, waiting)
        _add(counts, waiting)
        n = len(sizes)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, "int64"), pa.array(signatures, "int64"),
             pa.nulls(n, "int32"), pa.nulls(n, "binary")], names)
    for k in range(SKETCH // SLICE):
        part = np.minimum(counts[k * SLICE:(k + 1) * SLICE], 65535).astype("<u2")
        if part.any():
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, "int64"), pa.nulls(1, "int64"), pa.nulls(1, "int64"),
                 pa.array([k], "int32"), pa.array([part.tobytes()], "binary")], names)


def _add(counts: np.ndarray, waiting: list[np.ndarray]) -> None:
    if waiting:
        np.add.at(counts, np.concatenate(waiting) & np.uint64(SKETCH - 1), 1)
        waiting.clear()


def _save_sketch(slices: DataFrame, folder: str) -> None:
    """Add up the tasks' counts, slice by slice, and store them as levels from 0 to 255."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, number = np.zeros(SLICE, np.int64), None
        for batch in batches:
            for part in batch["counts"]:
                total += np.frombuffer(part.as_py(), "<u2")
            number = batch["slice"][0].as_py()
        save_array(f"{folder}/counts-{number}", total)
        yield pa.RecordBatch.from_arrays([pa.array([number], "int32")], ["slice"])

    slices.groupBy("slice").applyInArrow(add, "slice int").count()


def _counts(folder: str, slices: tuple[int, ...]) -> np.ndarray:
    """The stored counts of all counters."""
    counts = np.zeros(SKETCH, np.int64)
    for k in slices:
        counts[k * SLICE:(k + 1) * SLICE] = map_array(f"{folder}/counts-{k}", np.int64)
    return counts


@lru_cache(maxsize=1)
def _levels(folder: str, slices: tuple[int, ...]) -> np.ndarray:
    """The rank of every counter as one byte, small enough for a worker to keep."""
    counts = _counts(folder, slices)
    return (np.log2(1 + counts) * (255 / np.log2(2 + counts.max()))).astype(np.uint8)


def _in_order(found: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, int]:
    """The set rarest first, and how common its shingles are on the whole (in thousandths)."""
    level = levels[found & np.uint64(SKETCH - 1)]
    order = np.argsort((level.astype(np.uint64) << np.uint64(56)) | (found >> np.uint64(8)))
    return found[order], int(1000 * level.mean())


def _pair_keys(prefix: np.ndarray) -> np.ndarray:
    """One key for every two shingles of a prefix."""
    i, j = np.triu_indices(len(prefix), 1)
    return mix(prefix[i] * np.uint64(0x9FB21C651E98DF25) + prefix[j])


def set_keys(ordered: np.ndarray, boundary: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set in global order: pairs if light, single shingles if heavy.

    With each single shingle comes its place in the order, with pairs 0; places
    beyond 65,535 count as that.

    Light sets that a heavy one could still be linked to have both.  Sets of
    up to three shingles are only linked to equal ones and have none.
    """
    n = len(ordered)
    keys, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    if 4 <= n <= boundary:
        keys.append(_pair_keys(ordered[:prefix_length(n, 2)]))
        places.append(np.zeros(len(keys[-1]), np.int64))
    if n >= 4 and 100 * n > PERCENT * boundary:
        keys.append(ordered[:prefix_length(n)])
        places.append(np.minimum(np.arange(len(keys[-1])), 65535))
    return np.concatenate(keys), np.concatenate(places).astype("<u2")


def choose_boundary(costs: list[tuple[int, float, float]]) -> int:
    """The set size up to which pair keys are worth it, from (size, pair cost, list cost)."""
    best, boundary, saved = 0.0, 0, 0.0
    for size, pairs, lists in sorted(costs):
        saved += lists - pairs
        if saved > best:
            best, boundary = saved, size
    return boundary


def _boundary(docs: DataFrame, sketch: tuple[str, tuple[int, ...]]) -> int:
    """Weigh keys against lists over all short texts."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, counts = _levels(*sketch), _counts(*sketch)
        # What a counter holds beyond its share of chance matches.
        above = np.maximum(counts - counts.mean(), 0)
        for batch in batches:
            rows = []
            for _, found in _sets(batch["text"]):
                if (n := len(found)) >= 4:
                    first = _in_order(found, levels)[0][:prefix_length(n)]
                    lists = float(above[first & np.uint64(SKETCH - 1)].sum())
                    rows.append((n, len(first) * (len(first) + 1) / 2,
                                 len(first) + LIST_COST * lists))
            if rows:
                size, pairs, lists = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(size, "int64"), pa.array(pairs, "float64"),
                     pa.array(lists, "float64")], ["size", "pairs", "lists"])

    short = docs.filter(F.octet_length("text") <= LIGHT_BYTES).select("text")
    return choose_boundary([tuple(r) for r in short.mapInArrow(
        weigh, "size long, pairs double, lists double")
        .groupBy("size").agg(F.sum("pairs"), F.sum("lists")).collect()])


def _key_rows(parts: int, sketch: tuple[str, tuple[int, ...]], boundary: int):
    """A mapInArrow function dealing the keys of every distinct set of a task into shards."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = _levels(*sketch)
        known: set[int] = set()
        for batch in batches:
            owners, keys = [], []
            for _, found in _sets(batch["text"]):
                if len(found) < 4 or (mark := signature(found)) in known:
                    continue
                known.add(mark)
                ordered, typical = _in_order(found, levels)
                owners.append((mark, typical, len(found)))
                keys.append(set_keys(ordered, boundary))
            if owners:
                yield from _dealt_keys(np.array(owners, _OWNER), keys, parts)
    return deal


def _dealt_keys(owners: np.ndarray, keys: list[tuple[np.ndarray, np.ndarray]], parts: int,
                ) -> Iterator[pa.RecordBatch]:
    """Keys by shard, each shard with the owners that have any there and how many."""
    key, place = (np.concatenate(c) for c in zip(*keys))
    owner = np.repeat(np.arange(len(owners)), [len(k) for k, _ in keys])
    shard = (key >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(parts + 1)).tolist()
    rows = []
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            some, counts = np.unique(owner[order[a:b]], return_counts=True)
            rows.append((k, key[order[a:b]].tobytes(), place[order[a:b]].tobytes(),
                         owners[some].tobytes(), counts.astype("<u4").tobytes()))
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, "binary" if i else "int32") for i, c in enumerate(zip(*rows))],
            ["shard", "keys", "places", "owners", "counts"])


def _several(keys: np.ndarray) -> np.ndarray:
    """Where sorted keys have an equal neighbour."""
    same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
    return np.flatnonzero(same[1:] | same[:-1])


def partner_sizes(size: np.ndarray, place: np.ndarray, percent: int = PERCENT,
                  ) -> tuple[np.ndarray, np.ndarray]:
    """The sizes that a set's partners can have if this is the first shingle in common.

    The overlap is then at most what the set has left from there on.
    """
    least = -(-size * percent // 100)
    most = np.minimum(size * 100 // percent, (size - place) * (100 + percent) // percent - size)
    return least, most


def _with_partners(keys: np.ndarray, owners: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which rows of sorted keys may have a partner on their key, judged by size and place."""
    size = owners["size"].astype(np.int64)
    least, most = partner_sizes(size, places.astype(np.int64))
    group = np.cumsum(np.concatenate([[False], keys[1:] != keys[:-1]])[:len(keys)]) << 32
    sizes = np.sort(group + size)
    partners = np.searchsorted(sizes, group + np.maximum(most, 0), "right") \
        - np.searchsorted(sizes, group + least, "left")
    return partners - ((least <= size) & (size <= most)) > 0


def _lead(table: pa.Table) -> pa.Table:
    """For every key with several sets: each set with the most typical one as its leader."""
    keys, places = (np.concatenate([np.frombuffer(v.as_py(), kind) for v in table[name]])
                    for name, kind in (("keys", np.uint64), ("places", "<u2")))
    owners = np.concatenate([np.repeat(np.frombuffer(o.as_py(), _OWNER),
                                       np.frombuffer(n.as_py(), "<u4"))
                             for o, n in zip(table["owners"], table["counts"])])
    order = np.argsort(keys, kind="stable")
    order = order[_several(keys[order])]
    order = order[_with_partners(keys[order], owners[order], places[order])]
    order = order[_several(keys[order])]
    keys, owners = keys[order], owners[order]
    order = np.lexsort((owners["set"], -owners["typical"].astype(np.int64), keys))
    keys, members = keys[order], owners["set"][order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    leaders = np.repeat(members[first], np.diff(np.append(first, len(keys))))
    return pa.table({"leader": leaders, "member": members})


def link_group(sets: list[np.ndarray], leader: int) -> np.ndarray:
    """A label per set, equal for sets that links connect, scanning inverted lists.

    Sets linked to the leader need no comparison with each other.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    lists = owner[np.argsort(shingle, kind="stable")]
    ends = np.cumsum(np.bincount(shingle))
    begins = np.concatenate([[0], ends[:-1]])

    def partners(k: int) -> np.ndarray:
        mine = shingle[starts[k]:starts[k + 1]]
        length = ends[mine] - begins[mine]
        at = np.repeat(begins[mine] - np.concatenate([[0], np.cumsum(length)[:-1]]), length)
        overlap = np.bincount(lists[at + np.arange(len(at))], minlength=len(sets))
        return linked(overlap, int(sizes[k]), sizes)

    labels = np.arange(len(sets))
    near = partners(leader)
    labels[near] = leader
    for k in np.flatnonzero(~near).tolist():
        joined = np.unique(labels[partners(k)])
        labels[np.isin(labels, joined)] = joined[0]
    return labels


def _link(table: pa.Table) -> pa.Table:
    """The links of one leader's group or block, as each text with the smallest id it reaches."""
    docs = table["doc"].to_numpy()
    sets = [found for _, found in _sets(table["text"])]
    labels = link_group(sets, table["leads"].to_pylist().index(True))
    order = np.lexsort((docs, labels))
    first = np.concatenate([[True], labels[order][1:] != labels[order][:-1]])
    smallest = docs[order][np.flatnonzero(first)][np.cumsum(first) - 1]
    moved = docs[order] != smallest
    return pa.table({"a": docs[order][moved], "b": smallest[moved]})


def _groups(stars: DataFrame, owners: DataFrame) -> DataFrame:
    """The first text of each set with the groups (leader and two blocks) it is checked in."""
    stars = stars.join(owners, stars["member"] == owners["signature"])
    blocks = stars.groupBy(F.col("leader").alias("led")).agg(
        F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("member"), "blocks")
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    mine = F.transform(every, lambda j: F.struct(F.least(own, j).alias("i"),
                                                 F.greatest(own, j).alias("j")))
    all_pairs = F.flatten(F.transform(every, lambda i: F.transform(
        F.sequence(i, F.col("blocks") - 1), lambda j: F.struct(i.alias("i"), j.alias("j")))))
    leads = F.col("member") == F.col("leader")
    return (stars.join(blocks, F.col("leader") == F.col("led"))
            .select(F.col("first_id").alias("doc"), F.struct(
                "leader", leads.alias("leads"),
                F.when(leads, all_pairs).otherwise(mine).alias("pairs")).alias("group"))
            .groupBy("doc").agg(F.collect_list("group").alias("groups")))


def connected(edges: DataFrame) -> DataFrame:
    """Each node of the edges (``a``, ``b``) with the smallest node it can reach.

    Every round links all neighbours of a node to its smallest neighbour, then
    every node's smaller neighbours to the smallest; rounds end when nothing
    changes.  Minima are aggregated in part before shuffling, so a node
    with very many neighbours is no hot group.
    """
    ordered = lambda df: (df.filter("a != b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct())

    def smallest(df: DataFrame) -> DataFrame:
        return df.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))

    edges, state = written(ordered(edges), "links"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = smallest(both).select("node", F.least("node", "least").alias("least"))
        wide = written(ordered(both.join(least, both["a"] == least["node"]).filter("b > a")
                               .select("b", F.col("least").alias("a"))), "links")
        least = smallest(wide)
        narrow = wide.join(least, wide["a"] == least["node"])
        edges = written(ordered(narrow.select("a", F.col("least").alias("b")).union(
            narrow.select(F.col("b").alias("a"), F.col("least").alias("b")))), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("smallest"))
        state = now


def link_similar(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest ``doc_id`` reachable by links)."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    described = written(docs.mapInArrow(
        _describe, "doc_id long, n_shingles long, signature long, slice int, counts binary"),
        "shingle-sets")
    slices = described.filter("slice is not null").select("slice", "counts")
    folder = new_folder(spark, "shingle-sketch")
    _save_sketch(slices, folder)
    sketch = (folder, tuple(sorted(r[0] for r in slices.select("slice").distinct().collect())))
    sets = described.filter("slice is null").select("doc_id", "n_shingles", "signature")
    boundary = _boundary(docs, sketch)
    parts = 1 + (sets.agg(F.sum("n_shingles")).first()[0] or 0) // SHARD_SHINGLES

    owners = written(sets.filter("n_shingles > 0").groupBy("signature")
                     .agg(F.min("doc_id").alias("first_id"),
                          F.first("n_shingles").alias("n_shingles")), "set-owners")
    stars = written(docs.mapInArrow(_key_rows(parts, sketch, boundary),
                                    "shard int, keys binary, places binary, owners binary, "
                                    "counts binary")
                    .groupBy("shard").applyInArrow(_lead, "leader long, member long").distinct(),
                    "shingle-leaders")
    links = (docs.join(_groups(stars, owners), docs["doc_id"] == F.col("doc"))
             .select("doc", "text", F.explode("groups").alias("group"))
             .select("doc", "text", "group.leader", "group.leads",
                     F.explode("group.pairs").alias("pair"))
             .select("doc", "text", "leader", "leads", "pair.i", "pair.j")
             .groupBy("leader", "i", "j").applyInArrow(_link, "a long, b long"))
    reached = connected(links)
    least = (owners.join(reached, owners["first_id"] == reached["node"], "left")
             .select("signature", F.coalesce("smallest", "first_id").alias("component_id")))
    return (sets.join(least, "signature", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id")))
