"""Removing passages that repeat across texts, byte-exact, from ``LEAST`` bytes up.

Every run of ``LEAST`` bytes has an anchor: the smallest hash among the
``ANCHOR``-byte strings in it.  Equal runs have equal anchors, so they meet in
the task that the anchor is dealt to, and neighbouring runs mostly share one, so
they travel together as one stretch of text.  Only anchors that occur in
several texts are followed up, and equal stretches are merged before they are
shuffled: a passage found everywhere adds one stretch per group of texts.

A passage in very many texts has as many different stretches at its edges, all on
a few anchors.  The runs of such a crowded anchor are dealt by their own hash
instead, each once per group of texts with its smallest id, so no task holds the
anchor as a whole.

Where stretches meet, the suffixes of their texts are put in order.  Starting
from the empty string, breadth-first backward extension on the Burrows-Wheeler
transform splits the suffixes into intervals with a common prefix of one, two,
three symbols and so on, drops those that hold a single suffix, and stops at the
minimum length.  Each interval left is one repeated run; the text with the
smallest id keeps it.

Results for odd input: a null text is empty; texts shorter than ``LEAST``
bytes stay whole; of rows with the same id each keeps its bytes; an empty
table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.files import partitions
from carelens.llm.text import EXACT_VALUES, mix, pieces, range_hashes

LEAST = 50
ANCHOR = 16
# Stretches on one anchor that a task may hold.
CROWD = 1 << 13
BLOCK_BYTES = 1 << 20
PIECE_BYTES = 1 << 19

_STRETCH = np.dtype([("key", "<u8"), ("doc", "<i8"), ("size", "<u4"), ("several", "?")])
_RUN = np.dtype([("key", "<u8"), ("anchor", "<u8"), ("doc", "<i8"), ("several", "?")])
_VERDICT = np.dtype([("key", "<u8"), ("start", "<u4"), ("end", "<u4"), ("doc", "<i8")])


def anchors(data: np.ndarray, starts: np.ndarray,
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of runs that share an anchor: hash, row, first byte, and end of the last run."""
    n = len(data) - LEAST + 1
    if n < 1:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    least = _sliding_minimum(_string_hashes(data), LEAST - ANCHOR + 1)
    whole = np.ones(n, bool)
    crossing = (starts[1:, None] - np.arange(1, LEAST)).ravel()
    whole[crossing[(crossing >= 0) & (crossing < n)]] = False
    new = np.concatenate([[True], (least[1:] != least[:-1]) | ~whole[:-1]]) & whole
    first = np.flatnonzero(new)
    last = np.flatnonzero(np.concatenate([new[1:] | ~whole[1:], [True]]) & whole)
    return least[first], np.searchsorted(starts, first, "right") - 1, first, last + LEAST


def _string_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes from each place on."""
    n = len(data) - ANCHOR + 1
    word = _eight_bytes(data, "<u8")
    found = word[:n] * np.uint64(0x9E3779B97F4A7C15)
    found ^= found >> np.uint64(29)
    found += word[ANCHOR - 8:ANCHOR - 8 + n]
    found *= np.uint64(0xBF58476D1CE4E5B9)
    found ^= found >> np.uint64(32)
    return found


def _eight_bytes(data: np.ndarray, kind: str) -> np.ndarray:
    """The eight bytes from each place on as one number; zeros follow the data."""
    padded = np.concatenate([data, np.zeros(15, np.uint8)])
    out = np.empty(len(data) + 7 & ~7, kind)
    for k in range(8):
        out[k::8] = padded[k:k + len(out)].view(kind)
    return out[:len(data)]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _home(anchor: np.ndarray, parts: int) -> np.ndarray:
    """The task that an anchor is dealt to."""
    return ((anchor & np.uint64(0xFFFFFFFF)) % np.uint64(parts)).astype(np.int32)


def _by_home(home: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(home, kind="stable")
    cuts = np.searchsorted(home[order], np.arange(parts + 1)).tolist()
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            yield k, order[a:b]


def _rows(columns: dict[str, str], rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array(list(c), t) for c, t in
                     zip(zip(*rows) if rows else [[]] * len(columns), columns.values())],
                    list(columns))


def _list_anchors(parts: int, crowd: int):
    """Every anchor of a group of texts once, and whether several of its texts have it.

    ``often`` has the place and number of stretches of those that may be crowded.
    """
    # What all groups together leave out is half a crowd, or a few stretches per group.
    least = max(4, crowd // (2 * parts))

    def collect(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        found, docs = [], []
        for i, _, data, starts in pieces(table["text"], PIECE_BYTES):
            anchor, row, _, _ = anchors(data, starts)
            found.append(anchor)
            docs.append(ids[i + row])
        anchor, doc = np.concatenate(found), np.concatenate(docs)
        order = np.argsort(anchor, kind="stable")
        anchor, doc = anchor[order], doc[order]
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])[:len(anchor)])
        several = (np.maximum.reduceat(doc, first) != np.minimum.reduceat(doc, first)) \
            if len(first) else np.zeros(0, bool)
        often = np.diff(np.append(first, len(anchor)))
        often[often < least] = 0
        anchor = anchor[first]
        high = (anchor >> np.uint64(32)).astype("<u4")
        part = table["part"][0].as_py()
        return _rows({"home": "int32", "part": "int32", "anchors": "binary", "several": "binary",
                      "often": "binary"},
                     [(k, part, high[at].tobytes(), np.packbits(several[at]).tobytes(),
                       np.stack([np.flatnonzero(often[at]), often[at][often[at] > 0]])
                       .astype("<u4").tobytes())
                      for k, at in _by_home(_home(anchor, parts), parts)])
    return collect


def _shared_anchors(crowd: int):
    """Of the anchors dealt here, those in several texts, sent back to the groups that have them.

    Half of an anchor's hash is compared; a chance match only means that a
    stretch is followed up in vain.
    """
    def share(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(v.as_py(), "<u4") for v in table["anchors"]]
        several = [np.unpackbits(np.frombuffer(v.as_py(), np.uint8), count=len(a)).astype(bool)
                   for v, a in zip(table["several"], lists)]
        every = np.concatenate(lists)
        order = np.argsort(every, kind="stable")
        ranked, known = every[order], np.concatenate(several)[order]
        first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(ranked)])
        sizes = np.diff(np.append(first, len(ranked)))
        shared = np.empty(len(every), bool)
        shared[order] = np.repeat((sizes > 1) | np.logical_or.reduceat(known, first), sizes)
        often = np.zeros(len(every), np.int64)
        for v, begin in zip(table["often"], np.cumsum([0, *map(len, lists)]).tolist()):
            place, n = np.frombuffer(v.as_py(), "<u4").reshape(2, -1)
            often[begin + place.astype(np.int64)] = n
        crowded = np.empty(len(every), bool)
        crowded[order] = np.repeat(np.add.reduceat(often[order], first) > crowd, sizes)
        home, rows, end = table["home"][0].as_py(), [], 0
        for part, mine in zip(table["part"].to_pylist(), lists):
            here = shared[end:end + len(mine)]
            kept, full = mine[here], crowded[end:end + len(mine)][here]
            end += len(mine)
            if len(kept):
                rows.append((part, home, kept.tobytes(), np.packbits(full).tobytes()))
        return _rows({"part": "int32", "home": "int32", "anchors": "binary", "crowded": "binary"},
                     rows)
    return share


def _send_stretches(parts: int):
    """The different stretches around shared anchors, with their smallest id in this group.

    Of crowded anchors it is the different runs.
    """
    def send(texts: pa.Table, shared: pa.Table) -> pa.Table:
        columns = {"home": "int32", "part": "int32", "stretches": "binary", "anchors": "binary",
                   "bytes": "binary", "runs": "binary"}
        if not texts.num_rows or not shared.num_rows:
            return _rows(columns, [])
        lists = [np.frombuffer(v.as_py(), "<u4").astype(np.uint64) | np.uint64(h << 32)
                 for h, v in zip(shared["home"].to_pylist(), shared["anchors"])]
        wanted = np.concatenate(lists)
        order = np.argsort(wanted)
        wanted, crowded = wanted[order], np.concatenate(
            [np.unpackbits(np.frombuffer(v.as_py(), np.uint8), count=len(a)).astype(bool)
             for v, a in zip(shared["crowded"], lists)])[order]
        ids = texts["doc_id"].to_numpy()
        found, keys, content, runs = [], [], [], [np.zeros(0, _RUN)]
        for i, _, data, starts in pieces(texts["text"], PIECE_BYTES):
            anchor, row, first, end = anchors(data, starts)
            key = (_home(anchor, parts).astype(np.uint64) << np.uint64(32)) \
                | (anchor >> np.uint64(32))
            at = np.minimum(np.searchsorted(wanted, key), len(wanted) - 1)
            hit = np.flatnonzero((wanted[at] == key) & crowded[at])
            if len(hit):
                place, of = _runs_of(first[hit], end[hit])
                run = np.zeros(len(place), _RUN)
                run["key"] = stretch_keys(data, place, place + LEAST)
                run["anchor"], run["doc"] = anchor[hit][of], ids[i + row[hit]][of]
                runs.append(merge_stretches(run)[0])
            hit = np.flatnonzero((wanted[at] == key) & ~crowded[at])
            stretch = np.zeros(len(hit), _STRETCH)
            stretch["key"] = stretch_keys(data, first[hit], end[hit])
            stretch["doc"] = ids[i + row[hit]]
            stretch["size"] = end[hit] - first[hit]
            stretch, kept = merge_stretches(stretch)
            found.append(stretch)
            keys.append(anchor[hit][kept])
            content.append(_cut(data, first[hit][kept], stretch["size"]))
        stretch, anchor = np.concatenate(found), np.concatenate(keys)
        data = np.concatenate(content)
        begin = np.cumsum(stretch["size"], dtype=np.int64) - stretch["size"]
        merged, kept = merge_stretches(stretch)
        anchor, begin = anchor[kept], begin[kept]
        part = texts["part"][0].as_py()
        run = merge_stretches(np.concatenate(runs))[0]
        return _rows(columns, [
            *((k, part, merged[at].tobytes(), anchor[at].tobytes(),
               _cut(data, begin[at], merged["size"][at]).tobytes(), b"")
              for k, at in _by_home(_home(anchor, parts), parts)),
            *((k, part, b"", b"", b"", run[at].tobytes())
              for k, at in _by_home(_home(run["key"], parts), parts))])
    return send


def _runs_of(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of some stretches begins, and the stretch that it is in."""
    n = end - first - LEAST + 1
    of = np.repeat(np.arange(len(n)), n)
    return np.arange(len(of)) + (first - (np.cumsum(n) - n))[of], of


def stretch_keys(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each stretch's bytes."""
    return mix(range_hashes(data, first, end, EXACT_VALUES) + (end - first).astype(np.uint64))


def merge_stretches(stretch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal stretches as one with the smallest id, and the place of one of each."""
    order = np.lexsort((stretch["doc"], stretch["key"]))
    ranked = stretch[order]
    first = np.flatnonzero(np.concatenate(
        [[True], ranked["key"][1:] != ranked["key"][:-1]])[:len(ranked)])
    out = ranked[first].copy()
    if len(first):
        out["several"] = np.logical_or.reduceat(ranked["several"], first) \
            | (np.maximum.reduceat(ranked["doc"], first) != out["doc"])
    return out, order[first]


def _cut(data: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of several ranges, one after the other."""
    sizes = sizes.astype(np.int64)
    begin = np.cumsum(sizes) - sizes
    return data[np.repeat(first - begin, sizes) + np.arange(int(sizes.sum()))]


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Places in the data ordered by at least ``depth`` bytes from there on, by prefix doubling."""
    bits = max(len(data).bit_length(), 8)
    reach = max(1, min(5, (64 - bits) // 8))
    key, width = _eight_bytes(data, ">u8").astype(np.uint64) >> np.uint64(64 - 8 * reach), 8 * reach
    while True:
        order, ranked = _sorted_places(key, width, bits)
        if reach >= depth:
            return order
        rank = np.empty(len(data), np.uint64)
        rank[order] = np.cumsum(np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(data)])
        after = np.concatenate([rank[reach:], np.zeros(min(reach, len(data)), np.uint64)])
        key, width, reach = (rank << np.uint64(bits)) | after[:len(data)], 2 * bits, 2 * reach


def _sorted_places(key: np.ndarray, width: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of keys of ``width`` bits, and the sorted keys.

    Where place and key fit one number, sorting these is many times faster.
    """
    if width + bits > 64:
        order = np.argsort(key, kind="stable")
        return order, key[order]
    packed = (key << np.uint64(bits)) | np.arange(len(key), dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64((1 << bits) - 1)).astype(np.int64), packed >> np.uint64(bits)


def repeated_intervals(data: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``least`` bytes occur elsewhere too, and the interval each is in.

    Backward extension takes eight bytes as one symbol of the transform (the
    first step what is left over): suffix ``i`` shares eight more bytes with its
    neighbour in order when both begin with the same symbol and the suffixes
    that follow it (``i + 8``) are in one interval.  An interval with a single
    suffix never grows again, so a step only visits suffixes that still repeat.
    """
    order = suffix_order(data, least)
    row = np.empty(len(data) + 8, np.int32)
    row[order] = np.arange(len(data), dtype=np.int32)
    row[len(data):] = len(data)
    symbol = _eight_bytes(data, ">u8").astype(np.uint64)[order]
    # Interval of each row, named by its first row; -1 once it is alone.
    interval = np.zeros(len(data) + 1, np.int32)
    active = np.arange(len(data), dtype=np.int32)
    level = least % 8 or 8
    while level <= least:
        whole = order[active] + level <= len(data)
        short, active = active[~whole], active[whole]
        byte = symbol[active] >> np.uint64(64 - 8 * min(level, 8))
        before = interval[row[order[active] + min(level, 8)]] if level > 8 else \
            np.zeros(len(active), np.int32)
        new = np.concatenate([[True], (before[1:] != before[:-1]) | (byte[1:] != byte[:-1])
                              | (before[1:] < 0), [True]])
        alone = new[1:] & new[:-1]
        first = np.flatnonzero(new[:-1])[:len(active)]
        names = np.repeat(active[first], np.diff(np.append(first, len(active)))) \
            if len(active) else active
        interval[active] = np.where(alone[:len(active)], -1, names)
        interval[short] = -1
        active = active[~alone[:len(active)]]
        level += 8
    return order[active], interval[active]


def _judge(table: pa.Table) -> pa.Table:
    """For each group of texts, the smallest id that has each run of its stretches."""
    lists = [np.frombuffer(v.as_py(), _STRETCH) for v in table["stretches"]]
    stretch = np.concatenate(lists)
    anchor = np.concatenate([np.frombuffer(v.as_py(), np.uint64) for v in table["anchors"]])
    data = np.concatenate([np.frombuffer(v.as_py(), np.uint8) for v in table["bytes"]])
    begin = np.cumsum(stretch["size"], dtype=np.int64) - stretch["size"]
    merged, kept = merge_stretches(stretch)
    order = np.argsort(anchor[kept], kind="stable")
    merged, kept = merged[order], kept[order]
    # A stretch alone on its anchor has nothing to be compared with.
    anchor = anchor[kept]
    alone = np.concatenate([[True], anchor[1:] != anchor[:-1], [True]])
    alone = (alone[1:] & alone[:-1])[:len(anchor)]
    verdicts = [_whole_stretches(merged[alone])]
    merged, kept, anchor = merged[~alone], kept[~alone], anchor[~alone]
    # Blocks end between anchors, so equal runs are always in the same block.
    filled = np.cumsum(merged["size"], dtype=np.int64) // BLOCK_BYTES
    last = np.concatenate([anchor[1:] != anchor[:-1], [True]])[:len(anchor)]
    a = 0
    while a < len(merged):
        over = np.flatnonzero(last[a:] & (filled[a:] > filled[a]))
        b = a + int(over[0]) + 1 if len(over) else len(merged)
        verdicts.append(_smallest_ids(merged[a:b], _cut(data, begin[kept[a:b]],
                                                        merged["size"][a:b])))
        a = b
    found = np.concatenate(verdicts)
    found = found[np.argsort(found["key"], kind="stable")]
    runs = [np.frombuffer(v.as_py(), _RUN) for v in table["runs"]]
    least = merge_stretches(np.concatenate(runs))[0]
    rows = []
    for part, mine, run in zip(table["part"].to_pylist(), lists, runs):
        earlier = least["doc"][np.searchsorted(least["key"], run["key"])]
        wanted = (earlier < run["doc"]) | run["several"]
        run = run[wanted]
        run["doc"] = earlier[wanted]
        low, high = (np.searchsorted(found["key"], mine["key"], side) for side in ("left", "right"))
        at = np.repeat(low - (np.cumsum(high - low) - (high - low)), high - low) \
            + np.arange(int((high - low).sum()))
        own = np.repeat(mine, high - low)
        useful = (found["doc"][at] < own["doc"]) | own["several"]
        if useful.any() or len(run):
            rows.append((part, found[at[useful]].tobytes(), run.tobytes()))
    return _rows({"part": "int32", "verdicts": "binary", "runs": "binary"}, rows)


def _whole_stretches(stretch: np.ndarray) -> np.ndarray:
    """All runs of each stretch with its own smallest id."""
    out = np.zeros(len(stretch), _VERDICT)
    out["key"], out["doc"], out["end"] = stretch["key"], stretch["doc"], stretch["size"] - LEAST + 1
    return out


def _smallest_ids(stretch: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Per stretch, ranges of runs with the smallest id that has them."""
    sizes = stretch["size"].astype(np.int64)
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(stretch)), sizes)
    ids = stretch["doc"][owner]
    whole = np.arange(len(data)) <= np.repeat(begin + sizes - LEAST, sizes)
    places, interval = repeated_intervals(data, LEAST)
    inside = whole[places]
    places, interval = places[inside], interval[inside]
    if len(places):
        first = np.flatnonzero(np.concatenate([[True], interval[1:] != interval[:-1]]))
        least = np.minimum.reduceat(ids[places], first)
        ids[places] = np.repeat(least, np.diff(np.append(first, len(places))))
    new = whole & np.concatenate([[True], (ids[1:] != ids[:-1]) | (owner[1:] != owner[:-1])])
    start = np.flatnonzero(new)
    after = np.concatenate([new[1:] | ~whole[1:], [True]])
    end = np.flatnonzero(after & whole) + 1
    out = np.zeros(len(start), _VERDICT)
    out["key"], out["doc"] = stretch["key"][owner[start]], ids[start]
    out["start"], out["end"] = start - begin[owner[start]], end - begin[owner[start]]
    return out


def _remove(texts: pa.Table, found: pa.Table) -> pa.Table:
    """Apply the verdicts to a group of texts."""
    verdict = np.concatenate([np.zeros(0, _VERDICT),
                              *(np.frombuffer(v.as_py(), _VERDICT) for v in found["verdicts"])])
    verdict = verdict[np.argsort(verdict["key"], kind="stable")]
    runs = np.concatenate([np.zeros(0, _RUN),
                           *(np.frombuffer(v.as_py(), _RUN) for v in found["runs"])])
    runs = runs[np.argsort(runs["key"], kind="stable")]
    crowded = np.unique(runs["anchor"])
    ids, rows = texts["doc_id"].to_numpy(), []
    for i, _, data, starts in pieces(texts["text"], PIECE_BYTES):
        anchor, row, first, end = anchors(data, starts)
        change = np.zeros(len(data) + 1, np.int32)
        if len(verdict) and len(first):
            key = stretch_keys(data, first, end)
            low, high = (np.searchsorted(verdict["key"], key, side) for side in ("left", "right"))
            count = high - low
            at = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
            origin, doc = np.repeat(first, count), np.repeat(ids[i + row], count)
            later = verdict["doc"][at] < doc
            np.add.at(change, origin[later] + verdict["start"][at[later]], 1)
            np.add.at(change, origin[later] + verdict["end"][at[later]] + LEAST - 1, -1)
        hit = np.flatnonzero(np.isin(anchor, crowded))
        if len(hit):
            place, of = _runs_of(first[hit], end[hit])
            key = stretch_keys(data, place, place + LEAST)
            at = np.minimum(np.searchsorted(runs["key"], key), len(runs) - 1)
            later = (runs["key"][at] == key) & (runs["doc"][at] < ids[i + row[hit]][of])
            np.add.at(change, place[later], 1)
            np.add.at(change, place[later] + LEAST, -1)
        gone = np.cumsum(change[:-1]) > 0
        opens = gone & ~np.concatenate([[False], gone[:-1]])[:len(gone)]
        for k, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
            out = gone[a:b]
            removed = int(np.count_nonzero(out))
            spans = int(np.count_nonzero(opens[a:b])) + int(removed > 0 and out[0] and not opens[a])
            kept = data[a:b][~out] if removed else data[a:b]
            rows.append((int(ids[i + k]), b - a, removed, spans,
                         hashlib.sha256(kept.tobytes()).hexdigest(), kept.tobytes()))
    return _rows({"doc_id": "int64", "n_bytes": "int64", "n_removed": "int64",
                  "n_spans": "int64", "kept_sha256": "string", "kept": "binary"}, rows)


def remove_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """What is left of each text: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs), ``kept_sha256`` and the remaining bytes as ``kept``.

    Anchors with more than about ``crowd`` stretches are compared run by run.
    """
    parts = partitions(docs.sparkSession)
    texts = (docs.select("doc_id", "text")
             .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))
             .repartition(parts, "part"))
    listed = texts.groupBy("part").applyInArrow(
        _list_anchors(parts, crowd),
        "home int, part int, anchors binary, several binary, often binary")
    shared = listed.groupBy("home").applyInArrow(
        _shared_anchors(crowd), "part int, home int, anchors binary, crowded binary")
    stretches = texts.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(
        _send_stretches(parts), "home int, part int, stretches binary, anchors binary, "
                                "bytes binary, runs binary")
    verdicts = stretches.groupBy("home").applyInArrow(_judge, "part int, verdicts binary, runs binary")
    return texts.groupBy("part").cogroup(verdicts.groupBy("part")).applyInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                 "kept binary")
