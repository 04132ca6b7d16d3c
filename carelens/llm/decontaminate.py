"""Finding benchmark passages in training text with one Aho-Corasick automaton.

Texts are reduced to words (runs of digits, letters and bytes beyond ASCII,
A-Z lower-cased).  Every run of ``window`` words of a test item, question and
answer alike, is one pattern of the automaton; a text is scanned once, and
matches are mapped back to its words and characters.

The automaton works on whole words and is stored as sorted arrays in the shared
folder.  One task builds it; workers memory-map it, so those on one machine
share its pages, and texts are scanned once however many test items there are.
For 11 MB of test text it takes 0.3 GB on disk, and its task 1.5 GB while it is
built.

Results for odd input: a null text has no words and is clean; an item without
words matches nothing; an item with fewer words than the window is one
pattern; repeated items count once; an empty table gives no rows; columns
other than those named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.files import extended, map_array, new_folder, save_array
from carelens.llm.text import pieces, utf8, word_hashes

# Word bytes: digits, letters (upper case as lower) and all beyond ASCII; others part words.
_NORMAL = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
                    else 32 for b in range(256)], np.uint8)
# Words that one lane of a scan reads; all lanes of a batch advance together.
LANE = 64
# The automaton's arrays and their types.
ARRAYS = {"vocabulary": np.uint64, "edges": np.int64, "fail": np.int32, "match": np.int32,
          "depth": np.int32, "pattern": np.int32, "item": np.int32}


@dataclass
class Automaton:
    """States are the distinct runs of up to ``window`` words of the items, by length; 0 is the root.

    State s + 1 is reached by the edge ``edges[s]``: the state before it times
    the vocabulary's size plus the word's number.  ``fail`` leads to the longest
    shorter ending of a run, ``match`` to the longest ending that is a pattern.
    """
    vocabulary: np.ndarray
    edges: np.ndarray
    fail: np.ndarray
    match: np.ndarray
    depth: np.ndarray
    pattern: np.ndarray
    item: np.ndarray

    def number(self, words: np.ndarray) -> np.ndarray:
        """Numbers of word hashes from 1; 0 for words that no item has."""
        if not len(self.vocabulary):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at + 1, 0)

    def _next(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The states after one more word each."""
        after = np.zeros_like(state)
        left = np.flatnonzero(word)
        state, word = state[left], word[left]
        while len(left):
            edge = state * (len(self.vocabulary) + 1) + word
            at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            found = self.edges[at] == edge
            after[left[found]] = at[found] + 1
            again = ~found & (state > 0)
            left, word, state = left[again], word[again], self.fail[state[again]].astype(np.int64)
        return after

    def walk(self, words: np.ndarray, window: int) -> np.ndarray:
        """The state after every word of a stream of word numbers.

        The stream is cut into lanes that advance together.  A state depends on
        ``window`` words at most, so each lane starts that much earlier.
        """
        lanes = -(-len(words) // LANE)
        padded = np.zeros(window - 1 + lanes * LANE, np.int64)
        padded[window - 1:window - 1 + len(words)] = words
        first = np.arange(lanes) * LANE
        state = np.zeros(lanes, np.int64)
        out = np.zeros((lanes, LANE), np.int64)
        for step in range(window - 1 + LANE):
            state = self._next(state, padded[first + step])
            if step >= window - 1:
                out[:, step - window + 1] = state
        return out.reshape(-1)[:len(words)]


def build_automaton(texts: pa.Array, items: np.ndarray, window: int = 10) -> Automaton:
    """Automaton over all word windows of the texts, each owned by an item number."""
    data, starts = utf8(texts)
    hashes, offsets = word_hashes(_NORMAL[data], starts)
    vocabulary, word = np.unique(hashes, return_inverse=True)
    word = word.astype(np.int64) + 1
    size = np.diff(offsets)
    owner = np.repeat(items, size)
    left = np.repeat(offsets[1:], size) - np.arange(len(word))
    # A window, or a whole item with fewer words, starts here.
    whole = np.minimum(np.repeat(size, size), window)
    starts_pattern = (left >= window) | (left == np.repeat(size, size))

    edges, fail, match, depth = [], *([np.zeros(1, np.int32)] for _ in range(3))
    patterns, owners = [], []
    before, total = np.zeros(len(word) + 1, np.int64), 1
    for k in range(1, window + 1):
        at = np.flatnonzero(left >= k)
        if not len(at):
            break
        level, first, mine = np.unique(before[at] * (len(vocabulary) + 1) + word[at + k - 1],
                                       return_index=True, return_inverse=True)
        state = np.zeros(len(word) + 1, np.int64)
        state[at] = mine + total
        shorter = before[at[first] + 1] if k > 1 else np.zeros(len(level), np.int64)
        ends = at[starts_pattern[at] & (whole[at] == k)]
        longest = np.concatenate(match)[shorter]
        longest[state[ends] - total] = state[ends]
        edges.append(level)
        fail.append(shorter.astype(np.int32))
        match.append(longest.astype(np.int32))
        depth.append(np.full(len(level), k, np.int32))
        patterns.append(state[ends])
        owners.append(owner[ends])
        before, total = state, total + len(level)
    owned = np.unique(np.stack([_joined(patterns), _joined(owners)]), axis=1)
    parts = (vocabulary, _joined(edges), *map(_joined, (fail, match, depth)), *owned)
    return Automaton(*(part.astype(kind) for part, kind in zip(parts, ARRAYS.values())))


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int32), *parts])


def find_matches(automaton: Automaton, data: np.ndarray, starts: np.ndarray, window: int,
                 ) -> tuple[np.ndarray, dict[int, tuple[list[tuple[int, int]], np.ndarray]]]:
    """Word count of every text; for those with matches, covered word ranges and item numbers."""
    hashes, offsets = word_hashes(_NORMAL[data], starts)
    counts = np.diff(offsets)
    # An unknown word before every text keeps matches within it.
    breaks = offsets[:-1] + np.arange(len(counts))
    stream = np.zeros(len(hashes) + len(counts), np.int64)
    stream[np.arange(len(hashes)) + np.repeat(np.arange(len(counts)), counts) + 1] = \
        automaton.number(hashes)
    found = automaton.match[automaton.walk(stream, window)]
    place = np.flatnonzero(found)
    found = found[place]
    change = np.zeros(len(stream) + 1, np.int64)
    patterns = [np.zeros((2, 0), np.int64)]
    while len(place):
        np.add.at(change, place + 1 - automaton.depth[found], 1)
        np.add.at(change, place + 1, -1)
        patterns.append(np.stack([np.searchsorted(breaks, place, "right") - 1, found]))
        found = automaton.match[automaton.fail[found]]
        place, found = place[found > 0], found[found > 0]
    covered = np.concatenate([[0], np.cumsum(change) > 0]).astype(np.int8)
    first, end = (np.flatnonzero(np.diff(covered) == way) for way in (1, -1))
    text = np.searchsorted(breaks, first, "right") - 1
    row, pattern = np.unique(np.concatenate(patterns, axis=1), axis=1)
    out = {}
    for r in np.unique(row).tolist():
        mine = pattern[np.searchsorted(row, r):np.searchsorted(row, r, "right")]
        a, b = (np.searchsorted(automaton.pattern, mine, side) for side in ("left", "right"))
        of_row = slice(np.searchsorted(text, r), np.searchsorted(text, r, "right"))
        out[r] = (list(zip((first[of_row] - breaks[r] - 1).tolist(),
                           (end[of_row] - breaks[r] - 1).tolist())),
                  np.unique(np.concatenate([automaton.item[x:y] for x, y in zip(a, b)])))
    return counts, out


def original_spans(data: np.ndarray, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets in a text as written, given in UTF-8, of ranges of its words."""
    word = np.concatenate([[False], _NORMAL[data] != 32, [False]])
    starts = np.flatnonzero(word[1:] & ~word[:-1])
    ends = np.flatnonzero(word[:-1] & ~word[1:])
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return [(int(chars[starts[a]]), int(chars[ends[b - 1]])) for a, b in ranges]


def save_automaton(items: DataFrame, window: int = 10) -> str:
    """Build the automaton over ``item_id`` and ``text`` in a task; the folder that holds it."""
    folder = new_folder(items.sparkSession, "benchmark")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("item_id", "string"), ("text", "string")]))
        ids = [str(i) for i in table["item_id"].to_pylist()]
        names = sorted(set(ids))
        number = {name: k for k, name in enumerate(names)}
        automaton = build_automaton(table["text"], np.array([number[i] for i in ids], np.int64),
                                    window)
        for name in ARRAYS:
            save_array(f"{folder}/{name}", getattr(automaton, name))
        encoded = [name.encode("utf-8", "surrogatepass") for name in names]
        save_array(f"{folder}/names", np.frombuffer(b"".join(encoded), np.uint8))
        save_array(f"{folder}/name_starts", np.cumsum([0, *map(len, encoded)], dtype=np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([len(names)], "int64")], ["items"])

    built = (items.select(F.col("item_id").cast("string").alias("item_id"),
                          F.col("text").cast("string").alias("text"))
             .coalesce(1).mapInArrow(build, "items long").collect())
    if not built:  # Spark runs no task over a table that it knows to be empty.
        list(build(iter([])))
    return folder


def find_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with what of each text stands in the test items.

    Adds ``n_words``, ``n_hit`` (words inside a found window), ``item_ids``
    (sorted as strings) and ``spans`` (character offsets of the found
    passages), in place of columns so named.
    """
    added = {"n_words": "bigint", "n_hit": "bigint", "item_ids": "array<string>",
             "spans": "array<struct<start:bigint,end:bigint>>"}
    docs = docs.drop(*added)
    folder = save_automaton(items, window)
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()),
             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(*(map_array(f"{folder}/{name}", kind) for name, kind in ARRAYS.items()))
        names = map_array(f"{folder}/names", np.uint8)
        at = map_array(f"{folder}/name_starts", np.int64)
        for batch in batches:
            rows = []
            for _, _, data, starts in pieces(batch["text"]):
                counts, found = find_matches(automaton, data, starts, window)
                for r, n_words in enumerate(counts.tolist()):
                    ranges, owners = found.get(r, ([], []))
                    rows.append((
                        n_words, sum(b - a for a, b in ranges),
                        [names[at[k]:at[k + 1]].tobytes().decode() for k in owners],
                        [{"start": a, "end": b} for a, b in
                         original_spans(data[starts[r]:starts[r + 1]], ranges)] if ranges else []))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(list(c), kind) for c, kind in zip(columns, kinds))],
                [*batch.schema.names, *added])

    return docs.mapInArrow(scan, extended(docs.schema, added))
