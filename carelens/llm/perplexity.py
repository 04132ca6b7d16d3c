"""Scoring text with an interpolated modified Kneser-Ney n-gram model.

Spark counts words and then runs of two, three and up to ``order`` words over
every training text.  The model is a set of sorted arrays in the shared working
folder: word hashes with their counts, and per length the runs, each keyed by
the rank of its words but the last and the id of the last.  Workers memory-map
these files and look whole batches up at once, so a worker's own memory does
not grow with the corpus.  Counts take one byte each, as nearly all are small;
larger ones are listed beside them.

A text's tokens are its words (runs of bytes other than ASCII white space, A-Z
lower-cased) and one end mark, which is also the context of the first word.

Counting is pre-aggregated in every task and dealt by range, so a very common
word adds one entry per task.  A probability is

    p(w | u h) = max(c(u h w) - D, 0) / c(u h) + backoff(u h) * p(w | h)

with three discounts D by count and length.  Runs shorter than ``order`` are
counted by the different words before them, or by occurrence where they begin a
text; words are interpolated with a uniform share for unseen ones.

Results for odd input: a null or empty text is its end mark alone; repeated
rows each get their row; with no training text every token is unseen; an
empty table gives no rows; columns other than those named are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carelens.llm.files import extended, map_array, new_folder, partitions, save_array
from carelens.llm.text import mix, pieces, sum_by_key, word_hashes

END = mix(np.array([0x656E64], np.uint64))[0]
PIECES_AT_ONCE = 8
ORDER = 3

SHARD = "shard int, keys binary, counts binary"

_LARGE = np.dtype([("place", "<i8"), ("count", "<i8")])


@dataclass(frozen=True)
class KneserNeyModel:
    """Where the arrays lie and the few numbers that hold for all of them.

    ``starts`` has, per length, the rank of each file's first run; ``discounts``
    are per length too.
    """
    folder: str
    starts: tuple[tuple[int, ...], ...]
    train_tokens: int
    pairs: int
    discounts: tuple[tuple[float, ...], ...]
    word_backoff: float

    @property
    def vocabulary(self) -> int:
        """Number of different training tokens."""
        return self.starts[0][-1]


def save_counts(path: str, counts: np.ndarray) -> None:
    """Write counts as bytes; those of 255 and more go to a list of their own."""
    save_array(path, np.minimum(counts, 255).astype(np.uint8))
    at = np.flatnonzero(counts >= 255)
    large = np.empty(len(at), _LARGE)
    large["place"], large["count"] = at, counts[at]
    save_array(f"{path}-large", large)


class Counts:
    """Mapped counts written by ``save_counts``, read by place."""

    def __init__(self, path: str) -> None:
        self.small, self.large = map_array(path, np.uint8), map_array(f"{path}-large", _LARGE)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        out = self.small[at].astype(np.int64)
        large = out == 255
        if large.any():
            out[large] = self.large["count"][np.searchsorted(self.large["place"], at[large])]
        return out

    def all(self) -> np.ndarray:
        """Every count in order."""
        out = self.small.astype(np.int64)
        out[self.large["place"]] = self.large["count"]
        return out


def pack_numbers(values: np.ndarray) -> bytes:
    """Numbers as all their first bytes, then all second ones and so on.

    The high bytes of small numbers are then long runs of zeros, which the
    shuffle's compression removes.
    """
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpack_numbers(packed: bytes, kind: type) -> np.ndarray:
    """The numbers given to ``pack_numbers``."""
    rows = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(rows.T).view(kind).ravel()


def tokens(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes with an end mark after each row's words, and each row's first token."""
    words, offsets = word_hashes(data, starts)
    out = np.insert(words, offsets[1:], END)
    return out, offsets + np.arange(len(offsets))


def _range_starts(parts: int) -> np.ndarray:
    """First hash of each of ``parts`` equal ranges."""
    return np.array([(i << 64) // parts for i in range(parts)], np.uint64)


def _dealt(keys: np.ndarray, counts: np.ndarray, firsts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sorted keys, as differences, with counts: one row per range that has any."""
    cuts = np.append(np.searchsorted(keys, firsts), len(keys)).tolist()
    for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            steps = np.diff(keys[a:b], prepend=np.uint64(0))
            packed = [pack_numbers(steps), pack_numbers(counts[a:b].astype(np.uint32))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], "int32"), *(pa.array([v], "binary") for v in packed)],
                ["shard", "keys", "counts"])


def _counter(keys_of: Callable[[np.ndarray, np.ndarray], np.ndarray],
             firsts: Callable[[], np.ndarray]):
    """A mapInArrow function counting the keys of all texts of a task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        for batch in batches:
            for _, _, data, starts in pieces(batch["text"]):
                key, n = np.unique(keys_of(data, starts), return_counts=True)
                keys.append(key)
                counts.append(n)
                if len(keys) > PIECES_AT_ONCE:
                    merged = sum_by_key(keys, counts)
                    keys, counts = [merged[0]], [merged[1]]
        yield from _dealt(*sum_by_key(keys, counts), firsts())
    return count


def _gathered(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    """A shard's number and its keys with counts summed over the tasks."""
    keys = [np.cumsum(unpack_numbers(k.as_py(), np.uint64)) for k in table["keys"]]
    counts = [unpack_numbers(n.as_py(), np.uint32).astype(np.int64) for n in table["counts"]]
    return table["shard"][0].as_py(), *sum_by_key(keys, counts)


def _count_of_counts(counts: np.ndarray) -> list[int]:
    """How many entries were counted once, twice, three and four times."""
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """The discounts for counts of one, two, and three or more.

    Corpora too small to hold every count use half a count.
    """
    if not n1 or not n2 or not n3:
        return (0.5, 0.5, 0.5)
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, start=1))


def _discount(counts: np.ndarray, by_count: tuple[float, ...]) -> np.ndarray:
    return np.array([0.0, *by_count])[np.minimum(counts, 3)]


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class _Runs:
    """The mapped runs of one length, in files by ranges of keys, so a run's rank is its id."""

    def __init__(self, folder: str, starts: tuple[tuple[int, ...], ...]) -> None:
        self.folder, self.length, self.starts = folder, len(starts), np.array(starts[-1])
        self.parts = len(self.starts) - 1
        self.bits = np.uint64(starts[0][-1].bit_length())
        self.shorter = _runs(folder, starts[:-1]) if self.length > 1 else None
        if self.shorter:
            self.contexts = _even_starts(int(self.shorter.starts[-1]), self.parts)
            self.firsts = self.contexts[:-1].astype(np.uint64) << self.bits
        else:
            self.firsts = _range_starts(self.parts)
        self.keys = {k: map_array(f"{folder}/keys-{self.length}-{k}", np.uint64)
                     for k in np.flatnonzero(np.diff(self.starts)).tolist()}

    def counts(self, name: str) -> dict[int, Counts]:
        """The counts called ``name``, one set per file that holds any run."""
        return {k: Counts(f"{self.folder}/{name}-{self.length}-{k}") for k in self.keys}

    def slices(self, keys: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """The files that sorted keys or ranks fall into, with the range of each."""
        cuts = np.append(np.searchsorted(keys, firsts), len(keys)).tolist()
        return ((k, cuts[k], cuts[k + 1]) for k in self.keys if cuts[k + 1] > cuts[k])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Rank of each key, -1 where it is absent."""
        unique, back = np.unique(keys, return_inverse=True)
        ranks = np.full(len(unique), -1, np.int64)
        for k, a, b in self.slices(unique, self.firsts):
            at, hit = _find(self.keys[k], unique[a:b])
            ranks[a:b] = np.where(hit, at + self.starts[k], -1)
        return ranks[back]

    def values(self, arrays: dict[int, np.ndarray | Counts], ranks: np.ndarray) -> np.ndarray:
        """What arrays in order of rank hold for some ranks; 0 for -1."""
        unique, back = np.unique(ranks, return_inverse=True)
        out = np.zeros(len(unique), np.uint64 if arrays is self.keys else np.int64)
        for k, a, b in self.slices(unique, self.starts[:-1]):
            out[a:b] = arrays[k][unique[a:b] - self.starts[k]]
        return out[back]

    def join(self, context: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Keys of runs from the rank of all words but the last, and the last word's id."""
        return (context.astype(np.uint64) << self.bits) | ids.astype(np.uint64)

    def without_first(self, keys: np.ndarray) -> np.ndarray:
        """Rank of each run without its first word, among the runs that are one word shorter."""
        ids = keys & ((np.uint64(1) << self.bits) - np.uint64(1))
        if self.length == 2:
            return ids.astype(np.int64)
        context = self.shorter.values(self.shorter.keys, (keys >> self.bits).astype(np.int64))
        return self.shorter.find(self.join(self.shorter.without_first(context), ids))


@lru_cache(maxsize=16)
def _runs(folder: str, starts: tuple[tuple[int, ...], ...]) -> _Runs:
    return _Runs(folder, starts)


def _even_starts(total: int, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of ranks starts, and the end."""
    return np.array([i * total // parts for i in range(parts + 1)], np.int64)


def _before(ranks: np.ndarray, first: np.ndarray, at_start: int) -> np.ndarray:
    """The rank that ends before each token; ``at_start`` for a text's first token."""
    before = np.concatenate([[at_start], ranks[:-1]])
    before[first[:-1]] = at_start
    return before


def _run_keys(folder: str, starts: tuple[tuple[int, ...], ...]):
    """A function giving the keys of all runs that are one word longer than those known."""
    def keys_of(data: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
        found, first = tokens(data, row_starts)
        words = _runs(folder, starts[:1])
        ids = words.find(found)
        context = _before(ids, first, int(words.find(np.array([END]))[0]))
        for n in range(2, len(starts) + 1):
            runs = _runs(folder, starts[:n])
            ranks = np.full(len(ids), -1, np.int64)
            known = context >= 0
            ranks[known] = runs.find(runs.join(context[known], ids[known]))
            context = _before(ranks, first, -1)
        known = context >= 0
        return (context[known].astype(np.uint64) << np.uint64(starts[0][-1].bit_length())) \
            | ids[known].astype(np.uint64)
    return keys_of


def _settled(length: int) -> str:
    """What the counts that the model uses are called; single words also keep their own."""
    return "settled" if length == 1 else "counts"


def _count_runs(docs: DataFrame, folder: str, length: int, parts: int, keys_of, firsts,
                ) -> tuple[tuple[int, ...], int]:
    """Write all runs of one length with their counts: each file's first rank, and all counts."""
    def save(table: pa.Table) -> pa.Table:
        shard, keys, counts = _gathered(table)
        save_array(f"{folder}/keys-{length}-{shard}", keys)
        save_counts(f"{folder}/counts-{length}-{shard}", counts)
        return pa.table({"shard": pa.array([shard], "int32"), "runs": [len(keys)],
                         "total": [int(counts.sum())]})

    rows = (docs.mapInArrow(_counter(keys_of, firsts), SHARD).groupBy("shard")
            .applyInArrow(save, "shard int, runs long, total long").collect())
    sizes = np.zeros(parts, np.int64)
    for r in rows:
        sizes[r["shard"]] = r["runs"]
    return (0, *np.cumsum(sizes).tolist()), sum(r["total"] for r in rows)


def _count_words_before(spark: SparkSession, folder: str, starts: tuple[tuple[int, ...], ...],
                        ) -> None:
    """Settle the counts of runs one word shorter than the longest of ``starts``.

    They become the number of different words before.  Nothing stands before a
    run that begins a text; it keeps its own count.  Doing it twice changes nothing.
    """
    parts, length = len(starts[0]) - 1, len(starts) - 1

    def list_shorter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _runs(folder, starts)
        for k in (k for batch in batches for k in batch["id"].to_pylist() if k in runs.keys):
            ranks, n = np.unique(runs.without_first(runs.keys[k]), return_counts=True)
            yield from _dealt(ranks.astype(np.uint64), n, runs.shorter.starts[:-1].astype(np.uint64))

    def save(table: pa.Table) -> pa.Table:
        shard, ranks, before = _gathered(table)
        counts = Counts(f"{folder}/counts-{length}-{shard}").all()
        counts[ranks.astype(np.int64) - starts[-2][shard]] = before
        save_counts(f"{folder}/{_settled(length)}-{length}-{shard}", counts)
        return pa.table({"shard": pa.array([shard], "int32")})

    (spark.range(0, parts, 1, parts).mapInArrow(list_shorter, SHARD)
     .groupBy("shard").applyInArrow(save, "shard int").collect())


def _sum_contexts(spark: SparkSession, folder: str, starts: tuple[tuple[int, ...], ...],
                  ) -> tuple[list[int], list[int], int]:
    """Add up the settled counts of all runs of one length by context.

    Returns how many runs have each count from one to four, how many have one,
    two, and three or more, and the sum of all counts.
    """
    length = len(starts)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _runs(folder, starts)
        for k in (k for batch in batches for k in batch["id"].to_pylist() if k in runs.keys):
            counts = Counts(f"{folder}/{_settled(length)}-{length}-{k}").all()
            kinds = [counts == 1, counts == 2, counts >= 3]
            if length > 1:
                begin, end = runs.contexts[k:k + 2].tolist()
                context = (runs.keys[k] >> runs.bits).astype(np.int64) - begin
                sums = np.empty((end - begin, 4), np.int64)
                for i, kind in enumerate((counts, *kinds)):
                    sums[:, i] = np.bincount(context, kind, end - begin)
                save_counts(f"{folder}/contexts-{length}-{k}", sums.ravel())
            yield pa.RecordBatch.from_pydict({
                "stats": [_count_of_counts(counts)], "kinds": [[int(x.sum()) for x in kinds]],
                "total": [int(counts.sum())]})

    parts = len(starts[0]) - 1
    rows = spark.range(0, parts, 1, parts).mapInArrow(
        add_up, "stats array<long>, kinds array<long>, total long").collect()
    if not rows:
        return [0] * 4, [0] * 3, 0
    add = lambda name: np.array([r[name] for r in rows]).sum(axis=0).tolist()
    return add("stats"), add("kinds"), add("total")


def fit_model(docs: DataFrame, order: int = ORDER) -> KneserNeyModel:
    """Count every text of ``docs`` (column ``text``) and write the model's arrays.

    A word's chance depends on up to ``order - 1`` words before it.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark = docs.sparkSession
    docs = docs.select("text")
    folder = new_folder(spark, "language-model")
    parts = partitions(spark)
    words, total = _count_runs(docs, folder, 1, parts, lambda d, s: tokens(d, s)[0],
                               lambda: _range_starts(parts))
    if not total:
        return KneserNeyModel(folder, (words,), 0, 0, ((0.5,) * 3,), 1.0)
    starts, bits = (words,), words[-1].bit_length()
    for length in range(2, order + 1):
        if starts[-1][-1] << bits >= 1 << 64:
            raise ValueError(f"runs of {length} words do not fit 64-bit keys")
        firsts = _even_starts(starts[-1][-1], parts)[:-1].astype(np.uint64) << np.uint64(bits)
        found, _ = _count_runs(docs, folder, length, parts, _run_keys(folder, starts),
                               lambda firsts=firsts: firsts)
        starts = (*starts, found)
    by_length = []
    for length in range(1, order + 1):
        if length < order:
            _count_words_before(spark, folder, starts[:length + 1])
        by_length.append(_sum_contexts(spark, folder, starts[:length]))
    cuts = tuple(discounts(*stats) for stats, _, _ in by_length)
    _, kinds, pairs = by_length[0]
    return KneserNeyModel(folder, starts, total, pairs, cuts,
                          sum(d * n for d, n in zip(cuts[0], kinds)) / pairs)


class _Scorer:
    """The mapped arrays of a model, opened once per worker."""

    def __init__(self, model: KneserNeyModel) -> None:
        self.model = model
        self.runs = [_runs(model.folder, model.starts[:n + 1]) for n in range(len(model.starts))]
        self.words = self.runs[0]
        self.word_counts = self.words.counts("counts")
        self.settled = [r.counts(_settled(r.length)) for r in self.runs]
        self.contexts = [r.counts("contexts") for r in self.runs[1:]]
        self.end_id = int(self.words.find(np.array([END]))[0])

    def _word_chances(self, ids: np.ndarray) -> np.ndarray:
        """Probability of each id without a context."""
        model = self.model
        seen = self.words.values(self.settled[0], ids)
        left = np.maximum(seen - _discount(seen, model.discounts[0]), 0)
        return left / max(model.pairs, 1) + model.word_backoff / (model.vocabulary + 1)

    def _extend(self, n: int, context: np.ndarray, ids: np.ndarray, chance: np.ndarray,
                ) -> np.ndarray:
        """Take one more word of context into ``chance``; returns the rank of each run."""
        runs, by_count = self.runs[n], self.model.discounts[n]
        known = np.flatnonzero(context >= 0)
        # No word has the number of the vocabulary's size, so an unseen one is never found.
        last = np.where(ids[known] < 0, self.model.vocabulary, ids[known])
        keys, back = np.unique(runs.join(context[known], last), return_inverse=True)
        rank = np.full(len(keys), -1, np.int64)
        left, free, total = np.zeros(len(keys)), np.ones(len(keys)), np.ones(len(keys))
        for k, a, b in runs.slices(keys, runs.firsts):
            at, hit = _find(runs.keys[k], keys[a:b])
            rank[a:b] = np.where(hit, at + runs.starts[k], -1)
            count = np.where(hit, self.settled[n][k][at], 0)
            place = (keys[a:b] >> runs.bits).astype(np.int64) - runs.contexts[k]
            about = self.contexts[n - 1][k][4 * place[:, None] + np.arange(4)]
            followed = about[:, 0] > 0
            left[a:b] = np.maximum(count - _discount(count, by_count), 0)
            free[a:b] = np.where(followed, about[:, 1:] @ np.array(by_count), 1)
            total[a:b] = np.where(followed, about[:, 0], 1)
        chance[known] = (left[back] + free[back] * chance[known]) / total[back]
        out = np.full(len(ids), -1, np.int64)
        out[known] = rank[back]
        return out

    def log_chances(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log10 probability of each token after those before it in its text."""
        chance = self._word_chances(ids)
        context = _before(ids, first, self.end_id)
        for n in range(1, len(self.runs)):
            context = _before(self._extend(n, context, ids, chance), first, -1)
        return np.log10(chance)


@lru_cache(maxsize=2)
def _scorer(model: KneserNeyModel) -> _Scorer:
    return _Scorer(model)


def score_texts(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """``docs`` with token counts and log10 probabilities, in place of columns so named.

    Adds ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (add-one
    unigrams), ``score`` (the model) and ``perplexity`` per token.
    """
    added = {"n_tokens": "bigint", "n_known": "bigint", "train_tokens": "bigint",
             "base_score": "double", "score": "double", "perplexity": "double"}
    docs = docs.drop(*added)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(model)
        for batch in batches:
            for i, j, data, starts in pieces(batch["text"]):
                found, first = tokens(data, starts)
                ids = scorer.words.find(found)
                counts = scorer.words.values(scorer.word_counts, ids)
                base = np.log10((counts + 1) / (model.train_tokens + model.vocabulary + 1))
                chances = scorer.log_chances(ids, first)
                at, n = first[:-1], np.diff(first)
                total = np.add.reduceat(chances, at)
                columns = [n, np.add.reduceat((counts > 0).astype(np.int64), at),
                           np.full(j - i, model.train_tokens), np.add.reduceat(base, at), total,
                           10 ** np.minimum(-total / n, 300)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(i, j - i).columns, *map(pa.array, columns)],
                    [*batch.schema.names, *added])

    return docs.mapInArrow(score, extended(docs.schema, added))
