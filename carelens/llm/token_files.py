"""Token ids in fixed-width, bit-packed files with random access.

Each id takes the fewest bits that hold the vocabulary.  A file is

    magic ``TIDS0001``                       8 bytes
    blocks of up to BLOCK_IDS packed ids     each starting on a byte
    document ends                            8 bytes each, in ids from the file's start
    document ids                             8 bytes each
    block offsets                            8 bytes each, in bytes from the file's start
    footer: bits, ids, documents, blocks     8 bytes each

with all integers little-endian, and the lowest bit of an id first.  A reader
unpacks whole blocks with numpy, or finds a single document through the block
offsets.

Texts are dealt by ranges of ``doc_id``, or of other columns, and sorted, one
file per range, so the files in order hold the corpus in order.

Results for odd input: a null text is its end id alone; repeated ids stay next
to each other in no defined order; an empty table gives no files and no rows;
extra columns are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelens.llm.files import map_array, new_file, new_folder, partitions, written

MAGIC = b"TIDS0001"
BLOCK_IDS = 1 << 16
KNOWN_WORDS = 1_000_000
TEXTS_AT_ONCE = 500
WORDS_AT_ONCE = 1000


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a stream of ``bits`` bits each, padded to a whole byte."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = (ids[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(spread.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(data: np.ndarray, count: int, bits: int) -> np.ndarray:
    """The first ``count`` ids of a packed stream."""
    if bits in (8, 16, 32):
        return data[:count * bits // 8].view(f"<u{bits // 8}").astype(np.uint32)
    spread = np.unpackbits(data, count=count * bits, bitorder="little").reshape(count, bits)
    return (spread.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(
        axis=1, dtype=np.uint32)


class TokenFileWriter:
    """Writes documents one after the other; memory holds one block and the document index."""

    def __init__(self, out, bits: int) -> None:
        self.out, self.bits, self.at = out, bits, len(MAGIC)
        self.ids: list[np.ndarray] = []
        self.waiting = self.total = 0
        self.ends: list[int] = []
        self.docs: list[int] = []
        self.blocks: list[int] = []
        out.write(MAGIC)

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Append one document."""
        self.ids.append(ids)
        self.waiting += len(ids)
        self.total += len(ids)
        self.docs.append(doc_id)
        self.ends.append(self.total)
        if self.waiting >= BLOCK_IDS:
            self._write_blocks(last=False)

    def _write_blocks(self, last: bool) -> None:
        ids = np.concatenate(self.ids) if self.ids else np.zeros(0, np.uint32)
        stop = len(ids) if last else len(ids) - len(ids) % BLOCK_IDS
        for i in range(0, stop, BLOCK_IDS):
            block = pack(ids[i:min(i + BLOCK_IDS, stop)], self.bits)
            self.blocks.append(self.at)
            self.at += len(block)
            self.out.write(block)
        self.ids, self.waiting = [ids[stop:]], len(ids) - stop

    def close(self) -> None:
        """Write what is left and the index; the stream itself stays open."""
        self._write_blocks(last=True)
        for part in (self.ends, self.docs, self.blocks,
                     [self.bits, self.total, len(self.docs), len(self.blocks)]):
            self.out.write(np.array(part, "<i8").tobytes())


class TokenFile:
    """A memory-mapped token file."""

    def __init__(self, path: str) -> None:
        self.data = map_array(path, np.uint8)
        if self.data[:8].tobytes() != MAGIC:
            raise ValueError(f"{path}: not a token file")
        footer = self._numbers(len(self.data) - 32, 4)
        self.bits, self.total, docs, blocks = footer.tolist()
        at = len(self.data) - 32 - 8 * (2 * docs + blocks)
        self.ends = self._numbers(at, docs)
        self.docs = self._numbers(at + 8 * docs, docs)
        self.blocks = np.append(self._numbers(at + 16 * docs, blocks), at)

    def _numbers(self, at: int, count: int) -> np.ndarray:
        return np.frombuffer(self.data[at:at + 8 * count].tobytes(), "<i8")

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids from ``start`` up to ``end``, reading only the blocks that hold them."""
        if end <= start:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK_IDS, (end - 1) // BLOCK_IDS
        found = [unpack(self.data[self.blocks[k]:self.blocks[k + 1]],
                        min(BLOCK_IDS, self.total - k * BLOCK_IDS), self.bits)
                 for k in range(first, last + 1)]
        return np.concatenate(found)[start - first * BLOCK_IDS:end - first * BLOCK_IDS]

    def document(self, index: int) -> np.ndarray:
        """The ids of the document at a place in the file."""
        return self.ids(int(self.ends[index - 1]) if index else 0, int(self.ends[index]))


class TextEncoder:
    """Encodes texts, word by word where the tokenizer drops white space.

    Such a tokenizer gives a word the same ids wherever it stands, so each
    word is encoded once and remembered, up to ``KNOWN_WORDS`` of them.
    """

    def __init__(self, definition: str, by_word: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = by_word
        self._forget()

    @property
    def bits(self) -> int:
        """Bits that hold every id."""
        return max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())

    def _forget(self) -> None:
        # A word that is looked up for the first time gets the next number.
        self.known: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self) -> None:
        """Encode the words that have a number but no ids yet."""
        missing = len(self.known) - (len(self.ends) - 1)
        words = [w.decode("utf-8") for w in islice(reversed(self.known), missing)][::-1]
        groups = [words[i:i + WORDS_AT_ONCE] for i in range(0, missing, WORDS_AT_ONCE)]
        ids, sizes = [self.ids], []
        for group, found in zip(groups, self.tokenizer.encode_batch(
                groups, is_pretokenized=True, add_special_tokens=False)):
            ids.append(np.array(found.ids, np.uint32))
            sizes.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(group)))
        self.ids = np.concatenate(ids)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; null is empty."""
        texts = [t or "" for t in texts]
        if not self.by_word:
            return [np.array(e.ids, np.uint32) for e in
                    self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        split = (t.encode("utf-8").split() for t in texts)
        rows = [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
                for words in split]
        if len(self.known) >= len(self.ends):
            self._learn()
        return [self._joined(r) for r in rows]

    def _joined(self, rows: np.ndarray) -> np.ndarray:
        starts, sizes = self.ends[rows], self.ends[rows + 1] - self.ends[rows]
        skip = starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]) if len(rows) else starts
        return self.ids[np.repeat(skip, sizes) + np.arange(int(sizes.sum()))]


@lru_cache(maxsize=1)
def _encoder(definition: str, by_word: bool) -> TextEncoder:
    """One encoder per worker process, so that known words serve later tasks too."""
    return TextEncoder(definition, by_word)


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, by_word: bool = False,
                 order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into files in the ``order`` of some columns.

    ``tokenizer`` is a tokenizer's JSON definition.  Each document ends with
    ``end_id``.  Set ``by_word`` for tokenizers that
    drop white space and never join across it.  Returns one row per file:
    ``path``, ``first_id`` (``doc_id`` of the first document), ``documents``, ``tokens`` and
    ``start`` (tokens in all files before it).
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "tokens")
    shared = spark.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder = _encoder(shared.value, by_word)
        first_id = first["doc_id"][0].as_py()
        place = TaskContext.get().partitionId()
        path = f"{folder}/{place:010d}.tokens"
        with new_file(path) as out:
            writer = TokenFileWriter(out, max(encoder.bits, int(end_id).bit_length()))
            while first is not None:
                for i in range(0, first.num_rows, TEXTS_AT_ONCE):
                    part = first.slice(i, TEXTS_AT_ONCE)
                    for doc, ids in zip(part["doc_id"].to_pylist(),
                                        encoder.encode(part["text"].to_pylist())):
                        writer.add(doc, np.append(ids, np.uint32(end_id)))
                first = next(batches, None)
            writer.close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([path]), *(pa.array([v], "int64") for v in
                                 (first_id, len(writer.docs), writer.total))],
            ["path", "first_id", "documents", "tokens"])

    parts = (docs.select("doc_id", "text", *(c for c in order if c != "doc_id"))
             .repartitionByRange(partitions(spark), *order).sortWithinPartitions(*order))
    files = written(parts.mapInArrow(write, "path string, first_id long, documents long, "
                                            "tokens long"), "token-files")
    # One short row per file, of which the starts are the running sum.
    rows = sorted(files.collect(), key=lambda r: r["path"])
    starts = np.concatenate([[0], np.cumsum([r["tokens"] for r in rows])]).tolist()
    return spark.createDataFrame([(*r, s) for r, s in zip(rows, starts)],
                                 "path string, first_id long, documents long, tokens long, "
                                 "start long")


def read_tokens(files: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                yield from _documents(TokenFile(path), start)

    tasks = max(1, files.count())
    return files.select("path", "start").repartition(tasks, F.col("path")).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _documents(file: TokenFile, start: int) -> Iterator[pa.RecordBatch]:
    """The documents of a file, a bounded number of ids at a time."""
    begins = np.concatenate([[0], file.ends[:-1]])
    i = 0
    while i < len(file.docs):
        j = max(i + 1, int(np.searchsorted(file.ends, begins[i] + 16 * BLOCK_IDS, "right")))
        ids = file.ids(int(begins[i]), int(file.ends[j - 1])).astype("<u4")
        cuts = [(a - begins[i], b - begins[i]) for a, b in zip(begins[i:j], file.ends[i:j])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(file.docs[i:j]), pa.array(begins[i:j] + start),
             pa.array(file.ends[i:j] - begins[i:j]),
             pa.array([zlib.crc32(ids[a:b]) for a, b in cuts], "int64")],
            ["doc_id", "start", "n_tokens", "ids_crc32"])
        i = j
