"""WARC archives of web pages, and a normaliser for archives packed as one gzip stream.

Archives are often compressed whole, which makes every record reachable only by
inflating all before it.  ``normalise`` inflates such a file once, block by
block, writes every record again as a gzip member of its own, and writes an
index of the members' offsets beside it, so that readers can seek to a record.

Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES`` the one with
the largest ``page_id`` is stored as a response and the others refer to it.

Results for odd input: a null page has an empty payload; a null address has no
target header; white space in addresses is percent-encoded; an empty table
gives no archives and no rows; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.files import map_array, new_file, new_folder, open_path, written

LEAST_REVISIT_BYTES = 1000
READ_BYTES = 1 << 20
RECORD_TIME = "2000-01-01T00:00:00Z"

_PAGE = "urn:page:"
_LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)", re.I)


def page_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: the page as an HTTP response, or only its HTTP header for a revisit."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{_PAGE}{page_id}>", f"WARC-Date: {RECORD_TIME}",
            f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_PAGE}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Headers (lower-case names), HTTP header and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    fields = {k.lower(): v for k, v in fields.items()}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    return {"headers": fields, "http": http, "payload": payload}


def split_records(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records from a stream of uncompressed archive bytes."""
    held, size = bytearray(), 0
    for block in blocks:
        held += block
        while True:
            if not size:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                length = _LENGTH.search(held, 0, end + 2)
                if not length:
                    raise ValueError("record without Content-Length")
                size = end + 4 + int(length[1]) + 4
            if len(held) < size:
                break
            yield bytes(held[:size])
            del held[:size]
            size = 0
    if held.strip():
        raise ValueError("the archive ends within a record")


def inflate(path: str) -> Iterator[bytes]:
    """Uncompressed bytes of a gzip file of one or many members, in bounded blocks."""
    store, source = open_path(path)
    unzip = zlib.decompressobj(31)
    with store.open_input_stream(source, compression=None) as stream:
        while data := stream.read(READ_BYTES):
            while data:
                yield unzip.decompress(data, READ_BYTES)
                data = unzip.unconsumed_tail
                if unzip.eof:
                    data, unzip = unzip.unused_data, zlib.decompressobj(31)
        yield unzip.flush()


def normalise(source: str, target: str) -> int:
    """Rewrite an archive with one gzip member per record, and its index at ``target.idx``.

    The index holds the members' start offsets and the end of the last, as
    little-endian 64-bit integers.  Returns the number of records.
    """
    offsets = [0]
    with new_file(target) as out:
        for record in split_records(inflate(source)):
            pack = zlib.compressobj(6, zlib.DEFLATED, 31)
            member = pack.compress(record) + pack.flush()
            out.write(member)
            offsets.append(offsets[-1] + len(member))
    with new_file(f"{target}.idx") as out:
        out.write(np.array(offsets, "<i8").tobytes())
    return len(offsets) - 1


def read_record(archive: np.ndarray, offsets: np.ndarray, index: int) -> dict:
    """One record of a normalised archive, found through its index."""
    return parse_record(zlib.decompress(archive[offsets[index]:offsets[index + 1]].tobytes(), 31))


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html`` and the page that each page repeats (null: none).

    Only digests are shuffled to find repeats, and a digest's largest id is
    taken by partial aggregation, so a page found everywhere is no hot group.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = written(pages.select("page_id", F.sha1(payload).alias("digest"),
                                   F.octet_length(payload).alias("n"))
                      .filter(F.col("n") >= LEAST_REVISIT_BYTES).drop("n"), "page-digests")
    kept = (digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
            .filter("n > 1").drop("n"))
    repeats = (digests.join(kept, "digest").filter("page_id != refers_to")
               .select("page_id", "refers_to"))
    return pages.select("page_id", "url", "html").join(repeats, "page_id", "left")


def write_archives(pages: DataFrame) -> DataFrame:
    """Write marked pages as archives of one gzip stream each; returns their paths."""
    folder = new_folder(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        path = f"{folder}/pages-{batch['page_id'][0].as_py():020d}.warc.gz"
        pack = zlib.compressobj(1, zlib.DEFLATED, 31)
        with new_file(path) as out:
            while batch is not None:
                for row in zip(*(batch[c].to_pylist() for c in
                                 ("page_id", "url", "html", "refers_to"))):
                    out.write(pack.compress(page_record(
                        row[0], row[1], (row[2] or "").encode("utf-8"), row[3])))
                batch = next(batches, None)
            out.write(pack.flush())
        yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return written(pages.select("page_id", "url", "html", "refers_to")
                   .mapInArrow(write, "path string"), "archive-paths")


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Normalise every archive of ``archives`` (``path``), one task each; returns the new paths."""
    folder = new_folder(archives.sparkSession, "normal-archives")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch["path"].to_pylist():
                target = f"{folder}/{source.rsplit('/', 1)[-1]}"
                n = normalise(source, target)
                yield pa.RecordBatch.from_arrays([pa.array([target]), pa.array([n])],
                                                 ["path", "records"])

    return written(_one_task_each(archives).mapInArrow(rewrite, "path string, records long"),
                   "normal-archive-paths")


def _one_task_each(archives: DataFrame) -> DataFrame:
    return archives.repartition(max(1, archives.count()), F.col("path"))


def read_pages(archives: DataFrame) -> DataFrame:
    """The records of normalised archives, with digests of what their payloads are.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``; a revisit has the length and digest of
    the payload it stands for.
    """
    def rows(path: str) -> Iterator[tuple]:
        archive, offsets = map_array(path, np.uint8), map_array(f"{path}.idx", "<i8")
        for i in range(len(offsets) - 1):
            record = read_record(archive, offsets, i)
            head = record["headers"]
            number = lambda name: int(head[name].strip("<>").removeprefix(_PAGE))
            revisit = head["warc-type"] == "revisit"
            yield (number("warc-record-id"), head.get("warc-target-uri"),
                   int(_LENGTH.search(record["http"])[1]) if revisit else len(record["payload"]),
                   head["warc-payload-digest"].removeprefix("sha1:") if revisit
                   else hashlib.sha1(record["payload"]).hexdigest(),
                   head["warc-type"], number("warc-refers-to") if revisit else None)

    kinds = {"page_id": "int64", "url": "string", "payload_bytes": "int64",
             "payload_digest": "string", "record_type": "string", "refers_to": "int64"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                found = list(zip(*rows(path)))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(found, kinds.values())], list(kinds))

    return _one_task_each(archives).mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long")
