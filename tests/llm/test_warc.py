import gzip
import hashlib
import random

import numpy as np
import pytest

from carelens.llm import warc

SCHEMA = "page_id long, url string, html string, record_type string"


def pages():
    rng = random.Random(4)
    big = ["".join(rng.choices("abc<>é\r\n", k=1500)) for _ in range(3)]
    rows = [(i, f"http://a.b/{i}?q=x y\r\né", rng.choice(big + ["short", None, ""]), "x")
            for i in range(60)]
    return rows + [(60, None, "Content-Length: 5\r\n\r\nWARC/1.1", "x"), (61, "u", "z" * 999, "x"),
                   (62, "u", "z" * 999, "x"), (63, "u", "é" * 500, "x"), (64, "u", "é" * 500, "x")]


def test_pages_survive_the_round_trip(spark):
    rows = pages()
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    archives = warc.normalise_archives(warc.write_archives(warc.mark_revisits(df)))
    found = {r["page_id"]: r for r in warc.read_pages(archives).collect()}
    raw = {i: (html or "").encode() for i, _, html, _ in rows}
    assert len(found) == len(rows)
    for i, body in raw.items():
        first = max(k for k, other in raw.items() if other == body) if len(body) >= 1000 else i
        r = found[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
        assert (r["record_type"], r["refers_to"]) == \
            (("response", None) if first == i else ("revisit", first))


def test_every_record_is_a_member_of_its_own(tmp_path):
    records = [warc.page_record(i, "http://x", b"body %d" % i * i, None) for i in range(30)]
    source, target = tmp_path / "whole.gz", tmp_path / "members.gz"
    source.write_bytes(gzip.compress(b"".join(records)))
    assert warc.normalise(str(source), str(target)) == 30
    data = np.fromfile(target, np.uint8)
    offsets = np.fromfile(f"{target}.idx", "<i8")
    assert gzip.decompress(data.tobytes()) == b"".join(records)
    for i in (29, 0, 17):
        assert gzip.decompress(data[offsets[i]:offsets[i + 1]].tobytes()) == records[i]
        assert warc.read_record(data, offsets, i)["payload"] == b"body %d" % i * i
    again = tmp_path / "again.gz"
    assert warc.normalise(str(target), str(again)) == 30
    assert again.read_bytes() == target.read_bytes()


def test_cut_archives_fail(tmp_path):
    (tmp_path / "cut.gz").write_bytes(gzip.compress(warc.page_record(1, None, b"x" * 50, None)[:-9]))
    with pytest.raises(ValueError):
        warc.normalise(str(tmp_path / "cut.gz"), str(tmp_path / "out.gz"))


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert warc.read_pages(warc.normalise_archives(
        warc.write_archives(warc.mark_revisits(df)))).count() == 0
