import hashlib
import random

import numpy as np
import pyarrow as pa

from carelens.llm import repeats
from llm.corpus import SCHEMA, clashing, corpus


def brute_force(rows):
    """The first text with each 50-byte string, by a dictionary over all of them."""
    first = {}
    texts = {doc: (body or "").encode() for doc, body, *_ in rows}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - 49):
            first.setdefault(texts[doc][i:i + 50], doc)
    out = {}
    for doc, raw in texts.items():
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - 49):
            if first[raw[i:i + 50]] < doc:
                gone[i:i + 50] = True
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out[doc] = (len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept)
    return out


def result(df):
    return {r[0]: (*r[1:5], bytes(r[5])) for r in df.collect()}


def test_removed_bytes_equal_a_dictionary_of_all_strings(spark, monkeypatch):
    rows = corpus()
    docs = clashing(spark.createDataFrame(rows, SCHEMA)).repartition(5)
    assert result(repeats.remove_repeats(docs)) == brute_force(rows)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 2000)
    assert result(repeats.remove_repeats(docs)) == brute_force(rows)


def test_no_task_holds_a_crowded_anchor(spark, monkeypatch):
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choices("abcdefgh", k=n))
    passage = letters(150)
    rows = [(i, letters(60) + passage + letters(60), "", "") for i in range(300)]
    held, judge = [], repeats._smallest_ids
    monkeypatch.setattr(repeats, "_smallest_ids",
                        lambda stretch, data: held.append(len(stretch)) or judge(stretch, data))
    table = pa.table({"doc_id": [r[0] for r in rows], "text": [r[1] for r in rows],
                      "part": pa.array([0] * len(rows), "int32")})
    for crowd in (1000, 100):
        listed = repeats._list_anchors(1, crowd)(table)
        sent = repeats._send_stretches(1)(table, repeats._shared_anchors(crowd)(listed))
        found = repeats._remove(table, repeats._judge(sent))
        want = brute_force(rows)
        assert {r["doc_id"]: r["kept"] for r in found.to_pylist()} == \
            {doc: w[-1] for doc, w in want.items()}
        assert (max(held, default=0) > 100) == (crowd == 1000)
        held.clear()
    rows += [(1000 + i, *rest) for i, *rest in corpus()]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert result(repeats.remove_repeats(docs, crowd=20)) == brute_force(rows)


def test_overlapping_and_touching_repeats(spark):
    rng = random.Random(1)
    letters = lambda n: "".join(rng.choices("abcdefgh", k=n))
    a, b = letters(120), letters(90)
    rows = [(1, a, "", ""), (2, b, "", ""), (3, a[30:] + b[:60] + "é" * 30, "", ""),
            (4, "é" * 40 + a[:49], "", ""), (5, a[:50], "", ""), (0, b[20:75], "", ""),
            (6, "z" * 200, "", ""), (7, "y" + "z" * 120, "", ""), (8, "", "", ""),
            (9, None, "", "")]
    assert result(repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows)
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_intervals_hold_all_repeated_strings():
    rng = np.random.default_rng(2)
    data = rng.integers(97, 100, 3000).astype(np.uint8)
    data = np.concatenate([data, data[500:900], np.full(80, 97, np.uint8)])
    for least in (5, 9, 50):
        places, interval = repeats.repeated_intervals(data, least)
        found = {}
        for p, k in zip(places.tolist(), interval.tolist()):
            found.setdefault(k, set()).add(p)
        padded = data.tobytes()
        want = {}
        for i in range(len(data) - least + 1):
            want.setdefault(padded[i:i + least], set()).add(i)
        whole = [s for s in ({p for p in g if p + least <= len(data)} for g in found.values())
                 if len(s) > 1]
        assert sorted(map(sorted, whole)) == sorted(sorted(s) for s in want.values() if len(s) > 1)
