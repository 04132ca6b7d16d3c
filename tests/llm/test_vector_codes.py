import hashlib

import numpy as np

from carelens.llm import vector_codes
from llm.corpus import clashing
from llm.test_hard_negatives import SCHEMA, vectors


def brute_force(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((i, [int(np.floor(256 * float(x))) for x in v]) for i, _, v in rows
                  if v is not None and len(v) == 8
                  and all(x is not None and np.isfinite(x) for x in v))
    size = 8 // parts
    cut = {i: [tuple(v[p * size:(p + 1) * size]) for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        members = [{} for _ in range(parts)]
        for v in cut.values():
            for p in range(parts):
                members[p].setdefault(nearest(p, v[p])[1], []).append(v[p])
        for p in range(parts):
            for k, found in members[p].items():
                books[p][k] = tuple(sum(c) // len(found) for c in zip(*found))
    out = {}
    for i, v in cut.items():
        best = [nearest(p, v[p]) for p in range(parts)]
        out[i] = (bytes(k for _, k in best), sum(d for d, _ in best))
    text = ",".join(str(x) for book in books for e in book for x in e)
    return out, hashlib.sha256(text.encode()).hexdigest()


def test_codes_equal_comparing_with_every_entry(spark):
    rows = vectors()
    df = clashing(spark.createDataFrame(rows, SCHEMA)).repartition(5)
    for parts, entries in ((2, 64), (4, 7)):
        width, books = vector_codes.fit_codebooks(df, parts, entries)
        coded = vector_codes.encode_vectors(df, width, books)
        assert set(df.columns) < set(coded.columns)
        found = {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in coded.collect()}
        assert (found, vector_codes.codebooks_digest(books)) == brute_force(rows, parts, entries, 2)


def test_nearest_entry_with_ties_far_points_and_equal_entries():
    rng = np.random.default_rng(4)
    for size in (1, 2, 40, 64):
        entries = rng.integers(-20, 20, (size, 3))
        entries[size // 2:] = entries[0]
        points = np.concatenate([rng.integers(-25, 25, (500, 3)), rng.integers(-10**6, 10**6, (50, 3))])
        apart = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        found, squared = vector_codes.Slices(entries).nearest(points)
        assert (found == apart.argmin(axis=1)).all() and (squared == apart.min(axis=1)).all()


def test_few_rows_uneven_parts_and_an_empty_table(spark):
    rows = [(1, None, [1.0, 2.0, 3.0]), (1, None, [1.0, 2.0, 3.0]), (2, 3, [0.5, 0.0, -1.0])]
    df = spark.createDataFrame(rows, SCHEMA)
    width, books = vector_codes.fit_codebooks(df, 2)
    assert books.shape == (2, 3, 2)
    assert [r["error"] for r in vector_codes.encode_vectors(df, width, books).collect()] == [0] * 3
    empty = df.limit(0)
    assert vector_codes.encode_vectors(empty, *vector_codes.fit_codebooks(empty)).count() == 0
