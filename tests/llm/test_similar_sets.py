import itertools
import random
import re

import numpy as np
import pytest

from carelens.llm import similar_sets
from llm.corpus import SCHEMA, clashing, corpus, edited, text


def brute_force(rows):
    """Sets, then components by comparing every two texts."""
    sets = {}
    for doc, body, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub(
            "[A-Z]", lambda m: m[0].lower(), body or ""))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words \
            else set()
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {d: (len(sets[d]), root(d)) for d in sets}


def result(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


@pytest.mark.parametrize("boundary", [None, 0, 40, 10_000])
def test_components_equal_comparing_all_pairs(spark, monkeypatch, boundary):
    if boundary is not None:
        monkeypatch.setattr(similar_sets, "_boundary", lambda *_: boundary)
    rng = random.Random(3)
    original = text(rng, lines=9)
    near = [(10_000 + i, edited(rng, original, rng.randint(1, 9)), "en", "s") for i in range(60)]
    rows = corpus() + near
    docs = clashing(spark.createDataFrame(rows, SCHEMA))
    assert result(similar_sets.link_similar(docs)) == brute_force(rows)


def test_large_groups_are_checked_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "GROUP_SHINGLES", 400)
    rng = random.Random(4)
    original = text(rng, lines=6)
    rows = [(i, edited(rng, original, rng.randint(0, 7)), "en", "s") for i in range(70)]
    assert result(similar_sets.link_similar(spark.createDataFrame(rows, SCHEMA))) \
        == brute_force(rows)


def test_empty_table_and_repeated_rows(spark):
    assert result(similar_sets.link_similar(spark.createDataFrame([], SCHEMA))) == {}
    rows = [(1, "a b c d e f", "en", "s")] * 2 + [(2, "a b c d e f", "en", "s")]
    found = similar_sets.link_similar(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]


def test_connected_finds_long_chains(spark):
    chain = [(i + 1, i) for i in range(40)] + [(101, 100), (102, 100)]
    found = similar_sets.connected(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r["node"]: r["smallest"] for r in found} == \
        {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100}


def test_boundary_is_where_pair_keys_stop_saving():
    assert similar_sets.choose_boundary([(4, 1, 5), (9, 3, 4), (20, 50, 10), (30, 90, 20)]) == 9
    assert similar_sets.choose_boundary([(4, 5, 1)]) == 0


def test_prefix_holds_the_common_shingles():
    rng = np.random.default_rng(1)
    for _ in range(300):
        size = int(rng.integers(4, 60))
        a = np.sort(rng.choice(1000, size, replace=False))
        b = np.sort(np.concatenate([a[rng.permutation(size)[int(rng.integers(0, size // 5 + 1)):]],
                                    2000 - rng.choice(900, int(rng.integers(0, size // 5 + 1)),
                                                      replace=False)]))
        common = len(np.intersect1d(a, b))
        if similar_sets.linked(common, len(a), len(b)):
            for k in (1, 2):
                heads = [x[:similar_sets.prefix_length(len(x), k)] for x in (a, b)]
                assert len(np.intersect1d(*heads)) >= k


def test_linked_sets_may_be_partners_on_their_first_common_shingle():
    rng = np.random.default_rng(2)
    tried = 0
    for _ in range(3000):
        common, more = int(rng.integers(4, 60)), rng.integers(0, 14, 2)
        sets = [np.sort(rng.permutation(np.concatenate([np.arange(common) * 7,
                                                        k + 1 + 7 * rng.permutation(60)[:m]])))
                for k, m in enumerate(more)]
        sizes = np.array([len(s) for s in sets])
        if similar_sets.linked(common, *sizes):
            tried += 1
            places = np.array([np.searchsorted(s, 0) for s in sets])
            least, most = similar_sets.partner_sizes(sizes, places)
            assert (least <= sizes[::-1]).all() and (sizes[::-1] <= most).all()
    assert tried > 300
