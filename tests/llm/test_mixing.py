import re

import pytest

from carelens.llm import mixing
from llm.corpus import SCHEMA, clashing, corpus


def test_targets_share_the_budget_by_weight():
    assert mixing.source_targets({"a": 100, "b": 100, None: 100}) == \
        {"a": 200.0, "b": pytest.approx(500 / 3), None: pytest.approx(250 / 3)}
    assert mixing.source_targets({"a": 10}) == {"a": 15.0}
    assert mixing.source_targets({"a": 0, "b": 0}) == {"a": 0.0, "b": 0.0}
    assert mixing.source_targets({}) == {}


def test_sources_come_near_their_targets(spark):
    rows = [r for r in corpus(1200) if not r[1] or len(r[1]) < 3000]
    docs = clashing(spark.createDataFrame(rows, SCHEMA)).repartition(5)
    plan = mixing.plan_mix(docs).collect()
    size = {d: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t, *_ in rows}
    assert {r["doc_id"]: r["size"] for r in plan} == size
    by_source = {}
    for r in plan:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        by_source.setdefault((r["source"], r["source_size"], r["target"]), []).append(r)
    assert len(by_source) == 6
    for (_, total, target), found in by_source.items():
        assert sum(r["size"] for r in found) == total
        assert abs(sum(r["taken"] for r in found) - target) <= 2 * max(r["size"] for r in found)
    again = {r["doc_id"]: r["taken"] for r in mixing.plan_mix(docs.repartition(2)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in plan}


def test_mix_is_in_order_and_repeats_texts(spark):
    rows = corpus(80)
    docs = clashing(spark.createDataFrame(rows, SCHEMA))
    mix = mixing.mix_sources(docs)
    assert mix.columns == docs.columns
    found = [r["doc_id"] for r in mix.collect()]
    times = {r["doc_id"]: r["times"] for r in mixing.plan_mix(docs).collect() if r["times"]}
    assert {d: found.count(d) for d in set(found)} == times
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_a_single_text_and_ties(spark):
    rows = [(i, "a b c", "en", "s") for i in range(4)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r["taken"] for r in plan) == 18
