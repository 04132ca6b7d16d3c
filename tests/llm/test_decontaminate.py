import random
import re

import numpy as np
import pyarrow as pa

from carelens.llm import decontaminate
from carelens.llm.text import utf8
from llm.corpus import SCHEMA, clashing, corpus, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(rows, items, window=10):
    out = {}
    for doc, body, *_ in rows:
        found, hit, hits = words(body), set(), set()
        for item, question in items:
            w = words(question)
            for i in range(max(1, len(w) - window + 1) if w else 0):
                run = w[i:i + window]
                for j in range(len(found) - len(run) + 1):
                    if found[j:j + len(run)] == run:
                        hit |= set(range(j, j + len(run)))
                        hits.add(str(item))
        out[doc] = (len(found), len(hit), sorted(hits))
    return out


def test_equals_comparing_every_window(spark, monkeypatch):
    rng = random.Random(6)
    rows = corpus(60)
    long = next(t for _, t, *_ in rows if t and len(t.split()) > 40)
    items = [(1, sentence(rng, words=25)), (2, " ".join(long.split()[3:20])), (10, "Word!"),
             (11, "a, b c"), (12, None), (13, "--"), (2, " ".join(long.split()[3:20])),
             (14, " ".join(long.upper().split()[10:30])), (15, "ab ab ab")]
    rows += [(9001, f"Intro:{items[0][1].upper()} é—end", "en", "s"), (9002, "c a b C", "en", "s")]
    docs = clashing(spark.createDataFrame(rows, SCHEMA))
    tests = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(rows, items)
    for lane in (decontaminate.LANE, 3):
        monkeypatch.setattr(decontaminate, "LANE", lane)
        found = decontaminate.find_benchmark_text(docs, tests).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in found} == want
        for r in found:
            passages = [r["text"][s["start"]:s["end"]] for s in r["spans"]]
            assert sum(len(words(p)) for p in passages) == r["n_hit"]
    assert want[9001][1] == 25
    assert decontaminate.find_benchmark_text(docs.limit(0), tests).count() == 0
    assert {r["n_hit"] for r in
            decontaminate.find_benchmark_text(docs, tests.limit(0)).collect()} == {0}


def test_automaton_equals_comparing_every_window_of_few_words():
    # Few different words make long overlaps, repeats and patterns inside others.
    rng = random.Random(12)
    for window in (1, 2, 4):
        draw = lambda most: " ".join(rng.choices("abc", k=rng.randint(0, most)))
        items = [(k, draw(9)) for k in range(6)]
        rows = [(k, draw(40)) for k in range(40)]
        automaton = decontaminate.build_automaton(
            pa.array([t for _, t in items]), np.arange(len(items)), window)
        data, starts = utf8(pa.array([t for _, t in rows]))
        counts, found = decontaminate.find_matches(automaton, data, starts, window)
        for (doc, want), count in zip(brute_force(rows, items, window).items(), counts):
            ranges, owners = found.get(doc, ([], []))
            assert (count, sum(b - a for a, b in ranges), [str(k) for k in owners]) == want


def test_any_number_of_items_takes_one_scan(spark):
    rng = random.Random(4)
    items = spark.createDataFrame([(k, sentence(rng, words=200)) for k in range(2000)],
                                  "item_id long, text string")
    docs = spark.createDataFrame(corpus(20), SCHEMA)
    found = decontaminate.find_benchmark_text(docs, items)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    assert found.count() == docs.count()
