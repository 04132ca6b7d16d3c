import math
import re
from collections import Counter

import numpy as np
import pytest

from carelens.llm import perplexity
from llm.corpus import SCHEMA, clashing, corpus


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")),
            None]


def brute_force(train, texts, order):
    """The model by dictionaries, and the add-one unigram score."""
    runs = [Counter() for _ in range(order + 1)]
    for body in train:
        found = [None, *tokens(body)]
        for n in range(1, order + 1):
            runs[n].update(tuple(found[i:i + n]) for i in range(n == 1, len(found) - n + 1))
    words, after = runs[1], {}
    for n in range(1, order):
        before = Counter(run[1:] for run in runs[n + 1])
        runs[n] = {run: before[run] or count for run, count in runs[n].items()}
    for n in range(2, order + 1):
        for run, count in runs[n].items():
            after.setdefault(run[:-1], []).append(count)
    cuts = [perplexity.discounts(*(sum(n == k for n in c.values()) for k in (1, 2, 3, 4)))
            for c in runs]
    cut = lambda n, d: d[min(n, 3) - 1] if n else 0
    pairs = sum(runs[1].values())
    free = sum(cut(n, cuts[1]) for n in runs[1].values()) / pairs

    def chance(h, w):
        n, d = runs[len(h) + 1].get((*h, w), 0), cuts[len(h) + 1]
        if not h:
            return max(n - cut(n, d), 0) / pairs + free / (len(words) + 1)
        low = chance(h[1:], w)
        if h not in after:
            return low
        return (max(n - cut(n, d), 0) + sum(cut(m, d) for m in after[h]) * low) / sum(after[h])

    total = sum(words.values())
    out = []
    for body in texts:
        found = tokens(body)
        past = [None, *found]
        out.append((len(found), sum(words[w,] > 0 for w in found), total,
                    sum(math.log10((words[w,] + 1) / (total + len(words) + 1)) for w in found),
                    sum(math.log10(chance(tuple(past[max(0, i + 2 - order):i + 1]), w))
                        for i, w in enumerate(found))))
    return out, chance, [w for w, in words]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_a_model_of_dictionaries(spark, order):
    rows = corpus()
    docs = clashing(spark.createDataFrame(rows, SCHEMA)).repartition(3)
    model = perplexity.fit_model(docs.filter("doc_id % 4 > 0"), order)
    want, chance, words = brute_force([t for i, t, *_ in rows if i % 4], [t for _, t, *_ in rows],
                                      order)
    found = {r["doc_id"]: r for r in perplexity.score_texts(docs, model).collect()}
    for (doc, *_), (n, known, total, base, score) in zip(rows, want):
        r = found[doc]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (n, known, total)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
        assert r["score"] == pytest.approx(score, rel=1e-5)
    # Over all words and one unseen word the chances add up to one.
    for h in ((None,), ("the",), ("never-seen",), (None, words[0])[:order - 1]):
        assert sum(chance(h, w) for w in [*words, "never-seen"]) == pytest.approx(1)


def test_a_word_depends_on_more_than_the_word_before_it(spark):
    texts = ["red cats sleep", "blue cats run"] * 5
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(
        [*texts, "red cats run", "blue cats sleep"])], SCHEMA)
    model = perplexity.fit_model(docs.filter("doc_id < 10"))
    score = {r["text"]: r["score"] for r in perplexity.score_texts(docs, model).collect()}
    assert score["red cats sleep"] > score["red cats run"] + 0.3
    assert score["blue cats run"] > score["blue cats sleep"] + 0.3


def test_without_training_text(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "s"), (2, None, None, None)], SCHEMA)
    found = perplexity.score_texts(docs, perplexity.fit_model(docs.limit(0))).collect()
    assert [(r["n_tokens"], r["n_known"], r["score"]) for r in found] == [(3, 0, 0), (1, 0, 0)]
    assert perplexity.score_texts(docs.limit(0), perplexity.fit_model(docs)).count() == 0
    model = perplexity.fit_model(docs.filter("text is null"))
    assert perplexity.score_texts(docs, model).filter("score < 0").count() == 2


def test_counts_of_any_size(spark, tmp_path):
    counts = np.array([0, 1, 254, 255, 256, 1 << 40, 3])
    perplexity.save_counts(f"{tmp_path}/counts", counts)
    found = perplexity.Counts(f"{tmp_path}/counts")
    assert found.all().tolist() == counts.tolist()
    assert found[np.array([[5, 0], [3, 2]])].tolist() == [[1 << 40, 0], [255, 254]]
    texts = [f"{'a b ' * 300}w{i} c" for i in range(300)]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    want, *_ = brute_force(texts, texts, 3)
    scores = perplexity.score_texts(docs, perplexity.fit_model(docs)).orderBy("doc_id").collect()
    assert [r["score"] for r in scores] == pytest.approx([w[-1] for w in want], rel=1e-9)
