import itertools
import random

from pyspark.sql import functions as F

from carelens.llm import jobs, lookup, url_filter
from llm.corpus import clashing

SCHEMA = "page_id long, url string, html string"


def judged(spark, urls, html="<p>cheap garden news online</p>"):
    pages = spark.createDataFrame([(i, u, html) for i, u in enumerate(urls)], SCHEMA)
    rows = url_filter.judge_urls(clashing(pages), jobs.URL_RULES).collect()
    return {urls[r["page_id"]]: r for r in rows}


def test_the_longest_rule_decides_for_its_host_and_subdomains(spark):
    expected = {
        "http://a.com/x": ("a.com", "/x", "com/"),
        "HTTP://WWW.Example.COM/en/1?q#t": ("www.example.com", "/en/1", "www.example.com/en/"),
        "http://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/"),
        "http://x.example.com/en/2": ("x.example.com", "/en/2", "example.com/en/"),
        "http://badexample.com/en/2": ("badexample.com", "/en/2", "com/"),
        "http://x.example.com/EN/2": ("x.example.com", "/EN/2", "com/"),
        "https://b.net/es/#a/b": ("b.net", "/es/", "net/es/"),
        "http://a.com": ("a.com", "", None), "http://a.com?x=/en/": ("a.com", "", None),
        "//a.com/": ("", "", None), "": ("", "", None), "x://y\nz.net/fr/\n": ("y\nz.net", "/fr/\n",
                                                                              "net/fr/"),
        None: ("", "", None), "http://c.org/http://a.com/x": ("c.org", "/http://a.com/x", None)}
    found = judged(spark, list(expected))
    assert {u: (r["host"], r["path"], r["rule"]) for u, r in found.items()} == expected
    assert all(r["verdict"] == dict((a, v) for v, a in jobs.URL_RULES)[r["rule"]]
               for r in found.values() if r["rule"])


def test_names_are_split_into_their_likeliest_words():
    cost = {"cheap": 5.0, "pills": 6.0, "pill": 6.5, "s": 4.0, "online": 4.0, "on": 3.0, "line": 5.0}

    def every_split(name):
        if not name:
            yield 0.0, []
        for end in range(1, len(name) + 1):
            price = cost.get(name[:end], 9.0 * (end + 1))
            for rest, words in every_split(name[end:]):
                yield price + rest, [name[:end], *words]

    for name in ("cheappillsonline", "online", "zzpillszz", "zz", "onlinecheap", "lineson"):
        assert url_filter.split_name(name, cost, 9.0) == min(every_split(name))[1]
    assert url_filter.split_name("", cost, 9.0) == []
    assert url_filter.split_name("q" * 500, cost, 9.0) == ["q" * 500]


def test_unlisted_words_in_bad_company_are_learned(spark):
    """Made-up hosts: shops that also use listed words, and garden sites."""
    rng = random.Random(6)
    bad, good = ["cheap", "bonus", "lucky", "discount"], ["garden", "school", "river", "museum"]
    listed = ["casino", "pills", "poker"]
    urls = [f"http://{rng.choice(bad)}{rng.choice(listed)}{rng.choice(bad)}.org/{i}" for i in range(80)]
    urls += [f"http://www.{rng.choice(good)}{rng.choice(good)}.org/{i}" for i in range(120)]
    held_out = {f"http://{a}{b}.org/": verdict for words, verdict in ((bad, "block"), (good, "allow"))
                for a, b in itertools.permutations(words, 2)}
    found = judged(spark, urls + list(held_out), f"<p>{' '.join(bad + good)}</p>")
    right = [found[u]["verdict"] == verdict for u, verdict in held_out.items()]
    assert sum(right) >= 0.9 * len(right)
    assert found["http://cheapbonus.org/"]["words"] == ["cheap", "bonus"]


def test_empty_table_and_missing_text(spark):
    assert judged(spark, []) == {}
    assert judged(spark, ["http://abc.org/"], None)["http://abc.org/"]["verdict"] == "allow"


def test_lookup_holds_every_word_in_files_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(lookup, "FILE_WORDS", 50)
    words = [f"wört{i}" for i in range(300)] + [""]
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, value long")
    found = lookup.save_lookup(table.withColumn("value", F.col("value") / 2), "numbers")
    assert len(found.filled) > 3
    assert found.find(words).tolist() == [i / 2 for i in range(len(words))]
    assert str(found.find(["absent"])[0]) == "nan"
    assert lookup.save_lookup(table.limit(0), "nothing").find(["a"]).shape == (1,)
