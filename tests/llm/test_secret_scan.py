import random
import re

import numpy as np

from carelens.llm import secret_scan
from llm.corpus import SCHEMA, clashing, corpus, sentence


def rules(text):
    """The three rules as written, without any shortcut."""
    assign = re.compile(r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]"""
                        r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text)
              if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text)
              if len(m[0]) >= 24]
    return [(a, b, k) for a, _, k, b in sorted(found)]


# All credentials below are made up for the test.
def made_up(rng, kind):
    hexes = "".join(rng.choices("0123456789abcdef", k=40))
    return {"hex": hexes, "assign": f"password={hexes[:18]}", "quoted": f'token = "{hexes}"',
            "access": "AKIA" + "".join(rng.choices("ABCDEFGHJK0123456789", k=16))}[kind]


def sample(n=400):
    rng = random.Random(9)
    rows = []
    for i in range(n):
        body = sentence(rng)
        if i % 3 == 0:
            body += " " + made_up(rng, rng.choice(["hex", "assign", "quoted", "access"]))
        elif i % 3 == 1:
            body += f" mail{rng.randrange(99)}.example.com/{rng.randrange(10**6)}"
        rows.append((i, f"{body} {sentence(rng)}", "en", "s"))
    return rows


def test_rules_equal_their_definition():
    rng = random.Random(2)
    alphabet = ["password", "PassWD", "secret", "ſecret", "toKen", "api_key", "ApiKey", "AKIA", "=",
                ":", " ", '"', "'", "abcdef", "0123456789abcdef0123456789", "ABCDEFGHJKLMNOPQ", "é"]
    for _ in range(3000):
        text = "".join(rng.choices(alphabet, k=rng.randint(1, 12)))
        assert secret_scan.rule_findings(text) == rules(text)


def unknown_kinds(rng):
    """Made-up credentials that no rule covers."""
    mixed = "abcdefghkmnpqrstuvwxyzABCDEFGHKMNPQRSTUVWXYZ0123456789"
    draw = lambda n: "".join(rng.choices(mixed, k=n))
    return [f"passphrase {made_up(rng, 'hex')[:18]}", f"pwd: {draw(10)}", f"use ghp_{draw(36)}",
            f"key='{draw(32)}'", f"blob {draw(300)}=="]


def test_network_finds_what_rules_miss(spark):
    docs = spark.createDataFrame(sample(1500), SCHEMA)
    network = secret_scan.fit_network(secret_scan.label_examples(docs))
    rng = random.Random(77)
    missed = [(i, f"{sentence(rng)} {secret} {sentence(rng)}", "en", "")
              for i, secret in enumerate(s for _ in range(20) for s in unknown_kinds(rng))]
    plain = [(1000 + i, f"{sentence(rng)} mail{i}.example.com/{rng.randrange(10**6)} "
                        f"note: {sentence(rng)}", "en", "") for i in range(100)]
    found = {r["doc_id"]: r["findings"] for r in secret_scan.find_secrets(
        spark.createDataFrame(missed + plain, SCHEMA), network).collect()}
    assert sum(bool(found[i]) for i in range(100)) >= 95
    assert sum(bool(found[1000 + i]) for i in range(100)) <= 3


def test_every_string_that_could_be_a_credential_is_a_candidate():
    text = 'pwd: k3Hx9_qLz2 login="abcdef" abcdefghijklmnop short pass=p@ss!word#1 QUJDREVGR0g1Mg=='
    assert [text[a:b] for a, b in secret_scan.candidates(text)] == [
        "k3Hx9_qLz2", "abcdef", "abcdefghijklmnop", "p@ss!word#1", "QUJDREVGR0g1Mg=="]


def test_views_show_all_of_a_candidate_and_its_surroundings():
    rng = random.Random(3)
    for size in (1, 47, 48, 49, 96, 500):
        inner = "".join(rng.choices("abcXYZ019", k=size))
        text = f"é before {inner} after"
        codes, owner = secret_scan.views(text, [(0, 1), (9, 9 + size)])
        marked = codes[owner == 1] >= secret_scan.ALPHABET
        plain = codes[owner == 1] % secret_scan.ALPHABET
        room = slice(secret_scan.CONTEXT, secret_scan.CONTEXT + secret_scan.ROOM)
        assert bytes(plain[:, room][marked[:, room]]).decode() == inner
        assert bytes(plain[0, secret_scan.CONTEXT - 7:secret_scan.CONTEXT]) == b"before "
        assert marked[0].sum() == min(size, secret_scan.WIDTH - secret_scan.CONTEXT)


def test_unlabelled_credentials_are_not_taught_as_harmless():
    rng = random.Random(8)
    token = lambda: "".join(rng.choices("ABCDEFGHJK0123456789", k=30))
    texts = [f"{row[1]} {token() if i % 10 == 0 else 'shing'} {sentence(rng)}"
             for i, row in enumerate(sample(1000))]
    codes, labels, strings = zip(*(r for t in texts for r in secret_scan.examples_of(t)))
    network = secret_scan.train_network(
        np.array([list(c) for c in codes], np.uint8), np.array(labels, float),
        np.array(strings) % 5 == 0)
    found = [secret_scan.judge_candidates(network, f"the {token()} shing", []) for _ in range(50)]
    assert sum(map(bool, found)) >= 45


def test_odd_texts_keep_the_rules_findings(spark):
    rows = corpus() + sample(60)
    docs = clashing(spark.createDataFrame(rows, SCHEMA))
    for network in (None, secret_scan.fit_network(secret_scan.label_examples(docs))):
        found = secret_scan.find_secrets(docs, network)
        assert found.count() == len(rows)
        for r in found.collect():
            sure = [(f["start"], f["end"], f["kind"]) for f in r["findings"] if f["kind"] != "model"]
            assert sure == rules(r["text"] or "")
    assert secret_scan.fit_network(secret_scan.label_examples(docs.limit(0))) is None
