"""A small invented corpus with the oddities that real ones have."""

import random

SYLLABLES = {"en": ["the", "ing", "ou", "sh", "th", "er", "wh", "ly"],
             "de": ["der", "ung", "sch", "ich", "ein", "ü", "ß", "ver"],
             "fr": ["eau", "que", "é", "ment", "oi", "eux", "la", "ç"]}


def sentence(rng, lang="en", words=None):
    parts = SYLLABLES[lang]
    found = ["".join(rng.choices(parts, k=rng.randint(1, 4)))
             for _ in range(words or rng.randint(4, 14))]
    return " ".join(found).capitalize() + "."


def text(rng, lang="en", lines=None):
    return "\n".join(sentence(rng, lang) for _ in range(lines or rng.randint(1, 12)))


def edited(rng, original, edits):
    """A near copy: some words replaced."""
    words = original.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def corpus(n=120, seed=5):
    """Rows of doc_id, text, lang and source: nulls, empty, repeated, near-equal and long texts."""
    rng = random.Random(seed)
    passage = sentence(rng, words=30)
    texts = []
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        kind = rng.random()
        if texts and kind < 0.12:
            texts.append(rng.choice(texts))
        elif texts and kind < 0.35:
            base, lang = rng.choice(texts)
            texts.append((edited(rng, base, rng.randint(1, 6)) if base else base, lang))
        elif kind < 0.5:
            texts.append((f"{text(rng, lang, 3)} {passage}\n{text(rng, lang, 2)}", lang))
        else:
            texts.append((text(rng, lang), lang))
    texts += [(None, "en"), ("", "en"), ("   \n\t ", None), ("1234 -- !!", "de"), ("word", "en"),
              ("a b c d", "en"), ("a b c d e", None), ("x" * 400, "fr"), ("ab " * 300, "fr"),
              ("\x1c \x85 \xa0 é́ �", "fr"), (text(rng, "de", 900), "de"),
              (" ".join(f"w{k}" for k in range(9)), "en"),
              (" ".join(f"w{k}" for k in range(8)), "en")]
    return [(3 * i + 7, t, lang, None if i % 17 == 0 else f"s{i % 5}")
            for i, (t, lang) in enumerate(texts)]


SCHEMA = "doc_id long, text string, lang string, source string"


def clashing(df):
    """The same rows with further columns named like those that operators add."""
    from pyspark.sql import functions as F
    return df.withColumns({name: F.lit("kept") for name in (
        "n_words", "score", "lang_pred", "findings", "size", "target", "finish", "part",
        "n_shingles", "signature", "n_tokens", "kept", "spans", "start", "member", "leader")})
