import random
import re
from collections import Counter

from carelens.llm import quality
from llm.corpus import SCHEMA, clashing, corpus, sentence

WORD = r"[^\x20\x09-\x0D]+"


def brute_force(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1
                for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_counts_equal_plain_python(spark):
    extra = ["a b c a b c a b", "x x x x", "a\r\nb\na\r\nb\n\n \nb", "# | <a> & 100%\n# | <a> & 100%",
             "one two\x0bthree\x0cfour", "𝒳𝒴 é́ 𝒳𝒴 é́ 𝒳𝒴 é́", "a b c d a b c x b c d"]
    rows = corpus() + [(5000 + i, t, "en", "s") for i, t in enumerate(extra)]
    docs = clashing(spark.createDataFrame(rows, SCHEMA))
    for r in quality.judge_quality(docs).collect():
        assert brute_force(r["text"]) == (r["n_words"], r["word_chars"], r["n_symbols"],
                                          r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])
        assert not (r["base_failed"] and r["kept"])
    assert quality.judge_quality(docs.limit(0)).count() == 0


def test_failing_lines_are_removed_before_the_verdict(spark):
    rng = random.Random(1)
    prose = "\n".join(sentence(rng, words=12) for _ in range(8))
    menu = "\n".join(f"Home | Page {i} | About | Contact" for i in range(60))
    rows = [(1, prose, "", ""), (2, f"{prose}\nHome | About | Contact\nSubscribe now", "", ""),
            (3, f"{menu}\n{prose.splitlines()[0]}", "", "")]
    found = {r["doc_id"]: r for r in
             quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i]["kept"] for i in (1, 2, 3)] == [True, True, False]
    assert found[2]["clean_text"] == prose


def test_clean_texts_of_every_script_are_kept(spark):
    # Invented words of each script's letters, six to a line, with its mark at the end.
    rng = random.Random(2)
    scripts = ["абвгдежзиклмн.", "αβγδεζηθικλμν.", "कखगघचछजझटठडढ।", "ابتثجحخدذرزس؟", "가나다라마바사아자차카타."]
    texts = ["\n".join(" ".join("".join(rng.choices(s[:-1], k=5)) for _ in range(6)) + s[-1]
                       for _ in range(10)) for s in scripts]
    texts.append("\n".join(f"{line[:5]} home {line[6:]}" for line in texts[0].split("\n")))
    rows = [(i, t, "", "") for i, t in enumerate(texts)]
    for r in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect():
        assert r["kept"] and r["clean_text"] == r["text"]
    separators = spark.createDataFrame([(1, "--- * ---.\n……\n।।", "", "")], SCHEMA)
    assert quality.judge_quality(separators).first()["clean_text"] == ""


def test_long_lines_are_not_judged_by_one_mark_or_their_first_word(spark):
    rng = random.Random(3)
    body = " ".join(sentence(rng, words=12) for _ in range(8))
    kept = [f"Next year the council opens a library. {body}", f"Home prices rose again. {body}",
            f"« Bonjour », dit-elle. {body}", f"»Ja«, sagte er. {body}", f"Use a || b here. {body}",
            f"Either p | q or r | s holds. {body}", f"The <b>old</b> and <i>new</i> ones. {body}"]
    cut = ["Home | Page 3 | About us | Contact.", "Home|News|Contact.", "Start » News » Local news.",
           "Shop > Garden > Tools > Spades > Small spades and forks > Offers of this week",
           "Subscribe to our newsletter.", "Next page."]
    rows = [(i, t, "", "") for i, t in enumerate(kept)] + [(99, "\n".join([body, *cut]), "", "")]
    for r in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect():
        assert r["kept"]
        assert r["clean_text"] == (body if r["doc_id"] == 99 else r["text"])


def test_runs_without_python_functions(spark):
    docs = spark.createDataFrame(corpus(5), SCHEMA)
    plan = quality.judge_quality(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
