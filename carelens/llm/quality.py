"""Line-first cleaning of web text with plain column functions.

Every line is judged on its own: navigation (menus and separators), boilerplate
(notices and prompts that pages repeat), and prose, which ends in punctuation
or is long enough to be a paragraph.  Failing lines are removed, and a
text that loses too large a share of its words is rejected.  A text must also
pass limits on its length and on repeated three-word windows.

Results for odd input: a null text has no words and is rejected; a text whose
words are all on failing lines is rejected; repeated rows each get their row;
an empty table gives no rows; columns other than those named are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_KEPT_PERCENT = 30

# What ends a sentence, with a closing quote or bracket after it.
SENTENCE_END = r"""[.!?:;…。！？।॥؟۔]["'”’»)\]]*\s*$"""
# Lines of pages rather than of texts: menus, separators, prompts and notices.
# Letters and digits are those of every script; \W and \b would only know the Latin ones.
NO_WORD = r"^[^\p{L}\p{N}]*$"
SEPARATOR = r"\|+|[»›]|(?<![-=])>+"
OPENING = "[«‹<]"
BOILERPLATE = (r"(?i)^[^\p{L}\p{N}]*(home|menu|log ?in|sign (in|up)|subscribe|share (this|on)|read more|"
               r"click here|skip to|back to top|next|previous|cookie|copyright|all rights reserved|"
               r"terms of (use|service)|privacy policy|javascript)(?![\p{L}\p{M}\p{N}_])")
PARAGRAPH_WORDS = 8
MENU_ITEM_WORDS = 5


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    parts = F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+")
    return F.filter(parts, lambda w: w != "")


def _bound(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column, size: int = 3) -> Column:
    """Words inside windows of ``size`` words that occur twice or more in the same text."""
    def window(i: Column, w: Column) -> Column:
        return F.struct(F.xxhash64(*(F.get(w, i + k) for k in range(size))).alias("h"),
                        i.alias("i"))

    def repeated(s: Column) -> Column:
        """Places, in order, of windows equal to a neighbour once sorted by hash."""
        same = F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"])
                        | (F.get(s, i + 1)["h"] == x["h"]))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def covered(p: Column) -> Column:
        """Each window adds its words up to the next repeated window."""
        steps = F.transform(p, lambda x, i: F.least(
            F.lit(size), F.coalesce(F.get(p, i + 1) - x, F.lit(size))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    windows = _bound(words, lambda w: F.when(F.size(w) >= size, F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: window(i, w)))))
    return F.coalesce(_bound(_bound(windows, repeated), covered), F.lit(0).cast("long"))


def _is_menu(line: Column, n_words: Column) -> Column:
    """Whether separators stand between items of a few words; closing quotes and tags are none."""
    separators = F.regexp_count(line, F.lit(SEPARATOR)) - F.regexp_count(line, F.lit(OPENING))
    return (line.rlike("[|»›>]") & (separators >= 2)
            & (separators * (MENU_ITEM_WORDS + 1) >= n_words))


def line_passes(line: Column) -> Column:
    """Whether a line reads as text: no menu or notice, and a sentence or a paragraph.

    Only a line shorter than a paragraph is a notice for its first words, since
    sentences begin with them too.
    """
    n_words = F.size(F.split(F.trim(line), " +"))
    prose = line.rlike(SENTENCE_END) | (n_words >= PARAGRAPH_WORDS)
    notice = line.rlike(BOILERPLATE) & (n_words < PARAGRAPH_WORDS)
    return prose & ~line.rlike(NO_WORD) & ~_is_menu(line, n_words) & ~notice


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with quality counts, the cleaned text and the verdict, in place of columns so named.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``clean_text`` (the lines that pass)
    and ``kept``.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n")
    with_word = F.filter(lines, lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    white = " \t\n\x0b\f\r"
    docs = docs.withColumns({
        "n_words": F.size(words_of(F.col("text"))).cast("long"),
        "word_chars": F.length(F.translate(text, white, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": _bound(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x)))
        .cast("long"),
        "n_repeat_words": repeated_words(words_of(F.col("text"))),
        "clean_text": F.array_join(F.filter(lines, line_passes), "\n"),
    })
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    left = F.length(F.translate("clean_text", white, ""))
    return docs.withColumns({
        "base_failed": failed,
        "kept": ~failed & (100 * left >= LEAST_KEPT_PERCENT * F.col("word_chars")),
    })
