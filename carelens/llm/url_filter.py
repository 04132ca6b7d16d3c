"""Filtering pages by their URL: listed rules first, then a classifier over the words in it.

Host names write words without spaces (``cheappillsonline``).  The most likely
split of every name into words is found by the Viterbi method with the words'
frequencies in the text of all pages.  A multinomial naive Bayes classifier over
the words of host and path then judges pages that no rule covers.

The classifier learns from the pages themselves: those with a word of
``UNWANTED`` in their URL are its examples of what to block.  It thereby also
finds hosts whose other words keep such company.  Rules express a policy for
single sites, so their verdicts are not taught to it.

Word counts are aggregated before they are shuffled, and both tables of
words are memory-mapped by the tasks, so a very common host or word is no hot
group and nothing passes through Spark's driver but a few totals.

Results for odd input: a null URL or one without ``://`` has an empty host and
path and is judged by the classifier's prior; repeated rows each get their row;
a null ``html`` has no words; an empty table gives no rows; columns named like
the added ones are replaced.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.files import extended, written
from carelens.llm.lookup import Lookup, save_lookup

# Rules as (verdict, host and path).  A rule covers its host and all subdomains.
Rule = tuple[str, str]

# Words of sites that hold advertisements, gambling, adult content, drugs or copied text.
UNWANTED = (
    "adult", "ads", "bet", "bets", "betting", "bingo", "casino", "escort", "gambling", "jackpot",
    "lottery", "pharmacy", "pills", "poker", "porn", "roulette", "sex", "slots", "spam", "viagra",
    "xxx")

# Longer strings are never one word of the vocabulary.
LONGEST_WORD = 24
NAMES_AT_ONCE = 4096

_WORD = re.compile(r"[^\W\d_]+")


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column, both empty where there is none."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _matching_rule(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that covers ``host`` and ``path``, and its verdict; null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, address in sorted(rules, key=lambda r: len(r[1])):
        host, _, path = address.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) \
            & F.col("path").startswith(f"/{path}")
        rule = F.when(fits, address).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def count_words(pages: DataFrame) -> DataFrame:
    """How often each word of letters stands in the text of all pages: ``word``, ``value``."""
    text = F.lower(F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " "))
    return (pages.select(F.explode(F.split(text, r"[^\p{L}]+")).alias("word"))
            .filter(F.length("word").between(1, LONGEST_WORD))
            .groupBy("word").agg(F.count("*").alias("value")))


def split_name(name: str, cost: dict[str, float], unknown: float) -> list[str]:
    """The cheapest split of a name into words.

    ``cost`` holds known words; an unknown string costs ``unknown`` and as much
    again per letter, and neighbouring unknown strings are one.
    """
    best = [(0.0, 0, True)] + [(math.inf, 0, True)] * len(name)
    for end in range(1, len(name) + 1):
        for start in range(max(0, end - LONGEST_WORD), end):
            known = cost.get(name[start:end])
            if known is not None and best[start][0] + known < best[end][0]:
                best[end] = (best[start][0] + known, start, True)
        # One more letter of an unknown string, which may begin here.
        before, start, was_known = best[end - 1]
        price = before + unknown * (2 if was_known else 1)
        if price < best[end][0]:
            best[end] = (price, end - 1 if was_known else start, False)
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def _split_names(names: set[str], table: Lookup, total: float) -> dict[str, list[str]]:
    """Every name with its words."""
    strings = list({n[i:j] for n in names for i in range(len(n))
                    for j in range(i + 1, min(len(n), i + LONGEST_WORD) + 1)})
    counts = table.find(strings)
    known = ~np.isnan(counts)
    costs = np.log(total + 1) - np.log(np.where(known, counts, 1))
    cost = {strings[k]: costs[k] for k in np.flatnonzero(known).tolist()}
    return {n: split_name(n, cost, math.log(total + 1) + 1) for n in names}


def url_words(pages: DataFrame, vocabulary: Lookup, total: float) -> DataFrame:
    """``pages`` (with ``host`` and ``path``) and the ``words`` of both.

    A host's last label says where it is registered and is left out.
    """
    pages = pages.drop("words")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[str]] = {}
        for batch in batches:
            addresses = [_WORD.findall(h.rpartition(".")[0]) + _WORD.findall(p.lower())
                         for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            new = list({n for names in addresses for n in names} - known.keys())
            if len(known) > 100_000:
                known, new = {}, list({n for names in addresses for n in names})
            for k in range(0, len(new), NAMES_AT_ONCE):
                known |= _split_names(set(new[k:k + NAMES_AT_ONCE]), vocabulary, total)
            words = [[w for n in names for w in known[n]] for names in addresses]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(words, pa.list_(pa.string()))],
                [*batch.schema.names, "words"])

    return pages.mapInArrow(split, extended(pages.schema, {"words": "array<string>"}))


@dataclass(frozen=True)
class NaiveBayes:
    """Log odds for blocking: of any page, of each known word, and of an unknown one."""
    words: Lookup
    prior: float
    unknown: float


def fit_naive_bayes(examples: DataFrame) -> NaiveBayes:
    """Learn from ``words`` (array) and ``blocked`` (boolean); every count starts at one."""
    blocked = F.col("blocked").cast("long")
    counts = written(examples.select(F.explode("words").alias("word"), blocked.alias("b"))
                     .groupBy("word").agg(F.sum("b").alias("bad"), F.count("*").alias("all")),
                     "url-word-counts")
    pages = examples.agg(F.coalesce(F.sum(blocked), F.lit(0)), F.count("*")).first()
    bad, every, kinds = counts.agg(F.coalesce(F.sum("bad"), F.lit(0)),
                                   F.coalesce(F.sum("all"), F.lit(0)), F.count("*")).first()
    # Unknown words take one share of each side.
    unknown = math.log((every - bad + kinds + 1) / (bad + kinds + 1))
    odds = F.log((F.col("bad") + 1) / (F.col("all") - F.col("bad") + 1)) + unknown
    return NaiveBayes(save_lookup(counts.select("word", odds.alias("value")), "url-words"),
                      math.log((pages[0] + 1) / (pages[1] - pages[0] + 1)), unknown)


def score_words(pages: DataFrame, model: NaiveBayes) -> DataFrame:
    """``pages`` with ``block_odds``: the log odds that their ``words`` are those of a blocked one."""
    pages = pages.drop("block_odds")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["words"].to_pylist()
            unique = list({w for row in words for w in row})
            odds = np.nan_to_num(model.words.find(unique), nan=model.unknown)
            of_word = dict(zip(unique, odds.tolist()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns,
                 pa.array([model.prior + sum(of_word[w] for w in row) for row in words], "float64")],
                [*batch.schema.names, "block_odds"])

    return pages.mapInArrow(score, extended(pages.schema, {"block_odds": "double"}))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], unwanted: Sequence[str] = UNWANTED,
               ) -> DataFrame:
    """Each page's ``host``, ``path``, ``rule`` (or null), ``verdict``, ``words`` and ``block_odds``.

    ``pages`` has ``page_id``, ``url`` and ``html``.
    """
    host, path = url_parts()
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    # Listed words count at least once, so that they are found inside names.
    listed = pages.sparkSession.createDataFrame([(w, 1) for w in unwanted], "word string, value long")
    counts = written(count_words(pages).unionByName(listed).groupBy("word")
                     .agg(F.sum("value").alias("value")), "page-words")
    total = float(counts.agg(F.sum("value")).first()[0] or 0)
    worded = written(url_words(split, save_lookup(counts, "vocabulary"), total), "url-words")
    blocked = F.arrays_overlap("words", F.array(*map(F.lit, unwanted)))
    model = fit_naive_bayes(worded.select("words", F.coalesce(blocked, F.lit(False)).alias("blocked")))
    rule, verdict = _matching_rule(rules)
    learned = F.when(F.col("block_odds") > 0, "block").otherwise("allow")
    return score_words(worded, model).select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, learned).alias("verdict"), "words", "block_odds")
