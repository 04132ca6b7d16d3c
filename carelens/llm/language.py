"""Language identification by words, backing off to character n-grams.

A word seen in training scores its log frequency in each language.  An unseen
word is cut into character n-grams, longest first; the first length with any
known n-gram gives the word the mean score of those n-grams.  A text's score
is the sum over its words.

The model is fitted on a bounded sample of the labelled texts
(``texts_per_language``), so it stays small enough to broadcast; every text is
then scored whole.

Results for odd input: a null text or one without letters is ``und`` with
score 0; repeated rows each get their row; an empty table gives no rows;
columns other than those named are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.files import extended

UNDETERMINED = "und"
LONGEST_GRAM = 4
TEXTS_AT_ONCE = 500

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """The lower-cased runs of letters of a text."""
    return _WORD.findall(text.lower()) if text else []


@dataclass
class LanguageModel:
    """Log frequencies per language: one table row per known word and n-gram."""
    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: np.ndarray


def _sampled(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    """About ``texts_per_language`` texts of each language, chosen by a hash of their id."""
    share: Column = F.lit(0.0)
    for lang, n in labelled.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == lang, min(1.0, texts_per_language / n)).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit("language sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return labelled.filter(draw < share)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            counts.update(zip(repeat(lang), words_of(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in counts], "string"), pa.array([k[1] for k in counts], "string"),
             pa.array(counts.values(), "int64")], ["lang", "item", "n"])


def _grams(size: int) -> Column:
    """The n-grams of one length of the word ``item`` with a blank on both sides."""
    padded, last = F.concat(F.lit(" "), "item", F.lit(" ")), F.length("item") + (3 - size)
    found = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
                        lambda i: F.substring(padded, i, F.lit(size)))
    return F.when(last >= 1, found).otherwise(F.array())


def fit_languages(labelled: DataFrame, texts_per_language: int = 1000,
                  least_count: int = 2) -> LanguageModel:
    """Fit on rows of ``doc_id``, ``text`` and ``lang``; rows without a language are left out.

    Words and n-grams found fewer than ``least_count`` times in the sample
    are treated as unseen.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull())
    words = (_sampled(labelled, texts_per_language).select("lang", "text")
             .mapInArrow(_count_words, "lang string, item string, n long")
             .groupBy("lang", "item").agg(F.sum("n").alias("n")))
    grams = F.concat(*(_grams(size) for size in range(1, LONGEST_GRAM + 1)))
    by_gram = (words.select("lang", F.explode(grams).alias("item"), "n")
               .groupBy("lang", "item").agg(F.sum("n").alias("n")))
    enough = F.col("n") >= least_count
    return _model(words.filter(enough).collect(), by_gram.filter(enough).collect())


def _model(word_counts: list, gram_counts: list) -> LanguageModel:
    languages = sorted({r[0] for r in word_counts})
    column = {lang: i for i, lang in enumerate(languages)}
    tables, indexes, start = [], [], 0
    for counts in (word_counts, gram_counts):
        index: dict[str, int] = {}
        for _, item, _ in counts:
            index.setdefault(item, len(index))
        table = np.zeros((len(index), len(languages)))
        for lang, item, n in counts:
            if lang in column:
                table[index[item], column[lang]] = n
        total = np.maximum(table.sum(axis=0), 1)
        # Half a sighting stands for an item that a language never showed.
        tables.append(np.log(np.maximum(table, 0.5) / total))
        indexes.append({item: row + start for item, row in index.items()})
        start += len(index)
    return LanguageModel(languages, indexes[0], indexes[1],
                         np.concatenate(tables).astype(np.float32))


def _unseen_scores(model: LanguageModel, words: list[str]) -> np.ndarray:
    """Scores of words that the model does not know, from their longest known n-grams."""
    scores = np.zeros((len(words), len(model.languages)), np.float32)
    left = range(len(words))
    for size in range(LONGEST_GRAM, 0, -1):
        rows, owners, rest = [], [], []
        for k in left:
            padded = f" {words[k]} "
            found = [row for i in range(len(padded) - size + 1)
                     if (row := model.grams.get(padded[i:i + size])) is not None]
            if found:
                rows += found
                owners.append((k, len(found)))
            else:
                rest.append(k)
        if owners:
            sizes = np.array([n for _, n in owners])
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            sums = np.add.reduceat(model.table[rows], starts, axis=0)
            scores[[k for k, _ in owners]] = sums / sizes[:, None]
        left = rest
    return scores


def score_texts(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The most likely language of each text and its probability among the known ones."""
    best, sure = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if not model.languages:
        return best, sure
    found = [words_of(t) for t in texts]
    flat = [w for words in found for w in words]
    rows = np.fromiter(map(model.words.get, flat, repeat(-1)), np.int64, len(flat))
    missing = np.flatnonzero(rows < 0)
    unseen: dict[str, int] = {}
    rows[missing] = [unseen.setdefault(flat[i], len(unseen)) for i in missing.tolist()]
    scores = model.table[np.minimum(rows, len(model.table) - 1)]
    scores[missing] = _unseen_scores(model, list(unseen))[rows[missing]]
    start = 0
    for k, words in enumerate(found):
        if any(c.isalpha() for w in words for c in w):
            total = scores[start:start + len(words)].sum(axis=0, dtype=np.float64)
            chance = np.exp(total - total.max())
            top = int(chance.argmax())
            best[k], sure[k] = model.languages[top], chance[top] / chance.sum()
        start += len(words)
    return best, sure


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) in place of columns so named."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                best, sure = score_texts(shared.value, part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(best, "string"), pa.array(sure, "float64")],
                    [*part.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, extended(docs.schema, {"lang_pred": "string",
                                                           "score": "double"}))
