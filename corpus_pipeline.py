"""From raw documents to packed token files, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents that it
keeps, with all their columns; the mix adds a column with its order, and the
last stage returns what the token files hold.  ``run`` writes every stage's
result and reads it again, so a later stage never repeats the work of an
earlier one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import decontaminate, language, mixing, similar_sets, token_files
from carelens.llm.files import written
from carelens.llm.jobs import END_OF_TEXT, read_table, tokenizer_json

# A text that no known language explains better than all others together is rejected.
LEAST_LANGUAGE_SCORE = 0.5
# The column by which the token files restore the order of the mix.
MIX_TIME = "mix_time"


def _keep(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """Rows whose text meets a condition on what ``judge`` adds to it.

    The other columns travel packed, so none can clash with the added ones.
    """
    rest = [c for c in docs.columns if c != "text"]
    packed = docs.select("text", F.struct(*(F.col(f"`{c}`") for c in rest)).alias("_row"))
    return judge(packed).filter(condition).select(
        *(F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns))


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep texts in one of the languages that the labelled documents teach."""
    model = language.fit_languages(docs)
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return _keep(docs, lambda d: language.identify_languages(d, model), known)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    kept = similar_sets.link_similar(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents without any passage of the benchmark."""
    items = read_table(spark, data_dir, "benchmark")
    return _keep(docs, lambda d: decontaminate.find_benchmark_text(d, items), F.col("n_hit") == 0)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of every source up to its target, small ones of heavy weight twice."""
    return mixing.mix_sources(docs.drop(MIX_TIME), time=MIX_TIME)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode and pack the mix in its order; one row per document as read back from the files."""
    return token_files.read_tokens(token_files.write_tokens(
        docs, tokenizer_json(), END_OF_TEXT, by_word=True, order=(MIX_TIME, "doc_id")))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("source_mix", mix_by_source),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
