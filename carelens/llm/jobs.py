"""Corpus jobs over the tables of a folder: texts, benchmark items, web pages and embeddings.

Each job is a function of (spark, data_dir) that applies one operator of this
package to a whole table and returns one short row per text or page: counts,
verdicts and digests by which two runs, or two systems, can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import (decontaminate, hard_negatives, language, mixing, perplexity, quality,
                          repeats, secret_scan, similar_sets, token_files, url_filter, vector_codes,
                          warc)
from carelens.llm.files import written
from carelens.operators.joins import join_dimension

END_OF_TEXT = 1

URL_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
    ("block", "net/es/"), ("block", "net/fr/"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables of a folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold per document, independent of its content."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer's definition; by default the word-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
              encoding="utf-8") as file:
        return file.read()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold(3) == 1
    model = language.fit_languages(docs.filter(~held_out))
    return (language.identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    items = read_table(spark, data_dir, "benchmark")
    return decontaminate.find_benchmark_text(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold(7) == 2
    model = perplexity.fit_model(docs.filter(~held_out))
    return perplexity.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score", "perplexity")


def _findings_of(kind: str) -> Column:
    return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, as counts by rule and as spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    network = secret_scan.fit_network(secret_scan.label_examples(docs))
    found = secret_scan.find_secrets(docs, network)
    by_rule = F.filter("findings", lambda f: f["kind"] != secret_scan.LEARNED)
    spans = lambda findings: F.array_join(F.transform(findings, lambda f: F.concat_ws(
        ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")
    return found.select(
        "doc_id",
        *(_findings_of(kind).alias(f"n_{kind}") for kind in secret_scan.RULES),
        F.sha2(spans(by_rule), 256).alias("base_sha256"), spans(F.col("findings")).alias("spans"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by near-equal word shingles."""
    return similar_sets.link_similar(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier ones are removed."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from normalised archives."""
    pages = warc.mark_revisits(read_table(spark, data_dir, "pages"))
    return warc.read_pages(warc.normalise_archives(warc.write_archives(pages))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document, as read back from packed files."""
    docs = read_table(spark, data_dir, "documents")
    return token_files.read_tokens(token_files.write_tokens(
        docs, tokenizer_json(tokenizer), END_OF_TEXT, by_word=True))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def label_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with some labels wrong on purpose.

    Every seventh vector takes the next of ten labels, as noisy labels would have it.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(
        vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short codes of all vectors, with their errors in total per label."""
    vectors = read_table(spark, data_dir, "embeddings")
    width, codebooks = vector_codes.fit_codebooks(vectors)
    coded = written(vector_codes.encode_vectors(vectors, width, codebooks)
                    .select("vec_id", "label", "code", "error"), "vector-codes")
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_dimension(coded, errors, ["label"], null_safe=True).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL lets it into the corpus, and by which rule."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_odds")
