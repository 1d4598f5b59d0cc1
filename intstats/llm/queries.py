"""The corpus operators applied to the tables of one folder.

Every function takes ``(spark, tables_dir)`` and returns one DataFrame over
the whole table it names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intstats.llm import language_id, language_model, licenses, mixing, near_duplicates, nearest, packing, quality_classifier, repetition, source_divergence, url_filter
from intstats.llm.text import id_bucket, saved
from intstats.sources.tables import load

#: Documents whose id falls in this bucket of four are never learned from.
HELD_OUT_OF_FOUR = 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled three quarters."""
    docs = load(spark, tables_dir, "documents")
    held_out = id_bucket("doc_id", 4) == HELD_OUT_OF_FOUR
    model = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labels of three quarters."""
    statistics = saved(quality_classifier.statistics_of(load(spark, tables_dir, "documents")), "quality-statistics")
    held_out = id_bucket("doc_id", 4) == HELD_OUT_OF_FOUR
    labels = load(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out)
    model = quality_classifier.learn_quality(statistics.join(labels, "doc_id"))
    scored = quality_classifier.score_quality(statistics, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts of every document and whether the rules keep it."""
    judged = repetition.judge_repetition(repetition.repetition_counts(load(spark, tables_dir, "documents")))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixing.mix_sources(load(spark, tables_dir, "documents")).select("doc_id", "mix.*")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence that a document states, with its place in the text."""
    return licenses.find_licenses(load(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the trained classifier."""
    return url_filter.judge_urls(load(spark, tables_dir, "pages"), url_filter.train_url_classifier(spark))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 or more in four-word shingles."""
    return near_duplicates.near_duplicates(load(spark, tables_dir, "documents"), shingle_words=4)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every piece of every document with its place in sequences of 4096 tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.tokenized_pieces(load(spark, tables_dir, "documents"), tokenizer_file, keep_ids=False)
    return packing.pack(pieces)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    return nearest.top_products(load(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under models learned from four fifths of them."""
    return language_model.score_texts(load(spark, tables_dir, "documents"), id_bucket("doc_id", 5) == 1)


def source_term_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ from each other, and by which terms from the language."""
    return source_divergence.source_divergences(load(spark, tables_dir, "documents"))
