"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last returns the places of all pieces in
the packed sequences.  The first stage gives every row a number, by which the
filters know it: ids may be missing or stand for several texts.  ``run`` writes every stage's result to the shared
checkpoint folder, so a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intstats.llm import language_id, mixing, near_duplicates, packing, repetition
from intstats.llm.text import saved
from intstats.sources.tables import load


#: Column with the number of each row, from the first stage until documents are repeated.
ROW = "row_number"


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rows numbered in ``rejected.doc_id``; that narrow table is written first, so Spark knows its size."""
    return docs.join(saved(rejected.select(F.col("doc_id").alias(ROW)), "rejected"), ROW, "left_anti").select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in some language: only texts that are null, empty or without letters are rejected.

    Which language a text is in, and whether any document has a label to
    learn languages from, does not matter.
    """
    docs = saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")
    found = language_id.identify_languages(docs, language_id.learn_languages(docs), id_column=ROW)
    return _without(docs, found.where(F.col("lang_pred") == language_id.UNDETERMINED))


def little_repetition(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and repeat themselves little."""
    return _without(docs, repetition.judge_repetition(repetition.repetition_counts(docs, id_column=ROW)).where("NOT kept"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates in five-word shingles: the one with the smallest id."""
    groups = saved(near_duplicates.near_duplicates(docs, shingle_words=5, id_column=ROW), "near-duplicates")
    ids = docs.select(F.col(ROW).alias("doc_id"), F.struct(F.col("doc_id").isNull(), "doc_id", ROW).alias("place"))
    first = groups.join(ids, "doc_id").groupBy("component_id").agg(F.min_by("doc_id", "place").alias("doc_id"))
    return _without(docs, groups.join(first.select("doc_id"), "doc_id", "left_anti"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources holds them: not at all, once or twice."""
    # drawn by id and text, so that texts without an id are not all taken or all left
    mix = mixing.mix_sources(docs.withColumn(ROW, F.xxhash64("doc_id", "text")), id_column=ROW).where("mix.copies > 0")
    copies = mix.withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies"))))
    return copies.select([c for c in docs.columns if c != ROW])


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 4096 tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # executors have grown in the stages before, so the words that workers remember are held to some 25 MB
    return packing.pack(packing.tokenized_pieces(docs, tokenizer_file, keep_ids=False, remembered=1 << 16))


STAGES = [
    ("known languages", known_languages),
    ("little repetition", little_repetition),
    ("one of each group", one_of_each_group),
    ("mixed sources", mixed_sources),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
