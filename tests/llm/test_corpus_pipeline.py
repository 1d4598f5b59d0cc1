"""What the filtering stages keep of tables without labels or with odd ids."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string"


def test_unlabelled_texts_stay(spark):
    rows = [(1, "a text with words", None), (2, "další text", None), (3, "12 !", None), (4, None, None), (5, "", None)]
    kept = corpus_pipeline.known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_missing_and_repeated_ids_keep_their_texts(spark):
    # made-up prose: every text has words of its own
    text = lambda i: " ".join(f"{'abcdefghij'[k % 10]}word{i}x{k}" for k in range(120))
    rows = [(None, text(0), "en"), (None, text(1), "en"), (None, "12 !", "en"), (None, "same words " * 80, "en")]
    rows += [(7, text(2), "en"), (7, text(3), "en"), (7, "", "en"), (8, text(4), "en"), (8, text(4), "en"), (None, text(4), "en"), (5, text(4) + " end", "en")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    got = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    assert got == sorted([(None, text(0)), (None, text(1)), (7, text(2)), (7, text(3)), (5, text(4) + " end")], key=str)
