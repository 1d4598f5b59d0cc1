"""The corpus operators on small made-up tables, odd rows included, against plain versions."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations, pairwise
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from intstats.llm import language_id, language_model, licenses, mixing, near_duplicates, nearest, packing, quality_classifier, repetition, url_filter

SCHEMA = "doc_id bigint, text string, lang string, source string, mix string, id bigint, n bigint, length string, size int"
#: Made-up texts that are easy to get wrong.
ODD = [None, "", " \n\t ", "one", "a b c", "a b c", "A B  C", "é " * 40, "x" * 70_000, "word " * 30_000, "1 2 3 !!! ###", "\x1c\x85   b", "same line\n" * 40]


def words(seed: int, count: int) -> str:
    """Made-up prose."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("aeioulmnrst", k=r.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + [words(i, 40 + 13 * i) for i in range(60)]
    base = words(999, 300).split()
    texts += [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(5, 300, 25)] + [" ".join(base)] * 5
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", "b", "c", None][i % 4], "clash", 7, 8, "clash", 9) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20]], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, n: int) -> frozenset:
    table = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    w = (text or "").encode().translate(table).split()
    return frozenset(tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))) if w else frozenset()


def test_near_duplicates_match_all_pairs(docs, empty):
    texts = {r.doc_id: shingles(r.text, 4) for r in docs.collect()}
    root = {i: i for i in texts}
    links = [(a, b) for a, b in combinations(sorted(texts), 2) if texts[a] and 100 * len(texts[a] & texts[b]) >= 80 * len(texts[a] | texts[b])]
    for _ in texts:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicates(docs, shingle_words=4).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), root[i], root[i] == i) for i, s in texts.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_similarity_estimate_is_near_the_truth():
    r = np.random.default_rng(3)
    pool = r.integers(0, 1 << 63, 3000, dtype=np.uint64)
    a, b = pool[:2000], pool[400:2400]
    x, y = near_duplicates.sketches([np.sort(a), np.sort(b)])
    got = near_duplicates.estimated_similarity(x[None], y[None], np.array([2000.0]), np.array([2000.0]))[0]
    assert abs(got - 1600 / 2400) < 0.15


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(packing.tokenized_pieces(docs.dropDuplicates(["doc_id"]), path, capacity=512), 512).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for doc_id, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece)
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist() == want
        assert [p.start for p in own] == list(range(0, len(want), 512)) and all(p.ids_crc32 == crc32(bytes(p.ids)) for p in own)
    by_sequence: dict[int, list] = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in by_sequence.values():
        own.sort()
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in pairwise(own)) and sum(own[-1]) <= 512
    assert len(by_sequence) <= 1.02 * sum(p.length for p in pieces) / 512 + 1
    assert packing.pack(packing.tokenized_pieces(empty, path)).count() == 0


@pytest.mark.parametrize("lengths", [{1: 10_000}, {4096: 7}, {n: 3 for n in range(1, 4097, 5)}, {1300: 40, 1400: 40, 1396: 40}, {}])
def test_plan_uses_every_piece_once(lengths):
    used = Counter()
    for count, own in packing.plan_sequences(lengths, 4096):
        assert count > 0 and sum(length * n for length, n in own.items()) <= 4096
        used.update({length: n * count for length, n in own.items()})
    assert used == Counter(lengths)


def test_tokens_of_odd_words():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        tokens = packing._text_tokens(f.read())
    accented = [chr(letter) + chr(mark) + "x" for letter in range(65, 91) for mark in range(0x300, 0x370)]
    others = ["<|ENDOFTEXT|> A <|endoftext|>B", "\u0130stanbul \u0391\u03a3.", "don'T we'LL", "Se\u00d1or, 12%%%", "x" * 5000, ""]
    whole = Tokenizer.from_file(path)
    for text in accented + others:
        assert np.frombuffer(tokens(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_language_model_is_a_distribution_and_counts_words(docs, empty):
    held_out = F.col("doc_id") % 5 == 1
    got = {r.doc_id: r for r in language_model.score_texts(docs.dropDuplicates(["doc_id"]), held_out).collect()}
    texts = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in docs.collect()}
    count = Counter(w for i, t in texts.items() if i % 5 != 1 for w in t)
    total, distinct = sum(count.values()), len(count)
    for i, t in texts.items():
        base = sum(np.log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(count[w] > 0 for w in t), total)
    assert language_model.score_texts(empty, held_out).count() == 0

    data = np.frombuffer(b"abracadabra abracadabra\n", np.uint8)
    grams, n = language_model.tally(language_model.ngrams(data, np.array([0, len(data)])), np.ones(len(data), bool))
    levels, top = language_model.grow_tree(grams, n)
    levels += language_model.short_contexts(*top)
    for context in (b"arbaa ", b"zzzzzz", b"arbada"):
        every = np.arange(256, dtype=np.uint64) | np.uint64(int.from_bytes(context, "big") << 8)
        assert (10 ** language_model.predict(every, levels)).sum() == pytest.approx(1)


def test_products_match_brute_force(spark):
    r = np.random.default_rng(5)
    vectors = np.vstack([r.normal(size=(150, 8)), np.repeat(r.normal(size=(1, 8)), 90, axis=0)])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(900, None, 1), (901, [1.0, None] * 4, 1), (902, [float("nan")] * 8, 1), (903, [], 1), (905, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score int")
    got = nearest.top_products(table, F.col("vec_id") % 5 == 0)
    whole = np.floor(vectors * 256)
    want = set()
    for i in range(0, len(whole), 5):
        score = whole @ whole[i]
        score[i] = -np.inf
        want |= {(i, k + 1, int(j), int(score[j])) for k, j in enumerate(np.lexsort((np.arange(len(whole)), -score))[:5])}
    assert {tuple(x) for x in got.collect()} == want
    assert nearest.top_products(table.limit(0), F.lit(True)).count() == 0


def test_repetition_counts_match_plain_loops(docs, empty):
    got = {r.doc_id: r for r in repetition.judge_repetition(repetition.repetition_counts(docs)).collect()}
    for r in docs.collect():
        text = r.text or ""
        w = text.encode().split()
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        often = Counter(windows)
        inside = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
        lines = [x for x in text.encode().split(b"\n") if x.split()]
        row = got[r.doc_id]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (len(w), len(inside), len(lines) - len(set(lines)))
        assert row.word_chars == sum(len(x.decode()) for x in w) and row.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert row.base_failed == (len(w) < 50 or 2 * len(inside) > len(w))
    assert not got[9].kept and got[60].kept
    assert repetition.repetition_counts(empty).count() == 0


def test_mix_meets_targets(spark, docs, empty):
    rows = [(i, words(i, 5 + i % 40), "xyz"[i % 3] if i % 10 else None, 1) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string, mix int")
    mixed = mixing.mix_sources(table)
    found = mixed.select("source", "mix.*").groupBy("source").agg(F.sum("size").alias("s"), F.first("target").alias("t"), F.sum("taken").alias("k")).collect()
    assert sum(r.t for r in found) == pytest.approx(1.5 * sum(r.s for r in found))
    assert all(abs(r.k - r.t) <= 45 and r.t <= 2 * r.s + 1e-6 for r in found) and len(found) == 4
    assert mixed.exceptAll(mixing.mix_sources(table.repartition(7))).count() == 0
    assert mixing.mix_sources(docs).where("mix.taken > 2 * mix.size OR mix.taken IS NULL").count() == 0
    assert mixing.mix_sources(empty).count() == 0


def test_languages_are_told_apart_and_mixtures_seen(spark, docs, empty):
    # made-up languages with their own syllables
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "heit", "ver"], "cc": ["eau", "oux", "ent", "ille"]}
    r = random.Random(1)
    say = lambda lang, n: " ".join("".join(r.choices(syllables[lang], k=r.randint(1, 4))) for _ in range(n))
    table = [(i, say(lang, 60), lang) for i, lang in enumerate(list(syllables) * 30)]
    model = language_id.learn_languages(spark.createDataFrame(table, "doc_id bigint, text string, lang string"))
    fresh = [(i, say(lang, 25), lang) for i, lang in enumerate(list(syllables) * 10)] + [(100, say("aa", 200) + " " + say("bb", 100), "aa"), (101, "12 !", "und"), (102, None, "und")]
    got = {x.doc_id: x for x in language_id.identify_languages(spark.createDataFrame(fresh, "doc_id bigint, text string, lang string"), model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in fresh)
    assert set(got[100].languages) == {"aa", "bb"} and set(got[0].languages) == {"aa"}
    assert language_id.identify_languages(docs, model).where("score IS NULL OR score < 0 OR score > 1").count() == 0
    four = syllables | {"dd": ["zzo", "xqi", "wuw", "yjy"]}
    syllables.update(four)
    model = language_id.learn_languages(spark.createDataFrame(table + [(500 + i, say("dd", 60), "dd") for i in range(30)], "doc_id bigint, text string, lang string"))
    mixed = spark.createDataFrame([(1, " ".join(say(lang, 150) for lang in four))], "doc_id bigint, text string")
    assert set(language_id.identify_languages(mixed, model).first().languages) == set(four)
    nothing = language_id.learn_languages(empty)
    assert language_id.identify_languages(docs, nothing).where("lang_pred <> 'und'").count() == 0


def test_quality_is_learned(spark, docs, empty):
    good = [(i, words(i, 150), 1) for i in range(120)]
    bad = [(200 + i, " ".join(w + "###" for w in words(i, 150).split()), 0) for i in range(60)]
    statistics = quality_classifier.statistics_of(spark.createDataFrame(good + bad, "doc_id bigint, text string, label int"))
    labels = spark.createDataFrame([(i, y) for i, _, y in good + bad], "doc_id bigint, label int")
    model = quality_classifier.learn_quality(statistics.join(labels, "doc_id").where("doc_id % 4 <> 2"))
    got = quality_classifier.score_quality(statistics, model).where("doc_id % 4 = 2").collect()
    assert all((r.score > 0.5) == (r.doc_id < 200) for r in got)
    assert quality_classifier.score_quality(quality_classifier.statistics_of(docs), model).where("score >= 0 AND score <= 1").count() == docs.count()
    untrained = quality_classifier.learn_quality(quality_classifier.statistics_of(empty).withColumn("label", F.lit(1)))
    assert np.isfinite(untrained.whiten).all()


def test_urls(spark):
    urls = ["http://A.net/es/x?q", "https://www.Example.com/en/1#t", "http://shop.example.com/en/", "http://x.com", "http://casino-poker.org/win", "http://library.org/en/", "notaurl", None, ""]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(table, url_filter.train_url_classifier(spark)).collect()}
    assert got[0] == ("a.net", "/es/x", "net/es/", "block") and got[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[2][2:] == ("example.com/en/", "block") and got[3][:3] == ("x.com", "", None)
    assert got[4][2:] == (None, "block") and got[5][2:] == (None, "allow") and all(got[i] == ("", "", None, "allow") for i in (6, 7, 8))


def test_licenses(spark, docs):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software. The above copyright notice and this permission notice shall be included in all copies."
    texts = ["Text.\nLicensed under the Apache License, Version 2.0.", mit, "A licence to drive.", "Released under the MIT License. Licensed under CC BY-NC 4.0.", None]
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(0, "Apache-2.0"), (1, "MIT"), (3, "CC-BY-NC"), (3, "MIT")]
    assert all("icense" in texts[r.doc_id][r.start : r.end] or "ermission" in texts[r.doc_id][r.start : r.end] for r in got)
    assert licenses.find_licenses(docs).count() == 0
    assert all(any(a in pattern.replace("licen[cs]e", "licence") for a in licenses.ANCHORS) for pattern in licenses.SENTENCES.values())


def test_language_sample_of_a_large_language(spark, monkeypatch):
    from pyspark.sql import functions as F

    from intstats.llm import language_id

    # made-up texts: one language with far more of them than the sample takes, and one with few
    docs = spark.range(400).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("word "), F.hex("id")).alias("text"), F.when(F.col("id") < 390, "aa").otherwise("bb").alias("lang")
    )
    monkeypatch.setattr(language_id, "TRAINING_TEXTS", 20)
    first = docs.where("lang = 'aa'").orderBy(F.xxhash64("doc_id")).limit(20).union(docs.where("lang = 'bb'"))
    got, want = language_id.learn_languages(docs), language_id.learn_languages(first)
    assert got.languages == want.languages == ["aa", "bb"]
    assert (got.log_likelihood == want.log_likelihood).all()
