"""The language model's scores against a context tree written out plainly."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from intstats.llm import language_model


def plain_scores(train: list[bytes], texts: list[bytes], depth: int) -> list[float]:
    """Log10 probabilities by recursion over one binary context tree for each prefix of a byte's bits."""
    counts = defaultdict(lambda: [0, 0])
    longer = defaultdict(set)

    def decisions(text):
        padded = b"\n" * depth + text
        for i, byte in enumerate(text):
            for j in range(8):
                yield padded[i : i + depth], (byte | 256) >> (8 - j), byte >> (7 - j) & 1

    for text in train:
        for context, bits, bit in decisions(text):
            for d in range(depth + 1):
                counts[context[depth - d :], bits][bit] += 1
                if d:
                    longer[context[depth - d + 1 :], bits].add(context[depth - d :])

    def weighted(context, bits):
        """Log probability of the node's own estimate, and of its whole subtree."""
        a, b = counts[context, bits]
        own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
        if len(context) == depth:
            return own, own
        below = sum(weighted(c, bits)[1] for c in longer[context, bits])
        top = max(own, below)
        return own, top + math.log(math.exp(own - top) + math.exp(below - top)) - math.log(2)

    def one(context, bits, d):
        a, b = counts[context[depth - d :], bits]
        own = (b + 0.5) / (a + b + 1)
        if d == depth or (context[depth - d - 1 :], bits) not in counts:
            return own
        alone, whole = weighted(context[depth - d :], bits)
        stop = math.exp(alone - math.log(2) - whole)
        return stop * own + (1 - stop) * one(context, bits, d + 1)

    known = lambda bits: (b"", bits) in counts
    scores = []
    for text in texts:
        p = [(one(c, bits, 0) if known(bits) else 0.5, bit) for c, bits, bit in decisions(text)]
        scores.append(sum(math.log10(x if bit else 1 - x) for x, bit in p))
    return scores


def test_scores_equal_a_plain_context_tree(spark, monkeypatch):
    texts = ["the cat sat on the mat", "The hat, the cat.", "", None, "a cat été 中", "the cat sat on  the\tmat ", "zebra quiz the cat"]
    held_out = [6, 1]
    plain = [b" ".join((t or "").encode().lower().split()) + b"\n" for t in texts]
    want = plain_scores([p for i, p in enumerate(plain) if i not in held_out], plain, language_model.DEPTH)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id").isin(held_out)).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(want, rel=1e-5)
