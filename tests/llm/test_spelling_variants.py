"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from intstats.llm import spelling_variants

SCHEMA = "doc_id bigint, text string, word string, n bigint, form string, size string"
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts, length=5, count=3):
    found = Counter(w.translate(UPPER_TO_LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in found.items() if len(w) >= length and c >= count}
    near = {w: [x for x in n if one_apart(w, x)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), form[w] and n[form[w]]))
    return out


def made_up_texts() -> list[str | None]:
    """Made-up words of few letters, so that many are near; with nulls, odd letters and very long words."""
    r = random.Random(8)
    pool = ["".join(r.choices("abÉé", k=r.randint(4, 8))) for _ in range(900)]
    pool += [w[:i] + "z" + w[i:] for w in pool[:200] for i in (0, len(w) // 2, len(w))]
    texts = [" ".join(r.choices(pool, weights=range(1, len(pool) + 1), k=300)) for _ in range(40)]
    long = "q" * 3000
    odd = [None, "", "1 2 3", "aaaaa aaaaa aaaaa", f"{long} " * 3, f"{long[1:]}x " * 7, f"{long}r " * 20, "d×÷ef " * 5, "Hello hello HELLO hallo_hallo-hallo hallo " * 3]
    return texts + odd + [texts[0]]


@pytest.mark.parametrize("letters", [1 << 15, 64])
def test_variants_match_all_pairs(spark, monkeypatch, letters):
    monkeypatch.setattr(spelling_variants, "INDEXED_LETTERS", letters)
    monkeypatch.setattr(spelling_variants, "SPILL_WORDS", 500)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash", 1, "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = [tuple(r) for r in spelling_variants.spelling_variants(docs).collect()]
    want = plain_variants(texts)
    assert len(got) == len(want) and set(got) == want
    assert any(form and root != form for _, form, root, *_ in want)


def test_empty_table_gives_no_words(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
