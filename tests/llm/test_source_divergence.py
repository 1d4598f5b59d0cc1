"""Source divergences against a plain computation, on a small made-up table with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from intstats.llm import source_divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, value string, counts int"
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def plain_divergences(rows, least=3, most=200):
    """The same result, one language at a time, in Python's whole numbers."""
    counts, documents, groups = {}, {}, {}
    for text, lang, source in rows:
        found = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER_TO_LOWER)))
        lang, source = lang or "", source or ""
        groups.setdefault(lang, set()).add(source)
        counts.setdefault((lang, source), Counter()).update(found)
        documents.setdefault(lang, Counter()).update(found.keys())
    out = set()
    for lang, sources in groups.items():
        terms = [t for t, n in documents[lang].items() if n >= least]

        def share(count, terms=terms):
            total = sum(count[t] for t in terms) + len(terms)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in terms}

        whole = share(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: share(counts[lang, s]) for s in sources}
        distance = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(-sum(distance(p[s][t], p[o][t]) for t in terms), o.encode(), o) for o in sources if o != s]
            top = [(-distance(p[s][t], whole[t]), t.encode(), t) for t in terms if counts[lang, s][t] and p[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(top)[:most])):
                out |= {(lang, s, part, item, -v, i) for i, (v, _, item) in enumerate(items, 1)}
    return out


def made_up_rows():
    """Made-up documents: nulls, repeats, a source without terms, a language without terms, letters beyond ASCII."""
    r = random.Random(5)
    pool = ["the", "THE", "été", "Été", "naïve", "a1b", "x_y", "中文", "don't", "\x85end", "rare"] + [f"w{c}{d}" for c in "abcdefgh" for d in "klmnop"]
    rows = [(" ".join(r.choices(pool, k=r.randint(0, 60))), r.choice(["en", "fr", None]), r.choice(["a", "b", "é", "z", None])) for _ in range(160)]
    rows += [(None, "en", "silent"), ("123 !!", "xx", "a"), ("only once", "xx", "b"), ("", None, None), ("the " * 50_000, "en", "a")]
    return rows + [rows[0]] * 3


@pytest.mark.parametrize("spill", [1 << 19, 40])
def test_divergences_match_plain_computation(spark, monkeypatch, spill):
    monkeypatch.setattr(source_divergence, "SPILL_COUNTS", spill)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, *row, "clash", "clash", 7) for i, row in enumerate(rows)], SCHEMA).repartition(4)
    got = source_divergence.source_divergences(docs, most_terms=20).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_divergences(rows, most=20)


def test_shares_are_exact_beyond_64_bit_products():
    import numpy as np

    counts = np.array([0, 10**13, 4 * 10**15])
    assert source_divergence.shares(counts, 8 * 10**15 + 3).tolist() == [1 + 10**9 * (c + 1) // (8 * 10**15 + 3) for c in counts.tolist()]


def test_empty_table_gives_no_rows(spark):
    assert source_divergence.source_divergences(spark.createDataFrame([], SCHEMA)).count() == 0
