"""Large buckets of texts that resemble each other but are not linked."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

from intstats.llm import near_duplicates


def test_tiles_are_bounded_and_let_all_pairs_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FRAGMENT", 20)
    # one bucket with 150 members outside its leader's component and 50 inside, and one without others
    rows = [(1, i, i if i >= 50 else 0, 10, i >= 50) for i in range(200)] + [(2, i, 0, 10, False) for i in range(30)]
    tiles = defaultdict(list)
    for r in near_duplicates.bucket_tiles(spark.createDataFrame(rows, "bucket bigint, id bigint, root bigint, n bigint, other boolean")).collect():
        tiles[r.bucket, r.one, r.two].append((r.id, r.own))
    assert {bucket for bucket, _, _ in tiles} == {1} and max(map(len, tiles.values())) <= 4 * 20
    met = [
        frozenset((a, b)) for (_, one, two), own in tiles.items() for (a, x), (b, y) in combinations(own, 2) if x != y or (x == one and two == one + 1)
    ]
    assert len(met) == len(set(met))
    assert {frozenset((a, b)) for a, b in combinations(range(200), 2) if b >= 50} <= set(met)


def test_texts_on_one_template_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FRAGMENT", 16)
    # made-up letters on one template: a similarity of about 0.7, and every fifth is a near copy of the one before
    r = random.Random(4)
    template, texts = [f"t{i}" for i in range(200)], []
    for i in range(90):
        own = texts[-1].split()[200:-2] + ["p", "q"] if i % 5 == 4 else [f"o{i}x{k}" for k in range(42)]
        texts.append(" ".join(template + own))
    r.shuffle(texts)
    sets = [frozenset(zip(*(t.split()[k:] for k in range(3)), strict=False)) for t in texts]
    root = list(range(len(sets)))
    links = [(a, b) for a, b in combinations(root, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), shingle_words=3).collect()
    assert 10 < len(set(root)) < len(root)
    assert {x.doc_id: x.component_id for x in got} == dict(enumerate(root))
