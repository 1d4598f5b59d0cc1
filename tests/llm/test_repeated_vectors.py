"""Nearest neighbours where ids occur in several rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from intstats.llm import nearest


@pytest.mark.parametrize("block", [8192, 40])
def test_repeated_rows_take_no_places(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "BLOCK", block)
    r = np.random.default_rng(8)
    rows = [(i, v) for i, v in enumerate(r.normal(size=(120, 6)))]
    rows += [(200 + i, np.full(6, 3.0)) for i in range(4)] * 30  # equal vectors, every row many times
    rows += [(i, v) for i, v in rows[:20] for _ in range(9)]
    rows += [(i, r.normal(size=6) * 2) for i in range(0, 60, 3)]  # ids with two different vectors
    got = nearest.top_products(spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id bigint, embedding array<double>"), F.col("vec_id") % 10 == 0)
    want = set()
    for q in {i for i, _ in rows if i % 10 == 0}:
        best: dict[int, float] = {}
        for asked in (np.floor(v * 256) for i, v in rows if i == q):
            for i, v in rows:
                if i != q:
                    best[i] = max(best.get(i, -np.inf), np.floor(v * 256) @ asked)
        want |= {(q, k + 1, i, int(best[i])) for k, i in enumerate(sorted(best, key=lambda i: (-best[i], i))[:5])}
    assert sorted(tuple(x) for x in got.collect()) == sorted(want)
