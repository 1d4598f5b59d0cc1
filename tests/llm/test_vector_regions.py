"""Top-k search on clustered vectors: right results, and few products computed for them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from intstats.llm import nearest


def clustered(clusters: int, size: int, width: int = 12) -> np.ndarray:
    r = np.random.default_rng(5)
    centres = r.normal(size=(clusters, width))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    return (np.repeat(centres, size, axis=0) * 4 + r.normal(size=(clusters * size, width)) * 0.05).round(6)


def test_queries_reach_only_regions_that_can_hold_an_answer(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 50)
    vectors = clustered(30, 60)
    whole = np.floor(vectors * 256)
    sent = []
    search = nearest.saved

    def counted(df, name):
        out = search(df, name)
        sent.append((name, out.count()))
        return out

    monkeypatch.setattr(nearest, "saved", counted)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, [1.0, 2.0]), (9001, [3.0, 1.0])], "vec_id bigint, embedding array<double>")
    got = nearest.top_products(table, F.col("vec_id") % 20 == 0)
    want = {(9000, 1, 9001, 5 * 65536)}
    for q in range(0, len(whole), 20):
        scores = whole @ whole[q]
        scores[q] = -np.inf
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(np.lexsort((np.arange(len(whole)), -scores))[:5])}
    assert {tuple(r) for r in got.collect()} == want
    found = dict(sent)
    # a query that met every block would bring back up to five rows from each
    assert found["top-products-away"] < 5 * len(want)


def test_bounds_leave_most_pairs_out():
    whole = np.floor(clustered(40, 100) * 256)
    ids = np.arange(len(whole))
    search = nearest.Search(whole, ids, 5)
    asked = ids[::10]
    search.best(whole[asked], asked, np.full(len(asked), -np.inf))
    assert search.compared < 0.3 * len(asked) * len(whole)

    regions = {(12, i): nearest.Region(c := whole[i * 100], float(np.linalg.norm(whole[i * 100 : i * 100 + 100] - c, axis=1).max()), 1) for i in range(40)}
    scores = np.sort(whole[asked] @ whole.T, axis=1)[:, -6]
    rows = pa.RecordBatch.from_pydict(
        {"id": asked, "vector": whole[asked].tolist(), "width": np.full(len(asked), 12), "region": asked // 100, "least": scores}
    )
    sent = sum(b.num_rows for b in nearest.other_regions([rows], regions))
    assert sent < 0.2 * len(asked) * 39
