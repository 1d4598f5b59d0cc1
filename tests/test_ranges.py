"""Byte-range requests against a brute-force scan of small records tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from intstats.operators import ranges as R
from intstats.operators.segments import resolve_pages


def _brute(recs, reqs):
    out = {}
    for i, f, st, a, b in reqs:
        if st != "ok":
            out[i] = (None, None, None, None)
            continue
        vs = [v for (ff, p, v) in recs if ff == f and a <= p < b]
        out[i] = (len(vs), sum(vs), min(vs) if vs else 4294967296, max(vs) if vs else 0)
    return out


@pytest.fixture(scope="module")
def case(spark):
    rnd = random.Random(7)
    # made-up records with gaps, and requests of every length, plus odd ones
    recs = [(f, p, rnd.randrange(0, 1 << 32)) for f in (1, 2) for p in range(0, 2500) if rnd.random() > 0.05]
    recs += [(3, 0, 4294967295), (3, 1, 0)]
    reqs = [(i, rnd.choice([1, 2]), "ok", a, a + rnd.randrange(0, 2600)) for i, a in enumerate(rnd.randrange(0, 2600) for _ in range(200))]
    reqs += [(900, 1, "rejected", None, None), (901, 9, "unknown_file", 0, 5), (902, 1, "ok", 5, 5), (903, 3, "ok", 0, 2), (904, 1, "ok", 0, 10**6)]
    slices = [(i, f, 4 * p, v.to_bytes(4, "big")) for i, (f, p, v) in enumerate(recs)]
    rdf = spark.createDataFrame(slices, "segment_id long, file_id long, byte_offset long, payload binary")
    rdf = rdf.withColumn("received_at", F.lit("2026-03-01").cast("timestamp"))
    qdf = spark.createDataFrame(reqs, "request_id long, file_id long, status string, first long, stop long")
    return recs, reqs, rdf, qdf


@pytest.mark.parametrize("bucket,fanout,levels", [(8, 3, 4), (4096, 16, 6), (1, 2, 12)])
def test_request_summaries_match_brute_force(case, bucket, fanout, levels):
    recs, reqs, rdf, qdf = case
    got = {
        r.request_id: (r.n_records, r.total, r.min_value, r.max_value)
        for r in R.request_summaries(qdf, resolve_pages(rdf, 4 * bucket), 4 * bucket, fanout=fanout, levels=levels).collect()
    }
    assert got == _brute(recs, reqs)


@pytest.mark.parametrize("bucket", [1, 8, 4096])
def test_requested_records_match_brute_force(case, bucket):
    recs, reqs, rdf, qdf = case
    got = sorted((r.request_id, r.pos, r.value) for r in R.requested_records(qdf, resolve_pages(rdf, 4 * bucket), 4 * bucket).collect())
    want = sorted((i, p, v) for i, f, st, a, b in reqs if st == "ok" for (ff, p, v) in recs if ff == f and a <= p < b)
    assert got == want
