"""Jobs that write: reruns replace their output, binary exports round-trip, sizes of files on storage."""

from __future__ import annotations

import os

from intstats.plans import binary_files, files, messages
from tests.conftest import data_dir


def test_ingest_jobs_rerun_replace(spark, scratch):
    d = data_dir("sf0.001")
    for job in (files.ingest_segments, messages.ingest_messages):
        out = os.path.join(scratch, job.__name__)
        a = job(spark, d, out_dir=out).count()
        assert job(spark, d, out_dir=out).count() == a


def test_binary_file_sizes(spark, scratch):
    for name, n in (("a.bin", 12), ("b.bin", 7)):
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(b"\x01" * n)
    got = sorted((os.path.basename(r.path), r.n_bytes, r.n_records) for r in binary_files.binary_file_sizes(spark, scratch, "*.bin").collect())
    assert got == [("a.bin", 12, 3), ("b.bin", 7, 1)]


def test_rejected_generation_requests_are_published(spark, scratch):
    from intstats.plans import generation
    from intstats.sources import versioned

    d = data_dir("sf0.001")
    generation.generate_dataset(spark, d, storage_root=scratch)
    rejected = versioned.read_current(spark, f"{scratch}/_rejected")
    assert sorted(rejected.collect()) == sorted(generation.gen_spec_faults(spark, d).collect()) != []
