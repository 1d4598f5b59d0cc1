"""Python workers live on between tasks, and should not hold memory that no task needs."""

from __future__ import annotations

import os
import re

import pyarrow as pa

from intstats.llm import text


def test_workers_give_memory_back_after_their_tasks(spark):
    def fill(batches):
        import sys

        for batch in batches:
            blocks = [bytes(100_000) for _ in range(1500)]
            sys.last_block = blocks[-1]  # what lies last keeps the rest from being returned by itself
            del blocks
            text.kept_for("another module")["large"] = [bytes(1000) for _ in range(100_000)]
            yield batch

    def measure(batches):
        for _ in batches:
            with open("/proc/self/status") as f:
                yield text.batch_of(pid=pa.array([os.getpid()]), mb=pa.array([int(re.search(r"RssAnon:\s+(\d+)", f.read())[1]) >> 10]))

    text.in_tasks(spark.range(0, 16, 1, 16), fill, "id bigint").count()
    found = text.in_tasks(spark.range(0, 16, 1, 16), measure, "pid bigint, mb bigint").collect()
    assert max(r.mb for r in found) < 150
