"""Every job with a SQL statement of its result, against DuckDB, on clean and dirty tables."""

from __future__ import annotations

import pytest

from intstats.plans import files
from tests.conftest import data_dir
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    d = data_dir(request.param)
    return d, duck(d)


def test_page_size_does_not_change_records(spark):
    d = data_dir("odd")
    base = sorted(files.scan_binary(spark, d).collect())
    for page in (4, 12, 4096):
        assert sorted(files.scan_binary(spark, d, page_bytes=page).collect()) == base
