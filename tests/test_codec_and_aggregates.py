"""Codec round trips, exact sums past 2^63 and summary merging."""

from __future__ import annotations

import re

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

U32 = st.integers(min_value=0, max_value=4294967295)


I64 = st.integers(min_value=-(2**63), max_value=2**63 - 1)


def test_an_overflowing_total_is_an_error_and_not_zero(spark):
    from pyspark.sql import functions as F

    from intstats.functions.summary import whole_total

    null = F.lit(None).cast("decimal(38,0)")
    assert spark.range(1).select(whole_total(null, F.lit(0)).alias("t")).first().t is None
    with pytest.raises(Exception, match="2\\^47"):
        spark.range(1).select(whole_total(null, F.lit(5)).alias("t")).collect()
