"""Exact summary aggregates: sum that never wraps, minimum and maximum.

The sum is taken over ``DECIMAL(38,0)``, which holds any sum of up to about
5e18 maximal 64-bit values exactly and never depends on ANSI mode.  All of
these are declarative aggregates, so Spark plans a partial (map-side)
aggregate before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from intstats import EMPTY_MIN

TOTAL_TYPE = "decimal(38,0)"
#: Bits that are summed together in 64 bits.
LIMB_BITS = 16


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_total(total: Column, count: Column) -> Column:
    """``total``, which may be null only where nothing was counted; a null sum of values is an overflow and fails."""
    overflow = F.raise_error(F.lit("more than 2^47 values in one sum: sum each partition, then merge the sums"))
    return F.when(total.isNotNull() | (count == 0), total).otherwise(overflow.cast(TOTAL_TYPE))


def _limb_total(value: Column, width: int) -> Column:
    """Sum of integers of ``width`` bits from 64-bit sums of limbs, combined once per group.

    The top limb keeps the sign.  A group of more than ``2**(63 - LIMB_BITS)``
    values could overflow a limb's sum, which fails.
    """
    total = None
    for at in range(0, width, LIMB_BITS):
        limb = F.shiftright(value, at)
        if at + LIMB_BITS < width:
            limb = limb.bitwiseAND(F.lit((1 << LIMB_BITS) - 1))
        term = F.try_sum(limb).cast("decimal(20,0)") * F.lit(1 << at).cast("decimal(20,0)")
        total = term if total is None else total + term
    return whole_total(total.cast(TOTAL_TYPE), F.count(value))


def exact_total(value: Column | str) -> Column:
    """Exact sum of a BIGINT column as DECIMAL(38,0); null over no non-null values.

    Exact up to 2**47 values per group, whatever the ANSI mode.  Summaries
    over groups of any size take it per partition and merge the results
    (``operators.aggregates``).
    """
    return _limb_total(_col(value).cast("bigint"), 64)


def exact_total_uint32(value: Column | str) -> Column:
    """As :func:`exact_total`, for values known to lie in 0..4294967295: half the limbs."""
    return _limb_total(_col(value), 32)


def summary_aggs(value: Column | str = "value", count_name: str | None = None, uint32: bool = False) -> list[Column]:
    """``total``, ``min_value``, ``max_value`` (and optionally a count) of one column.

    ``uint32=True`` declares that every value is within 0..4294967295 and uses
    :func:`exact_total_uint32`.
    """
    v = _col(value)
    total = exact_total_uint32(v) if uint32 else exact_total(v)
    aggs = [total.alias("total"), F.min(v).alias("min_value"), F.max(v).alias("max_value")]
    if count_name:
        aggs.insert(0, F.count(v).alias(count_name))
    return aggs


def merge_aggs(count_name: str | None = None) -> list[Column]:
    """Merge stored summaries: sum of totals, least minimum, greatest maximum.

    Totals are already DECIMAL(38,0) and may exceed 2^63, so they are summed
    as decimals (there are few of them: one per stored summary).
    """
    aggs = [
        F.sum(F.col("total").cast(TOTAL_TYPE)).alias("total"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]
    if count_name:
        aggs.insert(0, F.sum(count_name).cast("bigint").alias(count_name))
    return aggs


def with_identity(total: str = "total", min_col: str = "min_value", max_col: str = "max_value") -> list[Column]:
    """Coalesce an empty summary to the fold's start values (0, 4294967296, 0)."""
    return [
        F.coalesce(F.col(total), F.lit(0).cast(TOTAL_TYPE)).cast(TOTAL_TYPE).alias(total),
        F.coalesce(F.col(min_col), F.lit(EMPTY_MIN)).cast("bigint").alias(min_col),
        F.coalesce(F.col(max_col), F.lit(0)).cast("bigint").alias(max_col),
    ]


def zero_total(total: str = "total") -> Column:
    """Total coalesced to 0 when no value contributed."""
    return F.coalesce(F.col(total), F.lit(0).cast(TOTAL_TYPE)).cast(TOTAL_TYPE).alias(total)
