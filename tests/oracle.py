"""Compare a Spark query with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal

TABLES = ("datasets", "bin_files", "segments", "messages", "readings", "partial_summaries", "range_requests", "gen_specs")


def normalize(v):
    if isinstance(v, decimal.Decimal):
        return int(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, str) and v.lstrip("-").isdigit():
        return int(v)
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(normalize(x) for x in r) for r in records), key=repr)


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def compare(df, con, sql: str) -> None:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got, exp = rows(df.collect()), rows(res.fetchall())
    if got != exp:
        only_got = [r for r in got if r not in set(exp)][:5]
        only_exp = [r for r in exp if r not in set(got)][:5]
        raise AssertionError(f"{len(got)} vs {len(exp)} rows; only Spark: {only_got}; only SQL: {only_exp}")
