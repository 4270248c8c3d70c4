"""Where the landed tables are, DuckDB views over them, and row comparison."""

from __future__ import annotations

import collections
import datetime
import decimal
import glob
import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    """Normalise a value from Spark or DuckDB so equal results compare equal."""
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, tuple):  # Spark Row
        return tuple(canon(x) for x in v)
    if isinstance(v, list):
        return tuple(canon(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    return v


def rows_of_spark(df) -> collections.Counter:
    return collections.Counter(tuple(canon(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> collections.Counter:
    return collections.Counter(tuple(canon(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same_rows(actual: collections.Counter, expected: collections.Counter, limit: int = 5) -> None:
    missing = expected - actual
    extra = actual - expected
    if missing or extra:
        lines = [f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected"]
        lines += [f"  missing {r}" for r in list(missing)[:limit]]
        lines += [f"  extra   {r}" for r in list(extra)[:limit]]
        raise AssertionError("\n".join(lines))
