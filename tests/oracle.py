"""Run reference SQL in DuckDB over a data folder and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Columns and rows of ``sql`` with every parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def normalized(rows, places: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(x, places) for x in r) for r in rows), key=repr)


def assert_same(spark_df, folder: str, sql: str, places: int = 6, check_columns: bool = True):
    """Spark result equals the DuckDB result as a multiset of rounded rows."""
    cols, drows = duck_rows(folder, sql)
    if check_columns:
        assert spark_df.columns == cols, (spark_df.columns, cols)
    srows = normalized(spark_df.collect(), places)
    drows = normalized(drows, places)
    assert len(srows) == len(drows), (len(srows), len(drows))
    bad = [(a, b) for a, b in zip(srows, drows) if a != b]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
