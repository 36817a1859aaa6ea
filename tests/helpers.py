"""Shared test helpers: DuckDB views over the landing tables and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

LANDING = ["customer_landing", "product_landing", "order_landing", "app_event_json", "source_columns"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDING:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return v
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (repr(round(x, 6)) if isinstance(x, float) else str(x)))
                 for x in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Order-insensitive comparison with float tolerance; returns (ok, message)."""
    a = sorted([tuple(_norm(x) for x in r) for r in left], key=_key)
    b = sorted([tuple(_norm(x) for x in r) for r in right], key=_key)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False, f"width {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    if not (x is None and y is None):
                        return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, "ok"


def comparable_rows(df, ref: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Collect ``df``; when a date lies beyond Python's year 9999, compare such columns as text."""
    try:
        return [tuple(r) for r in df.collect()], ref
    except ValueError:
        from pyspark.sql import functions as F
        cols = [F.col(f.name).cast("string") if f.dataType.typeName() in ("date", "timestamp") else F.col(f.name)
                for f in df.schema.fields]
        rows = [tuple(x.lstrip("+") if isinstance(x, str) else x for x in r) for r in df.select(*cols).collect()]

        def text(x):
            if isinstance(x, dt.datetime):
                return str(x.astimezone(dt.timezone.utc).replace(tzinfo=None) if x.tzinfo else x)
            if isinstance(x, dt.date):
                return str(x)
            return x.removesuffix("+00") if isinstance(x, str) else x
        return rows, [tuple(text(x) for x in r) for r in ref]
