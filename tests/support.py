"""Helpers shared by the tests: the test-data folder, DuckDB views and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "reviews", "review_messages", "producer_runs", "consumer_runs", "menu", "members",
    "diner_purchases", "products", "sensor_lines", "stock_items", "carts", "cart_lines",
)


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str = "0.001") -> str:
    return os.path.join(data_root(), f"sf{sf}")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every source table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, v)
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return (2, "nan")
        return (2, f)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    if isinstance(v, (bytes, bytearray)):
        return (6, bytes(v).hex())
    return (7, str(v))


def _coarse(key):
    # Sort on numbers rounded to 8 significant digits, so engines that differ in
    # the last bits of a sum or mean still line the same rows up.
    kind, v = key
    if kind == 2 and isinstance(v, float):
        return (kind, float(f"{v:.8g}"))
    return key


def norm_rows(rows) -> list:
    normed = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(normed, key=lambda r: tuple(_coarse(k) for k in r))


def _same(g, w) -> bool:
    if len(g) != len(w):
        return False
    for (gk, gv), (wk, wv) in zip(g, w):
        if gk != wk:
            return False
        if gk == 2 and isinstance(gv, float) and isinstance(wv, float):
            if not math.isclose(gv, wv, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif gv != wv:
            return False
    return True


def assert_same_rows(spark_df, duck_rows, ordered: bool = False):
    got_raw = [tuple(r) for r in spark_df.collect()]
    want_raw = [tuple(r) for r in duck_rows]
    if ordered:
        got = [tuple(_norm(v) for v in r) for r in got_raw]
        want = [tuple(_norm(v) for v in r) for r in want_raw]
    else:
        got, want = norm_rows(got_raw), norm_rows(want_raw)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert _same(g, w), f"row {i} differs:\n spark {g}\n sql   {w}"
