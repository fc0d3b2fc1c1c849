"""Where the test data lies, and a multiset comparison of a DataFrame with SQL
run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = (
    "bank_customer", "bank_account", "credit_card_payment", "mortgage_payment", "auto_loan_payment",
    "customer_profile", "product_profile", "employee", "state_census", "crm_interactions", "crm_digital_activity",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    """A folder under TEST_DATA_DIR: a scale (``sf0.01``) or ``odd``, the small
    copy with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(left, right, rel=1e-6):
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    ls, rs = sorted(left, key=_key), sorted(right, key=_key)
    for a, b in zip(ls, rs):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)


def assert_matches_sql(df, folder, sql):
    con = duck(folder)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql))
