"""Result comparison for tests: Spark DataFrames against DuckDB results or expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

INPUT_TABLES = ["play_history", "track_catalog", "feature_cache", "feature_batches", "tag_responses",
                "genre_keywords", "blocked_tags", "genre_buckets"]


def canon(v, places: int = 9):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, canon(x, places)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x, places)) for k, x in v.items()))
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(canon(x, places) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return float(v) if places is not None else int(v)
    if isinstance(v, (float, np.floating, decimal.Decimal)):
        return round(float(v), places)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df, columns=None, skip=()):
    columns = [c for c in (columns or df.columns) if c not in skip]
    return [tuple(canon(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(canon(row[i]) for i in idx) for row in rel.fetchall()]


def duck_connection(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _close(x, y, rel: float = 1e-6) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        return all(_close(p, q, rel) for p, q in zip(x, y))
    return x == y


def _coarse(row):
    """The row with floats dropped, used to pair rows before a tolerant comparison."""
    return tuple(None if isinstance(v, float) else (_coarse(v) if isinstance(v, tuple) else v) for v in row)


def diff(a, b, limit: int = 5):
    """Rows only in ``a`` and rows only in ``b`` (as multisets, floats within 1e-6 relative)."""
    ca, cb = Counter(a), Counter(b)
    rest_a, rest_b = list((ca - cb).elements()), list((cb - ca).elements())
    pool: dict = {}
    for r in rest_b:
        pool.setdefault(_coarse(r), []).append(r)
    only_a = []
    for r in rest_a:
        cands = pool.get(_coarse(r), [])
        hit = next((i for i, c in enumerate(cands) if _close(r, c)), None)
        if hit is None:
            only_a.append(r)
        else:
            cands.pop(hit)
    only_b = [r for rs in pool.values() for r in rs]
    return only_a[:limit], only_b[:limit]


def assert_same(a, b, label: str = ""):
    only_a, only_b = diff(a, b)
    assert not only_a and not only_b, f"{label}: {len(a)} vs {len(b)} rows\n only left {only_a}\n only right {only_b}"
