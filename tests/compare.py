"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

LANDED_TABLES = (
    "tmdb_titles", "imdb_titles", "id_links", "feed_responses", "feed_lines", "genre_codes", "catalog_history",
)


def data_root(scale: str) -> str:
    """Folder of one scale's tables under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return f"{v:.6f}" if abs(v) < 1e12 else f"{v:.6e}"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(str(_norm(x)) for x in v) + "]"
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalise(rows, columns):
    return sorted(tuple(str(_norm(r[c])) for c in columns) for r in rows)


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def diff(spark_df, con, sql, columns=None, limit=5):
    """Rows only in Spark and only in DuckDB (after normalising), capped at ``limit`` each."""
    columns = columns or spark_df.columns
    a = normalise(spark_rows(spark_df), columns)
    b = normalise(duck_rows(con, sql), columns)
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    return len(a), len(b), only_a[:limit], only_b[:limit], len(only_a), len(only_b)
