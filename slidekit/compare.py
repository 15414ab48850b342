"""Comparison of a Spark result with a DuckDB reference result, as multisets of rows.

Doubles compare after rounding to a fixed number of decimals (NaN equals NaN, NULL equals NULL),
arrays element by element, timestamps as UTC instants and integers by value."""

from __future__ import annotations

import datetime as dt
import math
import os

TABLE_NAMES = ("slides", "slide_files", "pixels", "spectra", "latent_features", "peak_axis",
               "contaminant_masses")


def duckdb_connection(root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, decimals: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, decimals)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, decimals) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, decimals)) for k, x in v.items()))
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return _norm(float(v), decimals)
    except ImportError:
        pass
    return v


def normalized_rows(rows, columns, decimals: int = 6):
    out = [tuple(_norm(r[c], decimals) for c in columns) for r in rows]
    return sorted(out, key=lambda t: repr(t))


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def duckdb_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()], cols


def compare(spark_df, con, sql: str, decimals: int = 6, columns=None):
    """Returns a list of human-readable differences (empty when the results agree)."""
    ref, ref_cols = duckdb_rows(con, sql)
    got = spark_rows(spark_df)
    cols = list(columns or spark_df.columns)
    problems = []
    missing = [c for c in cols if c not in ref_cols]
    if missing:
        return [f"reference lacks columns {missing}"]
    a = normalized_rows(got, cols, decimals)
    b = normalized_rows(ref, cols, decimals)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != reference {len(b)}")
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    extra = list((ca - cb).elements())[:3]
    lack = list((cb - ca).elements())[:3]
    if extra:
        problems.append(f"unexpected rows e.g. {extra}")
    if lack:
        problems.append(f"missing rows e.g. {lack}")
    return problems
