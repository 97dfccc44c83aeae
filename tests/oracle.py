"""Compare a Spark result with DuckDB SQL evaluated over the same Parquet tables."""

from __future__ import annotations

import math
import os
from importlib import resources

import duckdb

TABLES = [
    "product_feed",
    "product_vectors",
    "warranty_files",
    "customer_query_feed",
    "assistant_questions",
    "catalogue_changes",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def sql_text(name: str) -> str:
    return resources.files("shelfwise.plans").joinpath(f"{name}.sql").read_text()


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict().items()))
    if hasattr(v, "isoformat") and not isinstance(v, str):
        if hasattr(v, "tzinfo") and v.tzinfo is not None:
            v = v.replace(tzinfo=None)
        return v.isoformat()
    return v


def normalized(cols, rows, digits=5):
    order = sorted(range(len(cols)), key=lambda i: cols[i])
    out = [tuple(_norm(r[i], digits) for i in order) for r in rows]
    return sorted(out, key=repr)


def compare(df, sql: str, folder: str, digits: int = 5) -> tuple[bool, str]:
    """True when the Spark DataFrame and the SQL give the same multiset of rows."""
    scols = df.columns
    srows = [tuple(r) for r in df.collect()]
    dcols, drows = duckdb_rows(sql, folder)
    if sorted(scols) != sorted(dcols):
        return False, f"columns differ: {scols} vs {dcols}"
    a = normalized(scols, srows, digits)
    b = normalized(dcols, drows, digits)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
