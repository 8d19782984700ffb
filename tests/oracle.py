"""Compare a Spark result with a DuckDB reference query over the same feeds."""

from __future__ import annotations

import math

import duckdb

FEED_NAMES = (
    "sell_out", "market_sell_out", "price_survey", "staff_planning", "furniture_audit",
    "branding_audit", "shelf_audit", "gaming_shelf_audit", "display_audit", "fx_daily", "campaign_calendar",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEED_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    return v


def _sort_key(t):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in t)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_sort_key)


def _close(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)):
            if abs(x - y) > 1e-6 * max(1.0, abs(x), abs(y)):
                return False
        elif x != y:
            return False
    return True


def compare(df, con, sql: str) -> tuple[bool, str]:
    """Same columns (by name, in order), same multiset of rows up to float rounding."""
    rel = con.execute(sql)
    exp_cols = [d[0] for d in rel.description]
    exp = rows_of(rel.fetchall())
    got = rows_of([tuple(r) for r in df.collect()])
    if df.columns != exp_cols:
        return False, f"columns differ: {df.columns} vs {exp_cols}"
    if len(got) != len(exp):
        return False, f"row counts differ: {len(got)} vs {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e)]
    if bad:
        return False, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return True, f"{len(got)} rows match"
