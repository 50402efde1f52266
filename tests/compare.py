"""Helpers to compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["shipments", "inbound", "outbound", "inventory", "questions", "report_periods", "shipment_feed", "segment_policies"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return tuple(out)


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    data = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(data, key=_key)


def assert_same(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    cols = list(spark_df.columns)
    left = rows(pd.DataFrame([tuple(r) for r in spark_df.collect()], columns=cols, dtype=object), cols)
    missing = [c for c in cols if c not in duck_df.columns]
    assert not missing, f"SQL lacks columns {missing}"
    right = rows(duck_df, cols)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, f"row {i} col {c}: {x!r} vs {y!r}"
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), f"row {i} col {c}: {x!r} vs {y!r}"
            else:
                if hasattr(x, "isoformat") and hasattr(y, "isoformat"):
                    x, y = str(x)[:10], str(y)[:10]
                assert x == y, f"row {i} col {c}: {x!r} vs {y!r}"
