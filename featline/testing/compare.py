"""Order-insensitive comparison of a Spark result with rows from DuckDB or pandas."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def duckdb_frame(sql: str, data_dir: str, tables: list[str] | None = None) -> pd.DataFrame:
    """Run SQL in DuckDB over the Parquet tables of ``data_dir`` registered as views."""
    import duckdb
    import os

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = tables or [f[: -len(".parquet")] for f in os.listdir(data_dir) if f.endswith(".parquet")]
    for t in names:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0) and v.tzinfo is None:
        return v.date()
    return v


def frames_differences(
    got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rel: float = 1e-9, abs_: float = 1e-6, limit: int = 10
) -> list[str]:
    """Differences between two frames matched on ``keys``; empty when they agree."""
    out: list[str] = []
    if sorted(got.columns) != sorted(want.columns):
        return [f"columns differ: {sorted(set(got.columns) ^ set(want.columns))}"]
    if len(got) != len(want):
        out.append(f"row counts differ: {len(got)} vs {len(want)}")
    cols = list(want.columns)
    g = got[cols].astype(object).where(got[cols].notna(), None)
    w = want[cols].astype(object).where(want[cols].notna(), None)
    g = g.sort_values(keys, kind="mergesort", key=lambda s: s.map(lambda v: (v is None, str(v)))).reset_index(drop=True)
    w = w.sort_values(keys, kind="mergesort", key=lambda s: s.map(lambda v: (v is None, str(v)))).reset_index(drop=True)
    for i in range(min(len(g), len(w))):
        for c in cols:
            a, b = _norm(g.at[i, c]), _norm(w.at[i, c])
            if a is None and b is None:
                continue
            if isinstance(a, (int, float)) and isinstance(b, (int, float)) and a is not None and b is not None:
                if math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_):
                    continue
            elif a == b:
                continue
            out.append(f"row {[g.at[i, k] for k in keys]} column {c}: {a!r} != {b!r}")
            if len(out) >= limit:
                return out
    return out


def roc_auc(labels, scores) -> float:
    """Area under the ROC curve by the rank-sum formula (ties get average ranks)."""
    s = pd.Series(list(scores), dtype="float64")
    y = pd.Series(list(labels)).astype(int)
    ranks = s.rank(method="average")
    pos = int((y == 1).sum())
    neg = int((y == 0).sum())
    if pos == 0 or neg == 0:
        return float("nan")
    return float((ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg))
