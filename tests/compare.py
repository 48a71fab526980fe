"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (dt.datetime,)):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def normalise(rows, columns=None):
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_rows, duck_rows, columns: list[str], rel: float = 1e-9) -> None:
    """Both results hold the same multiset of rows (floats compared with a tolerance)."""
    a = sorted(normalise(spark_rows), key=_key)
    b = sorted(normalise(duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        bad = [columns[j] for j in range(len(columns)) if not _close(x[j], y[j], rel)]
        assert not bad, f"row {i} differs in {bad}:\n spark     {x}\n reference {y}"


def spark_vs_sql(spark_df, con, sql: str, drop: tuple[str, ...] = (), rel: float = 1e-9, where=None) -> None:
    cols = [c for c in spark_df.columns if c not in drop]
    s_rows = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    d = con.sql(sql)
    d_cols = d.columns
    idx = [d_cols.index(c) for c in cols]
    d_rows = [tuple(r[i] for i in idx) for r in d.fetchall()]
    if where is not None:
        s_rows = [r for r in s_rows if where(dict(zip(cols, r)))]
        d_rows = [r for r in d_rows if where(dict(zip(cols, r)))]
    assert_same_rows(s_rows, d_rows, cols, rel)
