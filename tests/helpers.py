"""Comparing a Spark result with a SQL statement run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool, str)):
        return float(v)
    return v


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, repr(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 if not isinstance(v, tuple) else (False, "tuple", repr(v)) for v in row)


def _close(a, b, tol) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, tol: float = 1e-9) -> int:
    """Both results hold the same rows (as multisets), column by column; returns the row count."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = sorted(_rows(got, got.columns), key=_sort_key)
    w = sorted(_rows(want, want.columns), key=_sort_key)
    assert len(g) == len(w), f"row counts differ: spark {len(g)}, sql {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not all(_close(a, b, tol) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} sql={bad[0][1]}"
    return len(g)


def most_rows(df, operator: str = "") -> int:
    """The most rows that any operator, or any whose name starts with ``operator``, of the plan of ``df`` put out in its last run."""
    def outputs(plan):
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            yield from outputs(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            yield from outputs(plan.plan())
        metric = plan.metrics().get("numOutputRows")
        if metric.isDefined() and kind.startswith(operator):
            yield metric.get().value()
        for i in range(plan.children().size()):
            yield from outputs(plan.children().apply(i))

    df._jdf.collectToPython()
    return max(outputs(df._jdf.queryExecution().executedPlan()), default=0)
