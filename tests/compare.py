"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _stamp(v):
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    text = str(v)[:19]
    return text if len(text) > 10 else text + " 00:00:00"


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.dt.strftime("%Y-%m-%d %H:%M:%S").where(s.notna(), None)
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            out[c] = s.map(_stamp)
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype(float)
        else:
            out[c] = s.astype(object).where(s.notna(), None)
    return out


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    keyed = df.copy()
    for c in df.columns:
        if pd.api.types.is_float_dtype(df[c]):
            keyed[c] = df[c].round(6)
    keyed = keyed.astype(str)
    return df.iloc[np.lexsort([keyed[c].to_numpy() for c in reversed(df.columns)])].reset_index(drop=True)


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-7) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    a, b = _sort_key(_normal(spark_pdf)), _sort_key(_normal(duck_pdf))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) and pd.api.types.is_float_dtype(y):
            bad = ~(np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True))
        else:
            bad = ~((x == y) | (x.isna() & y.isna()))
        assert not bad.any(), f"column {c} differs in {int(bad.sum())} rows, e.g. spark {x[bad].head(3).tolist()} vs sql {y[bad].head(3).tolist()}"
