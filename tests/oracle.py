"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

from tests.conftest import TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dict):
        return tuple((k, _norm_value(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm_value(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm_value(x) for x in seq)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm_value(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm_value(x) for x in r) for r in con.execute(sql).fetchall()]


def _sortable(x):
    if isinstance(x, float):
        return round(x, 4)
    if isinstance(x, tuple):
        return tuple(_sortable(y) for y in x)
    return x


def _key(r):
    return tuple((x is None, str(type(x)), _sortable(x) if x is not None else 0) for x in r)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    assert len(got_s) == len(want_s), f"{len(got_s)} rows, expected {len(want_s)}"
    for a, b in zip(got_s, want_s):
        assert _close(a, b), f"{a} != {b}"


def _flat(df) -> bool:
    from pyspark.sql.types import ArrayType, MapType, StructType
    return not any(isinstance(f.dataType, (ArrayType, MapType, StructType)) for f in df.schema.fields)


def _frame_norm(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    out.columns = [f"c{i}" for i in range(out.shape[1])]
    for c in out.columns:
        col = out[c]
        if col.dtype == object and col.map(lambda v: isinstance(v, (dt.date, dt.datetime))).any():
            out[c] = pd.to_datetime(col)
        elif str(col.dtype).startswith(("datetime64", "timestamp")):
            out[c] = pd.to_datetime(col).dt.tz_localize(None) if getattr(col.dt, "tz", None) else pd.to_datetime(col)
        elif col.dtype == bool or str(col.dtype) == "boolean":
            out[c] = col.astype(object)
        elif pd.api.types.is_numeric_dtype(col):
            out[c] = col.astype("float64")
    keys = [c for c in out.columns if not pd.api.types.is_float_dtype(out[c])] + \
           [c for c in out.columns if pd.api.types.is_float_dtype(out[c])]
    rounded = out.copy()
    for c in rounded.columns:
        if pd.api.types.is_float_dtype(rounded[c]):
            rounded[c] = rounded[c].round(4)
        else:
            rounded[c] = rounded[c].astype(str)
    order = rounded.sort_values(keys, kind="mergesort").index
    return out.loc[order].reset_index(drop=True)


def check_against_sql(spark_df, data_dir: str, sql: str) -> int:
    con = duck(data_dir)
    if _flat(spark_df):
        got = _frame_norm(spark_df.toPandas())
        want = _frame_norm(con.execute(sql).df())
        assert got.shape == want.shape, f"{got.shape} rows, expected {want.shape}"
        for c in got.columns:
            if pd.api.types.is_float_dtype(got[c]) and pd.api.types.is_float_dtype(want[c]):
                a, b = got[c].to_numpy(), want[c].to_numpy()
                same = (np.isclose(a, b, rtol=1e-7, atol=1e-9) | (np.isnan(a) & np.isnan(b)))
                assert same.all(), f"column {c}: {a[~same][:5]} != {b[~same][:5]}"
            else:
                a = got[c].astype(object).where(got[c].notna(), None)
                b = want[c].astype(object).where(want[c].notna(), None)
                bad = [(x, y) for x, y in zip(a, b) if x != y]
                assert not bad, f"column {c}: {bad[:5]}"
        return len(got)
    want = rows_of_duck(con, sql)
    got = rows_of_spark(spark_df)
    assert_same_rows(got, want)
    return len(got)
