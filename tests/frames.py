"""Comparing result tables with a tolerance on floating-point values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def to_pandas(df) -> pd.DataFrame:
    """The rows of ``df``, whose missing numbers must be null: pandas would show NaN alike."""
    table = df.toArrow()
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            assert not pc.any(pc.is_nan(column)).as_py(), f"{name} holds NaN"
    return df.toPandas()


def sos_filter(sos: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Second-order sections over ``x`` from zero state, sample by sample."""
    y = np.asarray(x, dtype=float).copy()
    for b0, b1, b2, _, a1, a2 in sos:
        z1 = z2 = 0.0
        for i, v in enumerate(y):
            y[i] = b0 * v + z1
            z1, z2 = b1 * v - a1 * y[i] + z2, b2 * v - a2 * y[i]
    return y


def _norm(col: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(col):
        return col.astype("datetime64[us]").astype("int64").where(col.notna(), None)
    return col


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, keys: list[str],
                     rel: float = 1e-6, abs_: float = 1e-9) -> None:
    """Equal row sets by ``keys``; floats within ``rel`` or ``abs_``; nulls (and NaN) equal."""
    cols = list(want.columns)
    assert sorted(got.columns) == sorted(cols), (list(got.columns), cols)
    g = got[cols].copy()
    w = want[cols].copy()
    for c in cols:
        g[c] = _norm(g[c])
        w[c] = _norm(w[c])
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    g = g.sort_values(keys, kind="mergesort").reset_index(drop=True)
    w = w.sort_values(keys, kind="mergesort").reset_index(drop=True)
    for c in cols:
        a, b = g[c].to_numpy(object), w[c].to_numpy(object)
        for i, (x, y) in enumerate(zip(a, b)):
            xn = x is None or (isinstance(x, float) and math.isnan(x)) or x is pd.NaT or (x is pd.NA)
            yn = y is None or (isinstance(y, float) and math.isnan(y)) or y is pd.NaT or (y is pd.NA)
            if xn or yn:
                assert xn and yn, f"{c} row {i}: {x!r} vs {y!r} (keys {g.loc[i, keys].to_dict()})"
                continue
            if isinstance(x, (float, np.floating)) or isinstance(y, (float, np.floating)):
                x, y = float(x), float(y)
                if math.isinf(x) or math.isinf(y):
                    assert x == y, f"{c} row {i}: {x} vs {y}"
                else:
                    assert abs(x - y) <= max(abs_, rel * max(abs(x), abs(y))), \
                        f"{c} row {i}: {x} vs {y} (keys {g.loc[i, keys].to_dict()})"
            else:
                assert x == y, f"{c} row {i}: {x!r} vs {y!r} (keys {g.loc[i, keys].to_dict()})"
