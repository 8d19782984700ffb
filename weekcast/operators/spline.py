"""Not-a-knot cubic spline gap filling per series.

A spline is global to a series, so no window frame expresses it. Only the
series that have an interior gap go through a grouped pandas function; a
series is a few hundred weekly rows, so one group always fits in a task.
The rest of the data stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def not_a_knot_second_derivatives(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Second derivatives at the knots of the not-a-knot cubic spline (n >= 4)."""
    n = len(x)
    h = np.diff(x)
    a = np.zeros((n, n))
    b = np.zeros(n)
    # Third derivative continuous across the second and the second-to-last knot.
    a[0, 0], a[0, 1], a[0, 2] = h[1], -(h[0] + h[1]), h[0]
    a[-1, -3], a[-1, -2], a[-1, -1] = h[-1], -(h[-2] + h[-1]), h[-2]
    for i in range(1, n - 1):
        a[i, i - 1] = h[i - 1]
        a[i, i] = 2.0 * (h[i - 1] + h[i])
        a[i, i + 1] = h[i]
        b[i] = 6.0 * ((y[i + 1] - y[i]) / h[i] - (y[i] - y[i - 1]) / h[i - 1])
    return np.linalg.solve(a, b)


def spline_eval(x: np.ndarray, y: np.ndarray, m: np.ndarray, xs: np.ndarray) -> np.ndarray:
    """Evaluate the spline with knots (x, y) and second derivatives m at xs."""
    i = np.clip(np.searchsorted(x, xs, side="right") - 1, 0, len(x) - 2)
    h = x[i + 1] - x[i]
    left = x[i + 1] - xs
    right = xs - x[i]
    return (
        m[i] * left**3 / (6 * h)
        + m[i + 1] * right**3 / (6 * h)
        + (y[i] / h - m[i] * h / 6) * left
        + (y[i + 1] / h - m[i + 1] * h / 6) * right
    )


def fill_interior(values: np.ndarray, min_points: int = 4) -> np.ndarray:
    """Fill nulls between the first and last known value; x = position."""
    v = np.asarray(values, dtype="float64")
    known = ~np.isnan(v)
    if known.sum() < min_points:
        return v
    x = np.flatnonzero(known).astype("float64")
    y = v[known]
    gaps = np.flatnonzero(~known)
    gaps = gaps[(gaps > x[0]) & (gaps < x[-1])]
    if len(gaps) == 0:
        return v
    m = not_a_knot_second_derivatives(x, y)
    out = v.copy()
    out[gaps] = spline_eval(x, y, m, gaps.astype("float64"))
    return out


def cubic_gap_fill(
    df: DataFrame, value: str = "units", out: str = "units_filled", keys: Sequence[str] = ("level", "series_id")
) -> DataFrame:
    """Add ``out``: ``value`` with interior gaps filled by a not-a-knot cubic spline.

    Series with fewer than four known points are left as they are.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys)
    flagged = df.withColumn("_gaps", F.count_if(F.col(value).isNull()).over(w))
    clean = flagged.where(F.col("_gaps") == 0).drop("_gaps").withColumn(out, F.col(value).cast("double"))
    gappy = flagged.where(F.col("_gaps") > 0).drop("_gaps")
    schema = T.StructType(gappy.schema.fields + [T.StructField(out, T.DoubleType(), True)])
    cols = gappy.columns

    def fill(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds", kind="stable").reset_index(drop=True)
        pdf[out] = fill_interior(pdf[value].astype("float64").to_numpy())
        pdf[out] = pdf[out].astype("float64")
        return pdf[cols + [out]]

    filled = gappy.groupBy(*keys).applyInPandas(fill, schema)
    return clean.unionByName(filled)
