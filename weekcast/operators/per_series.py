"""Per-series forecasting: any regressor fitted separately on each series, inside a grouped pandas function.

The target is differenced and scaled; each forecast week is predicted from the
ones before it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.operators.features import (
    DIFF_LAGS,
    EWM_LAG,
    EXOG,
    FEATURE_LAGS,
    FEATURES,
    ROLL_LAGS,
    SEAS_MAX_LAGS,
    SEAS_MEAN_LAGS,
    difference_standardize,
    ewm_history,
    window_features,
)

KEYS = ("level", "series_id")
#: History rows that the longest feature of the differenced target needs.
MIN_HISTORY = EWM_LAG + max(DIFF_LAGS) + 1


def featured_series(prepared: DataFrame, scaler_rows: Column | None = None) -> DataFrame:
    """Prepared series with d, z, scaler and every window feature."""
    scaled = difference_standardize(prepared, scaler_rows)
    return window_features(scaled).withColumn("_ewm_now", ewm_history("z"))


class LeastSquares:
    """Ordinary least squares with intercept (minimum-norm); the default regressor."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> "LeastSquares":
        a = np.column_stack([np.ones(len(x)), x])
        self.coef_, *_ = np.linalg.lstsq(a, y, rcond=None)
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), x]) @ self.coef_


def numpy_step_features(zs: list[float], es: Sequence[float], h: int, ds: pd.Timestamp, exog: Sequence[float]) -> list[float]:
    """State-form features of step h in the order of FEATURES (NumPy form)."""

    def lag(k: int) -> float:
        return zs[-k] if len(zs) >= k and zs[-k] is not None else float("nan")

    f = [lag(k) for k in FEATURE_LAGS]
    r = np.array([lag(k) for k in ROLL_LAGS])
    f += [r.mean(), r.std(ddof=1)]
    f.append(float(np.mean([lag(k) for k in SEAS_MEAN_LAGS])))
    f.append(float(np.max([lag(k) for k in SEAS_MAX_LAGS])))
    f.append(es[h - 1])
    iso = ds.isocalendar()
    f += [iso[1], ds.month, (ds.month - 1) // 3 + 1, ds.year]
    return f + list(exog)


def per_series_fit(
    featured: DataFrame,
    future_exog: DataFrame,
    horizon: int,
    factory: Callable[[], object] = LeastSquares,
    name: str = "per_series_ls",
    train_rows: str = "train",
) -> DataFrame:
    """Fit factory() separately on each series' training rows and forecast recursively.

    featured: output of featured_series; rows with split == train_rows form
    the training set and the history. Returns (keys, model, ds, raw).
    """
    cols = [*KEYS, "ds", "split", "y", "z", "_ewm_now", "scale_mean", "scale_sd", *FEATURES]
    hist = featured.select(*[F.col(c).cast("double") if c in FEATURES else F.col(c) for c in cols]).withColumn(
        "_future", F.lit(False)
    )
    fut = future_exog.select(
        *KEYS, "ds", *[F.lit(None).cast(t).alias(c) for c, t in (("split", "string"), ("y", "long"), ("z", "double"), ("_ewm_now", "double"), ("scale_mean", "double"), ("scale_sd", "double"))],
        *[F.col(c).cast("double") if c in EXOG else F.lit(None).cast("double").alias(c) for c in FEATURES],
        F.lit(True).alias("_future"),
    ).select(*cols, "_future")
    both = hist.unionByName(fut)
    schema = T.StructType(
        [T.StructField(k, T.StringType()) for k in KEYS]
        + [T.StructField("model", T.StringType()), T.StructField("ds", T.DateType()), T.StructField("raw", T.DoubleType())]
    )
    lag1, lag12 = DIFF_LAGS

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        h_rows = pdf[(~pdf["_future"]) & (pdf["split"] == train_rows)] if train_rows != "*" else pdf[~pdf["_future"]]
        fut_rows = pdf[pdf["_future"]].head(horizon)
        train = h_rows.dropna(subset=list(FEATURES) + ["z"])
        if len(train) == 0 or len(h_rows) < MIN_HISTORY or len(fut_rows) == 0:
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        model = factory().fit(train[list(FEATURES)].to_numpy(dtype="float64"), train["z"].to_numpy(dtype="float64"))
        zs = [None if pd.isna(v) else float(v) for v in h_rows["z"]]
        es = [float(v) for v in h_rows["_ewm_now"].to_numpy()[-EWM_LAG:]]
        ys = [float(v) for v in h_rows["y"]]
        mean, sd = float(h_rows["scale_mean"].iloc[-1]), float(h_rows["scale_sd"].iloc[-1])
        out = []
        for h, (_, row) in enumerate(fut_rows.iterrows(), start=1):
            ds = pd.Timestamp(row["ds"])
            x = numpy_step_features(zs, es, h, ds, [row[c] for c in EXOG])
            p = float(model.predict(np.array([x], dtype="float64"))[0])
            y_t = p * sd + mean + ys[-lag1] + ys[-lag12] - ys[-(lag12 + 1)]
            zs.append(p)
            ys.append(y_t)
            out.append((row["level"], row["series_id"], name, row["ds"], y_t))
        return pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return both.groupBy(*KEYS).applyInPandas(run, schema)
