"""Forecast features of the scaled, differenced target.

The target y is differenced at lags 1 and 12 and standardised per series
(population sd, fitted on the scaler rows). Features of the scaled target
z are defined once, in FEATURE_LAGS and friends, and computed in two
forms from that definition: window expressions over history (training
matrix) and array lookups on a per-series state (recursive forecast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ("level", "series_id")
FEATURE_LAGS = (1, 2, 3, 6, 12, 16)
ROLL_LAGS = (1, 2, 3)
SEAS_MEAN_LAGS = (6, 12, 18)
SEAS_MAX_LAGS = (12, 24, 36)
EWM_LAG = 48
EWM_ALPHA = 0.3
DIFF_LAGS = (1, 12)
CALENDAR = ("week_of_year", "month", "quarter", "year")
EXOG = ("fx_rate", "campaign_flag", "is_peak", "seasonal_peak", "derivative_peak")
FEATURES = (
    *[f"lag{k}" for k in FEATURE_LAGS], "roll_mean3", "roll_std3", "seas_mean", "seas_max", "ewm",
    *CALENDAR, *EXOG,
)


def _w(keys: Sequence[str] = KEYS) -> Window:
    return Window.partitionBy(*keys).orderBy("ds")


def difference_standardize(prepared: DataFrame, scaler_rows: Column | None = None) -> DataFrame:
    """Add d = y(t) - y(t-1) - y(t-12) + y(t-13), and z = (d - mean) / sd.

    mean and population sd are taken over non-null d of the scaler rows
    (default: the train split); an sd of 0 or undefined is taken as 1.
    """
    w = _w()
    whole = Window.partitionBy(*KEYS)
    y = F.col("y").cast("double")
    d = y - F.lag(y, 1).over(w) - F.lag(y, 12).over(w) + F.lag(y, 13).over(w)
    rows = scaler_rows if scaler_rows is not None else (F.col("split") == "train")
    out = prepared.withColumn("d", d)
    fit_d = F.when(rows, F.col("d"))
    out = out.withColumns({"_mean": F.avg(fit_d).over(whole), "_sd": F.stddev_pop(fit_d).over(whole)})
    out = out.withColumn("_sd", F.when(F.col("_sd").isNull() | (F.col("_sd") == 0), F.lit(1.0)).otherwise(F.col("_sd")))
    return out.withColumn("z", (F.col("d") - F.col("_mean")) / F.col("_sd")).withColumnsRenamed(
        {"_mean": "scale_mean", "_sd": "scale_sd"}
    )


def _ewm_fold(values: Column) -> Column:
    """EWM (alpha 0.3, seeded with the first value) of an array, as a scalar."""
    return F.aggregate(
        values,
        F.lit(None).cast("double"),
        lambda acc, x: F.when(acc.isNull(), x).otherwise(F.lit(EWM_ALPHA) * x + F.lit(1 - EWM_ALPHA) * acc),
    )


def ewm_history(z: str = "z") -> Column:
    """EWM of z up to and including each row (nulls before the first value skipped)."""
    return _ewm_fold(F.collect_list(z).over(_w().rowsBetween(Window.unboundedPreceding, 0)))


def calendar_columns(ds: Column) -> dict[str, Column]:
    """ISO week, month, quarter and calendar year of a date."""
    return {
        "week_of_year": F.weekofyear(ds).cast("int"),
        "month": F.month(ds).cast("int"),
        "quarter": F.quarter(ds).cast("int"),
        "year": F.year(ds).cast("int"),
    }


def _z_features(lag: callable, ewm_at_lag: Column) -> dict[str, Column]:
    """Target features from a lag accessor; shared by both forms."""
    f: dict[str, Column] = {f"lag{k}": lag(k) for k in FEATURE_LAGS}
    r = [lag(k) for k in ROLL_LAGS]
    mean3 = (r[0] + r[1] + r[2]) / 3.0
    f["roll_mean3"] = mean3
    f["roll_std3"] = F.sqrt(((r[0] - mean3) ** 2 + (r[1] - mean3) ** 2 + (r[2] - mean3) ** 2) / 2.0)
    s = [lag(k) for k in SEAS_MEAN_LAGS]
    f["seas_mean"] = (s[0] + s[1] + s[2]) / 3.0
    m = [lag(k) for k in SEAS_MAX_LAGS]
    f["seas_max"] = F.when(m[0].isNotNull() & m[1].isNotNull() & m[2].isNotNull(), F.greatest(*m))
    f["ewm"] = ewm_at_lag
    return f


def window_features(scaled: DataFrame) -> DataFrame:
    """All features of every row of a scaled series (window form)."""
    w = _w()

    def lag(k: int) -> Column:
        return F.lag("z", k).over(w)

    ewm_lagged = _ewm_fold(F.collect_list("z").over(w.rowsBetween(Window.unboundedPreceding, -EWM_LAG)))
    cols = _z_features(lag, ewm_lagged)
    cols.update(calendar_columns(F.col("ds")))
    return scaled.withColumns(cols)


def training_matrix(featured: DataFrame, rows: Column | None = None) -> DataFrame:
    """Rows with every feature and the label present (default: train rows)."""
    cond = rows if rows is not None else (F.col("split") == "train")
    out = featured.where(cond).select(
        *KEYS, "ds", F.col("z").alias("label"),
        *[F.col(c).cast("double") for c in FEATURES[:11]],
        *[F.col(c) for c in CALENDAR],
        F.col("fx_rate").cast("double"), *[F.col(c).cast("int") for c in EXOG[1:]],
    )
    return out.dropna()
