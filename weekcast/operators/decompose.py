"""Classical seasonal decomposition of weekly series, additive and multiplicative.

Trend is the centred moving average of length period + 1 with half weights
at both ends (even period) or the plain centred mean (odd period). The
seasonal index is the mean detrended value per phase (row position modulo
the period), centred to 0 (additive) or normalised to 1 (multiplicative).
All of it is window arithmetic over one partitioning by series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.operators.spline import cubic_gap_fill


def edge_fill(col: str, keys: Sequence[str]) -> Column:
    """Back-fill, then forward-fill, along the series."""
    w = Window.partitionBy(*keys).orderBy("ds")
    nxt = F.first(col, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    prev = F.last(col, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return F.coalesce(F.col(col), nxt, prev)


def centred_trend(y: str, keys: Sequence[str], period: int) -> Column:
    """Centred moving average of period + 1 rows with half-weight ends (even period) or of period rows
    (odd).
    """
    w = Window.partitionBy(*keys).orderBy("ds")
    half = period // 2
    if period % 2 == 0:
        total = F.sum(y).over(w.rowsBetween(-half, half))
        ends = F.lag(y, half).over(w) + F.lead(y, half).over(w)
        return (total - ends / 2) / F.lit(float(period))
    first = F.lag(y, half).over(w)
    last = F.lead(y, half).over(w)
    mean = F.avg(y).over(w.rowsBetween(-half, half))
    return F.when(first.isNotNull() & last.isNotNull(), mean)


def decompose(
    series: DataFrame, y: str = "y", keys: Sequence[str] = ("series_id",), period: int = 12
) -> DataFrame:
    """Additive and multiplicative components of complete (gap-free) series.

    A series needs at least 2 * period rows and only positive values;
    otherwise it yields no rows at all.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("ds")
    whole = Window.partitionBy(*keys)
    base = series.select(*keys, "ds", F.col(y).cast("double").alias("_y")).withColumns(
        {"_n": F.count(F.lit(1)).over(whole), "_min": F.min("_y").over(whole), "_nulls": F.count_if(F.col("_y").isNull()).over(whole)}
    )
    base = base.where((F.col("_n") >= 2 * period) & (F.col("_min") > 0) & (F.col("_nulls") == 0)).drop("_n", "_min", "_nulls")
    base = base.withColumns(
        {"_phase": (F.row_number().over(w) - 1) % period, "_trend": centred_trend("_y", keys, period)}
    ).withColumns({"_det_add": F.col("_y") - F.col("_trend"), "_det_mul": F.col("_y") / F.col("_trend")})
    phase = base.groupBy(*keys, "_phase").agg(F.avg("_det_add").alias("_pa"), F.avg("_det_mul").alias("_pm"))
    phase = phase.withColumns(
        {
            "_seas_add": F.col("_pa") - F.avg("_pa").over(Window.partitionBy(*keys)),
            "_seas_mul": F.col("_pm") / F.avg("_pm").over(Window.partitionBy(*keys)),
        }
    ).drop("_pa", "_pm")
    out = base.join(phase, [*keys, "_phase"])
    return out.select(
        *keys, "ds",
        F.col("_y").alias("observed_add"), F.col("_trend").alias("trend_add"),
        F.col("_seas_add").alias("seasonal_add"),
        (F.col("_y") - F.col("_trend") - F.col("_seas_add")).alias("residual_add"),
        F.col("_y").alias("observed_mul"), F.col("_trend").alias("trend_mul"),
        F.col("_seas_mul").alias("seasonal_mul"),
        (F.col("_y") / (F.col("_trend") * F.col("_seas_mul"))).alias("residual_mul"),
    )


def gate_fill_decompose(
    weekly: DataFrame,
    keys: Sequence[str] = ("series_id",),
    max_null_share: float = 0.10,
    denominator: Column | None = None,
    period: int = 12,
) -> DataFrame:
    """Gate series on their null share, fill gaps (spline, then edges) and decompose.

    weekly holds (keys, ds, y) with null y for absent or all-null weeks.
    The null share is nulls / the series' row count, or nulls / denominator
    when a table-wide count is given.
    """
    keys = list(keys)
    whole = Window.partitionBy(*keys)
    denom = denominator if denominator is not None else F.count(F.lit(1)).over(whole)
    gated = weekly.withColumn("_share", F.count_if(F.col("y").isNull()).over(whole) / denom).where(
        F.col("_share") <= F.lit(max_null_share)
    ).drop("_share")
    filled = cubic_gap_fill(gated, "y", "_filled", keys=keys)
    filled = filled.withColumn("y", edge_fill("_filled", keys)).drop("_filled")
    return decompose(filled, "y", keys, period)
