"""Per-series window operators on weekly series.

Every operator partitions by the series key and orders by week, so all of
them share one exchange when chained. Frames count rows, not days. A series
holds at most one row per calendar week, so a window partition is bounded
by the calendar even when one series carries a large share of the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.recode import campaign_flag

KEYS = ("level", "series_id")


def _w(keys: Sequence[str] = KEYS) -> Window:
    return Window.partitionBy(*keys).orderBy("ds")


def clean_target(filled: DataFrame, src: str = "units_filled", out: str = "y") -> DataFrame:
    """Integer target: remaining gaps 0, absolute, rounded half to even."""
    return filled.withColumn(out, F.rint(F.abs(F.coalesce(F.col(src), F.lit(0.0)))).cast("long"))


def trim_leading_zeros(df: DataFrame, y: str = "y", keys: Sequence[str] = KEYS) -> DataFrame:
    """Drop the rows of each series before its first positive target."""
    first = F.min(F.when(F.col(y) > 0, F.col("ds"))).over(Window.partitionBy(*keys))
    return df.withColumn("_first", first).where(F.col("ds") >= F.col("_first")).drop("_first")


def _flag(cond: Column) -> Column:
    return F.coalesce(cond.cast("int"), F.lit(0)).cast("int")


_DEC = "decimal(20,0)"


def beyond_sd(x: Column, total: Column, squares: Column, n: Column, threshold: float, one_sided: bool = False) -> Column:
    """x lies more than threshold sample standard deviations from the mean of
    a frame given by its count n, sum and sum of squares.

    Values must be whole numbers (the cleaned targets and their changes);
    the test is then exact: with the threshold as a fraction
    a/b, |x - S/n| > (a/b) sd  <=>  b^2 (n x - S)^2 (n - 1) > a^2 n (n Q - S^2),
    evaluated in decimals, so ties are never flipped by rounding. A frame of
    fewer than two values has no deviation and gives false; a frame with no
    spread flags any difference. one_sided tests x > mean + threshold sd.
    """
    frac = Fraction(threshold).limit_denominator(1000)
    a, b = F.lit(frac.numerator).cast(_DEC), F.lit(frac.denominator).cast(_DEC)
    nd = n.cast(_DEC)
    dev = nd * x.cast(_DEC) - total
    spread = nd * squares - total * total
    cond = (b * b) * dev * dev * (nd - F.lit(1).cast(_DEC)) > (a * a) * nd * spread
    if one_sided:
        cond = cond & (dev > F.lit(0).cast(_DEC))
    return (n >= 2) & cond


def _frame_stats(col: str | Column, frame: Window) -> tuple[Column, Column, Column]:
    x = (F.col(col) if isinstance(col, str) else col).cast(_DEC)
    return F.sum(x).over(frame), F.sum(x * x).over(frame), F.count(x).over(frame)


def rolling_peak_flag(y: str = "y", window: int = 12, threshold: float = 2.0, keys: Sequence[str] = KEYS) -> Column:
    """1 if |y - mean| > threshold * sample sd over the last `window` rows incl. this one."""
    total, squares, n = _frame_stats(y, _w(keys).rowsBetween(-(window - 1), 0))
    return _flag(beyond_sd(F.col(y), total, squares, n, threshold))


def seasonal_peak_flag(y: str = "y", season: int = 12, threshold: float = 1.5, keys: Sequence[str] = KEYS) -> Column:
    """1 if y deviates from rows t-2s+1 .. t-s by more than threshold sample sds."""
    total, squares, n = _frame_stats(y, _w(keys).rowsBetween(-(2 * season - 1), -season))
    pos = F.row_number().over(_w(keys))
    return F.when(pos <= season + 1, F.lit(0)).otherwise(
        _flag(beyond_sd(F.col(y), total, squares, n, threshold))
    ).cast("int")


def add_peak_flags(
    df: DataFrame,
    y: str = "y",
    season: int = 12,
    threshold: float = 1.5,
    keys: Sequence[str] = KEYS,
    stats_rows: Column | None = None,
) -> DataFrame:
    """is_peak (12 rows, 2 sd), seasonal_peak and derivative_peak (threshold sd).

    The derivative test compares each change with the mean and spread of
    the series' changes; stats_rows, when given, limits those statistics to
    the rows it selects (the training rows, so holdout weeks do not leak).
    """
    whole = Window.partitionBy(*keys)
    out = df.withColumns(
        {
            "is_peak": rolling_peak_flag(y, 12, 2.0, keys),
            "seasonal_peak": seasonal_peak_flag(y, season, threshold, keys),
            "_d": F.abs(F.col(y) - F.lag(y).over(_w(keys))),
        }
    )
    d = F.col("_d") if stats_rows is None else F.when(stats_rows, F.col("_d"))
    total, squares, n = _frame_stats(d, whole)
    flag = _flag(F.col("_d").isNotNull() & beyond_sd(F.col("_d"), total, squares, n, threshold, one_sided=True))
    return out.withColumn("derivative_peak", flag).drop("_d")


def local_maxima(
    df: DataFrame, y: str = "y", distance: int = 12, height: float | None = None, keys: Sequence[str] = KEYS
) -> DataFrame:
    """is_local_max: interior local maxima, the tallest kept within `distance` rows.

    Flat tops count once at their middle row (rounded down). Candidates are
    found with run-length windows; the distance rule is a fold over the
    series' candidates sorted by height (ties to the earlier row), evaluated
    by a higher-order function inside the JVM.
    """
    w = _w(keys)
    base = df.withColumn("_pos", F.row_number().over(w) - 1)
    base = base.withColumn(
        "_run", F.sum(F.when(F.col(y) == F.lag(y).over(w), 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = base.groupBy(*keys, "_run").agg(
        F.min("_pos").alias("_start"), F.max("_pos").alias("_end"), F.first(y).alias("_v")
    )
    rw = Window.partitionBy(*keys).orderBy("_run")
    runs = runs.withColumns({"_prev": F.lag("_v").over(rw), "_next": F.lead("_v").over(rw)})
    cand = runs.where((F.col("_v") > F.col("_prev")) & (F.col("_v") > F.col("_next")))
    if height is not None:
        cand = cand.where(F.col("_v") >= F.lit(height))
    cand = cand.select(*keys, F.floor((F.col("_start") + F.col("_end")) / 2).cast("int").alias("p"), F.col("_v").alias("v"))
    by_height = F.array_sort(
        F.collect_list(F.struct((-F.col("v")).alias("nv"), F.col("p").alias("p"))),
    )
    kept = F.aggregate(
        F.transform(by_height, lambda s: s["p"]),
        F.array().cast("array<int>"),
        lambda acc, p: F.when(
            F.forall(acc, lambda k: F.abs(k - p) >= F.lit(distance)), F.concat(acc, F.array(p))
        ).otherwise(acc),
    )
    peaks = cand.groupBy(*keys).agg(kept.alias("_kept")).select(*keys, F.explode("_kept").alias("_pos"))
    return (
        base.join(peaks.withColumn("_hit", F.lit(1)), [*keys, "_pos"], "left")
        .withColumn("is_local_max", F.coalesce("_hit", F.lit(0)).cast("int"))
        .drop("_pos", "_run", "_hit")
    )


def forward_fill(col: str, keys: Sequence[str] = KEYS) -> Column:
    """Last non-null value at or before this row; leading nulls stay."""
    return F.last(col, ignorenulls=True).over(_w(keys).rowsBetween(Window.unboundedPreceding, 0))


def holdout_split(horizon: int, keys: Sequence[str] = KEYS) -> Column:
    """'test' for the last `horizon` rows of each series, else 'train'."""
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("ds").desc()))
    return F.when(rn <= horizon, F.lit("test")).otherwise(F.lit("train"))


def finish_series(
    df: DataFrame, horizon: int = 8, season: int = 12, threshold: float = 1.5, holdout_safe: bool = False
) -> DataFrame:
    """Peak flags, campaign flag, carried-forward FX and the holdout split.

    With holdout_safe the derivative-peak statistics use training rows only.
    """
    split = df.withColumn("split", holdout_split(horizon))
    stats_rows = (F.col("split") == "train") if holdout_safe else None
    flagged = add_peak_flags(split, "y", season, threshold, stats_rows=stats_rows)
    return flagged.select(
        "level", "series_id", "ds", "y", forward_fill("fx_rate").alias("fx_rate"),
        campaign_flag("campaign").alias("campaign_flag"), "is_peak", "seasonal_peak", "derivative_peak", "split",
    )
