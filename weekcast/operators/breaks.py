"""Lasting changes of a series' level, told apart from passing peaks by the best cut into segments."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.operators.rollup import SERIES_KEYS


def best_cuts(values: np.ndarray, penalty: float, shortest: int) -> list[int]:
    """Start positions of the segments, each of at least `shortest` values, with the least total cost.

    A segment costs the squared distances from its mean, and every one after
    the first costs `penalty`. The least cost of all beginnings is built up
    from shorter ones, so the result is the true minimum. Of equal costs, fewer
    segments win, then earlier cuts.
    """
    n = len(values)
    values = values - values.mean() if n else values
    one, two = np.append(0.0, np.cumsum(values)), np.append(0.0, np.cumsum(values**2))
    equal = 1e-11 * (two[-1] + 1e-300)
    # Per number of values: least cost, and the cuts that lead to it.
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    for end in range(1, n + 1):
        start = np.append(0, np.arange(shortest, end - shortest + 1))
        spread = two[end] - two[start] - (one[end] - one[start]) ** 2 / (end - start)
        total = spread + np.where(start > 0, cost[start] + penalty, 0.0)
        ties = start[total <= total.min() + equal]
        cost[end] = total.min()
        cuts[end] = min(((*cuts[s], int(s)) for s in ties), key=lambda c: (len(c), c))
    return list(cuts[n])


def demand_segments(prepared: DataFrame, shortest: int = 13, strictness: float = 3.0) -> DataFrame:
    """Per series, the stretches of weeks in which demand kept one level, numbered from 1 in time order.

    Demand is compared on a logarithmic scale and less the series' usual
    value in that week of the year. A new segment must explain more than
    `strictness` times the logarithm of the series' length, in units of the
    noise between successive weeks, and last at least `shortest` weeks.
    """
    logs = F.log1p(F.col("y").cast("double"))
    usual = F.avg(logs).over(Window.partitionBy(*SERIES_KEYS, F.weekofyear("ds")))
    rows = prepared.select(*SERIES_KEYS, "ds", F.col("y").cast("double").alias("y"), (logs - usual).alias("v"))

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("ds", ignore_index=True)
        v = series["v"].to_numpy()
        noise = np.mean(np.diff(v) ** 2) / 2 if len(v) > 1 else 0.0
        starts = best_cuts(v, strictness * np.log(len(v)) * noise, shortest)
        segment = np.searchsorted(starts, np.arange(len(v)), side="right")
        out = series.groupby(segment).agg(first_week=("ds", "first"), last_week=("ds", "last"), weeks=("ds", "size"), mean_units=("y", "mean"))
        return out.rename_axis("segment").reset_index().assign(level=series["level"][0], series_id=series["series_id"][0])[
            ["level", "series_id", "segment", "first_week", "last_week", "weeks", "mean_units"]
        ]

    # A group is one weekly series, a few hundred rows whatever the size of the data.
    return rows.groupBy(*SERIES_KEYS).applyInPandas(
        cut, "level string, series_id string, segment int, first_week date, last_week date, weeks long, mean_units double"
    )
