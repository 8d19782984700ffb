"""Demand estimates for series that sell too irregularly for a weekly forecast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def smoothed(values: Column, weight: float) -> Column:
    """The first value of an array, moved by `weight` of the way towards each later one; null for an empty array."""
    later = F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0)))
    return F.when(F.size(values) > 0, F.aggregate(later, F.get(values, 0), lambda mean, x: mean + weight * (x - mean)))


def sporadic_demand(weekly: DataFrame, keys: Sequence[str], weight: float = 0.1) -> DataFrame:
    """Per series (keys): sale_weeks, last_sale, and the smoothed size of a sale, weeks between sales and units per week.

    weekly has a row per series and week (ds) with its units. Only weeks with
    units above 0 are sales. Size and interval are smoothed apart, so a week
    without sales changes neither; their quotient, less half the smoothing
    weight that would make it too high, is the demand to expect. With a single
    sale there is no interval, without any there is no size either.
    """
    sale = F.when(F.col("units") > 0, F.struct("ds", F.col("units").cast("double").alias("units")))
    # One entry per week of a single series: a few hundred at most.
    series = weekly.groupBy(*keys).agg(F.array_sort(F.collect_list(sale)).alias("_sales"))
    place = F.sequence(F.lit(1), F.greatest(F.size("_sales") - 1, F.lit(1)))
    gaps = F.transform(place, lambda i: F.datediff(F.get("_sales.ds", i), F.get("_sales.ds", i - 1)) / 7)
    size = smoothed(F.col("_sales.units"), weight)
    interval = F.when(F.size("_sales") > 1, smoothed(gaps, weight))
    return series.select(
        *keys,
        F.size("_sales").cast("long").alias("sale_weeks"),
        F.array_max("_sales.ds").alias("last_sale"),
        size.alias("size"),
        interval.alias("interval"),
        (F.lit(1 - weight / 2) * size / interval).alias("units_per_week"),
    )
