"""Splitting a family's forecast over the stores that sell it.

Most single stores sell too irregularly to be forecast themselves, so each
takes its recent share of the family's units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def store_shares(sales: DataFrame, prepared: DataFrame, weeks: int = 12) -> DataFrame:
    """(series_id, store_id, share): each store's part of the family's units in its last prepared weeks.

    sales are rows in forecasting scope (week, store_id, family, units),
    prepared the family series (series_id, ds). Rows without a store code or
    units don't count, and stores without units get no share.
    """
    latest = F.row_number().over(Window.partitionBy("series_id").orderBy(F.desc("ds")))
    base = prepared.select("series_id", "ds", latest.alias("age")).where(F.col("age") <= weeks)
    by_store = (
        sales.where("store_id is not null and units is not null")
        .groupBy(F.col("family").alias("series_id"), F.col("week").alias("ds"), "store_id")
        .agg(F.sum("units").alias("units"))
        .join(base.select("series_id", "ds"), ["series_id", "ds"])
        .groupBy("series_id", "store_id")
        .agg(F.sum("units").cast("double").alias("units"))
        .where("units > 0")
    )
    # Totals are summed apart, so no task holds all stores of a family.
    totals = by_store.groupBy("series_id").agg(F.sum("units").alias("total"))
    return by_store.join(totals, "series_id").select("series_id", "store_id", (F.col("units") / F.col("total")).alias("share"))


def split_over_stores(forecast: DataFrame, shares: DataFrame) -> DataFrame:
    """One row per family, store and forecast week: the store's share of the family's prediction, not rounded."""
    rows = shares.join(forecast.select("series_id", "ds", "prediction"), "series_id")
    return rows.select("series_id", "store_id", "ds", "share", (F.col("share") * F.col("prediction")).alias("units"))
