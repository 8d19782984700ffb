"""Replaying past forecast runs with only what was known on their run dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.config import ForecastSettings
from weekcast.functions.dates import run_label, week_floor
from weekcast.operators import conform as C
from weekcast.operators import evaluation as E
from weekcast.operators import forecast as M
from weekcast.operators import rollup as R
from weekcast.plans import series as SP
from weekcast.session import cut_lineage
from weekcast.sources.feeds import Feeds

_MODELS = ForecastSettings(holdout_safe=True)
#: The first Monday of each month of half a year.
RUN_DATES = tuple(dt.date(2024, m, d) for m, d in ((1, 1), (2, 5), (3, 4), (4, 1), (5, 6), (6, 3)))


def run_level(run_date: dt.date) -> str:
    """The level that stands for the families as known on run_date: levels are modelled apart from one another."""
    return f"F {run_date}"


def families_as_known(
    sell_out: DataFrame, fx_daily: DataFrame, campaigns: DataFrame, run_dates: Sequence[dt.date], settings: ForecastSettings
) -> DataFrame:
    """The weekly family roll-up as it stood on each run date, one level per date.

    Only sales of days before the run date that were also loaded before it
    count, and only exchange rates of earlier days. Campaigns are planned
    ahead and count whole. Sales are read once: they are added up per first
    run date that knows them, and those few sums then count for every later
    date, too.
    """
    dates = sorted(run_dates)
    known = F.greatest("fecha", F.to_date("cargado_en"))
    first = F.lit(0)
    for d in dates:
        first = first + (known >= F.lit(d)).cast("int")
    sales = sell_out.where(F.col("fecha") >= F.lit(settings.start)).select(
        week_floor("fecha").alias("week"), F.col("cadena").alias("chain"), F.col("categoria1").alias("family"),
        F.col("cluster_pdv").alias("subfamily"), F.abs("vtas_unidades").alias("units"), first.alias("first"),
    )
    sums = (
        C.conform_sales(sales)
        .where(R.in_scope(settings.start, settings.excluded_chains) & (F.col("first") < len(dates)))
        .groupBy("week", "family", "first")
        .agg(F.sum("units").alias("units"))
    )
    runs = sell_out.sparkSession.createDataFrame([(i, d, run_level(d)) for i, d in enumerate(dates)], "run int, run_date date, level string")
    # One row per run date, and one per run date and day with a rate.
    runs = F.broadcast(runs)
    rates = fx_daily.join(runs, F.col("date") < F.col("run_date")).groupBy("level", week_floor("date").alias("ds"))
    rolled = (
        sums.join(runs, F.col("first") <= F.col("run"))
        .groupBy("level", F.col("family").alias("series_id"), F.col("week").alias("ds"))
        .agg(F.coalesce(F.sum("units"), F.lit(0.0)).alias("units"))
    )
    return (
        rolled.join(F.broadcast(rates.agg(F.avg("price").alias("fx_rate"))), ["level", "ds"], "left")
        .join(F.broadcast(campaigns.withColumnRenamed("week", "ds")), "ds", "left")
        .select("level", "series_id", "ds", "units", "fx_rate", "campaign")
    )


def forecast_replay(
    spark: SparkSession, base_dir: str, run_dates: Sequence[dt.date] = RUN_DATES, settings: ForecastSettings = _MODELS
) -> DataFrame:
    """Each run date's family forecasts, made with what was known then, beside the units known today.

    All run dates go through one backtest and one refit, as levels of their
    own, so tuning and the choice of a winner see nothing of later dates.
    """
    feeds = Feeds(spark, base_dir)
    _, campaigns = SP.week_context(feeds)
    rolled = cut_lineage(families_as_known(feeds.sell_out, feeds.fx_daily, campaigns, run_dates, settings))
    settings = replace(settings, levels=tuple(run_level(d) for d in run_dates))
    prepared, _ = SP.prepare_from_grid(cut_lineage(R.complete_grid(rolled)), settings)
    prepared = cut_lineage(prepared)
    trials, best, candidates, actual = M.tune(prepared, settings)
    winners = M.winners(cut_lineage(M.test_rows(best, actual)), settings)
    future, _, _ = M.future_forecast(prepared, winners, trials, candidates, settings)
    today = SP.hierarchy_rollup(spark, base_dir).select("series_id", "ds", F.col("units").alias("actual"))
    run_date = F.substring("level", 3, 10).cast("date")
    return future.drop("actual", "error_pct").join(today, ["series_id", "ds"], "left").select(
        run_date.alias("run_date"), run_label(run_date).alias("label"), "series_id", "ds", "model", "prediction", "actual",
        E.error_pct(F.col("prediction"), F.col("actual")).alias("error_pct"),
    )
