"""Ranges around forecasts, from how far past forecasts were off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def run_level(level: str, run: int) -> str:
    """The level that stands for `level` as known `run` horizons ago: levels are modelled apart from one another."""
    return f"{level} {run}"


def runs_by_end(rolled: DataFrame, past_runs: int, horizon: int) -> DataFrame:
    """The roll-up once as it is and once per past run, cut off 1, 2, ... horizons before the last week."""
    last = rolled.select(F.max("ds")).scalar()
    copies = rolled.withColumn("_last", last).withColumn("_run", F.explode(F.sequence(F.lit(0), F.lit(past_runs))))
    known = copies.where(F.col("ds") <= F.date_sub("_last", F.col("_run") * (7 * horizon)))
    return known.withColumn("level", F.concat_ws(" ", "level", "_run")).select(*rolled.columns)


def split_run(forecasts: DataFrame) -> DataFrame:
    """Forecast rows with the plain level and the run (0 is today's) that they come from."""
    return forecasts.select(
        F.substring_index("level", " ", 1).alias("level"), F.substring_index("level", " ", -1).cast("int").alias("run"),
        "series_id", "ds", "model", "prediction",
    )


def past_forecasts(forecasts: DataFrame, rolled: DataFrame, horizon: int) -> DataFrame:
    """Forecasts of past runs with the last week they knew (end_week) and the units really sold (0 without a row)."""
    sold = rolled.select("level", "series_id", "ds", F.col("units").alias("_sold"))
    last = rolled.select(F.max("ds")).scalar()
    return (
        forecasts.where("run > 0")
        .join(sold, ["level", "series_id", "ds"], "left")
        .withColumn("_last", last)
        .select(
            "level", "series_id", "run", F.date_sub("_last", F.col("run") * (7 * horizon)).alias("end_week"), "ds", "model",
            "prediction", F.coalesce("_sold", F.lit(0.0)).alias("units"),
        )
    )


def _bounds(past: DataFrame, share: float) -> DataFrame:
    """Per level, the quantiles of units sold per unit forecast between which `share` of them lie."""
    ratio = F.col("units") / F.greatest("prediction", F.lit(1))
    tail = (1 - share) / 2
    return past.groupBy("level").agg(
        F.percentile(ratio, F.lit(round(tail, 9))).alias("low"), F.percentile(ratio, F.lit(round(1 - tail, 9))).alias("high")
    )


def _lower() -> Column:
    return F.col("low") * F.col("prediction")


def _upper() -> Column:
    return F.col("high") * F.col("prediction")


def forecast_ranges(forecasts: DataFrame, past: DataFrame, share: float = 0.8) -> DataFrame:
    """Forecasts with lower and upper bounds, and the coverage of such bounds in the newest past run (1).

    Coverage is measured with bounds made from the older runs alone; it is
    null for a level where either has no rows. Without any past forecast the
    bounds are null, too.
    """
    # One row per level each.
    older = F.broadcast(_bounds(past.where("run > 1"), share))
    held = past.where("run = 1").join(older, "level").groupBy("level").agg(
        F.avg(F.col("units").between(_lower(), _upper()).cast("double")).alias("coverage")
    )
    return (
        forecasts.join(F.broadcast(_bounds(past, share)), "level", "left")
        .join(F.broadcast(held), "level", "left")
        .select("level", "series_id", "ds", "prediction", _lower().alias("lower"), _upper().alias("upper"), "coverage")
    )
