"""Holdout scoring: integer predictions, percentage errors, MAE/MAPE and winners.

Stand-in forecasters (last value, mean of the last three, seasonal naive)
give every scoring operator a deterministic input and a floor that a
trained model should beat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ("level", "series_id")
EPS = 2.220446049250313e-16
NAIVE_MODELS = ("last", "mean3", "seasonal12")


def to_units(raw: Column | str) -> Column:
    """abs of the half-even rounded value, as an integer; negatives mirror."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.abs(F.rint(raw)).cast("long")


def round2(x: Column) -> Column:
    """Half-even rounding to 2 decimals of the binary value (x*100 rounded)."""
    return F.rint(x * 100) / 100


def error_pct(prediction: Column | str, actual: Column | str) -> Column:
    """100*(p - a)/a to 2 decimals, or 100*p when a = 0."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    a = F.col(actual) if isinstance(actual, str) else actual
    return F.when(a == 0, round2(p * 100.0)).otherwise(round2(F.try_divide((p - a) * 100.0, a))).cast("double")


def naive_predictions(prepared: DataFrame) -> DataFrame:
    """Raw stand-in predictions for each test row: last, mean3 and seasonal12."""
    w = Window.partitionBy(*KEYS).orderBy("ds")
    whole = Window.partitionBy(*KEYS)
    train_rank = F.when(F.col("split") == "train", F.row_number().over(
        Window.partitionBy(*KEYS, "split").orderBy(F.col("ds").desc())
    ))
    base = prepared.select(*KEYS, "ds", "y", "split", F.lag("y", 12).over(w).alias("_s12"), train_rank.alias("_tr"))
    tail = base.withColumns(
        {
            "_last": F.max(F.when(F.col("_tr") == 1, F.col("y"))).over(whole),
            "_mean3": F.avg(F.when(F.col("_tr") <= 3, F.col("y"))).over(whole),
        }
    ).where(F.col("split") == "test")
    return tail.select(
        *KEYS, "ds", F.col("y").alias("actual"),
        F.explode(
            F.array(
                F.struct(F.lit("last").alias("model"), F.col("_last").cast("double").alias("raw")),
                F.struct(F.lit("mean3").alias("model"), F.col("_mean3").cast("double").alias("raw")),
                F.struct(F.lit("seasonal12").alias("model"), F.col("_s12").cast("double").alias("raw")),
            )
        ).alias("_p"),
    ).select(*KEYS, "ds", "actual", "_p.model", "_p.raw")


def prediction_errors(raw: DataFrame) -> DataFrame:
    """(keys, model, ds, actual, prediction, error_pct) from raw predictions."""
    return raw.select(
        *KEYS, "model", "ds", F.col("actual").cast("long").alias("actual"),
        to_units("raw").alias("prediction"),
    ).withColumn("error_pct", error_pct("prediction", "actual"))


def forecast_metrics(raw: DataFrame) -> DataFrame:
    """MAE and MAPE (a fraction) per series and model on raw predictions."""
    err = F.abs(F.col("raw") - F.col("actual"))
    return raw.groupBy(*KEYS, "model").agg(
        F.avg(err).alias("mae"),
        F.avg(err / F.greatest(F.abs(F.col("actual")).cast("double"), F.lit(EPS))).alias("mape"),
    )


def best_model(errors: DataFrame, priority: Sequence[str] = NAIVE_MODELS, first_weeks: int = 4) -> DataFrame:
    """Winner per series: lowest mean |error_pct| over the first test weeks.

    Ties go to the model earlier in ``priority``; series whose scores are
    all null give no row.
    """
    rank = F.row_number().over(Window.partitionBy(*KEYS, "model").orderBy("ds"))
    order = F.array_position(F.array(*[F.lit(m) for m in priority]), F.col("model"))
    scores = (
        errors.withColumn("_r", rank)
        .where(F.col("_r") <= first_weeks)
        .groupBy(*KEYS, "model")
        .agg(F.avg(F.abs("error_pct")).alias("score"))
        .where(F.col("score").isNotNull())
    )
    return scores.groupBy(*KEYS).agg(
        F.min_by(F.struct("model", "score"), F.struct("score", order.alias("_o"))).alias("_w")
    ).select(*KEYS, "_w.model", "_w.score")
