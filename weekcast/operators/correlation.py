"""Spearman rank correlation of each driver with the target, per series.

Measures are unpivoted to (series, variable, x, y) rows, pairs with a null
side dropped before ranking, ties ranked by their average rank, and the
Pearson correlation of the ranks computed with built-in aggregates. A
constant side (zero rank variance) or fewer than two pairs gives null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def average_rank(col: str, part: Sequence[str]) -> F.Column:
    """Rank within the partition, ties given their average rank."""
    w = Window.partitionBy(*part).orderBy(col)
    ties = F.count(F.lit(1)).over(Window.partitionBy(*part, col))
    return F.rank().over(w) + (ties - 1) / 2.0


def spearman_drivers(
    weekly: DataFrame, target: str, variables: Sequence[str], keys: Sequence[str] = ("series_id",)
) -> DataFrame:
    """One row per series and variable: Spearman correlation with the target, and the number of pairs behind it."""
    keys = list(keys)
    stack = weekly.select(
        *keys,
        F.col(target).cast("double").alias("_t"),
        F.explode(
            F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("_x")) for v in variables])
        ).alias("_v"),
    ).select(*keys, "_t", "_v.variable", "_v._x")
    part = [*keys, "variable"]
    pairs = stack.where(F.col("_t").isNotNull() & F.col("_x").isNotNull())
    ranked = pairs.select(*part, average_rank("_x", part).alias("_rx"), average_rank("_t", part).alias("_rt"))
    corr = ranked.groupBy(*part).agg(
        F.try_divide(
            F.covar_samp("_rx", "_rt"), F.stddev_samp("_rx") * F.stddev_samp("_rt")
        ).alias("correlation"),
        F.count("*").alias("pairs"),
    )
    # Variables without any complete pair still get a row with a null correlation.
    combos = stack.select(*part).distinct()
    return combos.join(corr, part, "left").select(
        *keys, "variable", F.col("correlation").cast("double"), F.coalesce("pairs", F.lit(0)).alias("pairs")
    )
