"""Price elasticity of sales, net of lasting differences and of weeks in which everything sells more.

The slope of log units on log price has one free constant per item (a product
in a store) and one per week. Fitting a column per item is out of the
question, and not needed. Taking each item's mean off leaves the weeks as the
only constants, and their equations are as many as there are calendar weeks,
however many items there are: tasks add them up, and one small system is
solved per product group. What the constants leave of the log price then gives
the slope directly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _week_equations(group: Sequence[str], n_weeks: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds up the equations of the week constants over a task's items: per week, its coefficients and right side."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for key, items in batch.groupby(list(group)):
                equations = sums.setdefault(key, np.zeros((n_weeks, n_weeks + 1)))
                length = items["weeks"].str.len().to_numpy()
                item, week = np.repeat(np.arange(len(items)), length), np.concatenate(items["weeks"].to_numpy())
                price = np.concatenate(items["prices"].to_numpy()) - np.repeat(items["mean_price"].to_numpy(), length)
                seen = np.zeros((len(items), n_weeks))
                seen[item, week] = np.repeat(1 / np.sqrt(length), length)
                equations[:, :-1] += np.diag(np.bincount(week, minlength=n_weeks)) - seen.T @ seen
                equations[:, -1] += np.bincount(week, price, n_weeks)
        for key, equations in sums.items():
            yield pd.DataFrame(dict(zip(group, key)) | {"week_no": range(n_weeks), "equation": list(equations)})

    return add_up


def _solve(equations: pd.DataFrame) -> pd.DataFrame:
    """The week constants of one product group; weeks that nothing connects keep a mean of 0 each."""
    equations = equations.sort_values("week_no")
    system = np.stack(equations["equation"].to_numpy())
    left, right = system[:, :-1], system[:, -1]
    weight = np.diag(left)
    scale = np.where(weight > 1e-9, 1 / np.sqrt(np.maximum(weight, 1e-9)), 0.0)
    effect = scale * np.linalg.lstsq(scale[:, None] * left * scale, scale * right, rcond=1e-11)[0]
    return equations.drop(columns="equation").assign(effect=effect)


def price_elasticity(observations: DataFrame, group: Sequence[str], item: Sequence[str], tolerance: float = 1e-6) -> DataFrame:
    """Per product group, by how many percent units change when the price changes by one percent.

    observations has the columns of group and item, week, units and price, at
    most one row per item and week, no null and only positive numbers. The
    elasticity is null where the constants alone explain every log price to
    within `tolerance`, as then no price ever moved on its own. The
    observations are read three times, so pass them materialised.
    """
    keys = [*group, *item]
    # One row per calendar week.
    weeks = sorted(r.week for r in observations.select("week").distinct().collect())
    logs = observations.select(*keys, "week", F.ln("units").alias("_units"), F.ln("price").alias("_price"))
    if not weeks:
        return logs.groupBy(*group).agg(F.avg("_units").alias("elasticity"), F.count(F.lit(1)).alias("observations"))
    numbers = F.broadcast(observations.sparkSession.createDataFrame(list(enumerate(weeks)), "week_no int, week date"))
    logs = logs.join(numbers, "week").drop("week")
    # An item has one entry per week at most.
    items = logs.groupBy(*keys).agg(
        F.collect_list(F.struct("week_no", "_price")).alias("_seen"), F.avg("_price").alias("mean_price")
    ).select(*group, F.col("_seen.week_no").alias("weeks"), F.col("_seen._price").alias("prices"), "mean_price")
    names = ", ".join(f"{g} string" for g in group)
    parts = items.mapInPandas(_week_equations(group, len(weeks)), f"{names}, week_no int, equation array<double>")
    total = F.aggregate(
        F.collect_list("equation"), F.array_repeat(F.lit(0.0), len(weeks) + 1), lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    )
    effects = (
        parts.groupBy(*group, "week_no").agg(total.alias("equation"))
        .groupBy(*group).applyInPandas(_solve, f"{names}, week_no int, effect double")
    )
    of_item = Window.partitionBy(*keys)
    own = F.col("_price") - F.col("effect")
    moves = logs.join(effects, [*group, "week_no"]).select(
        *group, (own - F.avg(own).over(of_item)).alias("_move"), (F.col("_units") - F.avg("_units").over(of_item)).alias("_units")
    )
    slope = F.sum(F.col("_move") * F.col("_units")) / F.sum(F.col("_move") * F.col("_move"))
    return moves.groupBy(*group).agg(
        F.when(F.max(F.abs("_move")) > tolerance, slope).alias("elasticity"), F.count(F.lit(1)).alias("observations")
    )
