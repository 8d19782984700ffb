"""Forecasts that add up, and ranges around forecasts, against plain NumPy on made-up and real series."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from weekcast.operators import intervals as I
from weekcast.operators.rollup import LEVELS
from weekcast.plans import series
from weekcast.sources.feeds import Feeds

WEEKS = [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]


def closest(cells, base):
    """Least squares over one column per cell."""
    rows = {key: i for i, key in enumerate(base)}
    sums = np.zeros((len(rows), len(cells)))
    for j, cell in enumerate(cells):
        for level, name in cell.items():
            sums[rows[level, name], j] = 1
    target = np.array(list(base.values()))
    return dict(zip(base, sums @ np.linalg.lstsq(sums, target, rcond=None)[0]))


def test_ranges_follow_from_past_errors(spark):
    rng = random.Random(5)
    past = [("F", f"s{i}", run, rng.randint(0, 50), float(rng.randint(0, 60))) for i in range(7) for run in range(1, 5)]
    past += [("CF", "x", 1, 10, 12.0)]
    now = [("F", "s1", WEEKS[0], 40), ("CF", "x", WEEKS[0], 10), ("S", "y", WEEKS[0], 3)]
    got = I.forecast_ranges(
        spark.createDataFrame(now, "level string, series_id string, ds date, prediction long"),
        spark.createDataFrame(past, "level string, series_id string, run int, prediction long, units double"),
    )
    rows = {r.level: r for r in got.collect()}

    def bounds(first):
        return np.quantile([u / max(p, 1) for lv, _, run, p, u in past if lv == "F" and run >= first], [0.1, 0.9])

    assert [rows["F"].lower, rows["F"].upper] == pytest.approx(list(40 * bounds(1)))
    low, high = bounds(2)
    held = [low * p <= u <= high * p for lv, _, run, p, u in past if lv == "F" and run == 1]
    assert rows["F"].coverage == pytest.approx(np.mean(held))
    assert (rows["CF"].lower, rows["CF"].upper, rows["CF"].coverage) == (pytest.approx(12), pytest.approx(12), None)
    assert (rows["S"].lower, rows["S"].upper, rows["S"].coverage) == (None, None, None)
