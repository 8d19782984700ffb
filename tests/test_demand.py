"""Level breaks and sporadic demand against plain Python, on small made-up series and on the tables."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from weekcast.operators import rollup as R
from weekcast.operators.breaks import best_cuts
from weekcast.operators.sporadic import sporadic_demand
from weekcast.plans import series

START = dt.date(2023, 1, 2)


def test_cuts_are_the_best_of_all():
    rng = np.random.default_rng(4)
    for penalty in (0.0, 0.3, 2.0):
        for _ in range(25):
            n = int(rng.integers(1, 15))
            values = rng.normal(size=n).round(1) + np.repeat([0, rng.integers(-2, 3)], [n // 2, n - n // 2])
            options = []
            for k in range(0, n // 3):
                for cut in combinations(range(3, n - 2), k):
                    edges = [0, *cut, n]
                    parts = [values[a:b] for a, b in zip(edges, edges[1:])]
                    if min(map(len, parts)) >= 3 or k == 0:
                        options.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * k, k, cut))
            least = min(options or [(0, 0, ())])[0]
            best = min((k, cut) for cost, k, cut in options or [(0, 0, ())] if cost <= least + 1e-9)
            assert best_cuts(values, penalty, 3) == [0, *best[1]]


def test_a_constant_series_is_one_segment():
    assert best_cuts(np.full(60, 0.1), 0.0, 13) == [0]


def test_every_prepared_week_lies_in_one_segment(spark, sf001):
    grid = R.complete_grid(series.all_levels_rollup(spark, sf001))
    prepared = series.prepare_from_grid(grid)[0].select("level", "series_id", "ds", "y").toPandas()
    got = series.demand_breaks(spark, sf001).toPandas().sort_values(["level", "series_id", "segment"])
    weeks = {k: v.sort_values("ds") for k, v in prepared.groupby(["level", "series_id"])}
    assert set(weeks) == set(zip(got["level"], got["series_id"]))
    for key, parts in got.groupby(["level", "series_id"]):
        rows, at = weeks[key], 0
        assert list(parts["segment"]) == list(range(1, len(parts) + 1))
        for p in parts.itertuples():
            part = rows.iloc[at : at + p.weeks]
            assert (part["ds"].iloc[0], part["ds"].iloc[-1]) == (p.first_week, p.last_week)
            assert p.mean_units == pytest.approx(part["y"].mean()) and (p.weeks >= 13 or len(parts) == 1)
            at += p.weeks
        assert at == len(rows)


def expected_demand(sales, a=0.1):
    """(sale_weeks, last_sale, size, interval, units_per_week) of (week, units) pairs."""
    sales = sorted(s for s in sales if s[1] and s[1] > 0)
    size = interval = None
    for i, (week, units) in enumerate(sales):
        size = units if size is None else size + a * (units - size)
        if i:
            gap = (week - sales[i - 1][0]).days / 7
            interval = gap if interval is None else interval + a * (gap - interval)
    rate = (1 - a / 2) * size / interval if interval else None
    return len(sales), sales[-1][0] if sales else None, size, interval, rate


def test_sporadic_demand_of_small_series(spark):
    week = lambda i: START + dt.timedelta(days=7 * i)
    some = {"often": [(0, 4.0), (1, 0.0), (2, 9.0), (9, 1.0), (11, 2.0)], "once": [(3, 5.0), (4, None)], "never": [(0, 0.0)], None: [(0, 1.0), (1, 1.0)]}
    rows = [(k, week(i), u) for k, v in some.items() for i, u in v]
    got = {r[0]: tuple(r)[1:] for r in sporadic_demand(spark.createDataFrame(rows, "k string, ds date, units double"), ["k"]).collect()}
    for k, v in some.items():
        assert got[k] == pytest.approx(expected_demand([(week(i), u) for i, u in v])), k


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_sporadic_demand_covers_the_rejected_series(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = series.sporadic_demand(spark, folder).toPandas()
    sales = series.scope_filter(spark, folder).toPandas()
    keys = ["store_name", "family", "subfamily"]
    units = sales.groupby([*keys, "week"], dropna=False)["units"].sum().reset_index()
    weeks, last = units["week"].nunique(), units["week"].max()
    expected = {}
    for key, rows in units.groupby(keys, dropna=False):
        pairs = list(zip(rows["week"], rows["units"]))
        absent, zeros = 1 - len(pairs) / weeks, sum(u == 0 for _, u in pairs) / weeks
        reason = "nulls" if absent > 0.1 else "zeros" if zeros >= 0.4 else "latest" if last not in set(rows["week"]) else None
        if reason:
            expected[tuple(None if k != k else k for k in key)] = (reason, *expected_demand(pairs))
    clean = lambda v: None if v != v else v
    found = {tuple(clean(v) for v in r[:3]): (r[3], *[clean(v) for v in r[4:]]) for r in got.itertuples(index=False, name=None)}
    assert len(found) == len(got) == len(expected)
    for key, value in expected.items():
        assert found[key] == (value[0], *[v if not isinstance(v, float) else pytest.approx(v) for v in value[1:]]), key
