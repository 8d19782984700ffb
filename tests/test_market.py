"""Price elasticity against a regression with one column per constant, campaign uplift against a hand-worked case."""

import datetime as dt
import random

import numpy as np
import pytest

from weekcast.operators.price_response import price_elasticity
from weekcast.plans import market

START = dt.date(2024, 1, 1)
SCHEMA = "family string, subfamily string, store_id string, product_model string, week date, units double, price double"


def regression(rows):
    """Slope of log units on log price beside a column per item and per week; None if those explain the price."""
    items, weeks = sorted({r[2:4] for r in rows}), sorted({r[4] for r in rows})
    constants = np.zeros((len(rows), len(items) + len(weeks)))
    for i, r in enumerate(rows):
        constants[i, items.index(r[2:4])] = constants[i, len(items) + weeks.index(r[4])] = 1
    price, units = np.log([r[6] for r in rows]), np.log([r[5] for r in rows])
    left = price - constants @ np.linalg.lstsq(constants, price, rcond=None)[0]
    return None if abs(left).max() <= 1e-6 else left @ units / (left @ left)


def made_up(seed, group, share, elasticity=-1.5):
    """Made-up sales of products that cost more in some stores and sell more in some weeks."""
    rng = random.Random(seed)
    rows = []
    for s in range(6):
        for p in range(4):
            for w in range(12):
                if rng.random() < share:
                    price = 100 * (1 + p) * (1 + s / 10) * rng.uniform(0.7, 1.3)
                    units = 1e6 * (1 + s) * (1 + w % 4) * price**elasticity * rng.uniform(0.8, 1.25)
                    rows.append((*group, f"s{s}", f"p{p}", START + dt.timedelta(7 * w), units, price))
    return rows


def elasticities(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = price_elasticity(df, ["family", "subfamily"], ["store_id", "product_model"]).collect()
    return {(r.family, r.subfamily): (r.elasticity, r.observations) for r in found}


def test_elasticity_is_that_of_the_whole_regression(spark):
    groups = {("F", "a"): 0.9, ("F", "b"): 0.3, ("G", "a"): 0.12}
    rows = {g: made_up(i, g, share) for i, (g, share) in enumerate(groups.items())}
    # Prices that never move on their own, and a single sale.
    rows["H", "flat"] = [("H", "flat", s, "p", START + dt.timedelta(7 * w), 5.0 + w, 10.0 * (w + 1)) for s in "xy" for w in range(3)]
    rows["H", "one"] = [("H", "one", "x", "p", START, 5.0, 10.0)]
    got = elasticities(spark, [r for part in rows.values() for r in part])
    for g, part in rows.items():
        want = regression(part)
        assert got[g] == (want if want is None else pytest.approx(want, rel=1e-8), len(part))
    assert got["F", "a"][0] == pytest.approx(-1.5, abs=0.15) and got["H", "flat"][0] is None and got["H", "one"][0] is None


def test_currency_and_store_size_do_not_matter(spark):
    rows = made_up(7, ("F", "a"), 0.5)
    other = [(*r[:5], r[5] * (2 if r[2] == "s1" else 1), r[6] * 3.7) for r in rows]
    assert elasticities(spark, rows)["F", "a"][0] == pytest.approx(elasticities(spark, other)["F", "a"][0], rel=1e-8)


def test_no_sales_give_no_elasticity(spark):
    assert elasticities(spark, []) == {}


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_elasticity_of_the_sales_tables(spark, request, tables, monkeypatch):
    """The smaller product groups of the tables, each against its whole regression."""
    seen = []
    monkeypatch.setattr(market, "price_elasticity", lambda df, *keys: seen.append(df) or price_elasticity(df, *keys))
    got = {(r.family, r.subfamily): r for r in market.price_response(spark, request.getfixturevalue(tables)).collect()}
    rows = {}
    for r in seen[0].select(*[c.split()[0] for c in SCHEMA.split(", ")]).collect():
        rows.setdefault((r.family, r.subfamily), []).append(tuple(r))
    assert got.keys() == rows.keys() and rows
    for g, part in rows.items():
        assert got[g].observations == len(part)
        if len(part) < 1500:
            want = regression(part)
            assert got[g].elasticity == (want if want is None else pytest.approx(want, rel=1e-6, abs=1e-9))


def test_uplift_compares_with_the_nearest_ordinary_weeks(spark):
    day = lambda w: START + dt.timedelta(7 * w)
    units = {w: float(w * w) for w in range(14) if w != 5}
    rolled = spark.createDataFrame([("F", "x", day(w), u) for w, u in units.items()], "level string, series_id string, ds date, units double")
    campaigns = spark.createDataFrame([(day(0), "A"), (day(5), "B"), (day(6), "C"), (day(6), "D"), (day(8), "E")], "week date, campaign string")
    got = {r.campaign: r for r in market.uplift(rolled, campaigns).collect()}
    # Week 5 has no row; weeks 6 and 8 are no ordinary weeks for each other.
    assert got.keys() == {"A", "C", "D", "E"}
    for name, week, near in (("A", 0, (1, 2, 3, 4)), ("C", 6, (1, 2, 3, 4, 7, 9, 10, 11)), ("E", 8, (2, 3, 4, 7, 9, 10, 11, 12))):
        base = np.mean([units[w] for w in near])
        assert (got[name].baseline, got[name].uplift) == pytest.approx((base, units[week] - base))
    assert got["C"].asDict() | {"campaign": "D"} == got["D"].asDict()


def test_series_sold_in_campaigns_only_have_no_baseline(spark):
    rolled = spark.createDataFrame([("F", "x", START, 3.0)], "level string, series_id string, ds date, units double")
    row = market.uplift(rolled, spark.createDataFrame([(START, "A")], "week date, campaign string")).first()
    assert (row.units, row.baseline, row.uplift, row.uplift_pct) == (3.0, None, None, None)
