"""Drivers over the whole panel against a pandas computation from the daily extracts, and stores' shares of a forecast."""

import datetime as dt

import pandas as pd
import pytest

from weekcast.operators.store_split import split_over_stores, store_shares
from weekcast.plans import feeds, insights


def monday(days, after=False):
    days = pd.to_datetime(days)
    shift = (-days.dt.weekday) % 7 if after else -days.dt.weekday
    return days + pd.to_timedelta(shift, unit="D")


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_panel_drivers_match_pandas(spark, tables):
    got = insights.panel_drivers(spark, tables).toPandas()
    assert not got.duplicated(["series_id", "variable"]).any()
    assert (got.groupby("series_id")["variable"].nunique() == 44).all()
    got = got.set_index(["series_id", "variable"])

    sold = feeds.conform_sales(spark, tables).toPandas().dropna(subset=["family"])
    own = insights.weekly_units(insights.Feeds(spark, tables).sell_out, "family", dt.date(2019, 1, 7)).toPandas()
    own["ds"] = pd.to_datetime(own["ds"])
    assert set(own["series_id"]) == set(sold["family"])
    rival = feeds.conform_rival_sales(spark, tables).toPandas().query("brand == 'KESTREL'")
    rival["ds"] = monday(rival["date"])
    rival = rival.groupby(["family", "ds"]).agg(
        KESTREL_units=("units", lambda x: x.sum(min_count=1)), KESTREL_price=("avg_price", "mean")
    )
    racks = feeds.own_furniture_extract(spark, tables).toPandas().dropna(subset=["store_id"])
    racks = racks.assign(ds=monday(racks["date"], after=True)).groupby("ds")["furniture_count"].sum(min_count=1)
    shelf = feeds.rival_shelf_extract(spark, tables).toPandas().dropna(subset=["store_id"]).query("brand == 'ORBANA'")
    shelf = shelf.assign(ds=monday(shelf["date"], after=True), n=shelf[["gaming", "tablets", "notebooks", "desktops"]].sum(axis=1))
    shelf = shelf.groupby("ds")["n"].sum().rename("ORBANA_display_count")

    weeks = own.join(rival.round(6), on=["series_id", "ds"]).join(racks, on="ds").join(shelf, on="ds")
    for family, rows in weeks.groupby("series_id"):
        for variable in ("KESTREL_units", "KESTREL_price", "furniture_count", "ORBANA_display_count"):
            pairs = rows[["y", variable]].dropna().astype(float)
            assert got.loc[(family, variable), "weeks"] == len(pairs)
            want = pairs["y"].rank().corr(pairs[variable].rank()) if len(pairs) > 1 else None
            assert got.loc[(family, variable), "correlation"] == pytest.approx(want, nan_ok=True) or pd.isna(want)


def test_stores_share_the_forecast_by_recent_units(spark):
    old, new, ahead = dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 15)
    prepared = spark.createDataFrame([("A", old), ("A", new), ("B", new)], "series_id string, ds date")
    sales = spark.createDataFrame(
        [
            (new, "s1", "A", 1.0), (new, "s1", "A", 1.0), (new, "s2", "A", 6.0), (old, "s2", "A", 50.0),
            (new, None, "A", 9.0), (new, "s3", "A", None), (new, "s4", "A", 0.0), (new, "s1", "B", 0.0),
        ],
        "week date, store_id string, family string, units double",
    )
    forecast = spark.createDataFrame([("A", ahead, 10), ("B", ahead, 5)], "series_id string, ds date, prediction long")
    rows = split_over_stores(forecast, store_shares(sales, prepared, weeks=1)).orderBy("store_id").collect()
    assert [tuple(r) for r in rows] == [("A", "s1", ahead, 0.25, 2.5), ("A", "s2", ahead, 0.75, 7.5)]
