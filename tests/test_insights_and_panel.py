"""Decomposition and driver correlation against direct NumPy / pandas
computations on made-up series, and the panel's row and unit accounting on
the regular table set."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from weekcast.operators.correlation import spearman_drivers
from weekcast.operators.decompose import decompose, gate_fill_decompose
from weekcast.operators.panel import STORE_KEYS, PRODUCT_KEYS
from weekcast.plans import feeds, prep

START = dt.date(2021, 1, 4)


def frame(spark, sid, values, col="y"):
    rows = [(sid, START + dt.timedelta(days=7 * i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"series_id string, ds date, {col} double")


def numpy_decompose(y, period=12):
    n = len(y)
    w = np.r_[0.5, np.ones(period - 1), 0.5] / period
    trend = np.full(n, np.nan)
    half = period // 2
    for t in range(half, n - half):
        trend[t] = np.dot(w, y[t - half:t + half + 1])
    det = y - trend
    phase = np.array([np.nanmean(det[p::period]) for p in range(period)])
    seas = (phase - phase.mean())[np.arange(n) % period]
    ratio = y / trend
    phm = np.array([np.nanmean(ratio[p::period]) for p in range(period)])
    seas_m = (phm / phm.mean())[np.arange(n) % period]
    return trend, seas, y - trend - seas, seas_m, y / (trend * seas_m)


def test_decomposition_matches_direct_computation(spark):
    t = np.arange(40)
    y = 50 + 0.8 * t + 10 * np.sin(2 * np.pi * t / 12) + (t % 5)
    out = pd.DataFrame([r.asDict() for r in decompose(frame(spark, "A", y)).orderBy("ds").collect()])
    trend, seas, resid, seas_m, resid_m = numpy_decompose(y)
    np.testing.assert_allclose(out["trend_add"].to_numpy(dtype=float), trend, rtol=1e-9, equal_nan=True)
    np.testing.assert_allclose(out["seasonal_add"].to_numpy(dtype=float), seas, rtol=1e-9, atol=1e-9)
    np.testing.assert_allclose(out["residual_add"].to_numpy(dtype=float), resid, rtol=1e-9, atol=1e-9, equal_nan=True)
    np.testing.assert_allclose(out["seasonal_mul"].to_numpy(dtype=float), seas_m, rtol=1e-9)
    np.testing.assert_allclose(out["residual_mul"].to_numpy(dtype=float), resid_m, rtol=1e-9, equal_nan=True)
    assert out["trend_add"].isna().sum() == 12


def test_decomposition_needs_24_positive_rows(spark):
    short = frame(spark, "short", np.arange(1, 24))
    nonpos = frame(spark, "zero", np.r_[0.0, np.arange(1, 30)])
    assert decompose(short.unionByName(nonpos)).count() == 0


def test_gate_fill_decompose_fills_gaps_and_gates(spark):
    y = list(50 + np.arange(30.0))
    y[10] = None  # one interior gap in 30 rows passes the 10% gate
    many = [None if i % 5 == 0 else v for i, v in enumerate(50 + np.arange(30.0))]  # 6 gaps fail it
    out = gate_fill_decompose(frame(spark, "ok", y).unionByName(frame(spark, "gappy", many)))
    got = out.where("series_id = 'ok'").orderBy("ds").collect()
    assert out.where("series_id = 'gappy'").count() == 0
    assert got[10].observed_add == pytest.approx(60.0)


def test_spearman_matches_pandas(spark):
    rng = np.random.default_rng(7)
    units = rng.integers(0, 20, 30).astype(float)
    price = np.round(rng.normal(100, 5, 30), 0)
    price[3] = np.nan
    const = np.full(30, 4.0)
    rows = [("S", START + dt.timedelta(days=7 * i), float(u), None if np.isnan(p) else float(p), float(c))
            for i, (u, p, c) in enumerate(zip(units, price, const))]
    df = spark.createDataFrame(rows, "series_id string, ds date, units double, price double, flat double")
    got = {r.variable: r.correlation for r in spearman_drivers(df, "units", ["units", "price", "flat"]).collect()}
    pdf = pd.DataFrame({"units": units, "price": price})
    ok = pdf.dropna()
    expected = np.corrcoef(ok["price"].rank(method="average"), ok["units"].rank(method="average"))[0, 1]
    assert got["units"] == pytest.approx(1.0)
    assert got["price"] == pytest.approx(expected)
    assert got["flat"] is None


def test_retail_panel_keeps_every_own_unit_once(spark, sf001):
    panel = feeds.retail_panel(spark, sf001)
    keys = ["week", *STORE_KEYS, *PRODUCT_KEYS]
    own = panel.where(F.col("units").isNotNull() | F.col("avg_b2b_price").isNotNull() | F.col("avg_price").isNotNull())
    assert own.groupBy(*keys).count().where("count > 1").count() == 0
    sales = feeds.conform_sales(spark, sf001)
    want = sales.agg(F.sum("units")).first()[0]
    got = panel.agg(F.sum("units")).first()[0]
    assert got == pytest.approx(want)
    assert {"KESTREL_units", "HALDEN_display_count", "fx_rate", "campaign", "staff_count"} <= set(panel.columns)


def test_rival_panel_has_every_brand_measure(spark, sf001):
    out = feeds.rival_panel(spark, sf001)
    measures = [c for c in out.columns if "_" in c and c.split("_", 1)[0].isupper()]
    assert len(measures) == 35
    assert out.groupBy("week", *STORE_KEYS, "family", "subfamily").count().where("count > 1").count() == 0


def test_feature_prep_writes_frequent_keys_only(spark, sf001):
    out = prep.feature_prep(spark, sf001)
    assert out.count() > 0
    assert out.where(F.col("series_key").isNull()).count() == 0
    assert out.where(F.col("units").isNull() | F.col("KESTREL_units").isNull()).count() == 0
    assert set(r.split for r in out.select("split").distinct().collect()) <= {"train", "test"}


def test_rollup_by_role(spark):
    from weekcast.operators.panel import measure_roles, rollup_by_role

    w = dt.date(2024, 1, 1)
    rows = [(w, "NB", "a", 2.0, 10.0, None, "X"), (w, "NB", "b", None, 20.0, None, "X"), (w, None, "c", 5.0, 1.0, 3, "X")]
    df = spark.createDataFrame(
        rows, "week date, family string, chain string, units double, avg_price double, staff_count long, campaign string"
    )
    roles = measure_roles(df.columns)
    assert roles == {"units": "sum", "avg_price": "mean", "staff_count": "sum", "campaign": "first"}
    out = rollup_by_role(df, ["week", "family"], roles, ["chain"]).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.units, r.avg_price, r.staff_count, r.campaign) == (2.0, 15.0, None, "X")


def test_family_panel_adds_every_measure_up_once(spark, sf001):
    panel = feeds.family_panel_rollup(spark, sf001).toPandas()
    assert not panel.duplicated(["week", "family"]).any()
    by_week = panel.drop_duplicates("week")
    weeks = spark.createDataFrame([(w,) for w in by_week["week"]], "week date")

    def total(df, measure):
        return df.join(weeks, "week", "left_semi").agg(F.sum(measure)).first()[0]

    assert by_week["staff_count"].sum() == total(feeds.monthly_staffing_to_weeks(spark, sf001), "staff_count")
    assert by_week["furniture_count"].sum() == total(feeds.weekly_furniture(spark, sf001), "furniture_count")
    rival = feeds.weekly_rival_furniture(spark, sf001).where("brand = 'KESTREL'")
    assert by_week["KESTREL_furniture_count"].sum() == total(rival, "furniture_count")
    sold = feeds.conform_rival_sales(spark, sf001).where("brand = 'KESTREL' and family = 'NOTEBOOK'")
    assert panel.query("family == 'NOTEBOOK'")["KESTREL_units"].sum() == sold.agg(F.sum("units")).first()[0]
    own = feeds.conform_sales(spark, sf001).where("family is not null")
    assert panel["units"].sum() == own.agg(F.sum("units")).first()[0]
