"""Closed-form cases of the series, calendar, evaluation and cleaning rules,
on small tables built here (values are made up for the tests)."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.functions.dates import run_label, week_ceil, week_floor, week_next
from weekcast.operators import cleaning as K
from weekcast.operators import conform as C
from weekcast.operators import evaluation as E
from weekcast.operators import features as FT
from weekcast.operators import rollup as R
from weekcast.operators import series as S
from weekcast.operators.spline import cubic_gap_fill, fill_interior

MONDAY = dt.date(2022, 1, 3)


def weeks(n, start=MONDAY):
    return [start + dt.timedelta(days=7 * i) for i in range(n)]


def series_df(spark, values, col="y", sid="A", level="F", dtype="double"):
    rows = [(level, sid, d, None if v is None else v) for d, v in zip(weeks(len(values)), values)]
    return spark.createDataFrame(rows, f"level string, series_id string, ds date, {col} {dtype}")


def column(df, col):
    return [r[col] for r in df.orderBy("ds").collect()]


def test_spline_fills_interior_gap_of_a_cubic(spark):
    df = series_df(spark, [None, 1.0, 8.0, None, 64.0, 125.0, None], col="units")
    out = column(cubic_gap_fill(df), "units_filled")
    assert out[0] is None and out[-1] is None
    assert out[3] == pytest.approx(27.0)
    assert out[1:3] == [1.0, 8.0] and out[4:6] == [64.0, 125.0]


def test_spline_needs_four_known_points():
    v = np.array([1.0, np.nan, 3.0, 4.0])
    assert np.isnan(fill_interior(v)[1])


def test_clean_target_rounds_half_to_even(spark):
    df = series_df(spark, [2.5, 3.5, None, -3.0, -2.5], col="units_filled")
    assert column(S.clean_target(df), "y") == [2, 4, 0, 3, 2]


def test_trim_leading_zeros(spark):
    df = series_df(spark, [0, 0, 5, 0, 3], dtype="long").unionByName(
        series_df(spark, [0, 0, 0], sid="B", dtype="long")
    )
    out = S.trim_leading_zeros(df)
    assert column(out.where("series_id = 'A'"), "y") == [5, 0, 3]
    assert out.where("series_id = 'B'").count() == 0


def flags(spark, values, col):
    df = S.add_peak_flags(series_df(spark, values, dtype="long"))
    return column(df, col)


def test_rolling_peaks(spark):
    assert flags(spark, [10] * 11 + [100], "is_peak") == [0] * 11 + [1]
    assert flags(spark, [10] * 4 + [100], "is_peak") == [0] * 5


def test_seasonal_peaks(spark):
    assert flags(spark, [10] * 13 + [11], "seasonal_peak") == [0] * 13 + [1]


def test_derivative_peaks(spark):
    assert flags(spark, [10] * 11 + [100], "derivative_peak") == [0] * 11 + [1]


def test_local_maxima_distance(spark):
    df = series_df(spark, [0, 5, 0, 9, 0, 0, 0, 4, 0], dtype="long")
    out = column(S.local_maxima(df, distance=3), "is_local_max")
    assert [i for i, v in enumerate(out) if v] == [3, 7]


def test_local_maxima_flat_top_counts_once_at_middle(spark):
    df = series_df(spark, [0, 7, 7, 7, 7, 0, 1, 0], dtype="long")
    out = column(S.local_maxima(df, distance=1), "is_local_max")
    assert [i for i, v in enumerate(out) if v] == [2, 6]


def test_week_rules(spark):
    row = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 3))], "m date, w date").select(
        week_floor("m").alias("f_mon"), week_ceil("m").alias("c_mon"), week_next("m").alias("n_mon"),
        week_floor("w").alias("f_wed"), week_ceil("w").alias("c_wed"), week_next("w").alias("n_wed"),
    ).first()
    assert row.f_mon == row.c_mon == dt.date(2024, 1, 1)
    assert row.n_mon == dt.date(2024, 1, 8)
    assert row.f_wed == dt.date(2024, 1, 1)
    assert row.c_wed == row.n_wed == dt.date(2024, 1, 8)


def test_campaign_backcast_leap_day(spark):
    starts = spark.createDataFrame([(dt.date(2024, 2, 29), "Cyber Days")], "start_date date, campaign string")
    got = sorted(r.week for r in C.campaign_backcast(starts).collect())
    assert got == sorted(
        [dt.date(2024, 3, 4), dt.date(2023, 3, 6), dt.date(2022, 3, 7), dt.date(2021, 3, 1),
         dt.date(2020, 3, 2), dt.date(2019, 3, 4)]
    )


def test_run_label_uses_calendar_year_and_iso_week(spark):
    row = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2024, 3, 4),)], "d date").select(
        run_label("d").alias("l")
    ).collect()
    assert [r.l for r in row] == ["Y2024_M12_WN1", "Y2024_M3_WN10"]


def test_prediction_errors_rounding(spark):
    raw = spark.createDataFrame(
        [("F", "A", "m", MONDAY, 0, 3.2), ("F", "A", "m", weeks(2)[1], 8, -6.5), ("F", "A", "m", weeks(3)[2], 4, 2.5)],
        "level string, series_id string, model string, ds date, actual long, raw double",
    )
    out = E.prediction_errors(raw).orderBy("ds").collect()
    assert [r.prediction for r in out] == [3, 6, 2]
    assert [r.error_pct for r in out] == [300.0, -25.0, -50.0]


def test_forecast_metrics_on_raw_values(spark):
    raw = spark.createDataFrame(
        [("F", "A", "m", d, a, p) for d, a, p in zip(weeks(2), [10, 0], [12.0, 1.0])],
        "level string, series_id string, model string, ds date, actual long, raw double",
    )
    r = E.forecast_metrics(raw).first()
    assert r.mae == pytest.approx(1.5)
    assert r.mape == pytest.approx((0.2 + 1.0 / E.EPS) / 2)


def test_best_model_scores_first_four_weeks(spark):
    ws = weeks(8)
    rows = [("F", "S", "last", d, e) for d, e in zip(ws, [1.0] * 4 + [90.0] * 4)]
    rows += [("F", "S", "mean3", d, 5.0) for d in ws]
    errs = spark.createDataFrame(rows, "level string, series_id string, model string, ds date, error_pct double")
    r = E.best_model(errs).first()
    assert (r.model, r.score) == ("last", 1.0)


def test_best_model_ties_follow_priority_and_null_scores_give_no_row(spark):
    ws = weeks(4)
    rows = [("F", "S", m, d, 2.0) for m in ("seasonal12", "mean3") for d in ws]
    rows += [("F", "N", "last", d, None) for d in ws]
    errs = spark.createDataFrame(rows, "level string, series_id string, model string, ds date, error_pct double")
    out = {r.series_id: r.model for r in E.best_model(errs).collect()}
    assert out == {"S": "mean3"}


def test_group_mean_impute(spark):
    rows = [("S1", 2022, v) for v in (2.0, 4.0, None, None, None)]
    rows += [("S2", 2022, v) for v in (2.0, None, None, None, None)]
    rows += [(None, 2022, None)]
    df = spark.createDataFrame(rows, "store_id string, year int, units double")
    out = K.group_mean_impute(df, ["units"], ["store_id", "year"])
    s1 = sorted(r.units for r in out.where("store_id = 'S1'").collect())
    s2 = [r.units for r in out.where("store_id = 'S2'").collect()]
    assert s1 == [2.0, 3.0, 3.0, 3.0, 4.0]
    assert sorted(s2, key=lambda v: v is None) == [2.0, None, None, None, None]
    assert out.where("store_id IS NULL").first().units is None


def test_series_eligibility_thresholds(spark):
    def grid(sid, nulls, zeros):
        vals = [None] * nulls + [0.0] * zeros + [5.0] * (100 - nulls - zeros)
        return [("F", sid, d, v) for d, v in zip(weeks(100), vals[::-1])]

    rows = grid("n10", 10, 0) + grid("n11", 11, 0) + grid("z39", 0, 39) + grid("z40", 0, 40)
    df = spark.createDataFrame(rows, "level string, series_id string, ds date, units double")
    out = {r.series_id: (r.accepted, r.reason) for r in R.series_eligibility(df).collect()}
    assert out == {"n10": (True, None), "n11": (False, "nulls"), "z39": (True, None), "z40": (False, "zeros")}


def test_complete_grid_uses_observed_weeks_only(spark):
    w = weeks(3)
    rows = [("F", "A", w[0], 1.0, None, None), ("F", "A", w[2], 2.0, None, None), ("F", "B", w[0], 3.0, None, None)]
    df = spark.createDataFrame(
        rows, "level string, series_id string, ds date, units double, fx_rate double, campaign string"
    )
    out = R.complete_grid(df)
    assert out.count() == 4
    assert out.where("series_id = 'B' AND units IS NULL").count() == 1


def test_weekly_reindex_copies_next_week(spark):
    w = weeks(4)
    rows = [("CF", "A", w[0], 1.0, 5.0, None), ("CF", "A", w[3], 4.0, 6.0, "X")]
    df = spark.createDataFrame(
        rows, "level string, series_id string, ds date, units double, fx_rate double, campaign string"
    )
    out = R.weekly_reindex(df).orderBy("ds").collect()
    assert [r.ds for r in out] == w
    assert [r.units for r in out] == [1.0, 4.0, 4.0, 4.0]
    assert [r.filled for r in out] == [False, True, True, False]


def test_difference_standardize_removes_trend_and_season(spark):
    t = np.arange(40)
    y = 100 + 2 * t + ((t % 12) - 5.5)
    df = series_df(spark, [float(v) for v in y]).withColumn("split", F.lit("train"))
    out = FT.difference_standardize(df).orderBy("ds").collect()
    assert all(r.d is None for r in out[:13])
    assert all(r.d == pytest.approx(0.0) and r.z == pytest.approx(0.0) for r in out[13:])


def test_label_codes_put_null_last(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("B",), ("a",)], "chain string")
    out = {r.chain: r.code for r in K.label_codes(df, "chain").collect()}
    assert out == {"B": 0, "a": 1, "b": 2, None: 3}


def test_frequent_keys_need_more_than_the_minimum(spark):
    rows = [("s", "f", "x", 1.0)] * 100 + [("t", "f", "x", 1.0)] * 101 + [("t", "f", "x", None)] * 5
    df = spark.createDataFrame(rows, "store_id string, family string, subfamily string, units double")
    out = K.frequent_keys(df, ["store_id", "family", "subfamily"], 100, require=["units"])
    assert {r.series_key for r in out.collect()} == {"t_f_x"}
    assert out.count() == 101


def test_filled_share_is_strictly_above_threshold(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("",)], "c string")
    r = K.filled_share_report(df, 0.80).first()
    assert (r.filled_share, r.kept) == (0.8, False)
    assert K.filled_share_report(df, 0.80, keep=["c"]).first().kept


def test_monthly_staffing_repeats_total_on_each_monday(spark):
    staffing = spark.createDataFrame(
        [(dt.date(2024, 1, d), "P1", 2) for d in (2, 9, 15, 20, 31)], "date date, store_id string, staff_count long"
    )
    master = spark.createDataFrame([("C", "Store", "P1")], "chain string, store_name string, store_id string")
    out = C.monthly_staffing_to_weeks(staffing, master).orderBy("week").collect()
    assert [r.week.day for r in out] == [1, 8, 15, 22, 29]
    assert {r.staff_count for r in out} == {10}
