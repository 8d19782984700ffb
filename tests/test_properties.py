"""Properties on generated series (Hypothesis): window operators never mix
series, results do not depend on row order or partition count, and the
forecast scaling and differencing invert exactly."""

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weekcast.operators import series as S
from weekcast.operators.features import difference_standardize
from weekcast.operators.spline import cubic_gap_fill

START = dt.date(2023, 1, 2)
SETTINGS = dict(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(st.one_of(st.none(), st.integers(0, 50)), min_size=5, max_size=40)


def frame(spark, series: dict[str, list], col="y", dtype="double", partitions=1, seed=0):
    rows = [
        ("F", sid, START + dt.timedelta(days=7 * i), None if v is None else float(v))
        for sid, vs in series.items()
        for i, v in enumerate(vs)
    ]
    rng = np.random.default_rng(seed)
    rows = [rows[i] for i in rng.permutation(len(rows))]
    return spark.createDataFrame(rows, f"level string, series_id string, ds date, {col} {dtype}").repartition(partitions)


def result(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def peak_rows(spark, series, partitions=1, seed=0):
    df = frame(spark, {k: [0 if v is None else v for v in vs] for k, vs in series.items()}, partitions=partitions, seed=seed)
    out = S.add_peak_flags(df.withColumn("y", df["y"].cast("long")))
    return result(out, ["series_id", "ds", "is_peak", "seasonal_peak", "derivative_peak"])


@settings(**SETTINGS)
@given(a=values, b=values)
def test_peak_flags_never_mix_series(spark, a, b):
    both = peak_rows(spark, {"A": a, "B": b}, partitions=3, seed=1)
    alone = peak_rows(spark, {"A": a})
    assert [r for r in both if r[0] == "A"] == alone


@settings(**SETTINGS)
@given(a=values, seed=st.integers(0, 100), parts=st.integers(1, 6))
def test_spline_fill_ignores_row_order_and_partitions(spark, a, seed, parts):
    base = result(cubic_gap_fill(frame(spark, {"A": a, "B": a[::-1]}, col="units")), ["series_id", "ds", "units_filled"])
    other = cubic_gap_fill(frame(spark, {"A": a, "B": a[::-1]}, col="units", partitions=parts, seed=seed))
    got = result(other, ["series_id", "ds", "units_filled"])
    assert len(got) == len(base)
    for g, b in zip(got, base):
        assert g[:2] == b[:2]
        assert (g[2] is None and b[2] is None) or abs(g[2] - b[2]) < 1e-9


@settings(**SETTINGS)
@given(y=st.lists(st.integers(0, 500), min_size=20, max_size=40))
def test_scaling_and_differencing_invert(spark, y):
    df = frame(spark, {"A": y}).withColumn("split", F.lit("train"))
    rows = difference_standardize(df).orderBy("ds").collect()
    ys = [float(v) for v in y]
    for t in range(13, len(ys)):
        r = rows[t]
        rebuilt = r.z * r.scale_sd + r.scale_mean + ys[t - 1] + ys[t - 12] - ys[t - 13]
        assert abs(rebuilt - ys[t]) < 1e-6
