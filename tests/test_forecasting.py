"""Forecasting on a made-up, exactly seasonal series: a forecast row is
described like a training row of the same week, the per-series regressor
continues the series exactly, and boosted trees beat its last value."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from weekcast.config import ForecastSettings
from weekcast.operators import forecast as M

START = dt.date(2020, 1, 6)
N = 100
HOLDOUT = 8


def seasonal(t):
    return 100 + 2 * t + ((t % 12) - 5.5) * 4


def prepared(spark, n=N, sid="A"):
    rows = []
    for t in range(n):
        rows.append((
            "F", sid, START + dt.timedelta(days=7 * t), int(round(seasonal(t))), 3.5 + 0.01 * t,
            int(t % 12 == 3), 0, 0, 0, "test" if t >= n - HOLDOUT else "train",
        ))
    schema = ("level string, series_id string, ds date, y long, fx_rate double, campaign_flag int, "
              "is_peak int, seasonal_peak int, derivative_peak int, split string")
    return spark.createDataFrame(rows, schema)


def test_forecast_rows_equal_training_rows_of_the_same_week(spark):
    prep = prepared(spark)
    every = M.described(prep, F.lit(True))
    matrix = M.direct_matrix(every, HOLDOUT, F.lit(True))
    cut = START + dt.timedelta(days=7 * 79)
    ahead = prep.where(F.col("ds") > F.lit(cut)).orderBy("ds").limit(HOLDOUT)
    got = M.forecast_rows(every.where(F.col("ds") <= F.lit(cut)), ahead).select(*M.DIRECT_FEATURES).collect()
    want = matrix.where(F.col("ds") == F.lit(cut)).select(*M.DIRECT_FEATURES).collect()
    assert len(want) == HOLDOUT
    assert np.allclose(sorted(map(tuple, got)), sorted(map(tuple, want)))
    row = matrix.where((F.col("ds") == F.lit(cut)) & (F.col("ahead") == 5)).first()
    sd = np.std([round(seasonal(t)) for t in range(N)])
    assert row.label == pytest.approx((round(seasonal(84)) - round(seasonal(79))) / sd)
    assert row.season12 == pytest.approx((round(seasonal(72)) - round(seasonal(79))) / sd)


def test_past_values_are_described_once_for_all_target_weeks(spark):
    matrix = M.direct_matrix(M.described(prepared(spark), F.lit(True)), HOLDOUT, F.lit(True))
    paired, before = matrix._jdf.queryExecution().optimizedPlan().toString().split("Generate explode", 1)
    assert "aggregate(" in before and "aggregate(" not in paired


def test_boosted_trees_beat_the_last_value_on_a_seasonal_series(spark):
    matrix, rows, actual = M.holdout_inputs(prepared(spark), HOLDOUT)
    cands = M.fit_candidates(matrix, ForecastSettings(), [0], presets=("gbt_sampled",))
    got = M.test_rows(M.predict(rows, cands), actual).collect()
    assert len(got) == HOLDOUT
    last = round(seasonal(N - HOLDOUT - 1))
    assert sum(abs(r.prediction - r.actual) for r in got) < sum(abs(last - r.actual) for r in got)


def test_a_fit_learns_from_the_newest_weeks_too(spark):
    rows = [(Vectors.dense(float(t)), 5.0 if t >= 88 else 0.0, t >= 88) for t in range(100)]
    schema = StructType([StructField("features", VectorUDT()), StructField("label", DoubleType()), StructField("recent", BooleanType())])
    matrix = spark.createDataFrame(rows, schema)
    params = {"maxIter": 3, "maxDepth": 2}
    got = M.fit_gbt(matrix, params, 1)
    assert got.predict(Vectors.dense(95.0)) == pytest.approx(5.0, abs=0.5)
    short = M.fit_gbt(matrix.withColumn("recent", F.lit(False)), params, 1)
    assert short.getNumTrees == 3


def test_levels_are_modelled_independently_and_empty_ones_skipped(spark):
    settings = ForecastSettings(levels=("F", "S", "CF"))
    both = prepared(spark).unionByName(prepared(spark, sid="B").withColumn("level", F.lit("S")))
    matrix, rows, _ = M.holdout_inputs(both, HOLDOUT)
    cands = M.fit_candidates(matrix, settings, [0], presets=("gbt_sampled",))
    assert sorted(c.level for c in cands) == ["F", "S"]
    raw = M.predict(rows, cands).collect()
    assert len(raw) == 2 * HOLDOUT
    assert {(r.level, r.series_id) for r in raw} == {("F", "A"), ("S", "B")}


def test_known_exogenous_values_are_taken_as_seen(spark):
    seen = {r.ds: r.fx_rate for r in prepared(spark).where("split = 'test'").collect()}
    known = M.holdout_inputs(prepared(spark), HOLDOUT, known_exog=True)[1].collect()
    assert {r.ds: r.fx_rate for r in known} == seen
    changed = prepared(spark).withColumn("fx_rate", F.when(F.col("split") == "test", 99.0).otherwise(F.col("fx_rate")))
    assert all(r.fx_rate < 10 for r in M.holdout_inputs(changed, HOLDOUT)[1].collect())


def test_trials_are_kept_up_to_the_first_good_one(spark):
    scores = [(0, 20.0, 0.1), (1, 9.0, 0.1), (2, 1.0, 0.01)]
    df = spark.createDataFrame([("F", "A", "m", *s) for s in scores], "level string, series_id string, model string, trial int, mae double, mape double")
    got = {r.trial: (r.kept, r.best) for r in M.select_trials(df, ForecastSettings()).collect()}
    assert got == {0: (True, False), 1: (True, True), 2: (False, False)}


def test_holdout_safe_preparation_ignores_holdout_values(spark):
    from weekcast.plans.series import prepare_from_grid

    def grid(tail):
        rows = []
        for t in range(60):
            units = float(seasonal(t)) if t < 52 else float(tail[t - 52])
            if t in (20, 50):
                units = None  # gaps: one deep in training, one next to the holdout
            rows.append(("F", "A", START + dt.timedelta(days=7 * t), units, 3.5, None))
        return spark.createDataFrame(
            rows, "level string, series_id string, ds date, units double, fx_rate double, campaign string"
        )

    safe = ForecastSettings(holdout_safe=True)
    cols = ["ds", "y", "is_peak", "seasonal_peak", "derivative_peak", "split"]
    calm, _ = prepare_from_grid(grid([200.0] * 8), safe)
    wild, _ = prepare_from_grid(grid([5000.0, 1.0] * 4), safe)

    def train(df):
        return sorted(tuple(r) for r in df.where("split = 'train'").select(*cols).collect())

    assert train(calm) == train(wild)
    assert calm.where("split = 'test'").count() == 8
    leaky, _ = prepare_from_grid(grid([5000.0, 1.0] * 4))
    assert train(leaky) != train(wild)


def test_a_level_is_fitted_alike_whichever_levels_run_beside_it(spark, monkeypatch):
    """Row sampling draws by partition and position, which must not depend on other levels' rows."""
    monkeypatch.setattr(M, "PARTITION_ROWS", 1500)
    families = prepared(spark, n=90).unionByName(prepared(spark, n=100, sid="B")).unionByName(prepared(spark, n=95, sid="C"))
    noisy = families.withColumn("y", F.col("y") + F.pmod(F.xxhash64("series_id", "ds"), F.lit(40)))
    stores = noisy.withColumn("level", F.lit("CF")).withColumn("series_id", F.concat("series_id", F.lit("_x")))
    params = {"maxIter": 4, "maxDepth": 4, "subsamplingRate": 0.6, "featureSubsetStrategy": "0.5", "stepSize": 0.3}

    def predictions(rows, levels, partitions):
        matrix, ahead, _ = M.holdout_inputs(rows.repartition(partitions), HOLDOUT)
        models = M.fit_many(matrix.repartition(partitions), [(lv, "gbt_sampled", 0, params) for lv in levels], seed=7)
        return {(r.series_id, r.ds): r.raw for r in M.predict(ahead, models).where("level = 'F'").collect()}

    alone = predictions(noisy, ["F"], 2)
    assert len(alone) == 3 * HOLDOUT and predictions(stores.unionByName(noisy), ["CF", "F"], 7) == alone
