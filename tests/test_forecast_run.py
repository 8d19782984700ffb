"""The weekly forecast run on the regular table set: row shape of the
published predictions, error arithmetic, winners, and the written tables."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from weekcast.config import ForecastSettings
from weekcast.plans import forecasting
from weekcast.sources.sinks import output_root


@pytest.fixture(scope="module")
def run(spark, sf001):
    return forecasting.run_forecast(spark, sf001)


def test_predictions_shape(run):
    preds = run["predictions"].collect()
    assert preds, "no predictions"
    by_series = Counter((r.series_id, r.kind, r.model) for r in preds)
    series = {r.series_id for r in preds}
    for s in series:
        test_models = {m for (sid, kind, m) in by_series if sid == s and kind == "test"}
        future_models = {m for (sid, kind, m) in by_series if sid == s and kind == "future"}
        assert len(test_models) == 3
        assert len(future_models) == 1 and future_models <= test_models
        assert all(by_series[(s, "test", m)] == 8 for m in test_models)
        assert by_series[(s, "future", next(iter(future_models)))] == 8
    assert all(r.level == "F" for r in preds)


def test_error_arithmetic_and_future_nulls(run):
    for r in run["predictions"].collect():
        if r.kind == "future":
            assert r.actual is None and r.error_pct is None
            continue
        assert r.prediction >= 0
        expected = 100.0 * r.prediction if r.actual == 0 else 100.0 * (r.prediction - r.actual) / r.actual
        assert r.error_pct == pytest.approx(expected, abs=0.00501)


def test_winner_is_the_lowest_first_four_week_score(run):
    preds = run["predictions"].where(F.col("kind") == "test").collect()
    future = {r.series_id: r.model for r in run["predictions"].where(F.col("kind") == "future").collect()}
    for sid, winner in future.items():
        rows = sorted((r for r in preds if r.series_id == sid), key=lambda r: r.ds)
        scores = {}
        for m in {r.model for r in rows}:
            errs = [abs(r.error_pct) for r in rows if r.model == m][:4]
            scores[m] = sum(errs) / len(errs)
        assert scores[winner] == pytest.approx(min(scores.values()))


def test_run_writes_metrics_registry_and_partitions(spark, run):
    root = output_root(spark)
    metrics = run["metrics"].collect()
    assert metrics and all(m.mae >= 0 and m.mape >= 0 for m in metrics)
    registry = run["model_registry"].collect()
    assert registry and all(r.model_path and r.scale_sd > 0 for r in registry)
    listing = spark.read.parquet(f"{root}/predictions").select("run_label", "level", "kind").distinct().collect()
    assert {r.kind for r in listing} == {"test", "future"}


def test_a_run_without_series_keeps_earlier_outputs_and_says_why(spark, run, sf001):
    before = run["predictions"].count()
    late = ForecastSettings(start=dt.date(2024, 6, 3), holdout_safe=True)
    out = forecasting.run_forecast(spark, sf001, late)
    assert out["predictions"].count() == 0
    reasons = {r.series_id: r.reason for r in out["rejected_series"].collect()}
    assert reasons and "too short" in reasons.values() and None not in reasons.values()
    written = spark.read.parquet(f"{output_root(spark)}/rejected_series").collect()
    assert {r.series_id for r in written} == set(reasons)
    assert spark.read.parquet(f"{output_root(spark)}/predictions").count() == before
    empty = forecasting.run_forecast(spark, sf001, ForecastSettings(start=dt.date(2030, 1, 7)))
    assert empty["predictions"].count() == 0 and empty["rejected_series"].count() == 0


def test_naive_backtest_ignores_the_weeks_it_is_scored_on(spark, sf001):
    rows = forecasting.holdout_backtest_naive(spark, sf001).collect()
    last = {(r.series_id, r.prediction) for r in rows if r.model == "last"}
    assert len(last) == len({s for s, _ in last})
    known = forecasting.attach_known_exog(spark, sf001)
    assert known.columns == ["level", "series_id", "ds", "fx_rate", "campaign_flag", "is_peak", "seasonal_peak", "derivative_peak"]
    assert known.count() == 8 * len(last)
