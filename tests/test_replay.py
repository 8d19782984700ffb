"""A replayed run against a run over tables cut back to its date."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weekcast.config import ForecastSettings
from weekcast.operators import forecast as M
from weekcast.plans import forecasting, replay
from weekcast.plans import series as SP
from weekcast.sources.feeds import Feeds

DATES = (dt.date(2024, 3, 4), dt.date(2024, 1, 3))


@pytest.fixture(scope="module")
def cut_back(spark, data_root, tmp_path_factory):
    """Folders with the tables as they stood on each date."""
    folders = {}
    for d in DATES:
        folder = folders[d] = str(tmp_path_factory.mktemp("known"))
        f = Feeds(spark, f"{data_root}/sf0.01")
        f.sell_out.where((F.col("fecha") < F.lit(d)) & (F.col("cargado_en") < F.lit(d))).write.parquet(f"{folder}/sell_out.parquet")
        f.fx_daily.where(F.col("date") < F.lit(d)).write.parquet(f"{folder}/fx_daily.parquet")
        f.campaign_calendar.write.parquet(f"{folder}/campaign_calendar.parquet")
    return folders


def test_roll_up_holds_what_was_known(spark, sf001, cut_back):
    f = Feeds(spark, sf001)
    known = replay.families_as_known(f.sell_out, f.fx_daily, SP.week_context(f)[1], DATES, ForecastSettings())
    for d, folder in cut_back.items():
        got = {(r.series_id, r.ds): (r.units, r.fx_rate and pytest.approx(r.fx_rate), r.campaign) for r in known.where(F.col("level") == replay.run_level(d)).collect()}
        want = {(r.series_id, r.ds): (r.units, r.fx_rate, r.campaign) for r in SP.hierarchy_rollup(spark, folder).collect()}
        assert got == want and want


def test_predictions_are_those_of_a_run_on_that_day(spark, sf001, cut_back, monkeypatch):
    few = lambda preset, *_: {"maxIter": 3, "maxDepth": 3, "stepSize": 0.3} | ({"subsamplingRate": 0.7} if preset == "gbt_sampled" else {})
    monkeypatch.setattr(M, "draw_params", few)
    got = replay.forecast_replay(spark, sf001, DATES).collect()
    today = {(r.series_id, r.ds): r.units for r in SP.hierarchy_rollup(spark, sf001).collect()}
    for r in got:
        assert r.actual == today.get((r.series_id, r.ds)) and (r.error_pct is None) == (r.actual is None)
    for d, folder in cut_back.items():
        then = {(r.series_id, r.ds, r.model, r.prediction) for r in forecasting.future_forecast(spark, folder).collect()}
        assert {(r.series_id, r.ds, r.model, r.prediction) for r in got if r.run_date == d} == then and then
