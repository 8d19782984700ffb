"""Forecasting jobs: features, exogenous projection, backtests, winners, forecasts
and publishing of a run.

forecast_run is the weekly job; the other jobs expose its stages.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.config import ForecastSettings
from weekcast.functions.dates import run_label as run_label_expr
from weekcast.functions.dates import week_floor
from weekcast.operators import evaluation as E
from weekcast.operators import features as FT
from weekcast.operators import forecast as M
from weekcast.operators import per_series as PS
from weekcast.operators.exog import attach_known_exog as _known
from weekcast.operators.exog import long_exog
from weekcast.operators.exog import project_exog as _project
from weekcast.operators.rollup import LEVELS
from weekcast.operators.store_split import split_over_stores, store_shares
from weekcast.plans import series as SP
from weekcast.session import cut_lineage
from weekcast.sources.feeds import Feeds
from weekcast.sources.sinks import output_root, write_label, write_table

_FS = ForecastSettings()
# Jobs that train models keep the holdout weeks out of the training rows.
_MODELS = ForecastSettings(holdout_safe=True)
# Below the family level there are many short series; with less than this they aren't forecast.
ALL_LEVELS_WEEKS = 70
KEYS = ("level", "series_id")
FIT_SCHEMA = (
    "level string, model string, trial int, params string, trees int, train_rows long, train_mae double, train_rmse double"
)
PREDICTION_COLUMNS = ("ds", "actual", "prediction", "error_pct", "model", "level", "series_id", "kind")


def prepared_series(spark: SparkSession, base_dir: str, settings: ForecastSettings = _FS) -> tuple[DataFrame, DataFrame]:
    """(prepared series, eligibility) for the configured levels; prepared rows are materialised."""
    feeds = Feeds(spark, base_dir)
    from weekcast.operators import rollup as R

    grid = cut_lineage(R.complete_grid(SP.rollup_levels(feeds, settings.levels, settings)))
    prepared, elig = SP.prepare_from_grid(grid, settings)
    return cut_lineage(prepared), elig


def difference_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag-1 and lag-12 differenced target per prepared series, standardised with its training rows."""
    prepared, _ = prepared_series(spark, base_dir)
    return FT.difference_standardize(prepared).select(*KEYS, "ds", "d", "z")


def training_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows of the boosted-tree forecaster: target lags, rolling, seasonal and EWM statistics,
    calendar and exogenous columns.
    """
    prepared, _ = prepared_series(spark, base_dir)
    return FT.training_matrix(PS.featured_series(prepared))


def project_exog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exogenous columns of each prepared series projected 8 weeks ahead by a recursive order-8
    autoregression.
    """
    prepared, _ = prepared_series(spark, base_dir)
    return long_exog(_project(prepared, steps=_FS.horizon))


def attach_known_exog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exogenous values really seen in the 8 Mondays after each series' last training week, for a
    backtest that takes them as known.
    """
    prepared, _ = prepared_series(spark, base_dir)
    return _known(prepared, _FS.horizon)


def naive_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw holdout predictions of the three naive forecasters (last value, mean of three, same week a
    season ago).
    """
    prepared, _ = prepared_series(spark, base_dir)
    return E.naive_predictions(prepared)


def prediction_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer predictions and signed percentage errors of the naive forecasters on the holdout weeks."""
    return E.prediction_errors(naive_raw(spark, base_dir))


def forecast_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAE and MAPE per series and naive forecaster on raw holdout predictions."""
    return E.forecast_metrics(naive_raw(spark, base_dir))


def holdout_backtest_naive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout rows of the three naive forecasters, the yardstick for the trained candidates; their
    metrics and each series' best model are written.
    """
    raw = cut_lineage(naive_raw(spark, base_dir))
    errors = E.prediction_errors(raw)
    root = output_root(spark)
    write_table(E.forecast_metrics(raw.where("raw is not null")), f"{root}/naive_metrics")
    write_table(E.best_model(errors), f"{root}/naive_best_model")
    return errors.withColumn("kind", F.lit("test")).select(*PREDICTION_COLUMNS)


def best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winning naive forecaster per series by mean absolute percentage error over the first four
    holdout weeks.
    """
    return E.best_model(prediction_errors(spark, base_dir))


def boosted_fit(spark: SparkSession, base_dir: str, settings: ForecastSettings = _MODELS) -> DataFrame:
    """Fit the three presets (first trial) on the pooled training matrix of
    each configured level; report each fit on its training rows."""
    prepared, _ = prepared_series(spark, base_dir, settings)
    matrix = cut_lineage(M.holdout_inputs(prepared, settings.horizon)[0])
    cands = M.fit_candidates(matrix, settings, [0])
    data = M.assembler().transform(matrix)
    out = spark.createDataFrame([], FIT_SCHEMA)
    for c in cands:
        err = F.col("prediction") - F.col("label")
        part = c.model.transform(data.where(F.col("level") == F.lit(c.level))).agg(
            F.count(F.lit(1)).alias("train_rows"), F.avg(F.abs(err)).alias("train_mae"),
            F.sqrt(F.avg(err * err)).alias("train_rmse"),
        ).select(
            F.lit(c.level).alias("level"), F.lit(c.preset).alias("model"),
            F.lit(c.trial).alias("trial"), F.lit(c.params_json).alias("params"),
            F.lit(c.model.getNumTrees).alias("trees"), "train_rows", "train_mae", "train_rmse",
        )
        out = out.unionByName(part)
    return out


def tune_trials(spark: SparkSession, base_dir: str, settings: ForecastSettings = replace(_MODELS, trials=2)) -> DataFrame:
    """Seeded trials per preset with per-series stop rule; one row per series, model and trial."""
    prepared, _ = prepared_series(spark, base_dir, settings)
    trials, _, _, _ = M.tune(prepared, settings)
    return trials.select(*KEYS, "model", "trial", "params", "mae", "mape", "kept", "best")


def long_enough(prepared: DataFrame, min_weeks: int) -> DataFrame:
    """The prepared series of at least min_weeks weeks."""
    long = prepared.groupBy(*KEYS).count().where(F.col("count") >= min_weeks)
    return prepared.join(long, list(KEYS), "left_semi")


def _backtest(spark: SparkSession, base_dir: str, settings: ForecastSettings):
    prepared, elig = prepared_series(spark, base_dir, settings)
    if settings.min_weeks:
        prepared = cut_lineage(long_enough(prepared, settings.min_weeks))
    trials, best_raw, cands, actual = M.tune(prepared, settings)
    test = cut_lineage(M.test_rows(best_raw, actual))
    return prepared, elig, trials, best_raw, cands, actual, test


def holdout_backtest(spark: SparkSession, base_dir: str, settings: ForecastSettings = _MODELS) -> DataFrame:
    """Holdout predictions of each preset per eligible series; metrics are written."""
    _, _, _, best_raw, _, actual, test = _backtest(spark, base_dir, settings)
    write_table(M.raw_metrics(best_raw, actual), f"{output_root(spark)}/backtest_metrics")
    return test


def per_series_fit(spark: SparkSession, base_dir: str, settings: ForecastSettings = _MODELS) -> DataFrame:
    """Least squares fitted separately per series on its training rows; holdout rows."""
    prepared, _ = prepared_series(spark, base_dir, settings)
    featured = PS.featured_series(prepared)
    history = featured.where(F.col("split") == "train")
    exog = _project(history, steps=settings.horizon)
    raw = PS.per_series_fit(featured, exog, settings.horizon)
    actual = prepared.where(F.col("split") == "test").select(*KEYS, "ds", F.col("y").alias("actual"))
    return M.test_rows(raw.withColumn("trial", F.lit(0)), actual)


def _future(spark: SparkSession, base_dir: str, settings: ForecastSettings) -> tuple[DataFrame, DataFrame]:
    prepared, _, trials, _, cands, _, test = _backtest(spark, base_dir, settings)
    win = M.winners(test, settings)
    rows, _, _ = M.future_forecast(prepared, win, trials, cands, settings)
    return prepared, rows


def future_forecast(spark: SparkSession, base_dir: str, settings: ForecastSettings = _MODELS) -> DataFrame:
    """Each series' winning boosted-tree candidate refitted on all history and run 8 weeks ahead."""
    return _future(spark, base_dir, settings)[1]


def store_demand_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each family's 8-week forecast split over its stores by their units in the family's last 12 weeks."""
    prepared, forecast = _future(spark, base_dir, _MODELS)
    return split_over_stores(forecast, store_shares(SP.scoped_sales(Feeds(spark, base_dir)), prepared))


def _label(run_date: dt.date | None) -> str:
    d = run_date or dt.date.today()
    iso = d.isocalendar()
    return f"Y{d.year}_M{d.month}_WN{iso[1]}"


def run_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run label of every sales week taken as a run date."""
    weeks = Feeds(spark, base_dir).sell_out.select(week_floor("fecha").alias("run_date")).distinct()
    return weeks.select("run_date", run_label_expr("run_date").alias("label"))


def publish_run(
    spark: SparkSession,
    label: str,
    predictions: DataFrame,
    metrics: DataFrame,
    registry: DataFrame | None = None,
    rejected: DataFrame | None = None,
    root: str | None = None,
) -> bool:
    """Publish one run under its label: each table's folder of that label is replaced whole, others stay.

    A run without predictions publishes none and leaves earlier ones as they
    were; its rejected series are written all the same.
    """
    root = root or output_root(spark)
    if rejected is not None:
        write_label(rejected, f"{root}/rejected_series", label)
    predictions = cut_lineage(predictions)
    if predictions.isEmpty():
        return False
    write_label(predictions, f"{root}/predictions", label, ("level", "kind"))
    write_label(metrics, f"{root}/metrics", label, ("level",))
    if registry is not None:
        write_label(registry, f"{root}/model_registry", label)
    return True


def register_models(
    spark: SparkSession, label: str, refits: list, winners_df: DataFrame, trials: DataFrame, scaler: DataFrame,
    root: str | None = None,
) -> DataFrame:
    """Save each refitted winning model once; one registry row per series."""
    root = root or output_root(spark)
    paths = []
    for c in refits:
        path = f"{root}/models/run_label={label}/level={c.level}/{c.preset}_t{c.trial}"
        c.model.write().overwrite().save(path)
        paths.append((c.level, c.preset, c.trial, c.params_json, path))
    models = spark.createDataFrame(paths, "level string, model string, trial int, params string, model_path string")
    chosen = winners_df.join(trials.where("best").select(*KEYS, "model", "trial"), [*KEYS, "model"])
    return chosen.join(F.broadcast(models), ["level", "model", "trial"]).join(scaler, list(KEYS)).select(
        *KEYS, "model", "trial", "params", "scale_sd", "model_path"
    )


def run_forecast(
    spark: SparkSession,
    base_dir: str,
    settings: ForecastSettings = _MODELS,
    run_date: dt.date | None = None,
    root: str | None = None,
) -> dict[str, DataFrame]:
    """The weekly forecast: backtest, choose, refit, forecast and publish under root (default: the output root).

    Returns the published predictions, metrics, registry and rejected series.
    """
    label, root = _label(run_date), root or output_root(spark)
    prepared, elig, trials, best_raw, cands, actual, test = _backtest(spark, base_dir, settings)
    metrics = M.raw_metrics(best_raw, actual)
    win = cut_lineage(M.winners(test, settings))
    fut, refits, scaler = M.future_forecast(prepared, win, trials, cands, settings)
    preds = test.unionByName(fut).select(*PREDICTION_COLUMNS)
    registry = register_models(spark, label, refits, win, trials, scaler, root)
    rejected = rejected_series(elig, test)
    if publish_run(spark, label, preds, metrics, registry, rejected, root):
        names = ("predictions", "metrics", "model_registry")
        out = {n: spark.read.parquet(f"{root}/{n}").where(F.col("run_label") == label) for n in names}
    else:
        out = {"predictions": preds, "metrics": metrics, "model_registry": registry}
    return out | {"rejected_series": rejected}


def rejected_series(eligibility: DataFrame, forecast: DataFrame) -> DataFrame:
    """Series without a forecast and why: the reason of their eligibility check, or 'too short' for those that passed it."""
    kept = F.col("accepted")
    return (
        eligibility.join(forecast.select(*KEYS).distinct(), list(KEYS), "left_anti")
        .withColumn("reason", F.when(kept, "too short").otherwise(F.col("reason")))
        .select(*KEYS, "null_share", "zero_share", "reason")
    )


def forecast_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published predictions of this run (test rows of every preset, future rows of the winner)."""
    return run_forecast(spark, base_dir)["predictions"].select(*PREDICTION_COLUMNS)


def all_levels_forecast(spark: SparkSession, base_dir: str, folder: str = "all_levels") -> DataFrame:
    """Published predictions of a run over all seven hierarchy levels, each with models of its own.

    A level without series to train on is passed over, as are series of fewer
    than ALL_LEVELS_WEEKS weeks. Published in a folder of its own under the
    output root, so that another job's forecast in the same week replaces none
    of it; jobs that may run at the same time need different folders.
    """
    settings = replace(_MODELS, levels=tuple(LEVELS), min_weeks=ALL_LEVELS_WEEKS)
    return run_forecast(spark, base_dir, settings, root=f"{output_root(spark)}/{folder}")["predictions"].select(*PREDICTION_COLUMNS)


def model_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry rows of a forecast run: fitted winning model, parameters and scaler per series.

    Published in a folder of its own, so that it can run beside the weekly forecast.
    """
    return run_forecast(spark, base_dir, root=f"{output_root(spark)}/registry_run")["model_registry"].drop("run_label")


def run_publish(spark: SparkSession, base_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Publish the naive-baseline run (three stand-in forecasters) under its label."""
    raw = naive_raw(spark, base_dir)
    errs = E.prediction_errors(raw)
    preds = errs.select(
        "ds", "actual", "prediction", "error_pct", "model", "level", "series_id", F.lit("test").alias("kind")
    )
    metrics = E.forecast_metrics(raw).select("model", "mae", "mape", "series_id", "level")
    label = _label(run_date)
    root = output_root(spark) + "/baseline"
    if publish_run(spark, label, preds, metrics, root=root):
        return spark.read.parquet(f"{root}/predictions").where(F.col("run_label") == label)
    return preds.withColumn("run_label", F.lit(label))


# Reference SQL (DuckDB): the run label of every sales week.
RUN_LABEL_SQL = """
SELECT DISTINCT CAST(date_trunc('week', fecha) AS DATE) AS run_date,
       'Y' || year(date_trunc('week', fecha)) || '_M' || month(date_trunc('week', fecha))
           || '_WN' || week(date_trunc('week', fecha)) AS label
FROM sell_out
"""
