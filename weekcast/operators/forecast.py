"""Boosted-tree candidates: seeded tuning, backtests and forecasts of every horizon week directly.

Models are MLlib gradient-boosted trees trained on the pooled rows of a
level (every series at once), so the work is distributed over rows, not
looped over series. Winners are still chosen per series.

Each horizon week is predicted straight from the last known week: a row
describes a series as it stood in one week, how many weeks ahead the target
lies and what is known or projected of the target week; the label is the
change from the last value, in units of the series' own spread. Errors of
one forecast week never feed the next.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.config import ForecastSettings
from weekcast.operators import evaluation as E
from weekcast.operators.exog import attach_known_exog, project_exog
from weekcast.operators.features import EXOG
from weekcast.session import cut_lineage

KEYS = ("level", "series_id")
PRESETS = ("gbt_plain", "gbt_sampled", "gbt_binned")
RAW_SCHEMA = "level string, series_id string, model string, trial int, ds date, raw double"
PREDICTION_SCHEMA = (
    "ds date, actual long, prediction long, error_pct double, model string, level string, series_id string, kind string"
)
#: Weeks before the last known one whose values a row describes.
PAST_LAGS = (1, 2, 3, 4, 8, 12)
PAST_MEANS = (4, 8, 12, 26)
SEASONS = (12, 52)
#: A series with fewer known weeks is too short to be described.
MIN_HISTORY = max(PAST_LAGS) + 1
#: Last training weeks of a series that set the number of trees: as many as make a fit without these weeks predict them better.
CHECK_WEEKS = 12
#: Training rows that one partition holds; boosting runs many small steps, so small levels use few partitions.
PARTITION_ROWS = 50_000
#: Fits that run side by side; each is a chain of short jobs that leaves most cores idle.
FITS_AT_ONCE = 8
PAST_FEATURES = (*[f"past{k}" for k in PAST_LAGS], *[f"mean{k}" for k in PAST_MEANS], "spread")
DIRECT_FEATURES = ("ahead", "week_of_year", "month", *PAST_FEATURES, *[f"season{k}" for k in SEASONS], *EXOG)


def draw_params(preset: str, trial: int, settings: ForecastSettings) -> dict:
    """Seeded draw of one preset's hyperparameters for a trial.

    Ranges: trees 50-400 for all; plain: learning rate 0.01-0.2, depth 4-12;
    sampled: rate 0.001-0.3, depth 4-12, row and feature sampling 0.5-1,
    leaf size 1-100; binned: rate 1e-5-0.1 (log), depth 4-10, leaf size
    1-50, bins 32-255, absolute or squared loss.
    """
    rng = random.Random(f"{settings.seed}:{preset}:{trial}")
    p: dict = {"maxIter": rng.randint(50, 400)}
    if preset == "gbt_plain":
        p.update(stepSize=rng.uniform(0.01, 0.2), maxDepth=rng.randint(4, 12), lossType="squared")
    elif preset == "gbt_sampled":
        p.update(
            stepSize=rng.uniform(0.001, 0.3), maxDepth=rng.randint(4, 12),
            subsamplingRate=rng.uniform(0.5, 1.0),
            featureSubsetStrategy=f"{rng.uniform(0.5, 1.0):.3f}",
            minInstancesPerNode=rng.randint(1, 100),
        )
    elif preset == "gbt_binned":
        p.update(
            stepSize=math.exp(rng.uniform(math.log(1e-5), math.log(0.1))), maxDepth=rng.randint(4, 10),
            minInstancesPerNode=rng.randint(1, 50), maxBins=rng.randint(32, 255),
            lossType=rng.choice(["absolute", "squared"]),
        )
    else:
        raise ValueError(f"unknown preset {preset}")
    return p


def assembler() -> VectorAssembler:
    """Feature vector of DIRECT_FEATURES."""
    return VectorAssembler(inputCols=list(DIRECT_FEATURES), outputCol="features")


def fit_gbt(matrix: DataFrame, params: dict, seed: int) -> GBTRegressionModel:
    """Fit one boosted-tree regressor on all rows of an assembled training matrix.

    A first fit leaves the `recent` rows out and adds up to params['maxIter']
    trees, as long as the error on those rows falls. The model returned has
    that many trees, trained on every row; without `recent` rows it has
    params['maxIter'].
    """
    gbt = GBTRegressor(featuresCol="features", labelCol="label", seed=seed, **params)
    if matrix.where("recent").isEmpty():
        return gbt.fit(matrix)
    checked = gbt.fit(matrix, {gbt.validationIndicatorCol: "recent", gbt.validationTol: 0.001})
    return gbt.fit(matrix, {gbt.maxIter: checked.getNumTrees})


@dataclass
class Candidate:
    """One fitted preset and trial; level is the hierarchy level whose
    pooled series it was trained on (levels are modelled independently)."""

    preset: str
    trial: int
    params: dict
    model: GBTRegressionModel
    level: str

    @property
    def params_json(self) -> str:
        return json.dumps(self.params, sort_keys=True)


def described(prepared: DataFrame, scaler_rows: Column) -> DataFrame:
    """Every week of a series with its last year of values and the series' spread over the scaler rows."""
    w = Window.partitionBy(*KEYS).orderBy("ds")
    # In order of weeks, so that the last digits don't depend on how rows are laid out.
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spread = F.stddev_pop(F.when(scaler_rows, F.col("y"))).over(whole)
    y = F.col("y").cast("double")
    return prepared.withColumns(
        {
            "past": F.collect_list(y).over(w.rowsBetween(-max(SEASONS), 0)),
            "scale_sd": F.when(spread > 0, spread).otherwise(1.0),
            "known_weeks": F.row_number().over(w),
        }
    )


def change(value: Column) -> Column:
    """Difference from a described row's last value, in units of the series' spread."""
    return (value - F.try_element_at("past", F.lit(-1))) / F.col("scale_sd")


def with_past_features(rows: DataFrame) -> DataFrame:
    """Described rows with the features that are the same for every target week.

    Taken before a row is paired with its target weeks, so that each is worked out once.
    """
    past = F.col("past")

    def recent(k: int) -> Column:
        return F.slice(past, -F.least(F.lit(k), F.size(past)), F.lit(k))

    means = {f"_mean{k}": F.aggregate(recent(k), F.lit(0.0), lambda a, x: a + x) / F.size(recent(k)) for k in PAST_MEANS}
    squares = F.aggregate(recent(12), F.lit(0.0), lambda a, x: a + (x - F.col("_mean12")) * (x - F.col("_mean12"))) / F.size(recent(12))
    f = {f"past{k}": change(F.try_element_at(past, F.lit(-k - 1))) for k in PAST_LAGS}
    f |= {f"mean{k}": change(F.col(f"_mean{k}")) for k in PAST_MEANS}
    f["spread"] = F.sqrt(squares) / F.col("scale_sd")
    return rows.withColumns(means).withColumns(f).drop(*means)


def target_features(ahead: Column, target: Column) -> dict[str, Column]:
    """All features of the week `target` (a struct with ds and the exogenous values), `ahead` weeks after a row of with_past_features."""
    f = {"ahead": ahead, "week_of_year": F.weekofyear(target["ds"]), "month": F.month(target["ds"])}
    f |= {c: F.col(c) for c in PAST_FEATURES}
    # The same week one season earlier; the recent mean stands in where a series does not reach back that far.
    f |= {f"season{k}": F.coalesce(change(F.try_element_at("past", (ahead - k - 1).cast("int"))), "mean12") for k in SEASONS}
    f |= {c: F.coalesce(target[c].cast("double"), F.lit(0.0)) for c in EXOG}
    return {k: v.cast("double") for k, v in f.items()}


def direct_matrix(rows: DataFrame, horizon: int, known: Column) -> DataFrame:
    """Training rows: each described week with each of the `horizon` weeks after it, as far as both are known.

    `recent` marks the targets in the last CHECK_WEEKS weeks of a series.
    """
    w = Window.partitionBy(*KEYS).orderBy("ds")
    target = F.struct("ds", "y", *EXOG, known.alias("known"))
    ahead = F.array(*[F.struct(F.lit(h).alias("h"), F.lead(target, h).over(w).alias("t")) for h in range(1, horizon + 1)])
    pairs = rows.withColumn("_a", ahead).where(known & (F.col("known_weeks") >= MIN_HISTORY))
    pairs = with_past_features(pairs).select(*KEYS, "ds", "past", "scale_sd", *PAST_FEATURES, F.explode("_a").alias("_a"))
    pairs = pairs.where("_a.t.known")
    label = (F.col("_a.t.y") - F.try_element_at("past", F.lit(-1))) / F.col("scale_sd")
    series = Window.partitionBy(*KEYS)
    weeks = F.datediff(F.max("_a.t.ds").over(series), F.min("_a.t.ds").over(series)) / 7
    recent = (weeks >= 4 * CHECK_WEEKS) & (F.col("_a.t.ds") > F.date_sub(F.max("_a.t.ds").over(series), 7 * CHECK_WEEKS))
    return pairs.withColumn("recent", recent).select(
        *KEYS, "ds", label.alias("label"), "recent", *[c.alias(k) for k, c in target_features(F.col("_a.h"), F.col("_a.t")).items()]
    )


def forecast_rows(history: DataFrame, exog: DataFrame) -> DataFrame:
    """One row per series and week of `exog`, described as of the series' last row in `history`."""
    last = F.row_number().over(Window.partitionBy(*KEYS).orderBy(F.desc("ds")))
    origin = history.withColumn("_r", last).where((F.col("_r") == 1) & (F.col("known_weeks") >= MIN_HISTORY))
    origin = with_past_features(origin).select(*KEYS, F.col("ds").alias("_from"), "past", "scale_sd", *PAST_FEATURES)
    joined = origin.join(exog.select(*KEYS, F.struct("ds", *EXOG).alias("_t")), list(KEYS))
    ahead = (F.datediff("_t.ds", "_from") / 7).cast("int")
    features = target_features(ahead, F.col("_t"))
    return joined.select(
        *KEYS, "_t.ds", F.try_element_at("past", F.lit(-1)).alias("last_y"), "scale_sd", *[c.alias(k) for k, c in features.items()]
    )


def predict(rows: DataFrame, candidates: Sequence[Candidate], assignment: DataFrame | None = None) -> DataFrame:
    """Raw predictions (keys, model, trial, ds, raw) of each candidate for the forecast rows of its own level.

    With an assignment table of (keys, model, trial), a series is only
    predicted by the candidate assigned to it.
    """
    data = assembler().transform(rows).select(*KEYS, "ds", "last_y", "scale_sd", "features")
    parts = []
    for c in candidates:
        mine = data.where(F.col("level") == F.lit(c.level))
        if assignment is not None:
            chosen = assignment.where((F.col("model") == F.lit(c.preset)) & (F.col("trial") == F.lit(c.trial)))
            mine = mine.join(chosen.select(*KEYS), list(KEYS), "left_semi")
        raw = F.col("last_y") + F.col("prediction") * F.col("scale_sd")
        parts.append(
            c.model.transform(mine).select(*KEYS, F.lit(c.preset).alias("model"), F.lit(c.trial).alias("trial"), "ds", raw.alias("raw"))
        )
    return reduce(DataFrame.unionByName, parts)


def holdout_inputs(prepared: DataFrame, horizon: int, known_exog: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(training matrix, forecast rows of the holdout weeks, actuals of test rows).

    The exogenous values of the holdout weeks are projected from the training
    rows, or with known_exog those that were really seen.
    """
    train = F.col("split") == "train"
    rows = described(prepared, train)
    history = rows.where(train)
    exog = attach_known_exog(prepared, horizon) if known_exog else project_exog(history, steps=horizon)
    actual = prepared.where(F.col("split") == "test").select(*KEYS, "ds", F.col("y").alias("actual"))
    return direct_matrix(rows, horizon, train), forecast_rows(history, exog), actual


def fit_candidates(
    matrix: DataFrame, settings: ForecastSettings, trials: Sequence[int], presets: Sequence[str] = PRESETS
) -> list[Candidate]:
    """Fit every preset for each trial and each configured level that has training rows."""
    filled = {r["level"] for r in matrix.select("level").distinct().collect()}
    levels = [lv for lv in settings.levels if lv in filled]
    jobs = [(lv, p, t, draw_params(p, t, settings)) for lv in levels for t in trials for p in presets]
    return fit_many(matrix, jobs, settings.seed)


def fit_many(matrix: DataFrame, jobs: Sequence[tuple[str, str, int, dict]], seed: int) -> list[Candidate]:
    """Fit one model per (level, preset, trial, params) on that level's rows,
    submitting the fits concurrently.

    Each fit is a sequence of small distributed jobs; running the fits from
    parallel threads lets the scheduler interleave them, as MLlib's model
    selection does with its parallelism setting.

    Row sampling draws by partition and position. So a level's rows are dealt
    by series and sorted, in a number of partitions that its own size sets,
    and its models are the same whichever other levels are fitted.
    """
    rows = {r["level"]: r["count"] for r in matrix.groupBy("level").count().collect()}
    data = assembler().transform(matrix).select(*KEYS, "ds", "ahead", "features", "label", "recent")

    def dealt(level: str) -> DataFrame:
        parts = 1 + rows.get(level, 0) // PARTITION_ROWS
        mine = data.where(F.col("level") == F.lit(level)).repartition(parts, "series_id")
        return mine.sortWithinPartitions("series_id", "ds", "ahead").persist()

    # Every fit reads its rows several times, and a level's fits read the same ones.
    levels = {level: dealt(level) for level in {job[0] for job in jobs}}
    try:
        with ThreadPoolExecutor(max_workers=max(1, min(len(jobs), FITS_AT_ONCE))) as pool:
            # The longest fits start first, so that none is left to run alone at the end.
            order = sorted(range(len(jobs)), key=lambda i: -rows.get(jobs[i][0], 0))
            fits = {i: pool.submit(fit_gbt, levels[jobs[i][0]], jobs[i][3], seed) for i in order}
            models = [fits[i].result() for i in range(len(jobs))]
        return [Candidate(p, t, params, m, lv) for (lv, p, t, params), m in zip(jobs, models)]
    finally:
        for mine in levels.values():
            mine.unpersist()


def score_trials(raw: DataFrame, actual: DataFrame) -> DataFrame:
    """Per series, model and trial: MAE and MAPE of rounded predictions."""
    j = raw.join(actual, [*KEYS, "ds"])
    err = F.abs(E.to_units("raw") - F.col("actual"))
    return j.groupBy(*KEYS, "model", "trial").agg(
        F.avg(err).alias("mae"),
        F.avg(err / F.greatest(F.abs(F.col("actual")).cast("double"), F.lit(E.EPS))).alias("mape"),
    )


def select_trials(scores: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Per series and model, trials up to the first meeting the stop rule; best by MAE."""
    w = Window.partitionBy(*KEYS, "model").orderBy("trial")
    met = (F.col("mae") < settings.stop_mae) & (F.col("mape") < settings.stop_mape)
    first_met = F.min(F.when(met, F.col("trial"))).over(Window.partitionBy(*KEYS, "model"))
    kept = scores.withColumns({"_first": first_met, "_pos": F.row_number().over(w)}).withColumn(
        "kept", F.col("_first").isNull() | (F.col("trial") <= F.col("_first"))
    )
    best = F.min_by("trial", F.struct("mae", "trial")).over(Window.partitionBy(*KEYS, "model", "kept"))
    return kept.withColumn("best", F.col("kept") & (F.col("trial") == best)).drop("_first", "_pos")


def tune(
    prepared: DataFrame, settings: ForecastSettings
) -> tuple[DataFrame, DataFrame, list[Candidate], DataFrame]:
    """Seeded trials of every preset on the holdout.

    Returns (trial table, best raw holdout predictions, candidates, actuals).
    Trials stop early once every series has met the stop rule for every
    preset; a series ignores trials after the first one that met it.
    """
    matrix, rows, actual = holdout_inputs(prepared, settings.horizon, settings.known_exog)
    matrix, rows = cut_lineage(matrix), cut_lineage(rows)
    candidates: list[Candidate] = []
    raws = prepared.sparkSession.createDataFrame([], RAW_SCHEMA)
    for t in range(settings.trials):
        new = fit_candidates(matrix, settings, [t])
        if not new:
            break
        candidates += new
        raws = raws.unionByName(cut_lineage(predict(rows, new)))
        if t + 1 < settings.trials:
            scores = score_trials(raws, actual)
            met = scores.where((F.col("mae") < settings.stop_mae) & (F.col("mape") < settings.stop_mape))
            if scores.select(*KEYS, "model").join(met.select(*KEYS, "model"), [*KEYS, "model"], "left_anti").isEmpty():
                break
    trials = select_trials(score_trials(raws, actual), settings)
    params = candidate_table(prepared.sparkSession, candidates)
    trials = trials.join(F.broadcast(params), ["level", "model", "trial"], "left")
    best = raws.join(trials.where("best").select(*KEYS, "model", "trial"), [*KEYS, "model", "trial"], "left_semi")
    return trials, best, candidates, actual


def candidate_table(spark, candidates: Sequence[Candidate]) -> DataFrame:
    """(level, model, trial, params) of fitted candidates; one row per fit, a handful in all."""
    rows = [(c.level, c.preset, c.trial, c.params_json) for c in candidates]
    schema = "level string, model string, trial int, params string"
    return spark.createDataFrame(rows, schema)


def test_rows(best_raw: DataFrame, actual: DataFrame) -> DataFrame:
    """Holdout prediction rows in the published schema."""
    j = best_raw.join(actual, [*KEYS, "ds"])
    return j.select(
        "ds", F.col("actual").cast("long").alias("actual"), E.to_units("raw").alias("prediction"),
        E.error_pct(E.to_units("raw"), F.col("actual")).alias("error_pct"), "model", "level", "series_id",
        F.lit("test").alias("kind"),
    )


def raw_metrics(best_raw: DataFrame, actual: DataFrame) -> DataFrame:
    """Per series and model MAE and MAPE on raw holdout predictions."""
    return E.forecast_metrics(best_raw.join(actual, [*KEYS, "ds"])).select(
        "model", "mae", "mape", "series_id", "level"
    )


def winners(test: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Winning preset per series by mean absolute percentage error over the first holdout weeks."""
    errors = test.select(*KEYS, "model", "ds", "error_pct")
    return E.best_model(errors, PRESETS, settings.score_weeks)


def future_forecast(
    prepared: DataFrame,
    win: DataFrame,
    trials: DataFrame,
    candidates: Sequence[Candidate],
    settings: ForecastSettings,
) -> tuple[DataFrame, list[Candidate], DataFrame]:
    """Refit each distinct winning configuration on all history; forecast the horizon.

    Returns (future rows, refitted candidates, scaler per series).
    """
    spark = prepared.sparkSession
    chosen = win.join(trials.where("best").select(*KEYS, "model", "trial"), [*KEYS, "model"])
    configs = {
        (r["level"], r["model"], r["trial"]) for r in chosen.select("level", "model", "trial").distinct().collect()
    }
    rows = described(prepared, F.lit(True))
    scaler = rows.groupBy(*KEYS).agg(F.first("scale_sd").alias("scale_sd"))
    if not configs:
        return spark.createDataFrame([], PREDICTION_SCHEMA), [], scaler
    matrix = cut_lineage(direct_matrix(rows, settings.horizon, F.lit(True)))
    ahead = forecast_rows(rows, project_exog(rows, steps=settings.horizon))
    by_key = {(c.level, c.preset, c.trial): c for c in candidates}
    refits = fit_many(matrix, [(lv, p, t, by_key[(lv, p, t)].params) for lv, p, t in sorted(configs)], settings.seed)
    raw = predict(cut_lineage(ahead), refits, cut_lineage(chosen))
    future = raw.select(
        "ds", F.lit(None).cast("long").alias("actual"), E.to_units("raw").alias("prediction"),
        F.lit(None).cast("double").alias("error_pct"), "model", "level", "series_id", F.lit("future").alias("kind"),
    )
    return future, refits, scaler
