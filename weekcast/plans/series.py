"""Jobs that build and prepare the weekly series the forecaster consumes.

Chain: scope filter -> roll-up per level -> grid completion -> eligibility
-> spline gap fill -> integer target -> leading-zero trim -> peak flags,
campaign flag, carried-forward FX and holdout split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.config import ForecastSettings
from weekcast.operators import conform as C
from weekcast.operators import extracts as X
from weekcast.operators import rollup as R
from weekcast.operators import series as S
from weekcast.operators.breaks import demand_segments
from weekcast.operators.spline import cubic_gap_fill as _spline_fill
from weekcast.operators.sporadic import sporadic_demand as _sporadic
from weekcast.session import cut_lineage
from weekcast.sources.feeds import Feeds
from weekcast.sources.sinks import output_root, write_table

_FS = ForecastSettings()


def scoped_sales(feeds: Feeds, settings: ForecastSettings = _FS, daily: bool = False) -> DataFrame:
    """Conformed own sales in forecasting scope, with Monday weeks and absolute units.

    One row per sales row, or with `daily` one per day and product of a store.
    Units add up to the same either way, so jobs that total them need no daily rows.
    """
    # A week is never later than its days, so older files and rows needn't be read.
    recent = feeds.sell_out.where(F.col("fecha") >= F.lit(settings.start))
    sales = C.conform_sales(X.own_sales_extract(recent) if daily else X.own_sales_rows(recent))
    return R.scope_filter(sales, settings.start, settings.excluded_chains)


def week_context(feeds: Feeds) -> tuple[DataFrame, DataFrame]:
    """(weekly FX, one campaign per week) tables, each one row per calendar week."""
    fx = X.weekly_fx(feeds.fx_daily)
    campaigns = C.campaign_of_week(C.campaign_backcast(X.campaign_starts(feeds.campaign_calendar)))
    return fx, campaigns


def rollup_levels(feeds: Feeds, levels: tuple[str, ...], settings: ForecastSettings = _FS) -> DataFrame:
    """Hierarchy roll-up of the scoped sales for the given levels, checkpointed for reuse."""
    fx, campaigns = week_context(feeds)
    rolled = R.hierarchy_rollup(scoped_sales(feeds, settings), fx, campaigns, {lv: R.LEVELS[lv] for lv in levels})
    # One row per level, series and week: later steps read it several times.
    return cut_lineage(rolled)


def scope_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Own sales rows in forecasting scope: from the start date, outside excluded chains and the catch-
    all family.
    """
    return scoped_sales(Feeds(spark, base_dir), daily=True)


def hierarchy_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly own units, exchange rate and campaign per family (level F)."""
    return rollup_levels(Feeds(spark, base_dir), ("F",))


def all_levels_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hierarchy roll-up for all seven levels in one pass."""
    return rollup_levels(Feeds(spark, base_dir), tuple(R.LEVELS))


def complete_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every family series on every observed week, with null measures where it had no row."""
    return cut_lineage(R.complete_grid(hierarchy_rollup(spark, base_dir)))


def series_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accept or reject each completed family series by its share of gaps and zeros and presence at the
    latest week.
    """
    return R.series_eligibility(complete_grid(spark, base_dir))


def cubic_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interior gaps of each family series filled from a not-a-knot cubic spline through its known points."""
    return _spline_fill(complete_grid(spark, base_dir)).select("level", "series_id", "ds", "units_filled")


def clean_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer weekly target per series: spline-filled, remaining gaps zero, absolute, rounded half to
    even.
    """
    return S.clean_target(cubic_gap_fill(spark, base_dir)).select("level", "series_id", "ds", "y")


def trim_leading_zeros(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series from its first positive target on."""
    return S.trim_leading_zeros(clean_target(spark, base_dir))


def rolling_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks more than two sample standard deviations from the mean of the last 12 weeks."""
    t = trim_leading_zeros(spark, base_dir)
    return t.select("level", "series_id", "ds", S.rolling_peak_flag().alias("is_peak"))


def seasonal_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks deviating from the same season a year of 12 weeks earlier by more than 1.5 standard
    deviations.
    """
    t = trim_leading_zeros(spark, base_dir)
    return t.select("level", "series_id", "ds", S.seasonal_peak_flag().alias("seasonal_peak"))


def derivative_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks whose absolute week-on-week change is unusually large for the whole series."""
    t = S.add_peak_flags(trim_leading_zeros(spark, base_dir))
    return t.select("level", "series_id", "ds", "derivative_peak")


def local_maxima(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interior local maxima of each series, the tallest kept within 12 rows."""
    t = S.local_maxima(trim_leading_zeros(spark, base_dir))
    return t.select("level", "series_id", "ds", "is_local_max")


def prepare_from_grid(
    grid: DataFrame, settings: ForecastSettings = _FS
) -> tuple[DataFrame, DataFrame]:
    """(prepared series, eligibility table) from completed grid rows.

    With settings.holdout_safe, nothing of the last `horizon` weeks reaches
    the training rows: their gaps are filled from a spline through training
    points only and the derivative-peak statistics skip the holdout; the
    holdout rows keep the target filled from the whole series, which is
    what the forecasts are scored against.
    """
    elig = R.series_eligibility(grid)
    accepted = grid.join(elig.where("accepted").select("level", "series_id"), ["level", "series_id"], "left_semi")
    filled = _spline_fill(accepted)
    if settings.holdout_safe:
        holdout = S.holdout_split(settings.horizon) == "test"
        marked = accepted.withColumn("_test", holdout)
        train_only = _spline_fill(
            marked.withColumn("units", F.when(~F.col("_test"), F.col("units"))), out="_train_filled"
        ).select("level", "series_id", "ds", "_test", "_train_filled")
        filled = filled.join(train_only, ["level", "series_id", "ds"]).withColumn(
            "units_filled", F.when(F.col("_test"), F.col("units_filled")).otherwise(F.col("_train_filled"))
        ).drop("_test", "_train_filled")
    trimmed = S.trim_leading_zeros(S.clean_target(filled))
    prepared = S.finish_series(trimmed, settings.horizon, settings.season_length, holdout_safe=settings.holdout_safe)
    return prepared, elig


def prepare_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast-ready family series.

    The eligibility of every series (accepted or not, with the reason of a
    rejection) is written as the table series_eligibility under the output
    root, so the rejected series and why are kept next to the prepared ones.
    """
    grid = complete_grid(spark, base_dir)
    prepared, elig = prepare_from_grid(grid)
    write_table(elig, f"{output_root(spark)}/series_eligibility")
    return prepared


def weekly_reindex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every Monday between each chain-family series' first and last week, inserted weeks copying the
    next existing one.
    """
    return R.weekly_reindex(rollup_levels(Feeds(spark, base_dir), ("CF",)))


def demand_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stretches of weeks over which demand kept one level, for the prepared series of all seven levels."""
    grid = cut_lineage(R.complete_grid(all_levels_rollup(spark, base_dir)))
    return demand_segments(prepare_from_grid(grid)[0])


def sporadic_demand(spark: SparkSession, base_dir: str, weight: float = 0.1) -> DataFrame:
    """Weekly demand to expect of each store's product groups that the weekly forecast rejects, and why it does."""
    keys = R.LEVELS["PFS"]
    sales = scoped_sales(Feeds(spark, base_dir)).groupBy(*keys, F.col("week").alias("ds"))
    # Unlike a series name, JSON tells a missing key from any text.
    name = F.to_json(F.struct(*keys), {"ignoreNullFields": "false"})
    weekly = cut_lineage(sales.agg(F.coalesce(F.sum("units"), F.lit(0.0)).alias("units")).withColumn("series_id", name))
    rolled = weekly.select(F.lit("PFS").alias("level"), "series_id", "ds", "units", *[F.lit(None).alias(c) for c in ("fx_rate", "campaign")])
    rejected = R.series_eligibility(R.complete_grid(rolled)).where("not accepted").select("series_id", "reason")
    demand = _sporadic(weekly, ["series_id", *keys], weight)
    return demand.join(rejected, "series_id").select(
        *keys, "reason", "sale_weeks", "last_sale", "size", "interval", "units_per_week"
    )
