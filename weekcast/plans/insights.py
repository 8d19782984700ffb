"""Offline analysis jobs: seasonal decomposition and demand-driver correlation.

Each job rolls own sales up to weekly series under a chosen key, then
decomposes them (period 12 weeks) or ranks their drivers by Spearman
correlation, and writes the result table under the session's output root.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.config import TRACKED_RIVALS, Bounds
from weekcast.functions.dates import week_ceil, week_floor, week_next
from weekcast.functions.recode import CAMPAIGN_ORDINAL, FAMILY_MAP, SUBFAMILY_MAP, recode, repair_placeholder
from weekcast.operators import conform as C
from weekcast.operators import extracts as X
from weekcast.operators.correlation import spearman_drivers
from weekcast.operators.decompose import gate_fill_decompose
from weekcast.operators.panel import stack_measures
from weekcast.session import cut_lineage
from weekcast.sources.feeds import Feeds
from weekcast.sources.sinks import output_root, publish

_B = Bounds()
DRIVERS = ("units", "price", "fx_rate", "campaign")


def _key_columns(kind: str) -> dict[str, Column]:
    family = recode("categoria1", FAMILY_MAP)
    if kind == "family":
        return {"family": family}
    if kind == "subfamily":
        return {"subfamily": recode(repair_placeholder("cluster_pdv", "categoria1"), SUBFAMILY_MAP)}
    if kind == "chain_family":
        return {"chain": F.col("cadena"), "family": family}
    raise ValueError(f"unknown series key {kind}")


def weekly_units(sell_out: DataFrame, kind: str, since: dt.date) -> DataFrame:
    """(series_id, ds, y, price) per key and week; rows with a null key part dropped."""
    keys = _key_columns(kind)
    rows = sell_out.where(F.col("fecha") >= F.lit(since)).select(
        week_floor("fecha").alias("ds"), *[c.alias(k) for k, c in keys.items()], "vtas_unidades", "precio"
    )
    rows = rows.dropna(subset=list(keys))
    rolled = rows.groupBy("ds", *keys).agg(
        F.sum(F.abs("vtas_unidades")).alias("y"), F.avg(F.abs("precio")).alias("price")
    )
    return rolled.select(F.concat_ws("_", *keys).alias("series_id"), "ds", "y", "price")


def decomposition(sell_out: DataFrame, kind: str, since: dt.date = _B.date_from, period: int = 12) -> DataFrame:
    """Gate, fill and decompose the weekly series of one key kind.

    Family and subfamily series are completed to every week seen in any
    series: the distinct weeks (one row per calendar week, so their size is
    bounded by the calendar) are broadcast to the distinct series.
    Chain-family series keep only the weeks they have and are gated against
    the table's distinct week count.
    """
    weekly = cut_lineage(weekly_units(sell_out, kind, since).select("series_id", "ds", "y"))
    if kind == "chain_family":
        n_weeks = weekly.select(F.count_distinct("ds")).scalar()
        return gate_fill_decompose(weekly, ["series_id"], 0.10, n_weeks, period)
    keyed = weekly.withColumn("_kind", F.lit(kind))
    weeks = keyed.select("_kind", "ds").distinct()
    grid = keyed.select("_kind", "series_id").distinct().join(F.broadcast(weeks), "_kind").drop("_kind")
    completed = grid.join(weekly, ["series_id", "ds"], "left")
    return gate_fill_decompose(completed, ["series_id"], 0.10, None, period)


def campaign_ordinal_by_week(campaign_calendar: DataFrame) -> DataFrame:
    """Smallest campaign ordinal per Monday following a campaign start."""
    return (
        campaign_calendar.select(week_next("start_date").alias("ds"), recode("campana", CAMPAIGN_ORDINAL).alias("o"))
        .groupBy("ds")
        .agg(F.min("o").alias("campaign"))
    )


def driver_correlation(feeds: Feeds, kind: str, since: dt.date) -> DataFrame:
    """Spearman correlation of units, price, FX and campaign with weekly units."""
    weekly = weekly_units(feeds.sell_out, kind, since).withColumnRenamed("y", "units")
    fx = X.weekly_fx(feeds.fx_daily).withColumnRenamed("week", "ds")
    camp = campaign_ordinal_by_week(feeds.campaign_calendar)
    # Both week tables have one row per calendar week: broadcast is size-bounded.
    joined = weekly.join(F.broadcast(fx), "ds", "left").join(F.broadcast(camp), "ds", "left")
    return spearman_drivers(joined, "units", DRIVERS, ["series_id"]).drop("pairs")


def panel_driver_weeks(feeds: Feeds, since: dt.date, rivals: Sequence[str] = TRACKED_RIVALS) -> DataFrame:
    """One row per family and week of own sales with every measure that may drive its units.

    Prices and rival sales belong to the family. Staff, furniture, branding
    and displays are totals over all store codes of the week, and so the same
    for every family. Means are rounded, so that equal ones rank as ties.
    """
    keys = ["series_id", "ds"]
    own = weekly_units(feeds.sell_out, "family", since).select(*keys, F.col("y").alias("units"), F.round("price", 6).alias("price"))
    survey = C.conform_prices(X.own_prices_extract(feeds.price_survey)).groupBy(
        F.col("family").alias("series_id"), F.col("week").alias("ds")
    ).agg(F.round(F.avg("avg_price"), 6).alias("survey_price"))
    sold = (
        C.conform_rival_sales(X.rival_sales_extract(feeds.market_sell_out), rivals)
        .groupBy(F.col("family").alias("series_id"), week_floor("date").alias("ds"))
        .pivot("brand", list(rivals))
        .agg(F.sum("units").alias("units"), F.round(F.avg("avg_price"), 6).alias("price"))
    )
    shelves = (feeds.shelf_audit, feeds.gaming_shelf_audit, feeds.display_audit)
    own_audits = {
        "furniture_count": X.own_furniture_extract(feeds.furniture_audit),
        "branding_count": X.own_branding_extract(feeds.branding_audit),
        "display_count": C.with_display_count(X.own_shelf_extract(*shelves)),
    }
    rival_audits = {
        "furniture_count": X.rival_furniture_extract(feeds.furniture_audit),
        "branding_count": X.rival_branding_extract(feeds.branding_audit),
        "display_count": C.with_display_count(X.rival_shelf_extract(*shelves)),
    }
    weekly = [
        C.weekly_staffing(X.daily_staffing(feeds.staff_planning)).groupBy(F.col("week").alias("ds")).agg(F.sum("staff_count").alias("staff_count")),
        X.weekly_fx(feeds.fx_daily).select(F.col("week").alias("ds"), F.round("fx_rate", 6).alias("fx_rate")),
        campaign_ordinal_by_week(feeds.campaign_calendar),
    ]
    for measure, audit in own_audits.items():
        by_week = audit.where("store_id is not null").groupBy(week_ceil("date").alias("ds"))
        weekly.append(by_week.agg(F.sum(measure).alias(measure)))
    for measure, audit in rival_audits.items():
        by_week = audit.where("store_id is not null").groupBy(week_ceil("date").alias("ds")).pivot("brand", list(rivals))
        weekly.append(by_week.agg(F.sum(measure)).withColumnsRenamed({b: f"{b}_{measure}" for b in rivals}))
    context = stack_measures(weekly, ["ds"])
    # The context has one row per calendar week: broadcast is size-bounded.
    return own.join(survey, keys, "left").join(sold, keys, "left").join(F.broadcast(context), "ds", "left")


def _job(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return publish(df, f"{output_root(spark)}/{name}")


def family_decomposition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Additive and multiplicative seasonal decomposition of weekly own units per family; written and
    returned.
    """
    return _job(spark, decomposition(Feeds(spark, base_dir).sell_out, "family"), "family_decomposition")


def subfamily_decomposition(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seasonal decomposition per canonical subfamily; written and returned."""
    return _job(spark, decomposition(Feeds(spark, base_dir).sell_out, "subfamily"), "subfamily_decomposition")


def chain_family_decomposition(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seasonal decomposition per chain and family over the weeks each series has; written and
    returned.
    """
    return _job(spark, decomposition(Feeds(spark, base_dir).sell_out, "chain_family"), "chain_family_decomposition")


def family_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman correlation of units, price, FX and campaign with weekly units per family; written and
    returned.
    """
    return _job(spark, driver_correlation(Feeds(spark, base_dir), "family", _B.date_from), "family_correlation")


def panel_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman correlation of every panel measure with weekly units per family, and the weeks behind it;
    written and returned.
    """
    weeks = cut_lineage(panel_driver_weeks(Feeds(spark, base_dir), _B.date_from))
    measures = [c for c in weeks.columns if c not in ("series_id", "ds")]
    found = spearman_drivers(weeks, "units", measures, ["series_id"]).withColumnRenamed("pairs", "weeks")
    return _job(spark, found, "panel_drivers")


def subfamily_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demand-driver Spearman correlations per subfamily; written and returned."""
    return _job(spark, driver_correlation(Feeds(spark, base_dir), "subfamily", _B.date_from), "subfamily_correlation")


def chain_family_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demand-driver Spearman correlations per chain and family from 2019-07-08; written and returned."""
    df = driver_correlation(Feeds(spark, base_dir), "chain_family", dt.date(2019, 7, 8))
    return _job(spark, df, "chain_family_correlation")


def keys_of(kind: str) -> Sequence[str]:
    """Names of the key columns of a series kind."""
    return list(_key_columns(kind))


# Reference SQL (DuckDB) for the correlation jobs.
def _correlation_sql(kind: str, since: str) -> str:
    from weekcast.functions.recode import sql_recode, sql_repair_placeholder

    fam = sql_recode("categoria1", FAMILY_MAP)
    keys = {
        "family": {"family": fam},
        "subfamily": {"subfamily": sql_recode(sql_repair_placeholder("cluster_pdv", "categoria1"), SUBFAMILY_MAP)},
        "chain_family": {"chain": "cadena", "family": fam},
    }[kind]
    sel = ", ".join(f"{v} AS {k}" for k, v in keys.items())
    notnull = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    klist = ", ".join(keys)
    unpivot = "\nUNION ALL\n".join(
        f"SELECT series_id, '{v}' AS variable, CAST(units AS DOUBLE) AS t, CAST({v} AS DOUBLE) AS x FROM j" for v in DRIVERS
    )
    return f"""
WITH r AS (SELECT CAST(date_trunc('week', fecha) AS DATE) AS ds, {sel}, vtas_unidades, precio
           FROM sell_out WHERE fecha >= DATE '{since}'),
w AS (SELECT concat_ws('_', {klist}) AS series_id, ds, SUM(ABS(vtas_unidades)) AS units, AVG(ABS(precio)) AS price
      FROM r WHERE {notnull} GROUP BY ds, {klist}),
fx AS ({X.WEEKLY_FX_SQL}),
c AS (SELECT CAST(start_date + CAST(8 - isodow(start_date) AS INTEGER) AS DATE) AS ds,
             MIN({sql_recode('campana', CAMPAIGN_ORDINAL)}) AS campaign
      FROM campaign_calendar GROUP BY 1),
j AS (SELECT w.*, fx.fx_rate, c.campaign FROM w LEFT JOIN fx ON fx.week = w.ds LEFT JOIN c ON c.ds = w.ds),
u AS ({unpivot}),
p AS (SELECT * FROM u WHERE t IS NOT NULL AND x IS NOT NULL),
k AS (SELECT series_id, variable,
        rank() OVER (PARTITION BY series_id, variable ORDER BY x)
          + (COUNT(*) OVER (PARTITION BY series_id, variable, x) - 1) / 2.0 AS rx,
        rank() OVER (PARTITION BY series_id, variable ORDER BY t)
          + (COUNT(*) OVER (PARTITION BY series_id, variable, t) - 1) / 2.0 AS rt
      FROM p),
s AS (SELECT series_id, variable, covar_samp(rx, rt) / NULLIF(stddev_samp(rx) * stddev_samp(rt), 0) AS correlation
      FROM k GROUP BY series_id, variable)
SELECT d.series_id, d.variable, CAST(s.correlation AS DOUBLE) AS correlation
FROM (SELECT DISTINCT series_id, variable FROM u) d
LEFT JOIN s ON s.series_id = d.series_id AND s.variable = d.variable
"""


FAMILY_CORRELATION_SQL = _correlation_sql("family", "2019-01-07")
SUBFAMILY_CORRELATION_SQL = _correlation_sql("subfamily", "2019-01-07")
CHAIN_FAMILY_CORRELATION_SQL = _correlation_sql("chain_family", "2019-07-08")
