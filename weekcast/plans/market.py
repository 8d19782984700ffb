"""Questions to past sales: what campaigns, prices and shelf space did for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.config import OWN_BRAND_SPELLINGS, TRACKED_RIVALS, Bounds
from weekcast.functions.dates import week_floor
from weekcast.operators import conform as C
from weekcast.operators import extracts as X
from weekcast.operators.price_response import price_elasticity
from weekcast.operators.rollup import ALL_LEVELS_ROLLUP_SQL
from weekcast.plans import series as SP
from weekcast.session import cut_lineage
from weekcast.sources.feeds import Feeds

_B = Bounds()
OWN_BRAND = OWN_BRAND_SPELLINGS[0]
NO_CAMPAIGN = "Regular"


def brand_shares(units: DataFrame, displays: DataFrame) -> DataFrame:
    """Shares of each brand in a store's units and displays per month, and the first over the second (index).

    Both inputs have one row per month, store_id and brand. A share is null
    without a value of the brand's own or where all brands together have 0.
    """
    keys = ("month", "store_id", "brand")
    # A store has one row per brand and month, so these windows stay tiny.
    store = Window.partitionBy("month", "store_id")

    def share(c: str):
        return F.col(c) / F.nullif(F.sum(c).over(store), F.lit(0.0))

    both = units.unionByName(displays, allowMissingColumns=True).groupBy(*keys).agg(
        F.max("units").alias("units"), F.max("display_count").alias("display_count")
    )
    shares = both.withColumns({"unit_share": share("units"), "display_share": share("display_count")})
    return shares.withColumn("index", F.col("unit_share") / F.nullif(F.col("display_share"), F.lit(0.0)))


def shelf_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each brand's share of a store's shelf beside its share of the store's sales, month by month.

    An index over 1 says that the brand sells more than its shelf space would
    suggest. The own brand and the tracked rivals count as the whole market.
    """
    f = Feeds(spark, base_dir)
    own = F.col("marca").isin(*OWN_BRAND_SPELLINGS)
    in_time = (F.col("semana_dia") >= F.lit(_B.date_from)) & (F.col("semana_dia") < F.lit(_B.date_until))
    units = (
        f.market_sell_out.where(in_time & F.col("codtienda").isNotNull() & (own | F.col("marca").isin(*TRACKED_RIVALS)))
        .groupBy(
            F.trunc("semana_dia", "month").alias("month"), F.col("codtienda").alias("store_id"),
            F.when(own, OWN_BRAND).otherwise(F.col("marca")).alias("brand"),
        )
        .agg(F.sum(F.abs("unidades")).alias("units"))
    )
    audits = (f.shelf_audit, f.gaming_shelf_audit, f.display_audit)
    own_shelf = X.own_shelf_extract(*audits).withColumn("brand", F.lit(OWN_BRAND))
    rival_shelf = X.rival_shelf_extract(*audits).where(F.col("brand").isin(*TRACKED_RIVALS) & (F.col("date") >= F.lit(_B.date_from)))
    daily = (
        own_shelf.unionByName(rival_shelf).where("store_id is not null")
        .groupBy("date", "store_id", "brand").agg(F.sum(X.null_safe_total(X.SHELF_COLUMNS)).alias("shown"))
    )
    displays = daily.groupBy(F.trunc("date", "month").alias("month"), "store_id", "brand").agg(F.avg("shown").alias("display_count"))
    return brand_shares(units, displays)


def uplift(rolled: DataFrame, campaigns: DataFrame, nearest: int = 4) -> DataFrame:
    """Units of each series in campaign weeks against its nearest weeks without a campaign, before and after.

    rolled has level, series_id, ds and units; campaigns has distinct rows of
    week and campaign.
    """
    # One row per campaign week, so both copies are bounded by the calendar.
    marked = rolled.join(F.broadcast(campaigns.select(F.col("week").alias("ds")).distinct().withColumn("_special", F.lit(True))), "ds", "left")
    marked = marked.withColumn("_special", F.coalesce("_special", F.lit(False)))
    alike = Window.partitionBy("level", "series_id", "_special").orderBy("ds")
    every = Window.partitionBy("level", "series_id").orderBy("ds")

    def ordinary(first: int, last: int):
        near = alike.rowsBetween(first, last)
        return F.when(~F.col("_special"), F.struct(F.sum("units").over(near).alias("units"), F.count("units").over(near).alias("n")))

    sides = marked.withColumns({"_back": ordinary(1 - nearest, 0), "_ahead": ordinary(0, nearest - 1)}).withColumns(
        {
            "_back": F.last("_back", ignorenulls=True).over(every.rowsBetween(Window.unboundedPreceding, 0)),
            "_ahead": F.first("_ahead", ignorenulls=True).over(every.rowsBetween(0, Window.unboundedFollowing)),
        }
    )

    def both(part: str):
        return F.coalesce(f"_back.{part}", F.lit(0)) + F.coalesce(f"_ahead.{part}", F.lit(0))

    baseline = both("units") / F.nullif(both("n"), F.lit(0))
    gain = F.col("units") - F.col("baseline")
    return (
        sides.where("_special")
        .select("level", "series_id", F.col("ds").alias("week"), "units", baseline.alias("baseline"))
        .join(F.broadcast(campaigns), "week")
        .select(
            "level", "series_id", "week", "campaign", "units", "baseline", gain.alias("uplift"),
            (100 * gain / F.nullif(F.col("baseline"), F.lit(0.0))).alias("uplift_pct"),
        )
    )


def campaign_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more each family, and each chain's family, sold in past campaigns than in the ordinary weeks around them.

    Only campaigns of the calendar count, not the copies assumed for earlier years.
    """
    f = Feeds(spark, base_dir)
    held = C.campaign_backcast(X.campaign_starts(f.campaign_calendar), 0)
    campaigns = held.where(F.col("campaign") != NO_CAMPAIGN).select("week", "campaign").distinct()
    return uplift(SP.rollup_levels(f, ("F", "CF")).select("level", "series_id", "ds", "units"), campaigns)


def price_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """By how many percent own sales change when the price changes by one percent, per family and subfamily."""
    keys = ["family", "subfamily", "store_id", "product_model"]
    weekly = (
        C.conform_sales(X.own_sales_extract(Feeds(spark, base_dir).sell_out))
        .dropna(subset=keys)
        .groupBy(*keys, week_floor("date").alias("week"))
        .agg(F.sum("units").alias("units"), F.avg("avg_b2b_price").alias("price"))
        .where("units > 0 and price > 0")
    )
    return price_elasticity(cut_lineage(weekly), keys[:2], keys[2:])


_BRANDS = ", ".join(f"'{b}'" for b in (*OWN_BRAND_SPELLINGS, *TRACKED_RIVALS))

SHELF_SHARE_SQL = f"""
WITH u AS (
  SELECT CAST(date_trunc('month', semana_dia) AS DATE) AS month, codtienda AS store_id,
         CASE marca WHEN 'Norvik' THEN 'NORVIK' ELSE marca END AS brand, SUM(ABS(unidades)) AS units
  FROM market_sell_out
  WHERE marca IN ({_BRANDS}) AND codtienda IS NOT NULL AND semana_dia BETWEEN DATE '2019-01-07' AND DATE '2024-08-04'
  GROUP BY ALL),
e AS (
  SELECT date, 'NORVIK' AS brand, store_id, gaming + tablets + notebooks + desktops AS n FROM ({X.OWN_SHELF_EXTRACT_SQL}) o
  UNION ALL
  SELECT date, brand, store_id, gaming + tablets + notebooks + desktops FROM ({X.RIVAL_SHELF_EXTRACT_SQL}) r
  WHERE brand IN ({_BRANDS}) AND date >= DATE '2019-01-07'),
days AS (SELECT date, brand, store_id, SUM(n) AS n FROM e WHERE store_id IS NOT NULL GROUP BY ALL),
d AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, store_id, brand, AVG(n) AS display_count FROM days GROUP BY ALL),
b AS (SELECT month, store_id, brand, units, display_count FROM u FULL JOIN d USING (month, store_id, brand)),
t AS (SELECT month, store_id, SUM(units) AS units, SUM(display_count) AS displays FROM b GROUP BY ALL),
s AS (SELECT b.*, b.units / NULLIF(t.units, 0) AS unit_share, b.display_count / NULLIF(t.displays, 0) AS display_share
      FROM b JOIN t USING (month, store_id))
SELECT *, unit_share / NULLIF(display_share, 0) AS index FROM s
"""

CAMPAIGN_UPLIFT_SQL = f"""
WITH r AS (SELECT level, series_id, ds, units FROM ({ALL_LEVELS_ROLLUP_SQL}) a WHERE level IN ('F', 'CF')),
c AS (SELECT DISTINCT week, campaign FROM ({C.CAMPAIGN_BACKCAST_SQL}) b WHERE years_back = 0 AND campaign <> 'Regular'),
ordinary AS (SELECT * FROM r WHERE ds NOT IN (SELECT week FROM c)),
special AS (SELECT * FROM r WHERE ds IN (SELECT week FROM c)),
near AS (
  SELECT s.level, s.series_id, s.ds, o.units,
         row_number() OVER (PARTITION BY s.level, s.series_id, s.ds, o.ds < s.ds ORDER BY abs(o.ds - s.ds)) AS n
  FROM special s JOIN ordinary o ON o.level = s.level AND o.series_id = s.series_id),
base AS (SELECT level, series_id, ds, AVG(units) AS baseline FROM near WHERE n <= 4 GROUP BY ALL)
SELECT s.level, s.series_id, s.ds AS week, c.campaign, s.units, baseline, s.units - baseline AS uplift,
       100 * (s.units - baseline) / NULLIF(baseline, 0) AS uplift_pct
FROM special s JOIN c ON c.week = s.ds LEFT JOIN base b ON b.level = s.level AND b.series_id = s.series_id AND b.ds = s.ds
"""
