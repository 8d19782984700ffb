"""The weekly panel: own sales, prices, store-level measures, week-level
context and the tracked rivals' measures, aligned on one set of keys.

Every input is first brought to one row per key, then combined:

- Tables that share a key set (sales and prices per product and week; the
  four store-level measures per store and week; rival audits per brand,
  store and week) are stacked with unionByName and grouped once, instead
  of a chain of full outer joins: one shuffle per key set. Grouping treats
  null key parts as equal, which is the null-matching join the panel needs.
- Rows are dealt to partitions by week and store. Tables on coarser keys are
  stacked onto them and spread over their keys by windows, so a store-week
  measure repeats on each product row of that store and week, and a
  store-week without product rows still gives a row. Joins where null
  matches null would shuffle the panel again for each table.
- Week-level context (exchange rate, campaign) has one row per calendar
  week, a size bounded by the calendar rather than by the data, and is
  broadcast; weeks without any panel row are appended with an anti join
  on the panel's distinct weeks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.config import TRACKED_RIVALS
from weekcast.functions.dates import week_floor

STORE_KEYS = ("chain", "store_name", "store_id")
PRODUCT_KEYS = ("family", "subfamily", "product_model")
# Rows are dealt to partitions by these, so that steps grouping by them and more keys shuffle nothing again.
STORE_WEEK = ("week", *STORE_KEYS)
RIVAL_MEASURES = ("units", "price", "furniture_count", "branding_count", "display_count")


def null_safe_full_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on keys where null matches null; keys are coalesced."""
    l, r = left.alias("l"), right.alias("r")
    cond = reduce(lambda a, b: a & b, [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys])
    others_l = [c for c in left.columns if c not in keys]
    others_r = [c for c in right.columns if c not in keys]
    return l.join(r, cond, "full").select(
        *[F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in keys],
        *[F.col(f"l.{c}") for c in others_l],
        *[F.col(f"r.{c}") for c in others_r],
    )


def spread(rows: DataFrame, coarse: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join of rows with a table of one row per key, where null matches null.

    Both are stacked and the coarse measures spread over each key by a window.
    Unlike a join, this leaves rows that are dealt by some of the keys where they are.
    """
    measures = [c for c in coarse.columns if c not in keys]
    both = rows.withColumn("_fine", F.lit(True)).unionByName(
        coarse.select(*keys, F.struct(*measures).alias("_coarse"), F.lit(False).alias("_fine")), allowMissingColumns=True
    )
    group = Window.partitionBy(*keys)
    found = {"_coarse": F.first("_coarse", ignorenulls=True).over(group), "_any": F.max("_fine").over(group)}
    # A coarse row stays only where it meets no other.
    kept = both.withColumns(found).where(F.col("_fine") | ~F.col("_any"))
    return kept.select(*rows.columns, *[F.col(f"_coarse.{c}").alias(c) for c in measures])


def stack_measures(parts: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine tables that each have one row per key into one row per key.

    Equivalent to a chain of null-safe full outer joins on the same keys,
    computed as one union and one grouped aggregation.
    """
    measures: list[str] = []
    for p in parts:
        measures += [c for c in p.columns if c not in keys and c not in measures]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.groupBy(*keys).agg(*[F.max(m).alias(m) for m in measures])


def attach_week_context(panel: DataFrame, week_table: DataFrame, week: str = "week") -> DataFrame:
    """Full outer attach of a one-row-per-week table to a panel that is cheap to read twice.

    The week table is broadcast to the panel; its weeks that no panel row
    has are appended with null panel columns.
    """
    matched = panel.join(F.broadcast(week_table), on=week, how="left")
    missing = week_table.join(panel.select(week).distinct(), on=week, how="left_anti")
    return matched.unionByName(missing, allowMissingColumns=True)


def weekly_own_sales(conformed_sales: DataFrame) -> DataFrame:
    """Own sales per Monday week (on or before the day) and product key:
    total units and the mean of the daily mean prices."""
    dealt = conformed_sales.withColumn("week", week_floor("date")).repartition(*STORE_WEEK)
    return dealt.groupBy(*STORE_WEEK, *PRODUCT_KEYS).agg(
        F.sum("units").alias("units"),
        F.avg("avg_b2b_price").alias("avg_b2b_price"),
    )


def rival_panel(
    rival_sales: DataFrame,
    furniture: DataFrame,
    branding: DataFrame,
    shelf: DataFrame,
    rivals: Sequence[str] = TRACKED_RIVALS,
    null_text: str = "NULL",
) -> DataFrame:
    """Tracked rivals' sales and store audits, one column per brand and measure.

    rival_sales is the conformed rival sales extract (daily or weekly rows
    with brand, store and product keys); furniture, branding and shelf are
    the weekly rival audit tables (week, brand, store keys, one measure).
    Audits are store-level: they repeat on each product row of the brand
    and store in that week, and an audit without sales gives a row whose
    family and subfamily are null_text. Per (week, store, family,
    subfamily) and brand each measure is averaged, then spread into
    BRAND_measure columns for every tracked brand.
    """
    dealt = rival_sales.withColumn("week", week_floor("date")).repartition(*STORE_WEEK)
    sales = dealt.groupBy(*STORE_WEEK, "brand", "family", "subfamily").agg(
        F.avg("units").alias("units"), F.avg("avg_price").alias("price")
    )
    audits = stack_measures([furniture, branding, shelf], [*STORE_WEEK, "brand"]).repartition(*STORE_WEEK)
    joined = spread(sales, audits, [*STORE_WEEK, "brand"])
    rows = joined.select(
        *STORE_WEEK,
        F.coalesce("family", F.lit(null_text)).alias("family"),
        F.coalesce("subfamily", F.lit(null_text)).alias("subfamily"),
        "brand", *RIVAL_MEASURES,
    ).dropna(subset=list(STORE_WEEK))
    aggs: list[Column] = [F.avg(m).cast("double").alias(m) for m in RIVAL_MEASURES]
    return rows.groupBy(*STORE_WEEK, "family", "subfamily").pivot("brand", list(rivals)).agg(*aggs)


def panel_rows(
    sales: DataFrame,
    prices: DataFrame,
    staffing: DataFrame,
    furniture: DataFrame,
    branding: DataFrame,
    shelf: DataFrame,
    rivals: DataFrame,
) -> DataFrame:
    """The wide weekly own-brand panel, still without what holds for a whole week.

    sales are weekly own sales (weekly_own_sales), prices the weekly shelf
    prices, staffing / furniture / branding / shelf the weekly store
    measures, rivals the rival_panel. Store measures repeat on each product
    row of the store and week, and rival measures on each own model of the
    store, family and subfamily.
    """
    product = stack_measures([sales, prices.repartition(*STORE_WEEK)], [*STORE_WEEK, *PRODUCT_KEYS])
    store = stack_measures([staffing, furniture, branding, shelf], STORE_WEEK).repartition(*STORE_WEEK)
    return spread(spread(product, store, STORE_WEEK), rivals, [*STORE_WEEK, "family", "subfamily"])


def family_panel(
    product: Sequence[DataFrame],
    store: Sequence[DataFrame],
    rival_sales: DataFrame,
    rival_audits: Sequence[DataFrame],
    week_table: DataFrame,
    rivals: Sequence[str] = TRACKED_RIVALS,
) -> DataFrame:
    """One row per week and family: units and counts summed, prices averaged, with the week's rate and campaign.

    Every measure is added up at the grain it is recorded at before anything
    is joined. Store measures (staff, furniture, displays) belong to no
    family: each family's row carries their total over all stores in the week.
    """
    keys = ["week", "family"]
    sold = rival_sales.withColumn("week", week_floor("date")).dropna(subset=keys)
    sold = sold.groupBy(*keys).pivot("brand", list(rivals)).agg(F.sum("units").alias("units"), F.avg("avg_price").alias("price"))
    seen = []
    for audit in rival_audits:
        (measure,) = [c for c in audit.columns if c in RIVAL_MEASURES]
        totals = audit.groupBy("week").pivot("brand", list(rivals)).agg(F.sum(measure))
        seen.append(totals.withColumnsRenamed({b: f"{b}_{measure}" for b in rivals}))
    by_family = stack_measures([*[rollup_by_role(t, keys, measure_roles(t.columns), []) for t in product], sold], keys)
    by_week = stack_measures([*[rollup_by_role(t, ["week"], measure_roles(t.columns), []) for t in store], *seen], ["week"])
    # Both tables below have one row per calendar week.
    return by_family.join(F.broadcast(by_week), "week", "left").join(F.broadcast(week_table), "week", "left")


def measure_roles(columns: Sequence[str]) -> dict[str, str]:
    """Aggregation role of each panel measure by its name: counts and units
    are summed, prices and rates averaged, the campaign taken as is."""
    roles: dict[str, str] = {}
    for c in columns:
        if c == "units" or c.endswith("_units") or c.endswith("_count"):
            roles[c] = "sum"
        elif c.startswith("avg_") or c.endswith("_price") or c == "fx_rate":
            roles[c] = "mean"
        elif c == "campaign":
            roles[c] = "first"
    return roles


def rollup_by_role(
    panel: DataFrame, keys: Sequence[str], roles: dict[str, str], order: Sequence[str]
) -> DataFrame:
    """Per key group: sum, mean or first value of each measure by its role.

    A sum over only nulls stays null. 'first' is the value of the group's
    first row in the given order, null or not (ties broken by the value).
    Rows with a null key part are dropped; measures without a role too.
    """
    aggs: list[Column] = []
    for c, role in roles.items():
        if role == "sum":
            aggs.append(F.sum(c).alias(c))
        elif role == "mean":
            aggs.append(F.avg(c).alias(c))
        elif role == "first":
            aggs.append(F.min_by(F.col(c), F.struct(*[F.col(o) for o in order], F.col(c))).alias(c))
        else:
            raise ValueError(f"unknown role {role} for {c}")
    return panel.dropna(subset=list(keys)).groupBy(*keys).agg(*aggs)
