"""Feed conformers: bring each extract to canonical categories and Monday weeks.

The store dimension (distinct chain, store name and code of own sales) is
joined without a broadcast hint: its size grows with the number of stores,
not with sales, and adaptive execution converts the join to a broadcast at
run time only when the measured dimension is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.config import TRACKED_RIVALS, Bounds
from weekcast.functions.dates import mondays_of_month, week_ceil, week_floor, years_back
from weekcast.functions.recode import (
    BRAND_MAP,
    FAMILY_MAP,
    SUBFAMILY_MAP,
    recode,
    repair_placeholder,
    sql_recode,
    sql_repair_placeholder,
)
from weekcast.operators import extracts as _x

_B = Bounds()
STORE_KEYS = ("chain", "store_name", "store_id")


def conform_sales(own_sales: DataFrame) -> DataFrame:
    """Repair placeholder subfamilies by raw family, then recode family and subfamily."""
    return own_sales.withColumns(
        {
            "subfamily": recode(repair_placeholder("subfamily", "family"), SUBFAMILY_MAP),
            "family": recode("family", FAMILY_MAP),
        }
    )


def conform_prices(own_prices: DataFrame) -> DataFrame:
    """Weekly own shelf price: mean of daily means per canonical seven-part key."""
    keys = ["week", "chain", "store_name", "store_id", "family", "subfamily", "product_model"]
    return (
        own_prices.select(
            week_floor("date").alias("week"), "chain", "store_name", "store_id",
            recode("family", FAMILY_MAP).alias("family"),
            recode("subfamily", SUBFAMILY_MAP).alias("subfamily"),
            "product_model", "avg_price",
        )
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.avg("avg_price").alias("avg_price"))
    )


def attach_stores(df: DataFrame, master: DataFrame, how: str = "inner") -> DataFrame:
    """Attach (chain, store name) of the store dimension by store code.

    A code with several master pairs multiplies its rows. With how='inner'
    rows of unknown stores disappear, as they would after a left join and a
    null-chain filter.
    """
    m = master.where(F.col("store_id").isNotNull())
    if how == "inner":
        m = m.where(F.col("chain").isNotNull() & F.col("store_name").isNotNull())
    return df.join(m, on="store_id", how=how)


def weekly_staffing(staffing: DataFrame, bounds: Bounds = _B) -> DataFrame:
    """Monthly shift totals per store code repeated on each Monday of the month."""
    monthly = (
        staffing.where(F.col("store_id").isNotNull())
        .groupBy(F.trunc("date", "month").alias("month"), "store_id")
        .agg(F.sum("staff_count").cast("long").alias("staff_count"))
    )
    return monthly.select(
        F.explode(mondays_of_month("month")).alias("week"), "store_id", "staff_count"
    ).where(F.col("week") < F.lit(bounds.date_until))


def monthly_staffing_to_weeks(staffing: DataFrame, master: DataFrame, bounds: Bounds = _B) -> DataFrame:
    """The weekly staffing with the store dimension attached."""
    return attach_stores(weekly_staffing(staffing, bounds), master, how="left").select("week", *STORE_KEYS, "staff_count")


def weekly_store_sum(
    daily: DataFrame, master: DataFrame, measure: str, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Sum a daily store measure into Tuesday-to-Monday weeks per known store."""
    return (
        attach_stores(daily, master)
        .groupBy(week_ceil("date").alias("week"), *extra_keys, *STORE_KEYS)
        .agg(F.sum(measure).cast("long").alias(measure))
    )


def with_display_count(shelf: DataFrame) -> DataFrame:
    """Replace the four exhibition subtotals by their sum, display_count."""
    return shelf.select(
        "*", (F.col("gaming") + F.col("tablets") + F.col("notebooks") + F.col("desktops")).alias("display_count")
    ).drop("gaming", "tablets", "notebooks", "desktops")


def weekly_furniture(own_furniture: DataFrame, master: DataFrame) -> DataFrame:
    """Own furniture counts per known store and week ending on Monday."""
    return weekly_store_sum(own_furniture, master, "furniture_count")


def weekly_branding(own_branding: DataFrame, master: DataFrame) -> DataFrame:
    """Own branding counts per known store and week ending on Monday."""
    return weekly_store_sum(own_branding, master, "branding_count")


def weekly_shelf(own_shelf: DataFrame, master: DataFrame) -> DataFrame:
    """Own exhibition totals per known store and week ending on Monday."""
    return weekly_store_sum(with_display_count(own_shelf), master, "display_count")


def _tracked(df: DataFrame, rivals: Sequence[str]) -> DataFrame:
    return df.where(F.col("brand").isin(*rivals))


def weekly_rival_furniture(
    rival_furniture: DataFrame, master: DataFrame, rivals: Sequence[str] = TRACKED_RIVALS
) -> DataFrame:
    """Tracked rivals' furniture counts per known store and week ending on Monday."""
    return weekly_store_sum(_tracked(rival_furniture, rivals), master, "furniture_count", ["brand"])


def weekly_rival_branding(
    rival_branding: DataFrame, master: DataFrame, rivals: Sequence[str] = TRACKED_RIVALS
) -> DataFrame:
    """Tracked rivals' branding counts per known store and week ending on Monday."""
    return weekly_store_sum(_tracked(rival_branding, rivals), master, "branding_count", ["brand"])


def weekly_rival_shelf(
    rival_shelf: DataFrame, master: DataFrame, rivals: Sequence[str] = TRACKED_RIVALS
) -> DataFrame:
    """Tracked rivals' exhibition totals per known store and week ending on Monday."""
    return weekly_store_sum(with_display_count(_tracked(rival_shelf, rivals)), master, "display_count", ["brand"])


def campaign_backcast(campaign_starts: DataFrame, max_years: int = 5) -> DataFrame:
    """Each campaign start and its copies 1..max_years earlier, moved to the next Monday."""
    return (
        campaign_starts.select("start_date", "campaign", F.explode(F.sequence(F.lit(0), F.lit(max_years))).alias("k"))
        .select(
            F.next_day(years_back("start_date", F.col("k")), "MON").alias("week"),
            "campaign",
            F.col("k").cast("int").alias("years_back"),
        )
    )


def campaign_of_week(backcast: DataFrame) -> DataFrame:
    """One campaign per week: the smallest year shift, then the smallest name."""
    return backcast.groupBy("week").agg(
        F.min_by("campaign", F.struct("years_back", "campaign")).alias("campaign")
    )


def conform_rival_sales(rival_sales: DataFrame, rivals: Sequence[str] = TRACKED_RIVALS) -> DataFrame:
    """Recode brand, family and subfamily of rival sales; keep the tracked rivals."""
    brand_map = BRAND_MAP if tuple(rivals) == TRACKED_RIVALS else {b: b for b in rivals}
    return (
        rival_sales.withColumns(
            {
                "subfamily": recode(repair_placeholder("subfamily", "family"), SUBFAMILY_MAP),
                "family": recode("family", FAMILY_MAP),
                "brand": recode("brand", brand_map),
            }
        )
        .where(F.col("brand").isin(*rivals))
    )


def brand_pivot(
    rival_sales: DataFrame,
    rivals: Sequence[str] = TRACKED_RIVALS,
    null_text: str = "NULL",
) -> DataFrame:
    """Spread rival units and price into BRAND_units / BRAND_price columns.

    The pivot values are given explicitly, so Spark plans one aggregation
    without a preliminary distinct-values job and always emits every column.
    """
    keys = ["week", "chain", "store_name", "store_id", "family", "subfamily"]
    return (
        rival_sales.select(
            week_floor("date").alias("week"), "chain", "store_name", "store_id",
            F.coalesce("family", F.lit(null_text)).alias("family"),
            F.coalesce("subfamily", F.lit(null_text)).alias("subfamily"),
            "brand", "units", "avg_price",
        )
        .dropna(subset=["week", "chain", "store_name", "store_id"])
        .groupBy(*keys)
        .pivot("brand", list(rivals))
        .agg(F.avg("units").alias("units"), F.avg("avg_price").alias("price"))
    )


# Reference SQL (DuckDB) for the conformers, over the raw feeds as views.

SQL_WEEK_FLOOR = "CAST(date_trunc('week', {d}) AS DATE)"
SQL_WEEK_CEIL = "CAST({d} + CAST((8 - isodow({d})) % 7 AS INTEGER) AS DATE)"

CONFORM_SALES_SQL = f"""
WITH x AS ({_x.OWN_SALES_EXTRACT_SQL})
SELECT date, chain, store_name, store_id,
       {sql_recode('family', FAMILY_MAP)} AS family,
       {sql_recode(sql_repair_placeholder('subfamily', 'family'), SUBFAMILY_MAP)} AS subfamily,
       product_model, units, avg_b2b_price
FROM x
"""

CONFORM_PRICES_SQL = f"""
WITH x AS ({_x.OWN_PRICES_EXTRACT_SQL}),
r AS (
  SELECT {SQL_WEEK_FLOOR.format(d='date')} AS week, chain, store_name, store_id,
         {sql_recode('family', FAMILY_MAP)} AS family, {sql_recode('subfamily', SUBFAMILY_MAP)} AS subfamily,
         product_model, avg_price
  FROM x)
SELECT week, chain, store_name, store_id, family, subfamily, product_model, CAST(AVG(avg_price) AS DOUBLE) AS avg_price
FROM r
WHERE week IS NOT NULL AND chain IS NOT NULL AND store_name IS NOT NULL AND store_id IS NOT NULL
  AND family IS NOT NULL AND subfamily IS NOT NULL AND product_model IS NOT NULL
GROUP BY ALL
"""

MONTHLY_STAFFING_TO_WEEKS_SQL = f"""
WITH d AS ({_x.DAILY_STAFFING_SQL}),
m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, store_id, SUM(staff_count) AS staff_count
      FROM d WHERE store_id IS NOT NULL GROUP BY ALL),
w AS (SELECT CAST(unnest(generate_series(CAST({SQL_WEEK_CEIL.format(d='month')} AS TIMESTAMP),
                                         CAST(last_day(month) AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS week,
             store_id, staff_count FROM m),
sm AS ({_x.STORE_MASTER_SQL})
SELECT w.week, sm.chain, sm.store_name, w.store_id, CAST(w.staff_count AS BIGINT) AS staff_count
FROM w LEFT JOIN sm ON w.store_id = sm.store_id
WHERE w.week < DATE '2024-08-05'
"""


def _weekly_store_sql(extract_sql: str, measure: str, brand: bool, value: str, rival_filter: str = "") -> str:
    b = "brand, " if brand else ""
    xb = "x.brand, " if brand else ""
    return f"""
WITH x AS ({extract_sql}), sm AS ({_x.STORE_MASTER_SQL})
SELECT {SQL_WEEK_CEIL.format(d='x.date')} AS week, {xb}sm.chain, sm.store_name, sm.store_id,
       CAST(SUM({value}) AS BIGINT) AS {measure}
FROM x JOIN sm ON x.store_id = sm.store_id
WHERE sm.chain IS NOT NULL AND sm.store_name IS NOT NULL {rival_filter}
GROUP BY ALL
"""


_RIVAL_IN = "AND x.brand IN (" + ", ".join(f"'{b}'" for b in TRACKED_RIVALS) + ")"
_DISPLAY = "x.gaming + x.tablets + x.notebooks + x.desktops"
WEEKLY_FURNITURE_SQL = _weekly_store_sql(_x.OWN_FURNITURE_EXTRACT_SQL, "furniture_count", False, "x.furniture_count")
WEEKLY_BRANDING_SQL = _weekly_store_sql(_x.OWN_BRANDING_EXTRACT_SQL, "branding_count", False, "x.branding_count")
WEEKLY_SHELF_SQL = _weekly_store_sql(_x.OWN_SHELF_EXTRACT_SQL, "display_count", False, _DISPLAY)
WEEKLY_RIVAL_FURNITURE_SQL = _weekly_store_sql(
    _x.RIVAL_FURNITURE_EXTRACT_SQL, "furniture_count", True, "x.furniture_count", _RIVAL_IN
)
WEEKLY_RIVAL_BRANDING_SQL = _weekly_store_sql(
    _x.RIVAL_BRANDING_EXTRACT_SQL, "branding_count", True, "x.branding_count", _RIVAL_IN
)
WEEKLY_RIVAL_SHELF_SQL = _weekly_store_sql(_x.RIVAL_SHELF_EXTRACT_SQL, "display_count", True, _DISPLAY, _RIVAL_IN)

CAMPAIGN_BACKCAST_SQL = f"""
WITH c AS ({_x.CAMPAIGN_STARTS_SQL}), k AS (SELECT unnest(range(0, 6)) AS k),
s AS (SELECT CAST(c.start_date - to_years(CAST(k.k AS INTEGER)) AS DATE) AS d, c.campaign, k.k FROM c CROSS JOIN k)
SELECT CAST(d + CAST(8 - isodow(d) AS INTEGER) AS DATE) AS week, campaign, CAST(k AS INTEGER) AS years_back FROM s
"""

CONFORM_RIVAL_SALES_SQL = f"""
WITH x AS ({_x.RIVAL_SALES_EXTRACT_SQL}),
r AS (
  SELECT date, {sql_recode('brand', BRAND_MAP)} AS brand, chain, store_name, store_id,
         {sql_recode('family', FAMILY_MAP)} AS family,
         {sql_recode(sql_repair_placeholder('subfamily', 'family'), SUBFAMILY_MAP)} AS subfamily,
         units, avg_price
  FROM x)
SELECT * FROM r WHERE brand IS NOT NULL
"""

BRAND_PIVOT_SQL = f"""
WITH r AS ({CONFORM_RIVAL_SALES_SQL}),
p AS (SELECT {SQL_WEEK_FLOOR.format(d='date')} AS week, chain, store_name, store_id,
             COALESCE(family, 'NULL') AS family, COALESCE(subfamily, 'NULL') AS subfamily, brand, units, avg_price
      FROM r WHERE chain IS NOT NULL AND store_name IS NOT NULL AND store_id IS NOT NULL)
SELECT week, chain, store_name, store_id, family, subfamily,
  {', '.join(f"CAST(AVG(CASE WHEN brand = '{b}' THEN units END) AS DOUBLE) AS {b}_units, CAST(AVG(CASE WHEN brand = '{b}' THEN avg_price END) AS DOUBLE) AS {b}_price" for b in TRACKED_RIVALS)}
FROM p GROUP BY week, chain, store_name, store_id, family, subfamily
"""
