"""Forecast scope, hierarchy roll-ups, grid completion and series eligibility.

A level is a named list of key columns. All levels are computed from one
scan with grouping sets: Spark expands each input row once per level inside
the partial aggregation, so the shuffle carries at most one partial row per
(level, series, week) and task, whatever the skew of the raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.config import EXCLUDED_CHAINS
from weekcast.functions.dates import week_floor
from weekcast.functions.keys import label_key

# Level code -> key columns, in series-id order.
LEVELS: dict[str, tuple[str, ...]] = {
    "F": ("family",),
    "S": ("subfamily",),
    "CF": ("chain", "family"),
    "CS": ("chain", "subfamily"),
    "CFS": ("chain", "family", "subfamily"),
    "PFS": ("store_name", "family", "subfamily"),
    "CM": ("chain", "product_model"),
}

SERIES_KEYS = ("level", "series_id")


def in_scope(start: object, excluded_chains: Sequence[str] = EXCLUDED_CHAINS, catch_all: str = "OTROS") -> Column:
    """True for rows with a week on or after start, a non-null family that does not contain
    the catch-all text, and a chain that is null or not excluded."""
    chain_ok = F.col("chain").isNull() | ~F.col("chain").isin(*excluded_chains)
    in_family = F.col("family").isNotNull() & ~F.col("family").contains(catch_all)
    return (F.col("week") >= F.lit(start)) & in_family & chain_ok


def scope_filter(
    sales: DataFrame,
    start: object,
    excluded_chains: Sequence[str] = EXCLUDED_CHAINS,
    catch_all: str = "OTROS",
) -> DataFrame:
    """Own sales rows in forecasting scope (see in_scope), with weeks and absolute units."""
    return sales.select(
        week_floor("date").alias("week"), "chain", "store_name", "store_id", "family", "subfamily",
        "product_model", F.abs("units").alias("units"), "avg_b2b_price",
    ).where(in_scope(start, excluded_chains, catch_all))


def _with_week_context(rolled: DataFrame, fx: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Attach the week's exchange rate and campaign.

    Both sides have at most one row per calendar week, so their size is
    bounded by the calendar, not by the data, and they are broadcast.
    """
    return rolled.join(F.broadcast(fx.withColumnRenamed("week", "ds")), "ds", "left").join(
        F.broadcast(campaigns.withColumnRenamed("week", "ds")), "ds", "left"
    )


def hierarchy_rollup(
    scoped: DataFrame,
    fx: DataFrame,
    campaigns: DataFrame,
    levels: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Weekly units per series of each level, with FX and campaign of the week.

    units is the sum of units (0 when all are null). Every row of a week
    carries the same rate and campaign, so the row-weighted mean rate and
    the last non-null campaign reduce to the week's values; they are joined
    after the aggregation, on a table of a few hundred weeks.
    """
    levels = dict(levels or {"F": LEVELS["F"]})
    cols: list[str] = []
    for keys in levels.values():
        for k in keys:
            if k not in cols:
                cols.append(k)
    sets = [[F.col("week"), *[F.col(k) for k in keys]] for keys in levels.values()]
    # grouping_id bit i (from the left, most significant) is 1 when cols[i] is aggregated away.
    gid_of = {}
    for code, keys in levels.items():
        gid = 0
        for i, c in enumerate(cols):
            if c not in keys:
                gid |= 1 << (len(cols) - 1 - i)
        gid_of[code] = gid
    if len(set(gid_of.values())) != len(gid_of):
        raise ValueError("two levels share the same key set")
    grouped = scoped.groupingSets(sets, F.col("week"), *[F.col(c) for c in cols]).agg(
        F.coalesce(F.sum("units"), F.lit(0.0)).alias("units"), F.grouping_id().alias("_gid")
    )
    level_col: Column | None = None
    sid_col: Column | None = None
    for code, keys in levels.items():
        cond = F.col("_gid") == F.lit(gid_of[code])
        level_col = F.when(cond, F.lit(code)) if level_col is None else level_col.when(cond, F.lit(code))
        sid = label_key(list(keys))
        sid_col = F.when(cond, sid) if sid_col is None else sid_col.when(cond, sid)
    rolled = grouped.select(
        level_col.alias("level"), sid_col.alias("series_id"), F.col("week").alias("ds"), "units",
    )
    # Series that differ only in a null versus the text 'nan' stay apart as rows.
    out = _with_week_context(rolled, fx, campaigns)
    return out.select("level", "series_id", "ds", F.col("units").cast("double"), "fx_rate", "campaign")


def complete_grid(rolled: DataFrame) -> DataFrame:
    """Every series of a level on every week observed for that level.

    The week side holds the distinct weeks of a level (bounded by the
    calendar) and is broadcast; the output is exactly the series x weeks
    grid the operation defines. Weeks absent from every series are not
    created.
    """
    weeks = rolled.select("level", "ds").distinct()
    series = rolled.select(*SERIES_KEYS).distinct()
    grid = series.join(F.broadcast(weeks), "level")
    return grid.join(rolled, ["level", "series_id", "ds"], "left").select(
        "level", "series_id", "ds", "units", "fx_rate", "campaign"
    )


def series_eligibility(
    grid: DataFrame,
    max_null_share: float = 0.10,
    max_zero_share: float = 0.40,
) -> DataFrame:
    """Accept a series if null share <= max_null_share, zero share < max_zero_share
    and it has a row at the latest week of its level."""
    latest = grid.groupBy("level").agg(F.max("ds").alias("_latest"))
    stats = (
        grid.join(F.broadcast(latest), "level")
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.col("units").isNull()).alias("_nulls"),
            F.count_if(F.col("units") == 0).alias("_zeros"),
            F.count_if(F.col("ds") == F.col("_latest")).alias("_at_latest"),
        )
    )
    null_share = F.col("_nulls") / F.col("_rows")
    zero_share = F.col("_zeros") / F.col("_rows")
    ok_null = null_share <= F.lit(max_null_share)
    ok_zero = zero_share < F.lit(max_zero_share)
    ok_latest = F.col("_at_latest") > 0
    reason = (
        F.when(~ok_null, F.lit("nulls")).when(~ok_zero, F.lit("zeros")).when(~ok_latest, F.lit("latest"))
    )
    return stats.select(
        *SERIES_KEYS,
        null_share.cast("double").alias("null_share"),
        zero_share.cast("double").alias("zero_share"),
        (ok_null & ok_zero & ok_latest).alias("accepted"),
        reason.alias("reason"),
    )


def series_window(*order: str) -> Window:
    """Window over one series, ordered by week unless other columns are given."""
    return Window.partitionBy(*SERIES_KEYS).orderBy(*(order or ("ds",)))


def weekly_reindex(rolled: DataFrame, value_cols: Sequence[str] = ("units", "fx_rate", "campaign")) -> DataFrame:
    """A row for every Monday between each series' first and last week.

    An inserted week copies the next existing week: each existing row
    generates itself plus the missing Mondays since the previous row.
    """
    w = series_window()
    prev = F.lag("ds").over(w)
    start = F.coalesce(F.date_add(prev, 7), F.col("ds"))
    gen = rolled.select(
        *SERIES_KEYS, "ds", *value_cols,
        F.sequence(start, F.col("ds"), F.expr("INTERVAL 7 DAYS")).alias("_weeks"),
    )
    return gen.select(
        *SERIES_KEYS, F.explode("_weeks").alias("_w"), "ds", *value_cols
    ).select(
        *SERIES_KEYS, F.col("_w").alias("ds"), *value_cols, (F.col("_w") != F.col("ds")).alias("filled")
    )


# Reference SQL (DuckDB) for the roll-up queries at the default settings.
def _scope_sql() -> str:
    from weekcast.operators.conform import CONFORM_SALES_SQL, SQL_WEEK_FLOOR

    excluded = ", ".join("'" + c + "'" for c in EXCLUDED_CHAINS)
    return f"""
SELECT {SQL_WEEK_FLOOR.format(d='date')} AS week, chain, store_name, store_id, family, subfamily, product_model,
       ABS(units) AS units, avg_b2b_price
FROM ({CONFORM_SALES_SQL}) c
WHERE {SQL_WEEK_FLOOR.format(d='date')} >= DATE '2021-01-01' AND family IS NOT NULL AND NOT contains(family, 'OTROS')
  AND (chain IS NULL OR chain NOT IN ({excluded}))
"""


def _rollup_sql(levels: Mapping[str, Sequence[str]]) -> str:
    from weekcast.operators.conform import CAMPAIGN_BACKCAST_SQL
    from weekcast.operators.extracts import WEEKLY_FX_SQL

    parts = []
    for code, keys in levels.items():
        sid = "concat_ws('_', " + ", ".join(f"COALESCE({k}, 'nan')" for k in keys) + ")"
        parts.append(
            f"SELECT '{code}' AS level, {sid} AS series_id, week AS ds, CAST(COALESCE(SUM(units), 0) AS DOUBLE) AS units "
            f"FROM s GROUP BY week, {', '.join(keys)}"
        )
    union = "\nUNION ALL\n".join(parts)
    return f"""
WITH s AS ({_scope_sql()}),
fx AS ({WEEKLY_FX_SQL}),
cb AS ({CAMPAIGN_BACKCAST_SQL}),
cw AS (SELECT week, campaign FROM (
         SELECT week, campaign, row_number() OVER (PARTITION BY week ORDER BY years_back, campaign) AS rn FROM cb)
       WHERE rn = 1),
r AS ({union})
SELECT r.level, r.series_id, r.ds, r.units, fx.fx_rate, cw.campaign
FROM r LEFT JOIN fx ON fx.week = r.ds LEFT JOIN cw ON cw.week = r.ds
"""


SCOPE_FILTER_SQL = _scope_sql()
HIERARCHY_ROLLUP_SQL = _rollup_sql({"F": LEVELS["F"]})
ALL_LEVELS_ROLLUP_SQL = _rollup_sql(LEVELS)

COMPLETE_GRID_SQL = f"""
WITH r AS ({HIERARCHY_ROLLUP_SQL}),
g AS (SELECT s.level, s.series_id, w.ds FROM (SELECT DISTINCT level, series_id FROM r) s
      JOIN (SELECT DISTINCT level, ds FROM r) w ON s.level = w.level)
SELECT g.level, g.series_id, g.ds, r.units, r.fx_rate, r.campaign
FROM g LEFT JOIN r ON r.level = g.level AND r.series_id = g.series_id AND r.ds = g.ds
"""

SERIES_ELIGIBILITY_SQL = f"""
WITH g AS ({COMPLETE_GRID_SQL}),
l AS (SELECT level, MAX(ds) AS latest FROM g GROUP BY level),
st AS (SELECT g.level, g.series_id, COUNT(*) AS n,
              COUNT(*) FILTER (WHERE units IS NULL) AS nulls,
              COUNT(*) FILTER (WHERE units = 0) AS zeros,
              COUNT(*) FILTER (WHERE g.ds = l.latest) AS at_latest
       FROM g JOIN l ON g.level = l.level GROUP BY g.level, g.series_id)
SELECT level, series_id, CAST(nulls AS DOUBLE) / n AS null_share, CAST(zeros AS DOUBLE) / n AS zero_share,
       (CAST(nulls AS DOUBLE) / n <= 0.10 AND CAST(zeros AS DOUBLE) / n < 0.40 AND at_latest > 0) AS accepted,
       CASE WHEN CAST(nulls AS DOUBLE) / n > 0.10 THEN 'nulls'
            WHEN CAST(zeros AS DOUBLE) / n >= 0.40 THEN 'zeros'
            WHEN at_latest = 0 THEN 'latest' END AS reason
FROM st
"""

WEEKLY_REINDEX_SQL = f"""
WITH r AS ({_rollup_sql({"CF": LEVELS["CF"]})}),
p AS (SELECT *, LAG(ds) OVER (PARTITION BY level, series_id ORDER BY ds) AS prev FROM r)
SELECT level, series_id, CAST(w AS DATE) AS ds, units, fx_rate, campaign, CAST(w AS DATE) <> p.ds AS filled
FROM p, LATERAL (SELECT unnest(generate_series(CAST(COALESCE(prev + 7, p.ds) AS TIMESTAMP),
                                               CAST(p.ds AS TIMESTAMP), INTERVAL 7 DAY)) AS w)
"""
