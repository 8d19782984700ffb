"""Jobs that prepare own sales for modelling: column report, encoders,
imputation, frequency and date filters and the modelling table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from weekcast.config import TRACKED_RIVALS, ForecastSettings
from weekcast.functions.dates import week_floor
from weekcast.operators import cleaning as K
from weekcast.operators import conform as C
from weekcast.operators import extracts as X
from weekcast.operators import recode_gaps as G
from weekcast.operators import rollup as R
from weekcast.operators.panel import PRODUCT_KEYS, RIVAL_MEASURES, STORE_KEYS
from weekcast.plans.feeds import retail_panel
from weekcast.session import stage
from weekcast.sources.feeds import Feeds
from weekcast.sources.sinks import output_root

# Competitors whose weekly units a modelling row must have.
REQUIRED_RIVALS = TRACKED_RIVALS[:3]
OWN_MEASURES = (
    "units", "avg_b2b_price", "avg_price", "fx_rate", "staff_count", "furniture_count", "branding_count", "display_count",
)
# Panel columns that the forecast reads, however sparse.
FORECAST_COLUMNS = ("week", *STORE_KEYS, *PRODUCT_KEYS, "units", "fx_rate", "campaign")

_FS = ForecastSettings()


def _weekly_conformed(spark: SparkSession, base_dir: str) -> DataFrame:
    sales = C.conform_sales(X.own_sales_extract(Feeds(spark, base_dir).sell_out))
    return sales.withColumn("week", week_floor("date"))


def sparse_column_prune(
    spark: SparkSession, base_dir: str, threshold: float = 0.80, keep: Sequence[str] = ()
) -> DataFrame:
    """Which sell_out columns are filled often enough to keep."""
    return K.filled_share_report(Feeds(spark, base_dir).sell_out, threshold, keep)


def recode_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw categories and brands that no recode table knows, with the rows and units that drop out because of them."""
    feeds = Feeds(spark, base_dir)
    return G.recode_gaps({name: feeds.get(name) for name in G.RECODED})


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer codes of the chain names of own sales."""
    chains = Feeds(spark, base_dir).sell_out.select(F.col("cadena").alias("chain"))
    return K.label_codes(chains, "chain")


def date_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Own weekly sales rows tagged train (2019-2023) or test (2024)."""
    rows = _weekly_conformed(spark, base_dir).select(
        "week", "store_id", "family", "subfamily", "product_model", "units"
    )
    return K.split_by_date(rows, "week")


def frequent_series_filter(spark: SparkSession, base_dir: str, min_rows: int = 100) -> DataFrame:
    """Own weekly sales rows of (store, family, subfamily) keys with more than
    min_rows rows that have units."""
    rows = _weekly_conformed(spark, base_dir)
    kept = K.frequent_keys(rows, ["store_id", "family", "subfamily"], min_rows, "series_key", require=["units"])
    return kept.select("series_key", "week", "chain", "product_model", "units")


def group_mean_impute(spark: SparkSession, base_dir: str, min_share: float = 0.40) -> DataFrame:
    """Fill gaps in units and price with the store and calendar-year mean."""
    sales = X.own_sales_extract(Feeds(spark, base_dir).sell_out).withColumn("year", F.year("date"))
    filled = K.group_mean_impute(sales, ["units", "avg_b2b_price"], ["store_id", "year"], min_share)
    return filled.select(
        "date", "chain", "store_name", "store_id", "family", "subfamily", "product_model", "year",
        "units", "avg_b2b_price",
    )


def ordered_panel(panel: DataFrame, rivals: Sequence[str] = TRACKED_RIVALS) -> DataFrame:
    """Panel rows with keys first, then own measures, the campaign and the rivals' measures; all numbers as doubles."""
    numbers = [*OWN_MEASURES, "campaign", *[f"{b}_{m}" for b in rivals for m in RIVAL_MEASURES]]
    doubles = [F.col(c) if c == "campaign" else F.col(c).cast("double").alias(c) for c in numbers]
    return panel.select("week", *STORE_KEYS, *PRODUCT_KEYS, *doubles)


def modelling_table(
    panel: DataFrame,
    chain_types: DataFrame,
    required_rivals: Sequence[str] = REQUIRED_RIVALS,
    min_rows: int = 100,
    min_share: float = 0.40,
) -> DataFrame:
    """The rows of the weekly panel that a model can be trained on, tagged train (2019-2023) or test (2024).

    panel is the retail panel, chain_types the type (tipo_cadena) of each
    chain (cadena). Infinite and NaN values count as missing. Every numeric
    measure is filled with its mean of the store and calendar year where
    enough of them is known. Campaigns and chain types become integer codes
    over all panel rows, missing last. Rows without own units or any required
    rival's units go, then those of series (store, family, subfamily) with
    min_rows rows or fewer, then other years.
    """
    panel = K.non_finite_to_null(ordered_panel(panel)).withColumn("year", F.year("week"))
    measures = K.numeric_columns(panel, exclude=("year",))
    types = chain_types.select(F.col("cadena").alias("chain"), F.col("tipo_cadena").alias("chain_type"))
    required = ["units", *[f"{b}_units" for b in required_rivals]]
    complete = K.group_mean_impute(panel, measures, ["store_id", "year"], min_share).dropna(subset=required)
    # The frequency count reads the complete rows a second time; they are far fewer than the panel's.
    complete = stage(complete.join(types, "chain", "left"))
    for name, rows in (("campaign", panel), ("chain_type", panel.select("chain").distinct().join(types, "chain", "left"))):
        codes = K.label_codes(rows, name, f"{name}_code").withColumnRenamed(name, "_label")
        complete = complete.join(codes, F.col(name).eqNullSafe(F.col("_label")), "left").drop("_label")
    kept = K.frequent_keys(complete, ["store_id", "family", "subfamily"], min_rows, "series_key")
    names = ["week", "year", "chain", "store_name", "product_model", "series_key", "campaign_code", "chain_type_code"]
    return K.split_by_date(kept.select(*names, *measures), "week")


def feature_prep(spark: SparkSession, base_dir: str) -> DataFrame:
    """The modelling table of the whole retail panel, written as two tables, training_rows and test_rows.

    Returns the rows of both. Without any rows, earlier tables stay.
    """
    rows = stage(modelling_table(retail_panel(spark, base_dir), Feeds(spark, base_dir).chain_directory))
    if not rows.isEmpty():
        for split, table in (("train", "training_rows"), ("test", "test_rows")):
            rows.where(F.col("split") == split).write.mode("overwrite").parquet(f"{output_root(spark)}/{table}")
    return rows


def usable_panel(
    panel: DataFrame, settings: ForecastSettings = _FS, threshold: float = 0.80, needed: Sequence[str] = FORECAST_COLUMNS
) -> tuple[DataFrame, list[str]]:
    """(panel rows in forecasting scope, columns to keep): those filled in more than `threshold` of all rows, and `needed`.

    A NaN or an empty text doesn't count as filled. The shares are taken over
    all rows, before any is dropped.
    """
    doubles = [f.name for f in panel.schema.fields if isinstance(f.dataType, DoubleType)]
    known = panel.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in doubles})
    report = K.filled_share_report(known, threshold, needed).where("kept").select("column_name").collect()
    kept = {r[0] for r in report}
    return panel.where(R.in_scope(settings.start, settings.excluded_chains)), [c for c in panel.columns if c in kept]


def forecast_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The retail panel cut down to well-filled columns and rows in forecasting scope, written as forecast_panel.

    The written table lacks the sparse columns. The returned rows have them as
    nulls, so that their columns don't depend on the data.
    """
    # The panel lies in files already, so reading it again is cheaper than another copy.
    panel = ordered_panel(retail_panel(spark, base_dir))
    rows, kept = usable_panel(panel)
    path = f"{output_root(spark)}/forecast_panel"
    if not rows.isEmpty():
        rows.select(*kept).write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path)
    return rows.select(*[F.col(f.name) if f.name in kept else F.lit(None).cast(f.dataType).alias(f.name) for f in panel.schema.fields])


# Reference SQL (DuckDB) for the preparation jobs, over the raw feeds as views.


def _filled_share_sql(threshold: float = 0.80) -> str:
    from weekcast.sources.feeds import FEED_SCHEMAS
    from pyspark.sql import types as T

    parts = []
    for f in FEED_SCHEMAS["sell_out"].fields:
        cond = f"{f.name} IS NOT NULL" + (f" AND {f.name} <> ''" if isinstance(f.dataType, T.StringType) else "")
        share = f"CAST(COUNT(*) FILTER (WHERE {cond}) AS DOUBLE) / COUNT(*)"
        parts.append(f"SELECT '{f.name}' AS column_name, {share} AS filled_share, {share} > {threshold} AS kept FROM sell_out")
    return "\nUNION ALL\n".join(parts)


SPARSE_COLUMN_PRUNE_SQL = _filled_share_sql()

LABEL_ENCODE_SQL = """
WITH d AS (SELECT DISTINCT cadena AS chain FROM sell_out)
SELECT chain,
       CAST(CASE WHEN chain IS NULL THEN (SELECT COUNT(chain) FROM d)
                 ELSE row_number() OVER (ORDER BY chain ASC NULLS LAST) - 1 END AS INTEGER) AS code
FROM d
"""


def _weekly_conformed_sql() -> str:
    from weekcast.operators.conform import CONFORM_SALES_SQL, SQL_WEEK_FLOOR

    return f"SELECT {SQL_WEEK_FLOOR.format(d='date')} AS week, * FROM ({CONFORM_SALES_SQL}) c"


DATE_SPLIT_SQL = f"""
SELECT week, store_id, family, subfamily, product_model, units,
       CASE WHEN week BETWEEN DATE '2019-01-01' AND DATE '2023-12-31' THEN 'train' ELSE 'test' END AS split
FROM ({_weekly_conformed_sql()}) w
WHERE week BETWEEN DATE '2019-01-01' AND DATE '2023-12-31' OR week BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""

FREQUENT_SERIES_FILTER_SQL = f"""
WITH k AS (SELECT store_id || '_' || family || '_' || subfamily AS series_key, week, chain, product_model, units
           FROM ({_weekly_conformed_sql()}) w WHERE units IS NOT NULL),
n AS (SELECT series_key FROM k WHERE series_key IS NOT NULL GROUP BY series_key HAVING COUNT(*) > 100)
SELECT * FROM k WHERE series_key IN (SELECT series_key FROM n)
"""


def _group_mean_impute_sql(min_share: float = 0.40) -> str:
    from weekcast.operators.extracts import OWN_SALES_EXTRACT_SQL

    def fill(c: str) -> str:
        return f"CASE WHEN s.{c} IS NULL AND CAST(g.c_{c} AS DOUBLE) / g.n >= {min_share} THEN g.m_{c} ELSE s.{c} END AS {c}"

    return f"""
WITH s AS (SELECT *, CAST(year(date) AS INTEGER) AS year FROM ({OWN_SALES_EXTRACT_SQL}) x),
g AS (SELECT store_id, year, COUNT(*) AS n, COUNT(units) AS c_units, AVG(units) AS m_units,
             COUNT(avg_b2b_price) AS c_avg_b2b_price, AVG(avg_b2b_price) AS m_avg_b2b_price
      FROM s WHERE store_id IS NOT NULL GROUP BY store_id, year)
SELECT s.date, s.chain, s.store_name, s.store_id, s.family, s.subfamily, s.product_model, s.year,
       {fill('units')}, {fill('avg_b2b_price')}
FROM s LEFT JOIN g ON s.store_id = g.store_id AND s.year = g.year
"""


GROUP_MEAN_IMPUTE_SQL = _group_mean_impute_sql()
