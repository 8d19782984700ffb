"""Jobs that extract and conform the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekcast.operators import conform as C
from weekcast.operators import extracts as X
from weekcast.operators import panel as P
from weekcast.session import cut_lineage, stage
from weekcast.sources.feeds import Feeds, land_feeds
from weekcast.sources.sinks import output_root


def own_sales_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily own sales per chain, store, raw family, subfamily and model from 2019-01-07: total
    absolute units and mean absolute price.
    """
    return X.own_sales_extract(Feeds(spark, base_dir).sell_out)


def store_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store dimension: distinct (chain, store name, store code) of own sales, all dates."""
    return X.store_master(Feeds(spark, base_dir).sell_out)


def own_prices_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mean surveyed shelf price of the own brand per chain, store, raw family, subfamily and model."""
    return X.own_prices_extract(Feeds(spark, base_dir).price_survey)


def weekly_fx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean exchange rate per Monday-start week."""
    return X.weekly_fx(Feeds(spark, base_dir).fx_daily)


def daily_staffing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned promoter shifts per day and store code."""
    return X.daily_staffing(Feeds(spark, base_dir).staff_planning)


def own_furniture_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Own furniture pieces counted in audits per day and store code."""
    return X.own_furniture_extract(Feeds(spark, base_dir).furniture_audit)


def own_branding_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Own branding elements counted in audits per day and store code."""
    return X.own_branding_extract(Feeds(spark, base_dir).branding_audit)


def own_shelf_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Own exhibition subtotals per day and store from the three shelf audits (distinct union)."""
    f = Feeds(spark, base_dir)
    return X.own_shelf_extract(f.shelf_audit, f.gaming_shelf_audit, f.display_audit)


def campaign_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign start days and names from the lower date bound, as delivered."""
    return X.campaign_starts(Feeds(spark, base_dir).campaign_calendar)


def rival_sales_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly market sales of every non-own brand per chain, store, family and subfamily: units and
    mean per-row unit price.
    """
    return X.rival_sales_extract(Feeds(spark, base_dir).market_sell_out)


def rival_furniture_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Furniture pieces per day, rival brand and store code."""
    return X.rival_furniture_extract(Feeds(spark, base_dir).furniture_audit)


def rival_branding_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Branding elements per day, rival brand and store code."""
    return X.rival_branding_extract(Feeds(spark, base_dir).branding_audit)


def rival_shelf_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rival exhibition subtotals per day, brand and store code (distinct union over banners and store
    labels).
    """
    f = Feeds(spark, base_dir)
    return X.rival_shelf_extract(f.shelf_audit, f.gaming_shelf_audit, f.display_audit)


def conform_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Own sales extract with placeholder subfamilies repaired and family and subfamily recoded to
    canonical values.
    """
    return C.conform_sales(own_sales_extract(spark, base_dir))


def conform_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly own shelf price per chain, store and canonical family, subfamily and model."""
    return C.conform_prices(own_prices_extract(spark, base_dir))


def monthly_staffing_to_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly shift totals per store, repeated on each Monday of the month, with the store dimension
    attached.
    """
    return C.monthly_staffing_to_weeks(daily_staffing(spark, base_dir), store_master(spark, base_dir))


def weekly_furniture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Own furniture counts per known store, summed into weeks ending on Monday."""
    return C.weekly_furniture(own_furniture_extract(spark, base_dir), store_master(spark, base_dir))


def weekly_branding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Own branding counts per known store, summed into weeks ending on Monday."""
    return C.weekly_branding(own_branding_extract(spark, base_dir), store_master(spark, base_dir))


def weekly_shelf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Own exhibition totals per known store, summed into weeks ending on Monday."""
    return C.weekly_shelf(own_shelf_extract(spark, base_dir), store_master(spark, base_dir))


def campaign_backcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each campaign start and its copies one to five years earlier, moved to the next Monday."""
    return C.campaign_backcast(campaign_starts(spark, base_dir))


def conform_rival_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rival sales recoded to canonical brand, family and subfamily, limited to the tracked rivals."""
    return C.conform_rival_sales(rival_sales_extract(spark, base_dir))


def weekly_rival_furniture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracked rivals' furniture counts per known store and week ending on Monday."""
    return C.weekly_rival_furniture(rival_furniture_extract(spark, base_dir), store_master(spark, base_dir))


def weekly_rival_branding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracked rivals' branding counts per known store and week ending on Monday."""
    return C.weekly_rival_branding(rival_branding_extract(spark, base_dir), store_master(spark, base_dir))


def weekly_rival_shelf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracked rivals' exhibition totals per known store and week ending on Monday."""
    return C.weekly_rival_shelf(rival_shelf_extract(spark, base_dir), store_master(spark, base_dir))


def brand_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracked rivals' weekly units and price per store, family and subfamily, one column per brand and
    measure.
    """
    return C.brand_pivot(conform_rival_sales(spark, base_dir))


def feed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every feed against its declared schema, write it as a table
    under the output root and report row and null-cell counts."""
    return land_feeds(spark, base_dir, f"{output_root(spark)}/feeds")


def _rival_audits(f: Feeds, master: DataFrame) -> list[DataFrame]:
    return [
        C.weekly_rival_furniture(X.rival_furniture_extract(f.furniture_audit), master),
        C.weekly_rival_branding(X.rival_branding_extract(f.branding_audit), master),
        C.weekly_rival_shelf(X.rival_shelf_extract(f.shelf_audit, f.gaming_shelf_audit, f.display_audit), master),
    ]


def _rival_panel(f: Feeds, master: DataFrame | None = None) -> DataFrame:
    master = master if master is not None else cut_lineage(X.store_master(f.sell_out))
    return P.rival_panel(C.conform_rival_sales(X.rival_sales_extract(f.market_sell_out)), *_rival_audits(f, master))


def rival_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracked rivals' weekly sales and audit measures per store, family and
    subfamily, one column per brand and measure."""
    return _rival_panel(Feeds(spark, base_dir))


def _own_inputs(f: Feeds, master: DataFrame) -> dict[str, DataFrame]:
    return dict(
        sales=P.weekly_own_sales(C.conform_sales(X.own_sales_extract(f.sell_out))),
        prices=C.conform_prices(X.own_prices_extract(f.price_survey)),
        staffing=C.monthly_staffing_to_weeks(X.daily_staffing(f.staff_planning), master),
        furniture=C.weekly_furniture(X.own_furniture_extract(f.furniture_audit), master),
        branding=C.weekly_branding(X.own_branding_extract(f.branding_audit), master),
        shelf=C.weekly_shelf(X.own_shelf_extract(f.shelf_audit, f.gaming_shelf_audit, f.display_audit), master),
    )


def _week_table(f: Feeds) -> DataFrame:
    """Exchange rate and campaign, one row per week."""
    campaigns = C.campaign_of_week(C.campaign_backcast(X.campaign_starts(f.campaign_calendar)))
    return P.null_safe_full_join(X.weekly_fx(f.fx_daily), campaigns, ["week"])


def panel_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The own-brand panel with store and rival measures, before the week context is attached."""
    f = Feeds(spark, base_dir)
    # The store dimension joins seven feeds: computed once, read by each.
    master = cut_lineage(X.store_master(f.sell_out))
    return P.panel_rows(**_own_inputs(f, master), rivals=_rival_panel(f, master))


def retail_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly own-brand panel with week context and rival columns."""
    return P.attach_week_context(stage(panel_rows(spark, base_dir)), _week_table(Feeds(spark, base_dir)))


def family_panel_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every measure of the panel per week and canonical family, each added up
    at its own grain: own and rival units per family, store counts over all
    stores of the week, prices and rates averaged, and the week's campaign."""
    f = Feeds(spark, base_dir)
    master = cut_lineage(X.store_master(f.sell_out))
    own = _own_inputs(f, master)
    return P.family_panel(
        product=[own["sales"], own["prices"]],
        store=[own[k] for k in ("staffing", "furniture", "branding", "shelf")],
        rival_sales=C.conform_rival_sales(X.rival_sales_extract(f.market_sell_out)),
        rival_audits=_rival_audits(f, master),
        week_table=_week_table(f),
    )
