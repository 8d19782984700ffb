"""Each job with a fixed result against its reference SQL, run by DuckDB on
the same Parquet feeds: the regular table set and the odd set (nulls,
repeated rows, repeated keys)."""

import pytest

from tests.oracle import compare, duck
from weekcast.operators import conform as C
from weekcast.operators import extracts as X
from weekcast.operators import rollup as R
from weekcast.operators.recode_gaps import RECODE_GAPS_SQL
from weekcast.plans import feeds, forecasting, insights, market, prep, series

CASES = {
    "own_sales_extract": (feeds.own_sales_extract, X.OWN_SALES_EXTRACT_SQL),
    "store_master": (feeds.store_master, X.STORE_MASTER_SQL),
    "own_prices_extract": (feeds.own_prices_extract, X.OWN_PRICES_EXTRACT_SQL),
    "weekly_fx": (feeds.weekly_fx, X.WEEKLY_FX_SQL),
    "daily_staffing": (feeds.daily_staffing, X.DAILY_STAFFING_SQL),
    "own_furniture_extract": (feeds.own_furniture_extract, X.OWN_FURNITURE_EXTRACT_SQL),
    "own_branding_extract": (feeds.own_branding_extract, X.OWN_BRANDING_EXTRACT_SQL),
    "own_shelf_extract": (feeds.own_shelf_extract, X.OWN_SHELF_EXTRACT_SQL),
    "campaign_starts": (feeds.campaign_starts, X.CAMPAIGN_STARTS_SQL),
    "rival_sales_extract": (feeds.rival_sales_extract, X.RIVAL_SALES_EXTRACT_SQL),
    "rival_furniture_extract": (feeds.rival_furniture_extract, X.RIVAL_FURNITURE_EXTRACT_SQL),
    "rival_branding_extract": (feeds.rival_branding_extract, X.RIVAL_BRANDING_EXTRACT_SQL),
    "rival_shelf_extract": (feeds.rival_shelf_extract, X.RIVAL_SHELF_EXTRACT_SQL),
    "conform_sales": (feeds.conform_sales, C.CONFORM_SALES_SQL),
    "conform_prices": (feeds.conform_prices, C.CONFORM_PRICES_SQL),
    "monthly_staffing_to_weeks": (feeds.monthly_staffing_to_weeks, C.MONTHLY_STAFFING_TO_WEEKS_SQL),
    "weekly_furniture": (feeds.weekly_furniture, C.WEEKLY_FURNITURE_SQL),
    "weekly_branding": (feeds.weekly_branding, C.WEEKLY_BRANDING_SQL),
    "weekly_shelf": (feeds.weekly_shelf, C.WEEKLY_SHELF_SQL),
    "campaign_backcast": (feeds.campaign_backcast, C.CAMPAIGN_BACKCAST_SQL),
    "conform_rival_sales": (feeds.conform_rival_sales, C.CONFORM_RIVAL_SALES_SQL),
    "weekly_rival_furniture": (feeds.weekly_rival_furniture, C.WEEKLY_RIVAL_FURNITURE_SQL),
    "weekly_rival_branding": (feeds.weekly_rival_branding, C.WEEKLY_RIVAL_BRANDING_SQL),
    "weekly_rival_shelf": (feeds.weekly_rival_shelf, C.WEEKLY_RIVAL_SHELF_SQL),
    "brand_pivot": (feeds.brand_pivot, C.BRAND_PIVOT_SQL),
    "scope_filter": (series.scope_filter, R.SCOPE_FILTER_SQL),
    "hierarchy_rollup": (series.hierarchy_rollup, R.HIERARCHY_ROLLUP_SQL),
    "all_levels_rollup": (series.all_levels_rollup, R.ALL_LEVELS_ROLLUP_SQL),
    "complete_grid": (series.complete_grid, R.COMPLETE_GRID_SQL),
    "series_eligibility": (series.series_eligibility, R.SERIES_ELIGIBILITY_SQL),
    "weekly_reindex": (series.weekly_reindex, R.WEEKLY_REINDEX_SQL),
    "family_correlation": (insights.family_correlation, insights.FAMILY_CORRELATION_SQL),
    "subfamily_correlation": (insights.subfamily_correlation, insights.SUBFAMILY_CORRELATION_SQL),
    "chain_family_correlation": (insights.chain_family_correlation, insights.CHAIN_FAMILY_CORRELATION_SQL),
    "sparse_column_prune": (prep.sparse_column_prune, prep.SPARSE_COLUMN_PRUNE_SQL),
    "recode_gaps": (prep.recode_gaps, RECODE_GAPS_SQL),
    "label_encode": (prep.label_encode, prep.LABEL_ENCODE_SQL),
    "date_split": (prep.date_split, prep.DATE_SPLIT_SQL),
    "frequent_series_filter": (prep.frequent_series_filter, prep.FREQUENT_SERIES_FILTER_SQL),
    "group_mean_impute": (prep.group_mean_impute, prep.GROUP_MEAN_IMPUTE_SQL),
    "run_label": (forecasting.run_label, forecasting.RUN_LABEL_SQL),
    "shelf_share": (market.shelf_share, market.SHELF_SHARE_SQL),
    "campaign_uplift": (market.campaign_uplift, market.CAMPAIGN_UPLIFT_SQL),
}


@pytest.fixture(scope="module")
def duck_sf(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, duck_sf, name):
    fn, sql = CASES[name]
    ok, msg = compare(fn(spark, sf001), duck_sf, sql)
    assert ok, msg


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    fn, sql = CASES[name]
    ok, msg = compare(fn(spark, odd_dir), duck_odd, sql)
    assert ok, msg
