"""Plan checks: filters and column pruning reach the Parquet scan, grouped
aggregations combine map-side, Python runs only in the grouped pandas
functions of spline filling, exogenous projection and per-series fitting,
and no window runs without a partition over feed rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from weekcast.plans import feeds, insights, prep, series
from weekcast.sources.feeds import Feeds

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(feeds.own_sales_extract(spark, sf001))
    assert "PushedFilters: [IsNotNull(fecha), GreaterThanOrEqual(fecha,2019-01-07)]" in plan
    scan = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "vtas_unidades" in scan and "cargado_en" not in scan
    assert "partial_sum" in plan


def test_roll_ups_shuffle_sales_once_and_read_no_older_days(spark, sf001):
    sales = series.scoped_sales(Feeds(spark, sf001))
    plan = plan_of(sales.groupBy("week", "family").agg(F.sum("units")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "GreaterThanOrEqual(fecha,2021-01-01)" in plan
    scan = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "precio" not in scan and "codigo_pdv_b2b" not in scan


def test_audit_extract_pushes_its_date_window(spark, sf001):
    plan = plan_of(feeds.own_furniture_extract(spark, sf001))
    assert "GreaterThanOrEqual(fecha,2019-01-07)" in plan and "LessThan(fecha,2024-08-05)" in plan


JVM_ONLY = {
    "own_sales_extract": feeds.own_sales_extract,
    "rival_shelf_extract": feeds.rival_shelf_extract,
    "weekly_shelf": feeds.weekly_shelf,
    "brand_pivot": feeds.brand_pivot,
    "retail_panel": feeds.retail_panel,
    "all_levels_rollup": series.all_levels_rollup,
    "weekly_reindex": series.weekly_reindex,
    "family_correlation": insights.family_correlation,
    "frequent_series_filter": prep.frequent_series_filter,
    "group_mean_impute": prep.group_mean_impute,
}


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_relational_jobs_stay_in_the_jvm(spark, sf001, name):
    plan = plan_of(JVM_ONLY[name](spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert not single_task_windows(plan), name


def single_task_windows(plan: str) -> list[str]:
    """Windows without a partition: their input is gathered into one task."""
    return re.findall(r"Exchange SinglePartition[^\n]*\n", plan) if re.search(r"\bWindow \[", plan) else []


def test_unpartitioned_windows_are_recognised(spark):
    rows = spark.range(10)
    everything = rows.select(F.row_number().over(Window.orderBy("id")))
    assert single_task_windows(plan_of(everything))
    assert not single_task_windows(plan_of(rows.select(F.row_number().over(Window.partitionBy("id").orderBy("id")))))


def test_the_panel_reads_each_feed_once(spark, sf001):
    plan = plan_of(feeds.panel_rows(spark, sf001))
    scans = Counter(re.findall(r"FileScan parquet [^\n]*?/(\w+)\.parquet", plan))
    assert scans["sell_out"] == scans["price_survey"] == scans["staff_planning"] == scans["market_sell_out"] == 1
    # Own and rival rows are filtered apart in each audit.
    audits = ("furniture_audit", "branding_audit", "shelf_audit", "gaming_shelf_audit", "display_audit")
    assert all(scans[a] == 2 for a in audits), scans


def steps_above(plan: str, leaf: str) -> list[str]:
    """The plan's nodes from the one that contains leaf up to the root."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if leaf in line)
    steps, depth = [], len(lines[at])
    for line in reversed(lines[: at + 1]):
        start = re.search(r"[A-Za-z*]|$", line).start()
        if start < depth:
            steps.append(line[start:])
            depth = start
    return steps


def test_the_panel_shuffles_sales_twice(spark, sf001):
    plan = plan_of(feeds.panel_rows(spark, sf001))
    for feed in ("sell_out", "market_sell_out"):
        # Once to total each day, once to deal the rows by week and store.
        assert sum(s.startswith("Exchange") for s in steps_above(plan, f"/{feed}.parquet")) == 2, feed


def test_python_only_in_the_spline_of_series_preparation(spark, sf001):
    plan = plan_of(series.prepare_series(spark, sf001))
    assert "FlatMapGroupsInPandas" in plan
    assert not any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas"))
