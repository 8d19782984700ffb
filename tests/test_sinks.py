"""Sinks: an empty result leaves a table alone, run publishing replaces only
its own label, CSV files with different headers stack by name."""

from pyspark.sql import functions as F

from weekcast.sources.sinks import read_csv_by_name, write_csv, write_table


def test_empty_result_leaves_table_untouched(spark, scratch):
    path = f"{scratch}/t"
    assert write_table(spark.createDataFrame([(1,)], "a int"), path)
    assert not write_table(spark.createDataFrame([], "a int"), path)
    assert [r.a for r in spark.read.parquet(path).collect()] == [1]


def test_a_run_replaces_its_whole_label_and_no_other(spark, scratch):
    from weekcast.plans.forecasting import publish_run

    schema = "level string, kind string, v int"

    def run(label, rows):
        df = spark.createDataFrame(rows, schema)
        return publish_run(spark, label, df, df, df, df, root=scratch)

    def published(table):
        return sorted((r.run_label, r.level, r.v) for r in spark.read.parquet(f"{scratch}/{table}").collect())

    assert run("Y1", [("F", "test", 1), ("F", "future", 2)])
    assert run("Y2", [("F", "test", 3)])
    assert run("Y1", [("CM", "test", 4)])
    for table in ("predictions", "metrics", "model_registry", "rejected_series"):
        assert published(table) == [("Y1", "CM", 4), ("Y2", "F", 3)], table
    none = spark.createDataFrame([], schema)
    assert not publish_run(spark, "Y2", none, none, none, spark.createDataFrame([("S", "test", 9)], schema), root=scratch)
    assert published("predictions") == [("Y1", "CM", 4), ("Y2", "F", 3)]
    assert ("Y2", "S", 9) in published("rejected_series")


def test_csv_files_with_different_headers_stack_by_name(spark, scratch):
    write_csv(spark.createDataFrame([(1, "x")], "a int, b string"), f"{scratch}/one")
    write_csv(spark.createDataFrame([("y", 2.5)], "b string, c double"), f"{scratch}/two")
    out = read_csv_by_name(spark, [f"{scratch}/one", f"{scratch}/two"])
    rows = sorted(((r.a, r.b, r.c) for r in out.select("a", "b", "c").collect()), key=lambda t: t[1])
    assert rows == [(1, "x", None), (None, "y", 2.5)]
    assert out.where(F.col("b") == "y").first().c == 2.5


def test_feed_with_a_mistyped_column_fails_the_load(spark, scratch):
    import pytest

    from weekcast.sources.feeds import FeedSchemaError, read_feed

    # fx_daily with its rate delivered as text (made up for the test)
    spark.createDataFrame([("2024-01-01", "3.9")], "date string, price string").write.parquet(f"{scratch}/fx_daily.parquet")
    with pytest.raises(FeedSchemaError, match="date is string"):
        read_feed(spark, scratch, "fx_daily")


def test_feed_load_writes_every_feed(spark, sf001):
    from weekcast.plans.feeds import feed_load
    from weekcast.sources.sinks import output_root

    report = {r.table_name: r.rows for r in feed_load(spark, sf001).collect()}
    assert len(report) == 11
    assert spark.read.parquet(f"{output_root(spark)}/feeds/sell_out.parquet").count() == report["sell_out"]
    assert report["sell_out"] == spark.read.parquet(f"{sf001}/sell_out.parquet").count()
