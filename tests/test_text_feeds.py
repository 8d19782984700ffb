"""Text feeds: exact round trips of text, strict types and a record of every unreadable cell."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.sources.feeds import FeedSchemaError
from weekcast.sources.text_feeds import TEXT_OPTIONS, load_text_feed

SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in [
        ("day", T.DateType()), ("name", T.StringType()), ("price", T.DoubleType()), ("n", T.LongType()), ("at", T.TimestampNTZType())
    ]]
)
NAMES = [None, "", " outer ", 'a "quoted", text', "two\nlines", "cr\r\nlf", "\rbare", "é ñ", "#x", "\\", '\\"', '"', ",", "null", "\t"]


def test_text_comes_back_exactly_and_bad_cells_are_recorded(spark, scratch):
    # Made-up cells, some of them deliberately malformed.
    days = {"2024-02-29": dt.date(2024, 2, 29), "2023-02-29": None, "31/12/2023": None, "2024-1-01": None, None: None, " 2024-01-01": None}
    prices = {"1e3": 1000.0, "-.5": -0.5, "7.": 7.0, "NaN": None, "1e999": None, "5 USD": None, "1,5": None, "+2.25": 2.25, None: None, "Infinity": None, "1d": None}
    numbers = {"12": 12, "9223372036854775808": None, "-3": -3, "1.0": None, None: None}
    times = {"2024-01-01 10:00:00.123456": dt.datetime(2024, 1, 1, 10, 0, 0, 123456), "2024-01-01": None, None: None}
    rows = []
    for i in range(60):
        pick = lambda values: list(values)[i % len(values)]
        rows.append((pick(days), pick(NAMES), pick(prices), pick(numbers), pick(times), str(i)))
    df = spark.createDataFrame(rows, "day string, name string, price string, n string, at string, i string")
    df.select("i", "price", "name", "day", "n", "at").repartition(3).write.options(**TEXT_OPTIONS).csv(f"{scratch}/in")
    schema = T.StructType([*SCHEMA.fields, T.StructField("i", T.LongType())])
    got = {r.i: r for r in load_text_feed(spark, f"{scratch}/in", schema, f"{scratch}/rejects").collect()}
    expected_rejects = set()
    for day, name, price, n, at, i in rows:
        r = got[int(i)]
        assert (r.day, r.name, r.price, r.n, r["at"]) == (days[day], name, prices[price], numbers[n], times[at])
        bad = [(c, v) for c, v, known in (("day", day, days), ("price", price, prices), ("n", n, numbers), ("at", at, times)) if v and known[v] is None]
        assert r.unreadable == (",".join(c for c, _ in bad) or None)
        expected_rejects |= {(int(i), c, v) for c, v in bad}
    rejects = spark.read.parquet(f"{scratch}/rejects").collect()
    assert {(int(json.loads(r["row"])["i"]), r["column"], r.text) for r in rejects} == expected_rejects
    assert len(rejects) == len(expected_rejects) and all(r.reason and r.file for r in rejects)


def test_a_missing_or_moved_column_fails_the_load(spark, scratch):
    one = spark.createDataFrame([("2024-01-01", "x")], "day string, name string")
    one.write.options(**TEXT_OPTIONS).csv(f"{scratch}/short")
    with pytest.raises(FeedSchemaError, match="price, n, at"):
        load_text_feed(spark, f"{scratch}/short", SCHEMA, f"{scratch}/rejects")
    schema = T.StructType(SCHEMA.fields[:2])
    one.select("name", "day").write.mode("append").options(**TEXT_OPTIONS).csv(f"{scratch}/short")
    with pytest.raises(Exception, match="(?i)header"):
        load_text_feed(spark, f"{scratch}/short", schema, f"{scratch}/rejects").count()


def test_text_only_feeds_need_no_type_checks(spark, scratch):
    spark.createDataFrame([(n, "x") for n in NAMES], "name string, other string").write.options(**TEXT_OPTIONS).csv(f"{scratch}/in")
    got = load_text_feed(spark, f"{scratch}/in", T.StructType(SCHEMA.fields[1:2]), f"{scratch}/rejects")
    assert got.where(F.col("unreadable").isNotNull()).isEmpty()
    assert sorted(str([r.name]) for r in got.collect()) == sorted(str([n]) for n in NAMES)
