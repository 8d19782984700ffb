"""The weekly-units upsert stream: repeats ignored, late rows merged, a
restart counts no row twice, and the table equals the batch result over
the distinct rows. Rows are made up for the test."""

import datetime as dt
import os

from pyspark.sql import functions as F

from weekcast.functions.dates import week_floor
from weekcast.sources.feeds import FEED_SCHEMAS
from weekcast.streaming.upsert import newest_snapshot, read_weekly_table, row_digest, start_weekly_upsert, table_dir_for

SCHEMA = FEED_SCHEMAS["sell_out"]


def row(day, store, model, units, loaded):
    return (day, "CH", "Store", store, "NOTEBOOK", "SLIM", model, units, 10.0, loaded)


def land(spark, rows, path):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def batch_result(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).distinct()
    return {
        (r.week, r.store_id, r.product_model): (r.units, r.rows)
        for r in df.groupBy(
            week_floor("fecha").alias("week"), F.col("codigo_pdv_b2b").alias("store_id"),
            F.col("categoria4").alias("product_model"),
        ).agg(F.sum(F.abs("vtas_unidades")).alias("units"), F.count(F.lit(1)).alias("rows")).collect()
    }


def table(spark, table_dir):
    return {(r.week, r.store_id, r.product_model): (r.units, r.rows) for r in read_weekly_table(spark, table_dir).collect()}


def test_upsert_handles_repeats_late_rows_and_restart(spark, scratch):
    mon = dt.date(2023, 5, 1)
    t = dt.datetime(2023, 5, 3, 8, 0)
    first = [
        row(mon, "P1", "M1", 2.0, t),
        row(mon, "P1", "M1", 2.0, t),  # exact repeat in the same arrival
        row(mon + dt.timedelta(days=2), "P1", "M1", -1.0, t),  # a return on a Wednesday
        row(mon, None, "M2", None, t),  # null key and null units
    ]
    late = [
        row(mon, "P1", "M1", 2.0, t),  # repeat of a row already counted
        row(mon, "P1", "M1", 5.0, t + dt.timedelta(days=90)),  # months late
        row(mon - dt.timedelta(days=7), "P2", "M1", 3.0, t + dt.timedelta(days=60)),
    ]
    src = f"{scratch}/landing"
    land(spark, first, f"{src}/a")
    root = f"{scratch}/table"
    tdir = table_dir_for(root, f"{src}/*")
    q = start_weekly_upsert(spark, f"{src}/*", tdir)
    q.awaitTermination(300)
    assert table(spark, tdir) == batch_result(spark, first)

    land(spark, late, f"{src}/b")
    q = start_weekly_upsert(spark, f"{src}/*", tdir)  # restart from the checkpoint
    q.awaitTermination(300)
    got = table(spark, tdir)
    assert got == batch_result(spark, first + late)
    assert got[(mon, "P1", "M1")] == (8.0, 3)

    q = start_weekly_upsert(spark, f"{src}/*", tdir)  # nothing new: no change
    q.awaitTermination(300)
    assert table(spark, tdir) == got


def test_snapshots_keep_the_table_and_replace_older_batches(spark, scratch):
    mon = dt.date(2023, 5, 1)
    t = dt.datetime(2023, 5, 3, 8, 0)
    src, tdir = f"{scratch}/landing", f"{scratch}/table"
    rows = []
    for i in range(7):
        arrived = [row(mon, "P1", "M1", float(i), t + dt.timedelta(days=i)), row(mon, f"P{i}", "M2", 1.0, t)]
        land(spark, arrived, f"{src}/{i}")
        rows += arrived
        if i in (4, 6):  # the second run starts from the snapshots of the first
            start_weekly_upsert(spark, f"{src}/*", tdir, snapshot_every=2).awaitTermination(300)
            assert table(spark, tdir) == batch_result(spark, rows)
    assert newest_snapshot(spark, tdir) == 5 and newest_snapshot(spark, tdir, before=5) == 3
    # Batches 0 and 1 are in the snapshots of batches 1 and 3, so the run that wrote them removed them.
    left = {int(name.split("=")[1]) for name in os.listdir(f"{tdir}/changes") if "=" in name}
    assert {0, 1}.isdisjoint(left) and {4, 5, 6} <= left
    # A snapshot that was never finished is passed over.
    os.remove(f"{tdir}/snapshots/5/_SUCCESS")
    assert newest_snapshot(spark, tdir) == 3
    assert table(spark, tdir) == batch_result(spark, rows)


def test_rows_apart_by_microseconds_count_and_signs_of_zero_do_not(spark):
    t = dt.datetime(2023, 5, 3, 8, 0, 0, 100)
    mon = dt.date(2023, 5, 1)
    rows = [row(mon, "P1", "M1", 2.0, t), row(mon, "P1", "M1", 2.0, t + dt.timedelta(microseconds=800))]
    rows += [row(mon, "P2", "M1", 0.0, t), row(mon, "P2", "M1", -0.0, t)]
    digests = spark.createDataFrame(rows, SCHEMA)
    digests = [bytes(r[0]) for r in digests.select(row_digest(digests)).collect()]
    assert digests[0] != digests[1] and digests[2] == digests[3]
    assert spark.createDataFrame(rows, SCHEMA).distinct().count() == len(set(digests))


def test_repeats_are_known_by_files_not_by_streaming_state(spark, scratch):
    """Rows that arrive out of load order, repeat over batches, or have nulls in other columns."""
    mon, t = dt.date(2023, 5, 1), dt.datetime(2023, 5, 3, 8, 0)
    src, tdir = f"{scratch}/landing", f"{scratch}/table"
    rows = [
        [row(mon, "P1", "M1", 2.0, t + dt.timedelta(days=40)), row(mon, "P1", None, 1.0, t)],
        [row(mon, "P1", "M1", 2.0, t - dt.timedelta(days=40)), row(mon, None, "P1", 1.0, None)],
        [row(mon, "P1", "M1", 2.0, t + dt.timedelta(days=40)), row(mon, None, "P1", 1.0, None), row(mon, "P1", None, 1.0, t)],
    ]
    for i, arrived in enumerate(rows):
        land(spark, arrived, f"{src}/{i}")
        query = start_weekly_upsert(spark, f"{src}/*", tdir)
        query.awaitTermination(300)
        # Streaming state would grow with every row ever seen.
        assert not query.lastProgress["stateOperators"]
    assert table(spark, tdir) == batch_result(spark, sum(rows, []))
