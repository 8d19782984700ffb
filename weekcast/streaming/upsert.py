"""Weekly own units kept up to date from a stream of sell_out rows.

Rows arrive in load order and may be weeks or months late, and a feed can
deliver the same row twice. The stream:

1. drops rows equal in every column to a row seen before. The digest of
   every distinct row is kept in files, by batch and the span of load days
   that the batch holds. Equal rows have equal load times, so a batch is only
   compared with earlier ones whose span meets its own: none, as long as rows
   arrive in load order, and however late a repeat comes, the right ones;
2. adds the distinct rows up per (week, store code, model): sum of absolute
   units, row count and latest load time;
3. merges these sums into the weekly table. Each micro-batch writes its
   digests and sums under its own batch number, so a batch replayed after a
   failure replaces itself instead of adding twice; reading the table adds
   up, per key, the sums of all batches;
4. now and then writes a snapshot of the whole table, so that a read takes
   the newest snapshot and the few batches after it, however long the
   stream has run. Files that the snapshot before the newest one replaced
   are removed if the same run wrote them; whoever still reads from that
   snapshot finds all its files.

The checkpoint folder holds the source offsets; a restarted query resumes
from it and counts no row twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weekcast.functions.dates import week_floor
from weekcast.session import remove_folder
from weekcast.sources.feeds import FEED_SCHEMAS

KEYS = ("week", "store_id", "product_model")
ROW_SCHEMA = "week date, store_id string, product_model string, units double, loaded timestamp_ntz, row binary"
#: Digests lie in folders named by the first and last load day of their batch.
SPAN_SCHEMA = f"{ROW_SCHEMA}, first_day date, last_day date, batch_id long"
#: Rows of a batch that one task takes and writes: with many tiny files, a batch would mostly wait for storage.
TASK_ROWS = 150_000


def row_digest(rows: DataFrame) -> Column:
    """Two 64-bit hashes of the whole row, 16 bytes: what is kept of every distinct row instead of the row itself.

    Values enter in full precision (load times down to microseconds), nulls by
    their position, and 0.0 and -0.0 are one value, as in a batch DISTINCT.
    """
    exact = [F.col(c) + F.lit(0.0) if kind in ("double", "float") else F.col(c) for c, kind in rows.dtypes]
    # The hash functions pass over nulls, so which columns are null is hashed with the values.
    nulls = [F.col(c).isNull() for c in rows.columns]
    halves = [F.lpad(F.hex(F.xxhash64(F.lit(half), *nulls, *values)), 16, "0") for half, values in ((1, exact), (2, exact[::-1]))]
    return F.unhex(F.concat(*halves))


def digested_rows(rows: DataFrame) -> DataFrame:
    """What the weekly table needs of each row, with the digest of the whole row."""
    return rows.select(
        week_floor("fecha").alias("week"), F.col("codigo_pdv_b2b").alias("store_id"), F.col("categoria4").alias("product_model"),
        # One value for both zeros, as rows are compared by it, too.
        (F.abs("vtas_unidades") + F.lit(0.0)).alias("units"), F.col("cargado_en").alias("loaded"), row_digest(rows).alias("row"),
    )


def new_rows(arrived: DataFrame, earlier: DataFrame | None, tasks: int) -> DataFrame:
    """The distinct rows of `arrived` that aren't among the `earlier` ones.

    All rows are dealt by the keys of the weekly table, so adding the result
    up by these keys needs no second shuffle.
    """
    rows = arrived.withColumn("_seen", F.lit(False))
    if earlier is not None:
        rows = rows.unionByName(earlier.withColumn("_seen", F.lit(True)))
    found = rows.repartition(tasks, *KEYS).groupBy(*arrived.columns).agg(F.max("_seen").alias("_seen"))
    return found.where(~F.col("_seen")).drop("_seen")


def weekly_sums(rows: DataFrame) -> DataFrame:
    """Units, row count and latest load time per week, store and model."""
    return rows.groupBy(*KEYS).agg(F.sum("units").alias("units"), F.count(F.lit(1)).alias("rows"), F.max("loaded").alias("last_load"))


def _merge_batch(table_dir: str, snapshot_every: int):
    # Folders that this run wrote, with the last batch that each holds.
    written: dict[str, int] = {}

    def merge(arrived: DataFrame, batch_id: int) -> None:
        spark = arrived.sparkSession
        # Rows without a load time count as loaded on the first day of all.
        day = F.coalesce(F.to_date("cargado_en"), F.lit("0001-01-01").cast("date"))
        first, last, n = arrived.agg(F.min(day).cast("string"), F.max(day).cast("string"), F.count(F.lit(1))).first()
        earlier = None
        if batch_id and first is not None:
            seen = spark.read.schema(SPAN_SCHEMA).parquet(f"{table_dir}/seen")
            meets = (F.col("first_day") <= F.lit(last).cast("date")) & (F.col("last_day") >= F.lit(first).cast("date"))
            earlier = seen.where(meets & (F.col("batch_id") < batch_id)).drop("first_day", "last_day", "batch_id")
        rows = new_rows(digested_rows(arrived), earlier, 1 + n // TASK_ROWS).persist()
        try:
            rows.write.mode("overwrite").parquet(f"{table_dir}/seen/first_day={first}/last_day={last}/batch_id={batch_id}")
            weekly_sums(rows).write.mode("overwrite").parquet(f"{table_dir}/changes/batch_id={batch_id}")
        finally:
            rows.unpersist()
        written[f"{table_dir}/changes/batch_id={batch_id}"] = batch_id
        if (batch_id + 1) % snapshot_every:
            return
        # A batch run again after a failure must not build on its own snapshot.
        before = newest_snapshot(spark, table_dir, before=batch_id)
        snapshot = f"{table_dir}/snapshots/{batch_id}"
        _summed_rows(spark, table_dir, before).write.mode("overwrite").parquet(snapshot)
        if before is not None:
            kept = f"{table_dir}/snapshots/{before}"
            for folder in [f for f, last in written.items() if last <= before and f != kept]:
                remove_folder(spark, folder)
                del written[folder]
        written[snapshot] = batch_id

    return merge


def newest_snapshot(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """Last batch in the newest complete snapshot, or in the newest one older than the batch `before`."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/snapshots")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    done = [
        int(s.getPath().getName())
        for s in files.listStatus(folder)
        if files.exists(spark._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    ]
    return max((b for b in done if before is None or b < before), default=None)


def start_weekly_upsert(
    spark: SparkSession,
    source: str,
    table_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    snapshot_every: int = 50,
) -> StreamingQuery:
    """Start the upsert stream over the Parquet files at source, with a snapshot of the table every so many batches.

    A table of an older form, whose batches hold totals and whose rows are known
    to streaming state, can't be continued: it must be built anew elsewhere.
    """
    state = spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/_checkpoint/state")
    if state.getFileSystem(spark._jsc.hadoopConfiguration()).exists(state):
        raise ValueError(f"{table_dir} was built with streaming state; build the table anew in another folder")
    rows = (
        spark.readStream.schema(FEED_SCHEMAS["sell_out"])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
    )
    writer = rows.writeStream.option("checkpointLocation", f"{table_dir}/_checkpoint").foreachBatch(
        _merge_batch(table_dir, snapshot_every)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _summed_rows(spark: SparkSession, table_dir: str, snapshot: int | None) -> DataFrame:
    """Per key, the sums of a snapshot and the batches after it."""
    rows = spark.read.parquet(f"{table_dir}/changes")
    if snapshot is not None:
        rows = rows.where(F.col("batch_id") > snapshot).drop("batch_id").unionByName(spark.read.parquet(f"{table_dir}/snapshots/{snapshot}"))
    return rows.groupBy(*KEYS).agg(F.sum("units").alias("units"), F.sum("rows").alias("rows"), F.max("last_load").alias("last_load"))


def read_weekly_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current weekly table."""
    return _summed_rows(spark, table_dir, newest_snapshot(spark, table_dir))


def table_dir_for(root: str, source: str) -> str:
    """A table folder under root that belongs to one source path."""
    return f"{root.rstrip('/')}/{hashlib.sha1(source.encode()).hexdigest()[:16]}"


def run_weekly_upsert(
    spark: SparkSession, source: str, root: str, files_per_trigger: int = 1, timeout_s: int | None = None
) -> DataFrame:
    """Process everything available at source into the weekly table under
    root, then return the table.

    However long that takes, unless timeout_s sets a limit: then the stream
    stops with an error, and the next run goes on where it stopped.
    """
    table_dir = table_dir_for(root, source)
    query = start_weekly_upsert(spark, source, table_dir, files_per_trigger)
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream over {source} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
    return read_weekly_table(spark, table_dir)
