"""Session helpers: a configured local session and lineage cutting."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "weekcast") -> SparkSession:
    """A local session for development and tests: AQE on, UI off, UTC."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    try:
        d = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        d = None
    if d:
        spark.sparkContext.setCheckpointDir(d)
    return d or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; when the session names none, a
    '_checkpoints' folder under the job output root (shared storage on a
    cluster) is set and used."""
    d = checkpoint_dir(spark)
    if d:
        return d
    from weekcast.sources.sinks import output_root

    d = f"{output_root(spark)}/_checkpoints"
    # Only a local master can share a folder of this machine with its executors.
    if not spark.sparkContext.master.startswith("local") and (d.startswith("file:") or "://" not in d and d.startswith("/")):
        raise ValueError(f"{d} is on this machine; set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(d)
    return d


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df in the session's checkpoint folder, ending its lineage.

    Jobs call this on small intermediate tables that several later steps
    read (a store dimension, rolled-up series, a forecast state), so the raw
    feeds behind them are scanned once, plans do not grow with iterations,
    and a lost executor does not replay the work before the cut.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df: DataFrame) -> DataFrame:
    """Materialise df as a columnar table in the session's checkpoint folder.

    For wide tables of which later steps read a few columns at a time.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/stage-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself wrote in this run, wherever it is stored."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
