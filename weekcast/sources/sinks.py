"""Writing results: guarded table overwrites, CSV exports and run publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weekcast.session import cut_lineage

OUTPUT_CONF = "weekcast.output.dir"


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: the session's weekcast.output.dir setting,
    else a 'weekcast' folder under the session's warehouse folder."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/weekcast"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Overwrite a Parquet table at path; an empty input leaves it untouched.

    The rows are materialised once, so finding out whether there are any does
    not run the plan a second time. Returns whether anything was written.
    """
    df = cut_lineage(df)
    if df.isEmpty():
        return False
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return True


def write_label(df: DataFrame, path: str, label: str, partition_by: Sequence[str] = ()) -> None:
    """Replace everything that the table at path holds under a run label; other labels stay."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/run_label={label}")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with a header row."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read CSV files that share one header (columns are taken by position)."""
    reader = spark.read.option("header", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_csv_by_name(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Stack CSV files whose headers differ, aligning columns by name.

    Spark's CSV reader maps every file to the first header by position, so
    files with other column sets are read one folder or file at a time and
    stacked with unionByName; a column a file lacks is null in its rows.
    The loop is over files, never over rows.
    """
    parts = [spark.read.option("header", True).option("inferSchema", True).csv(p) for p in paths]
    if not parts:
        raise ValueError("no CSV paths given")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write df as the table at path and return the table as written.

    Reading the written table back means callers that go on to use the
    result do not recompute the plan. An empty result leaves an existing
    table untouched and is returned as is.
    """
    if write_table(df, path):
        return df.sparkSession.read.parquet(path)
    return df
