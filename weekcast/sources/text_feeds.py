"""Feeds that arrive as delimited text: typed strictly, with unreadable cells set aside instead of failing the load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.session import stage
from weekcast.sources.feeds import FeedSchemaError

#: Quotes are doubled inside quoted cells, outer spaces belong to the text, and a quoted cell may hold line breaks.
TEXT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

#: Stands for a cell without any characters while reading: only thus does a quoted empty cell stay an empty text.
NOTHING = "\0nothing\0"

#: What a readable cell of each type looks like, and what is said of one that doesn't.
READABLE = {
    T.DateType(): (r"^\d{4}-\d{2}-\d{2}$", "not a date written YYYY-MM-DD"),
    T.TimestampNTZType(): (r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$", "not a time written YYYY-MM-DD hh:mm:ss"),
    T.DoubleType(): (r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$", "not a plain finite number"),
    T.LongType(): (r"^[+-]?\d+$", "not a whole number in range"),
}


def typed_cell(cell: Column, kind: T.DataType) -> Column:
    """The cell's value, or null where it is empty or unreadable."""
    if isinstance(kind, T.StringType):
        return cell
    value = F.when(cell.rlike(READABLE[kind][0]), cell.try_cast(kind))
    # A number too large for a double would come out infinite.
    return F.when(F.abs(value) < float("inf"), value) if isinstance(kind, T.DoubleType) else value


def read_text_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The declared columns of the text files at path, plus `rejected`: an array of (column, text, reason), and `source`.

    `source` tells where a row with rejected cells comes from: its file and all
    its cells as they were written. A header that lacks a declared column fails
    the load, as does a file whose header differs from the others'. Columns
    that aren't declared are ignored. A line without any character is no row.
    """
    reader = spark.read.options(**TEXT_OPTIONS)
    header = reader.csv(path).columns
    missing = [c for c in schema.fieldNames() if c not in header]
    if missing:
        raise FeedSchemaError(f"{path}: the header lacks {', '.join(missing)}")
    text = T.StructType([T.StructField(c, T.StringType()) for c in header])
    # Every file's header is compared with the schema, as cells go by position.
    cells = reader.schema(text).options(multiLine=True, enforceSchema=False, nullValue=NOTHING).csv(path)
    problems = []
    for f in schema.fields:
        if not isinstance(f.dataType, T.StringType):
            wrong = (F.col(f.name) != "") & typed_cell(F.col(f.name), f.dataType).isNull()
            cell = F.struct(F.lit(f.name).alias("column"), F.col(f.name).alias("text"), F.lit(READABLE[f.dataType][1]).alias("reason"))
            problems.append(F.when(wrong, cell))
    rejected = F.array_compact(F.array(*problems)) if problems else F.array().cast("array<struct<column:string,text:string,reason:string>>")
    source = F.struct(F.col("_metadata.file_path").alias("file"), F.to_json(F.struct(*schema.fieldNames())).alias("row"))
    return cells.select(
        *[typed_cell(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields],
        rejected.alias("rejected"),
        F.when(F.size(rejected) > 0, source).alias("source"),
    )


def load_text_feed(spark: SparkSession, path: str, schema: T.StructType, rejects_path: str) -> DataFrame:
    """Load text files with declared types: their rows, and in `unreadable` the names of a row's unreadable columns.

    Unreadable cells are null in the rows, and written to rejects_path with
    their file, row, column, text and reason. An empty cell is null without being
    unreadable; in text columns, a quoted empty cell is the empty text. The files
    are parsed once.
    """
    rows = stage(read_text_feed(spark, path, schema))
    cells = rows.select("source.file", "source.row", F.explode("rejected").alias("cell")).select("file", "row", "cell.*")
    cells.write.mode("overwrite").parquet(rejects_path)
    names = F.array_join("rejected.column", ",")
    return rows.select(*schema.fieldNames(), F.when(F.size("rejected") > 0, names).alias("unreadable"))
