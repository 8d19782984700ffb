"""Column and row cleaning before modelling: sparse-column report, encoders,
imputation, frequency and date filters.

All of these are single-pass aggregations or joins against small per-group
statistics, so a hot store (one store holding a large share of the rows)
never has to fit in one task: group statistics are combined map-side and
joined back, where adaptive execution splits a skewed join partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.functions.keys import strict_key

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def filled_share_report(df: DataFrame, threshold: float = 0.80, keep: Sequence[str] = ()) -> DataFrame:
    """Per column: share of non-null (and, for text, non-empty) values; kept if
    the share is strictly above threshold or the column is in keep.

    One aggregation pass computes every column's filled count; the single
    result row is turned into one row per column with unpivot, so nothing
    goes through the driver.
    """
    types = {f.name: f.dataType for f in df.schema.fields}

    def filled(c: str) -> Column:
        cond = F.col(c).isNotNull()
        if isinstance(types[c], T.StringType):
            cond = cond & (F.col(c) != F.lit(""))
        return F.count_if(cond).cast("double")

    counts = df.agg(
        F.count(F.lit(1)).cast("double").alias("__rows"), *[filled(c).alias(c) for c in df.columns]
    )
    long = counts.unpivot("__rows", list(df.columns), "column_name", "filled")
    share = F.try_divide(F.col("filled"), F.col("__rows"))
    return long.select(
        "column_name",
        share.alias("filled_share"),
        ((F.coalesce(share, F.lit(0.0)) > F.lit(threshold)) | F.col("column_name").isin(*keep)).alias("kept"),
    )


def label_codes(df: DataFrame, col: str, out: str = "code") -> DataFrame:
    """Integer codes 0..n-1 for the distinct non-null values of col in
    ascending binary order; null, if present, gets n.

    The window runs over the distinct values only, whose number is the
    column's cardinality (chains, campaigns), not the row count.
    """
    values = df.select(col).distinct()
    n = F.count(col).over(Window.partitionBy())
    order = Window.orderBy(F.col(col).asc_nulls_last())
    return values.select(
        col,
        F.when(F.col(col).isNull(), n).otherwise(F.row_number().over(order) - 1).cast("int").alias(out),
    )


def split_by_date(
    df: DataFrame,
    date_col: str,
    train: tuple[dt.date, dt.date] = (dt.date(2019, 1, 1), dt.date(2023, 12, 31)),
    test: tuple[dt.date, dt.date] = (dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
) -> DataFrame:
    """Tag rows 'train' or 'test' by inclusive date ranges; drop other rows."""
    d = F.col(date_col)
    split = (
        F.when(d.between(F.lit(train[0]), F.lit(train[1])), F.lit("train"))
        .when(d.between(F.lit(test[0]), F.lit(test[1])), F.lit("test"))
    )
    return df.withColumn("split", split).where(F.col("split").isNotNull())


def frequent_keys(
    df: DataFrame, key_cols: Sequence[str], min_rows: int = 100, key: str = "series_key", require: Sequence[str] = ()
) -> DataFrame:
    """Rows whose key (parts joined with '_', null if a part is null) has more
    than min_rows rows, counted after dropping rows missing any of require.

    Counts are a partial aggregation; the passing keys are joined back with a
    left-semi join, so the rows of one hot key are never gathered in one task.
    """
    rows = df.withColumn(key, strict_key(key_cols))
    if require:
        rows = rows.dropna(subset=list(require))
    passing = (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") > F.lit(min_rows))
        .select(key)
    )
    return rows.join(passing, on=key, how="left_semi")


def group_mean_impute(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    min_share: float = 0.40,
) -> DataFrame:
    """Fill nulls of each column with its group mean when at least min_share
    of the group's rows have a value; rows with a null group key stay as
    they are. Each column is judged on its own.
    """
    stats = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count(c).alias(f"__c_{c}") for c in columns],
        *[F.avg(c).alias(f"__m_{c}") for c in columns],
    )
    joined = df.join(stats, on=list(group_cols), how="left")
    filled = {
        c: F.when(
            F.col(c).isNull() & (F.col(f"__c_{c}") / F.col("__n") >= F.lit(min_share)), F.col(f"__m_{c}")
        ).otherwise(F.col(c))
        for c in columns
    }
    return joined.withColumns(filled).select(*df.columns)


def non_finite_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Positive or negative infinity and NaN in floating columns become null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [c for c in (columns or df.columns) if isinstance(types[c], (T.FloatType, T.DoubleType))]
    inf = float("inf")
    return df.withColumns(
        {c: F.when(~F.isnan(c) & (F.abs(F.col(c)) != F.lit(inf)), F.col(c)) for c in cols}
    )


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns of df, except those excluded."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC) and f.name not in exclude]
