"""Expressions and steps that several corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.session import cut_lineage

#: The six ASCII white-space characters.
SPACE = " \t\n\x0b\f\r"

#: Most rows that a bucket filter broadcasts, whatever the size of the data.
FILTER_BUCKETS = 1 << 20


def lower_ascii(c: Column) -> Column:
    """A-Z lower-cased, every other character as it is. Pure ASCII values take the faster built-in."""
    return F.when(F.octet_length(c) == F.length(c), F.lower(c)).otherwise(
        F.translate(c, string.ascii_uppercase, string.ascii_lowercase)
    )


def held_out(doc_id: str) -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def bucket_of(*cols: Column) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(FILTER_BUCKETS))


def keep_buckets(rows: DataFrame, wanted: DataFrame, *cols: str) -> DataFrame:
    """The rows whose cols may occur in `wanted`: none that does is lost, some others pass.

    Wide rows are filtered where they are read, without a shuffle: what is
    broadcast is the set of hash buckets in `wanted`, at most FILTER_BUCKETS
    numbers. A caller that needs the exact match joins afterwards.
    """
    buckets = wanted.select(bucket_of(*[F.col(c) for c in cols]).alias("_bucket")).distinct()
    return (
        rows.withColumn("_bucket", bucket_of(*[F.col(c) for c in cols]))
        .join(F.broadcast(buckets), "_bucket", "left_semi")
        .drop("_bucket")
    )


def broadcast_if_small(small: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """A narrow table materialised once, marked for broadcasting only when it has few rows."""
    small = cut_lineage(small)
    return F.broadcast(small) if small.count() <= most_rows else small



def join_spread(rows: DataFrame, table: DataFrame, on: list[str], n: str, spread: Column) -> DataFrame:
    """Left join of `rows` with `table`, which has one row per key and in `n` about how many rows carry that key.

    A key that more than a thousandth of all rows carry would fill a task of
    its own. There are fewer than a thousand such keys, so they are broadcast,
    and their rows are dealt over all tasks by `spread`, which should differ
    from row to row.
    """
    table = cut_lineage(table)
    total = table.agg(F.sum(n)).first()[0] or 0
    is_hot = F.col(n) * 1000 > F.lit(total)
    values = F.struct(*[c for c in table.columns if c not in on])
    hot = table.where(is_hot).select(*on, values.alias("_hot"))
    cold = table.where(~is_hot).select(*on, F.lit(0).cast("long").alias("_deal"), values.alias("_cold"))
    dealt = rows.join(F.broadcast(hot), on, "left").withColumn("_deal", F.when(F.col("_hot").isNull(), 0).otherwise(spread.bitwiseOR(F.lit(1))))
    found = F.coalesce("_hot", "_cold")
    return dealt.join(cold, [*on, "_deal"], "left").select(
        *rows.columns, *[found[c].alias(c) for c in table.columns if c not in on]
    )
