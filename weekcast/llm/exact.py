"""Exact duplicates by progressive refinement: length, then the hash of a prefix, then the hash of the whole text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import FILTER_BUCKETS, join_spread
from weekcast.session import cut_lineage

#: Code points that the second step hashes.
PREFIX_CHARS = 256


def exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", carry: Sequence[Column] = ()
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and the `carry` expressions.

    Of equal texts the row with the largest doc_id stays. A null text counts
    as empty, so empty and null texts are one group. A row repeated with the
    same id is kept each time. Columns of `docs` with other names are ignored.

    Each step reads further into fewer texts: lengths that occur once are
    settled first, then prefixes that occur once among the rest, and only
    what is left is hashed whole. The first two steps meet the texts where
    they are read, as broadcast filters of bounded size that may let a row
    too many pass but never drop one; only ids and hashes are shuffled.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("_text"), *carry)
    texts = texts.withColumn("_size", F.octet_length("_text"))

    # Lengths beyond the filter's bound always pass on to the next step.
    lengths = texts.where(F.col("_size") < FILTER_BUCKETS).groupBy("_size").count().where("count > 1")
    repeated_length = F.broadcast(lengths.select("_size", F.lit(True).alias("_repeated")))
    sized = texts.join(repeated_length, "_size", "left").withColumn(
        "_head",
        F.when(
            F.col("_repeated") | (F.col("_size") >= FILTER_BUCKETS),
            F.xxhash64("_size", F.substring("_text", 1, PREFIX_CHARS)),
        ),
    )
    heads = sized.where(F.col("_head").isNotNull()).groupBy("_head").count().where("count > 1").select("_head")
    bucket = F.pmod("_head", F.lit(FILTER_BUCKETS))
    repeated_head = heads.select(bucket.alias("_bucket")).distinct().withColumn("_again", F.lit(True))

    # A text settled earlier gets a key of its own, so that the join below spreads such rows evenly.
    hashed = (
        sized.withColumn("_bucket", bucket)
        .join(F.broadcast(repeated_head), "_bucket", "left")
        .withColumn(
            "_key",
            F.when(F.col("_again"), F.sha2("_text", 256)).otherwise(F.concat(F.lit("-"), F.col("doc_id").cast("string"))),
        )
        .drop("_text", "_size", "_repeated", "_head", "_bucket")
    )
    hashed = cut_lineage(hashed)
    groups = (
        hashed.where("_again")
        .groupBy("_key")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    joined = join_spread(hashed, groups, ["_key"], "group_size", spread=F.xxhash64("doc_id"))
    keep = F.coalesce("keep_id", "doc_id")
    return joined.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        *[c for c in hashed.columns if c not in ("doc_id", "_key", "_again")],
    )
