"""Line deduplication: which lines repeat across documents, as a bitmap per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import SPACE, join_spread, lower_ascii
from weekcast.session import cut_lineage


def split_lines(text: str) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def line_keep_bitmaps(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_docs: int = 2,
    min_chars: int = 1,
    keep_first: bool = True,
) -> DataFrame:
    """doc_id and `keep` for each document that loses lines: bit i%64 of keep[i/64] is 1 where line i stays.

    Lines are compared without white space at their ends and with A-Z
    lower-cased. A key of at least min_chars code points found in at least
    min_docs documents loses all its lines, but for its first one (by doc_id,
    then position) where keep_first is set. Lines beyond the end of `keep`
    stay, as do all lines of a document without a row here, so a bitmap is as
    long as its last dropped line needs and clean documents have none.

    Rows that share an id count as one document; a row without an id keeps
    all its lines.

    Key hashes are range-partitioned together with the document and sorted by
    document and position, so a line that a third of all documents share is
    spread over many partitions. Each partition streams its first occurrences
    and sends one row per key and document on to be counted.
    """
    key = lower_ascii(F.btrim(F.col("line"), F.lit(SPACE)))
    lines = (
        docs.where(F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("doc_id"), F.posexplode(split_lines(text)).alias("pos", "line"))
        .withColumn("key", key)
        .where(F.length("key") >= max(1, min_chars))
        .select("doc_id", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), F.col("key")).alias("h2"))
    )
    lines = cut_lineage(lines)
    ordered = lines.repartitionByRange("h1", "h2", "doc_id").sortWithinPartitions("h1", "h2", "doc_id", "pos")
    firsts = ordered.groupBy("h1", "h2", "doc_id").agg(F.min("pos").alias("pos"))
    repeated = (
        firsts.groupBy("h1", "h2")
        .agg(F.count("*").alias("n_docs"), F.min(F.struct("doc_id", "pos")).alias("first"))
        .where(F.col("n_docs") >= min_docs)
    )
    # A line that very many documents share is not joined in one task.
    dropped = join_spread(lines, repeated, ["h1", "h2"], "n_docs", spread=F.xxhash64("doc_id", "pos")).where("n_docs is not null")
    if keep_first:
        dropped = dropped.where(F.struct("doc_id", "pos") != F.col("first"))
    words = dropped.groupBy("doc_id", F.shiftright("pos", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits")
    )
    return (
        words.groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"), F.max("word").alias("last"))
        .select(
            "doc_id",
            F.transform(
                F.sequence(F.lit(0), F.col("last")),
                lambda w: F.bitwise_not(F.coalesce(F.try_element_at("bits", w), F.lit(0).cast("long"))),
            ).alias("keep"),
        )
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with the lines of `text` that their bitmap keeps, plus n_lines (before) and n_dropped.

    A null text comes back empty. A document without a bitmap keeps its text.
    """
    marks = bitmaps.select(F.col("doc_id").alias("_marked"), F.col("keep").alias("_keep"))
    joined = docs.join(marks, F.col(doc_id) == F.col("_marked"), "left")
    lines = split_lines(text)
    kept = F.filter(lines, lambda _, i: F.coalesce(F.getbit(F.get("_keep", F.shiftright(i, 6)), i % 64), F.lit(1)) == 1)
    left = F.when(F.col("_keep").isNull(), lines).otherwise(kept)
    return (
        joined.withColumn("_left", left)
        .withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("n_dropped", F.col("n_lines") - F.size("_left"))
        .withColumn(text, F.array_join("_left", "\n"))
        .drop("_marked", "_keep", "_left")
    )

