"""From raw documents to a training mix, in five stages.

Toxic documents go, lines that many documents share stay only where they
first occur, one document of each group of near-duplicates stays, documents
with benchmark passages go, and the rest is mixed to target weights.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.common import held_out
from weekcast.llm.contamination import find_benchmark_passages
from weekcast.llm.jobs import MIX_WEIGHTS, TOXIC_FROM, domain_of
from weekcast.llm.lines import apply_keep_bitmaps, line_keep_bitmaps
from weekcast.llm.mixing import mix_sources
from weekcast.llm.near_duplicates import near_duplicates
from weekcast.llm.toxicity import fit_toxicity, score_toxicity
from weekcast.session import ensure_checkpoint_dir, remove_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out("doc_id"))
    return score_toxicity(docs, fit_toxicity(docs, labels)).where(F.col("score") < TOXIC_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines found in ten or more documents stay only in the first of them."""
    left = apply_keep_bitmaps(docs, line_keep_bitmaps(docs, min_docs=10))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    gone = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    hits = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(hits.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the training mix, with how often each is to be seen."""
    mix = mix_sources(docs.withColumn("domain", domain_of()), ["domain", "lang", "source"], MIX_WEIGHTS)
    return mix.select(*docs.columns, "domain", "epochs")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; each result is written beside the checkpoints and read again by the next stage.

    A stage's files are deleted once the next stage is written, so only those of the last one stay.
    """
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        if i:
            remove_folder(spark, f"{folder}/{i - 1}")
    return docs
