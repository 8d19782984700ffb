"""Corpus jobs of (spark, tables_dir): each applies one operator to its whole table and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.common import held_out
from weekcast.llm.contamination import find_benchmark_passages
from weekcast.llm.exact import exact_duplicates
from weekcast.llm.language import fit_language_model, identify_language
from weekcast.llm.lines import apply_keep_bitmaps, line_keep_bitmaps
from weekcast.llm.mixing import mix_sources
from weekcast.llm.near_duplicates import near_duplicates
from weekcast.llm.pages import extract_main_text
from weekcast.llm.resampling import resample
from weekcast.llm.simhash import simhash_groups
from weekcast.llm.tokens import count_tokens
from weekcast.llm.toxicity import fit_toxicity, score_toxicity

#: Target shares of the training mix among siblings; what is not listed weighs 1.
MIX_WEIGHTS = {"curated": 0.4, "web": 0.6} | {
    f"{domain}/{lang}": share for domain in ("curated", "web") for lang, share in (("en", 0.55), ("de", 0.15), ("fr", 0.15), ("es", 0.15))
}
#: Sources that editors look after; all others are plain web crawls.
CURATED_SOURCES = ("src0", "src1", "src2", "src3")

#: A document is taken for toxic from this score on.
TOXIC_FROM = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def domain_of(source: str = "source") -> Column:
    return F.when(F.col(source).isin(*CURATED_SOURCES), "curated").otherwise("web")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half of all tokens, mixed by domain, language and source: the chosen documents and how often each is seen."""
    docs = _table(spark, tables_dir, "documents").withColumn("domain", domain_of())
    mix = mix_sources(docs, ["domain", "lang", "source"], MIX_WEIGHTS)
    return mix.select("doc_id", "domain", "lang", "source", "epochs")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages of ten words, and in which items."""
    hits = find_benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that ten or more documents share: line counts and a digest of what is left."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    left = apply_keep_bitmaps(docs, line_keep_bitmaps(docs, min_docs=10, keep_first=False))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    text = extract_main_text(_table(spark, tables_dir, "pages"))
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_counts(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Tokens of every document under a public byte-pair vocabulary (a file in the folder TOKENIZER_DIR by default)."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(_table(spark, tables_dir, "documents").select("doc_id", "text"), path).drop("text")


def quality_resample(spark: SparkSession, tables_dir: str, target_rows: int = 20_000) -> DataFrame:
    """The half of all documents that reads most like those labelled good, drawn by importance.

    The target model learns from about target_rows labelled documents.
    """
    good = _table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")
    share = int(target_rows / max(1, good.count()) * (1 << 30))
    drawn = good.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(share)).limit(2 * target_rows)
    return resample(_table(spark, tables_dir, "documents"), drawn)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out quarter."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to; the smallest doc_id of a group is kept."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to; the largest doc_id of a group is kept."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    return exact_duplicates(_table(spark, tables_dir, "documents"), carry=[digest])


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out quarter."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(~held_out("doc_id")))
    found = identify_language(docs.select("doc_id", "text"), model, reject_below=0.0)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every document, in hexadecimal, and the group of documents at most two bits apart from one another."""
    groups = simhash_groups(_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
