"""Quality by importance resampling: prefer texts that read like the target, by hashed n-gram models."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.session import cut_lineage

BUCKETS = 10_000


class _WordCodes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        code = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        return code


def ngram_buckets(text: str | None, codes: dict) -> np.ndarray:
    """Hash buckets of all words and pairs of neighbouring words, in lower case."""
    words = (text or "").lower().split()
    one = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(20)
    return (np.concatenate([one, two]) % np.uint64(BUCKETS)).astype(np.int64)


def log_ratios(docs: DataFrame, target_ids: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """For each bucket, the log of its share in the target documents over its share in all documents.

    Counts cover all documents. target_ids (one column) must be of bounded
    size, as it is sent to where the texts are. Each task adds up its own
    texts, so at most 2 x 10,000 sums reach the driver.
    """
    target = F.broadcast(target_ids.select(F.col(target_ids.columns[0]).alias("_id")).distinct().withColumn("target", F.lit(True)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, totals = _WordCodes(), np.zeros((2, BUCKETS), np.int64)
        for b in batches:
            for t, wanted in zip(b["text"], b["target"]):
                n = np.bincount(ngram_buckets(t, codes), minlength=BUCKETS)
                totals[0] += n
                if wanted:
                    totals[1] += n
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "every": totals[0], "wanted": totals[1]})

    sums = (
        docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
        .join(target, "_id", "left")
        .select("text", F.coalesce("target", F.lit(False)).alias("target"))
        .mapInPandas(count, "bucket int, every long, wanted long")
        .groupBy("bucket")
        .agg(F.sum("every").alias("every"), F.sum("wanted").alias("wanted"))
        .toPandas()
    )
    shares = np.ones((2, BUCKETS))
    shares[:, sums["bucket"].to_numpy(int)] += sums[["every", "wanted"]].to_numpy(float).T
    shares /= shares.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def kth_largest(rows: DataFrame, key: str, k: int, most_rows: int = 100_000) -> float:
    """The k-th largest value of a numeric column, found by counting ever narrower ranges and never sorting everything."""
    low, high, n = rows.agg(F.min(key), F.max(key), F.count(key)).first()
    if k <= 0 or not n:
        return float("inf")
    k = min(k, n)
    while n > most_rows and low < high:
        step = (high - low) / 1024
        part = F.least(F.floor((F.col(key) - low) / step), F.lit(1023))
        inside = rows.where(F.col(key).between(low, high))
        counts = inside.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high"))
        for r in sorted(counts.collect(), reverse=True):
            if r["n"] >= k:
                break
            k -= r["n"]
        low, high, n = r["low"], r["high"], r["n"]
    inside = rows.where(F.col(key).between(low, high)).select(key) if low < high else None
    return low if inside is None else inside.orderBy(F.desc(key)).limit(k).agg(F.min(key)).first()[0]


def resample(
    docs: DataFrame, target_ids: DataFrame, keep_share: float = 0.5, seed: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: doc_id, log_weight, gumbel_key and selected (its key is among the largest keep_share).

    log_weight is how much likelier the target's n-gram model makes the whole
    text than the model of all texts; Gumbel noise seeded by doc_id turns the
    largest keys into a sample without replacement in proportion to the
    weights. A text without words has weight 0 in logs. Rows repeated with one
    id share its noise; ties at the border are all selected.
    """
    ratios = log_ratios(docs, target_ids, doc_id, text)

    def weigh(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes = _WordCodes()
        for series in texts:
            yield pd.Series([float(ratios[ngram_buckets(t, codes)].sum()) for t in series], dtype="float64")

    weight = F.pandas_udf(weigh, "double", F.PandasUDFType.SCALAR_ITER)(F.col(text))
    even: Column = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 12) + 0.5) / float(1 << 52)
    keyed = cut_lineage(
        docs.select(F.col(doc_id).alias("doc_id"), weight.alias("log_weight"), (-F.log(-F.log(even))).alias("noise"))
        .select("doc_id", "log_weight", (F.col("log_weight") + F.col("noise")).alias("gumbel_key"))
    )
    border = kth_largest(keyed, "gumbel_key", round(keep_share * keyed.count()))
    return keyed.withColumn("selected", F.col("gumbel_key") >= border)
