"""Near-duplicate documents by SetSketch: banded registers propose pairs, a likelihood test thins them, full sets decide."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import keep_buckets
from weekcast.llm.components import connected_components
from weekcast.session import cut_lineage

#: Words are runs of anything but ASCII white space, with A-Z lower-cased.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: A sketch has BANDS * ROWS registers. At a similarity of 0.75 all bands miss a pair once in 5,000.
BANDS, ROWS = 40, 6
#: Base of the register scale, and the exponent that register 0 stands for.
BASE, TOP = 1.08, 3.5
#: A pair is given up when every similarity that would do is this much less likely (natural logarithm) than the best estimate.
DOUBT = 6.0
#: Bins of the sample that is taken of a set's items where sketches alone leave many pairs open.
BINS = 1024
#: Members of a bucket that are compared with as many others in one piece of work.
PART = 1000

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2)
_POWERS = _FACTORS[:8]


class _WordHashes(dict):
    """Hashes of the words met so far, forgotten when they become too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(words: list[bytes], hashes: dict, size: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of `size` words; fewer words are one run, no words none."""
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = min(size, len(words))
    total = np.full(len(h) - n + 1, n, np.uint64)
    for i in range(n):
        total = _mix(total * _POWERS[i] + h[i : len(h) - n + 1 + i])
    return np.unique(total)


def sketch(items: np.ndarray) -> np.ndarray:
    """Registers of a set: how small the least of its exponential variates is, on a scale of powers of BASE, in a byte.

    Each register has variates of its own, made from the items' hashes, so the
    registers of a union are the larger of both, and equal registers tell of
    common items.
    """
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(items), 256):
        np.minimum(least, (items[i : i + 256, None] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    variate = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64)
    return np.clip((TOP - np.log(variate)) / np.log(BASE), 0, 255).astype(np.uint8)


def sample(items: np.ndarray) -> np.ndarray:
    """One byte for each of BINS equal ranges of hashes: a digest (1 to 255) of the set's least item there, 0 for none."""
    bins, first = np.unique(items >> np.uint64(64 - BINS.bit_length() + 1), return_index=True)
    out = np.zeros(BINS, np.uint8)
    out[bins.astype(np.int64)] = items[first] % np.uint64(255) + np.uint64(1)
    return out


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = _WordHashes()
    for batch in batches:
        rows = []
        for i, text in zip(batch["doc_id"], batch["text"]):
            words = _words(text)
            items = shingles(words, hashes)
            if len(items):
                rows.append((i, len(items), xxhash.xxh3_128_digest(b" ".join(words)), sketch(items).tobytes()))
            else:
                rows.append((i, 0, None, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "same", "sketch"])


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = _WordHashes()
    for batch in batches:
        items = [shingles(_words(t), hashes).view(np.int64) for t in batch["text"]]
        yield pd.DataFrame({"id": batch["doc_id"], "items": items})


def _samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = _WordHashes()
    for batch in batches:
        samples = [sample(shingles(_words(t), hashes)).tobytes() for t in batch["text"]]
        yield pd.DataFrame({"id": batch["doc_id"], "sample": samples})


def sample_allows(x: np.ndarray, y: np.ndarray, n_x: np.ndarray, n_y: np.ndarray, similarity: float) -> np.ndarray:
    """For rows of samples and their set sizes: False where at least `similarity` is all but impossible.

    The bins that either set fills are a sample, without replacement, of the
    union. The more of the union it covers, the less chance is left in it, so
    sets of few items are told apart almost exactly.
    """
    filled = ((x | y) > 0).sum(axis=1)
    share = np.clip(((x == y) & (x > 0)).sum(axis=1) / np.maximum(filled, 1), 1e-9, 1 - 1e-9)
    left = 1 - np.minimum(filled * (1 + similarity) / (n_x + n_y), 0.95)
    unlikely = share * np.log(share / similarity) + (1 - share) * np.log((1 - share) / max(1 - similarity, 1e-9))
    return (share >= similarity) | (filled * unlikely / left <= DOUBT)


def _possible(similarity: float):
    """A function of rows of registers and their set sizes: False where at least `similarity` is all but impossible."""
    grid = np.append(np.linspace(0, 1, 101), similarity)
    enough = grid >= similarity

    def larger(x: np.ndarray) -> np.ndarray:
        """Chance that a register of one set exceeds the other's, x being the share of items that only the first has."""
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    def possible(x: np.ndarray, y: np.ndarray, n_x: np.ndarray, n_y: np.ndarray) -> np.ndarray:
        over, under = (x > y).sum(axis=1)[:, None], (x < y).sum(axis=1)[:, None]
        share = (n_x / (n_x + n_y))[:, None]
        first, second = larger(share - (1 - share) * grid), larger((1 - share) - share * grid)
        same = np.clip(1 - first - second, 1e-9, 1)
        fit = over * np.log(first) + under * np.log(second) + (x.shape[1] - over - under) * np.log(same)
        return fit[:, enough].max(axis=1, initial=-np.inf) >= fit.max(axis=1, initial=-np.inf) - DOUBT

    return possible


def near_duplicates(docs: DataFrame, similarity: float = 0.75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest doc_id linked with it, directly or not) and kept.

    Two documents are linked when the Jaccard similarity of their sets of
    five-word shingles is at least `similarity`. A text of fewer words is one
    shingle; texts without words are linked with nothing. Ids are distinct
    whole numbers; a row without an id is left as it is.

    Copies that read the same word for word are settled first, so the search
    sees each text once. In every bucket of equal bands, all members are first
    compared with its smallest id only. Where that leaves several components
    in a bucket, the members outside its largest one are compared with all
    others, so no proposed link between components is skipped, yet a bucket of
    many copies never makes all its pairs. Every link is confirmed on full sets.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # Ids travel as text: next to a null, numbers would become floating-point ones in Python.
    known = cut_lineage(
        texts.withColumn("doc_id", F.col("doc_id").cast("string"))
        .mapInPandas(_sketches, "doc_id string, n_shingles long, same binary, sketch binary")
        .withColumn("doc_id", F.col("doc_id").cast("long"))
    )
    distinct = cut_lineage(
        known.where("same is not null and doc_id is not null")
        .groupBy("same")
        .agg(F.min("doc_id").alias("id"), F.min_by("n_shingles", "doc_id").alias("n"), F.min_by("sketch", "doc_id").alias("sketch"))
    )
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.substring("sketch", k * ROWS + 1, F.lit(ROWS)))
    )
    members = distinct.select("id", F.posexplode(bands).alias("k", "band"))
    pivots = members.groupBy("band").agg(F.min("id").alias("pivot"), F.count("*").alias("size")).where("size > 1")
    members = cut_lineage(members.join(pivots.select("band", "pivot"), "band"))

    first = members.where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    first = cut_lineage(first)
    links = cut_lineage(_confirmed(texts, _likely(distinct, first, similarity), similarity))
    labels = connected_components(links)

    labelled = members.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    counts = labelled.groupBy("band", "component").agg(F.count("*").alias("size"))
    largest = (
        counts.groupBy("band")
        .agg(
            F.max_by("component", F.struct("size", "component")).alias("largest"),
            F.count("*").alias("components"),
            F.ceil(F.sum("size") / PART).cast("int").alias("asked_parts"),
            F.ceil((F.sum("size") - F.max("size")) / PART).cast("int").alias("asking_parts"),
        )
        .where("components > 1")
        .select("band", "largest", "asked_parts", "asking_parts")
    )
    open_members = labelled.join(largest, "band").select("band", "k", "asked_parts", "asking_parts", "largest", "id", "component")
    second = _across_components(open_members, distinct, texts, similarity).join(first, ["a", "b"], "left_anti")
    more = cut_lineage(_confirmed(texts, cut_lineage(second), similarity))
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    component = distinct.join(labels, "id", "left").select("same", F.coalesce("component", "id").alias("component"))
    # Texts without words get keys of their own, so that they spread evenly over the join.
    key = F.coalesce("same", F.col("doc_id").cast("string").cast("binary"))
    return (
        known.withColumn("same", key)
        .join(component, "same", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _across_components(members: DataFrame, distinct: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Likely pairs (a, b) of a bucket whose documents are in different components so far.

    Members outside the bucket's largest component ask, all members are asked.
    Both are cut into parts of about PART documents, and each part that asks
    meets each part that is asked in a task of its own. A bucket with few
    documents outside the largest component is thus copied a few times only,
    however large it is. Sketches, then samples of the sets, are compared there,
    so that only pairs which may reach the similarity leave it, each from the
    first band that both documents share.
    """
    possible = _possible(similarity)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        ids, n, component, asks = (block[c].to_numpy() for c in ("id", "n", "component", "asks"))
        registers = np.frombuffer(b"".join(block["sketch"]), np.uint8).reshape(len(block), BANDS * ROWS)
        samples = np.frombuffer(b"".join(block["sample"]), np.uint8).reshape(len(block), BINS)
        bands = registers.reshape(len(block), BANDS, ROWS)
        k, largest = block["k"].iloc[0], block["largest"].iloc[0]
        found = []
        for x in np.flatnonzero(asks):
            # Of two documents outside the largest component, the one with the smaller id asks.
            other = ~asks & (component != component[x]) & ((component == largest) | (ids > ids[x]))
            y = np.flatnonzero(other & (np.minimum(n, n[x]) >= similarity * np.maximum(n, n[x]) - 1e-9))
            y = y[~(bands[y, :k] == bands[x, :k]).all(axis=2).any(axis=1)]
            y = y[possible(registers[np.full(len(y), x)], registers[y], n[np.full(len(y), x)], n[y])]
            y = y[sample_allows(samples[x], samples[y], n[x], n[y], similarity)]
            found += [(min(ids[x], i), max(ids[x], i)) for i in ids[y]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    members = cut_lineage(members)
    samples = keep_buckets(texts, members.select(F.col("id").alias("doc_id")), "doc_id").mapInPandas(_samples, "id long, sample binary")

    def deal(rows: DataFrame, own: str, met: str) -> DataFrame:
        """Each row in its own part, once for every part that it meets."""
        part = F.pmod(F.xxhash64("id"), F.col(f"{own}_parts")).cast("int")
        return rows.withColumn(own, part).withColumn(met, F.explode(F.sequence(F.lit(0), F.col(f"{met}_parts") - 1)))

    asking = deal(members.where("component != largest"), "asking", "asked").withColumn("asks", F.lit(True))
    asked = deal(members, "asked", "asking").withColumn("asks", F.lit(False))
    blocks = asking.unionByName(asked).join(distinct.select("id", "n", "sketch").join(samples, "id"), "id")
    return blocks.groupBy("band", "asking", "asked").applyInPandas(compare, "a long, b long")


def _likely(distinct: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose sketches don't rule the similarity out."""
    likely_rows = _possible(similarity)

    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(len(s), BANDS * ROWS) for s in (a, b))
        return pd.Series(likely_rows(x, y, n_a.to_numpy(), n_b.to_numpy()))

    side = {k: distinct.select(F.col("id").alias(k), F.col("n").alias(f"n_{k}"), F.col("sketch").alias(f"s_{k}")) for k in "ab"}
    near_size = F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * F.lit(similarity) - 1e-9
    return cut_lineage(
        pairs.join(side["a"], "a").join(side["b"], "b").where(near_size).where(possible("s_a", "s_b", "n_a", "n_b")).select("a", "b")
    )


def _confirmed(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = cut_lineage(keep_buckets(texts, ids, "doc_id").mapInPandas(_sets, "id long, items array<long>"))
    common = F.size(F.array_intersect("items_a", "items_b"))
    either = F.size("items_a") + F.size("items_b") - common
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("items_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("items").alias("items_b")), "b")
        .where(common >= F.lit(similarity) * either - 1e-9)
        .select("a", "b")
    )
