"""Near-duplicate documents by SimHash: an inverted index over the bytes of the fingerprints finds pairs a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from weekcast.llm.common import join_spread
from weekcast.llm.components import connected_components
from weekcast.session import cut_lineage

#: A-Z lower-cased, every other byte as it is.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: A fingerprint has 64 bits in 8 bytes.
BYTES = 8
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str | None, size: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number: the bits set in over half of its shingles' hashes.

    Shingles are runs of `size` words, repeats included; fewer words are one
    shingle, and a text without words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    n = min(size, len(words))
    runs = map(b" ".join, zip(*[words[i:] for i in range(n)]))
    hashes = np.fromiter(map(_hash, runs), "<u8", len(words) - n + 1)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 8192):
        bits = np.unpackbits(hashes[i : i + 8192].view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def _postings(prints: DataFrame, max_bits: int) -> DataFrame:
    """The inverted index: for every choice `at` of 8 - max_bits byte positions, the fingerprints with the same bytes there."""
    masks = [sum(255 << 8 * p for p in at) for at in combinations(range(BYTES), BYTES - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = F.array(*[F.struct(F.lit(i).alias("at"), F.col("print").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(signed)])
    return (
        prints.select("print", F.explode(lists).alias("list"))
        .groupBy("list")
        .agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1)
        .select("list.at", "prints")
    )


def _close_pairs(max_bits: int):
    """A function of batches of the index that yields the pairs (a, b) which differ in at most max_bits bits.

    All members of a list share the bytes that the list stands for, so only the
    max_bits bytes left over need checking. For each way to flip bits there,
    the flipped members are looked up among all members, in all lists of the
    batch at once: the work grows with the members, not with their pairs.
    """
    free = np.array(
        [[p for p in range(BYTES) if p not in at] for at in combinations(range(BYTES), BYTES - max_bits)], np.uint64
    )
    width = 8 * max_bits
    flips = [sum(1 << b for b in bits) for n in range(1, max_bits + 1) for bits in combinations(range(width), n)]

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["prints"].map(len).to_numpy()
            prints = np.concatenate(batch["prints"].to_numpy()).astype(np.int64)
            place = free[np.repeat(batch["at"].to_numpy(), size)]
            left = np.repeat(np.arange(len(batch), dtype=np.int64), size) << width
            for i in range(max_bits):
                left |= ((prints.view(np.uint64) >> (np.uint64(8) * place[:, i]) & np.uint64(255)) << np.uint64(8 * i)).view(np.int64)
            order = np.argsort(left)
            left, prints = left[order], prints[order]
            for flip in flips:
                other = left ^ flip
                at = np.minimum(np.searchsorted(left, other), len(left) - 1)
                hit = (left[at] == other) & (other > left)
                if hit.any():
                    yield pd.DataFrame({"a": prints[hit], "b": prints[at[hit]]})

    return pairs


def similar_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints in column `print` that differ in one to max_bits bits, each once.

    Such a pair has at least 8 - max_bits of its 8 bytes in common, place by
    place. Tallying shared bytes in lists of single bytes would mean pairs of a
    256th of all fingerprints with each other. Here a list stands for a whole
    choice of 8 - max_bits positions, so a pair's tally reaches the guaranteed
    minimum exactly when the two meet in a list, and a list has at most
    256 ** max_bits members however large the data and its groups of copies.
    """
    found = _postings(prints, max_bits).mapInPandas(_close_pairs(max_bits), "a long, b long")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def simhash_groups(docs: DataFrame, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, fingerprint (signed 64-bit number) and component_id, the smallest doc_id linked with it.

    Documents are linked, directly or through others, when their fingerprints
    differ in at most max_bits bits (1 to 3). Null texts, and texts without
    words, have the fingerprint 0 and are linked like any other. Ids are
    distinct whole numbers; a row without an id links nothing and its
    component_id is null. Other columns are ignored.
    """
    known = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), _fingerprints(F.col(text)).alias("fingerprint")))
    prints = cut_lineage(
        known.where("doc_id is not null")
        .groupBy(F.col("fingerprint").alias("print"))
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
    )
    pairs = similar_fingerprints(prints.select("print"), max_bits)
    ids = {c: prints.select(F.col("print").alias(c), F.col("id").alias(f"id_{c}")) for c in "ab"}
    links = pairs.join(ids["a"], "a").join(ids["b"], "b").select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    groups = prints.join(connected_components(links), "id", "left").select(
        F.col("print").alias("fingerprint"), F.coalesce("component", "id").alias("component_id"), "n"
    )
    found = join_spread(known, groups, ["fingerprint"], "n", spread=F.xxhash64("doc_id"))
    return found.select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )
