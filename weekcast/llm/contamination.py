"""Benchmark decontamination: find test passages in documents by Wu-Manber multi-pattern search over words."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.session import cut_lineage, stage

#: Benchmark text that one search pass holds, in bytes; more is searched in further passes.
PASS_BYTES = 4 << 20

# In UTF-8, bytes from 0x80 belong to non-ASCII characters, which all count as word characters.
_WORD = set((string.ascii_lowercase + string.digits).encode()) | set(range(128, 256))
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b in _WORD else 32 for b in range(256)
)

HITS = "n_words long, spans array<struct<start:int,stop:int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of any non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


class WindowSearch:
    """Wu-Manber search for word windows of one length.

    The shift table tells, for the last block of words under the search
    position, how far the next possible end of a window lies, so most
    positions are never looked at. At shift 0 the block selects the windows
    that end with it, their first block narrows them down, and comparing the
    words themselves confirms an occurrence.
    """

    def __init__(self, windows: dict[tuple[bytes, ...], set[str]], length: int):
        self.length, self.block = length, min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list]] = defaultdict(lambda: defaultdict(list))
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                part = window[end - self.block : end]
                self.shift[part] = min(self.shift.get(part, self.far), length - end)
            self.buckets[window[-self.block :]][window[: self.block]].append((window, items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(first word, items) of every occurrence."""
        shift, far, block, length, end = self.shift.get, self.far, self.block, self.length, self.length
        while end <= len(words):
            last = tuple(words[end - block : end])
            step = shift(last, far)
            if step:
                end += step
                continue
            start = end - length
            for window, items in self.buckets[last].get(tuple(words[start : start + block]), ()):
                if window == tuple(words[start:end]):
                    yield start, items
            end += 1


def build_searches(items: Iterable[tuple[str | None, str | None]], window: int) -> list[WindowSearch]:
    """One search per window length: `window` words, or a whole item that has fewer."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            by_length[length][tuple(words[i : i + length])].add(item)
    return [WindowSearch(windows, length) for length, windows in sorted(by_length.items())]


def search_words(words: list[bytes], searches: list[WindowSearch]) -> tuple[list[tuple[int, int]], set[str]]:
    """Merged spans of words inside any occurrence, and the items that occur."""
    found = [(start, start + s.length, items) for s in searches for start, items in s.find(words)]
    spans: list[tuple[int, int]] = []
    for start, stop, _ in sorted(found, key=lambda f: f[:2]):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(stop, spans[-1][1]))
        else:
            spans.append((start, stop))
    return spans, set().union(*(items for *_, items in found)) - {None}


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside an occurrence), spans (word ranges) and items (sorted ids).

    Benchmark items are cut into windows of `window` consecutive words; an
    item with fewer words is one window, an item without words none. Null
    texts have no words. An item without an id marks words but is not listed.

    Documents are searched where they are read. The benchmark goes to the
    executors in passes of at most PASS_BYTES of text, one at a time, so memory
    stays bounded however many test sets there are. With several passes the
    findings, without the texts, are brought together row by row. Rows that share
    an id, or have none, stay apart.
    """
    spark = docs.sparkSession
    tests = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    # Ids travel as text: next to a null, numbers would become floating-point ones in Python.
    rows_in = docs.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).alias("text"))
    if passes > 1:
        rows_in = stage(rows_in.withColumn("row", F.monotonically_increasing_id()))
    else:
        rows_in = rows_in.withColumn("row", F.lit(0).cast("long"))
    found = []
    for k in range(passes):
        part = tests.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k) if passes > 1 else tests
        shared = spark.sparkContext.broadcast([tuple(r) for r in part.collect()])

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            searches = build_searches(shared.value, window)
            for batch in batches:
                rows = []
                for row, i, t in zip(batch["row"], batch["doc_id"], batch["text"]):
                    words = words_of(t)
                    spans, items = search_words(words, searches)
                    rows.append((row, i, len(words), [{"start": a, "stop": b} for a, b in spans], sorted(items)))
                yield pd.DataFrame(rows, columns=["row", "doc_id", "n_words", "spans", "items"])

        hits = rows_in.mapInPandas(search, "row long, doc_id string, " + HITS)
        if passes > 1:
            hits = cut_lineage(hits)
            shared.destroy()
        found.append(hits)
    if passes == 1:
        hits = found[0]
    else:
        together = found[0]
        for more in found[1:]:
            together = together.unionByName(more)
        hits = together.groupBy("row").agg(
            F.first("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            _merge(F.array_sort(F.flatten(F.collect_list("spans")))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return hits.select(F.col("doc_id").cast(docs.schema[doc_id].dataType).alias("doc_id"), "n_words", n_hit.alias("n_hit"), "spans", "items")


def _merge(spans):
    """Sorted word ranges with those that overlap or touch joined."""
    none = F.array().cast("array<struct<start:int,stop:int>>")

    def add(done, s):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["stop"], s["stop"]).alias("stop"))
        apart = last.isNull() | (s["start"] > last["stop"])
        return F.when(apart, F.concat(done, F.array(s))).otherwise(
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
        )

    return F.aggregate(spans, none, add)
