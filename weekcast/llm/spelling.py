"""Spelling variants: words one edit apart, found by range searches in k-d trees over letter counts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import lower_ascii
from weekcast.session import cut_lineage

#: Letters are counted in this many classes, by code point.
CLASSES = 32
#: Words of a piece of work, and of a leaf in the tree that is searched there.
CELL, LEAF = 10_000, 16
#: Most words that are read to lay the cells out. They decide how evenly work is spread, never what is found.
SAMPLE = 200_000


def code_points(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)


def count_letters(words: list[str]) -> np.ndarray:
    """How often each letter class occurs in each word."""
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * CLASSES + code_points(words) % CLASSES, minlength=len(words) * CLASSES)
    return counts.reshape(len(words), CLASSES).astype(np.int32)


@dataclass
class Node:
    """Words with at most `most` letters of `letter` lie below `low`, the others below `high`; a leaf has a number."""

    leaf: int = -1
    letter: int = 0
    most: int = 0
    low: Node | None = None
    high: Node | None = None


def build_tree(counts: np.ndarray, size: int) -> tuple[Node, int]:
    """A k-d tree whose leaves hold about `size` of the given words, and its number of leaves.

    Each node halves its words as evenly as a single letter can. Words with
    equal counts can't be parted and share a leaf.
    """
    root, leaves = Node(), 0
    open_nodes = [(root, counts)]
    while open_nodes:
        node, rows = open_nodes.pop()
        if len(rows) > size:
            middle = np.partition(rows, (len(rows) - 1) // 2, axis=0)[(len(rows) - 1) // 2]
            below = np.stack([(rows <= middle).sum(axis=0), (rows < middle).sum(axis=0)])
            uneven = np.abs(2 * below - len(rows))
            at, letter = np.unravel_index(uneven.argmin(), uneven.shape)
            if uneven[at, letter] < len(rows):
                node.letter, node.most = int(letter), int(middle[letter] - at)
                low = rows[:, letter] <= node.most
                node.low, node.high = Node(), Node()
                open_nodes += [(node.low, rows[low]), (node.high, rows[~low])]
                continue
        node.leaf = leaves
        leaves += 1
    return root, leaves


def search(tree: Node, counts: np.ndarray, more: int, less: int) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, rows of counts) for every leaf that may hold a word with at most `more` letters added and `less` taken away.

    A leaf is a box of letter counts. What a word must gain and lose to get
    into the box is summed over the letters on the way down, and a subtree is
    left out as soon as either sum is too large.
    """
    start = np.arange(len(counts)), np.zeros(len(counts), np.int32), np.zeros(len(counts), np.int32)
    open_nodes = [(tree, *start, {})]
    while open_nodes:
        node, rows, gain, loss, box = open_nodes.pop()
        if not len(rows):
            continue
        if node.leaf >= 0:
            yield node.leaf, rows
            continue
        have = counts[rows, node.letter]
        least, most = box.get(node.letter, (0, 1 << 30))
        lost = loss + np.maximum(have - node.most, 0) - np.maximum(have - most, 0)
        gained = gain + np.maximum(node.most + 1 - have, 0) - np.maximum(least - have, 0)
        low, high = lost <= less, gained <= more
        open_nodes.append((node.low, rows[low], gain[low], lost[low], box | {node.letter: (least, node.most)}))
        open_nodes.append((node.high, rows[high], gained[high], loss[high], box | {node.letter: (node.most + 1, most)}))


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows of code points of equal length: True where exactly one differs."""
    return (a != b).sum(axis=1) == 1


def one_inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows of code points, b's longer by one: True where b without one of its code points is a."""
    same, shifted = a == b[:, :-1], a == b[:, 1:]
    start = np.where(same.all(axis=1), a.shape[1], same.argmin(axis=1))
    return (shifted | (np.arange(a.shape[1]) < start[:, None])).all(axis=1)


class Cell:
    """Words of one length, in a tree that finds those one edit away from given words."""

    def __init__(self, words: list[str]):
        self.points, counts = code_points(words).reshape(len(words), -1), count_letters(words)
        self.marks = self._marks(counts)
        self.tree, _ = build_tree(counts, LEAF)
        self.members = dict(search(self.tree, counts, 0, 0))

    @staticmethod
    def _marks(counts: np.ndarray) -> np.ndarray:
        """A bit for each letter that occurs and one for each that does so twice: an edit changes one bit per letter at most."""
        return np.packbits(np.concatenate([counts > 0, counts > 1], axis=1), axis=1).view(np.uint64).ravel()

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index pairs (i, j) where an edit turns words[i] into word j of the cell. words have the cell's length or one letter less."""
        none = np.empty(0, np.int64)
        if not words:
            return none, none
        points, counts = code_points(words).reshape(len(words), -1), count_letters(words)
        marks, shorter = self._marks(counts), self.points.shape[1] - points.shape[1]
        edited = one_inserted if shorter else one_replaced
        found = [(none, none)]
        for leaf, rows in search(self.tree, counts, 1, 1 - shorter):
            held = self.members[leaf]
            i, j = np.nonzero(np.bitwise_count(marks[rows, None] ^ self.marks[held]) <= 2 - shorter)
            i, j = rows[i], held[j]
            sure = edited(points[i], self.points[j])
            found.append((i[sure], j[sure]))
        i, j = zip(*found)
        return np.concatenate(i), np.concatenate(j)


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Per word of a cell or asking there: how many near words this shows, and the most frequent one."""
    rows = rows.sort_values("word", ignore_index=True)
    words, n, held = rows["word"].to_numpy(), rows["n"].to_numpy(), np.flatnonzero(rows["held"])
    of, near = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    if len(held):
        cell, size = Cell(list(words[held])), rows["word"].str.len().to_numpy()
        same, shorter = np.flatnonzero(size == len(words[held[0]])), np.flatnonzero(size < len(words[held[0]]))
        i, j = cell.near(list(words[same]))
        of, near = [same[i]], [held[j]]
        # A longer word doesn't ask among shorter ones: it is told here.
        i, j = cell.near(list(words[shorter]))
        of, near = np.concatenate([*of, shorter[i], held[j]]), np.concatenate([*near, held[j], shorter[i]])
        order = np.lexsort((near, -n[near], of))
        of, near = of[order], near[order]
    of, first, count = np.unique(of, return_index=True, return_counts=True)
    best = np.asarray(near)[first]
    return pd.DataFrame({"word": words[of], "n_near": count, "near_n": n[best], "near": words[best]})


def _deal(trees: dict[int, Node]):
    """A function that sends each word to its own cell and to all others that may hold near words of its length or one letter more."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, words in batch.groupby(batch["word"].str.len()):
                counts = count_letters(list(words["word"]))
                own = np.empty(len(words), np.int64)
                for leaf, rows in search(trees[size], counts, 0, 0):
                    own[rows] = leaf
                for longer in (0, 1):
                    if size + longer in trees:
                        for leaf, rows in search(trees[size + longer], counts, 1, 1 - longer):
                            yield words.iloc[rows].assign(size=size + longer, leaf=leaf, held=(own[rows] == leaf) & (longer == 0))

    return deal


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, n_near, near and near_n for the words (word, n) that have others one edit away; near is the most frequent of those.

    An edit inserts, deletes or replaces one code point. It changes the letter
    counts by two at most, so near words lie close to one another in the space
    of letter counts. Words of each length are parted by a k-d tree into cells
    of about CELL words. A word is sent to the cells within reach, where a
    finer tree leaves a few words to compare letter by letter.
    """
    sizes = {r[0]: r[1] for r in vocabulary.groupBy(F.length("word")).count().collect()}
    total = sum(sizes.values())
    share = int(min(1, SAMPLE / max(1, total)) * (1 << 30))
    sample = [r[0] for r in vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < share).select("word").collect()]
    trees, cells = {}, 0
    for size, n in sizes.items():
        drawn = [w for w in sample if len(w) == size]
        trees[size], leaves = build_tree(count_letters(drawn), max(1, CELL * len(drawn) // n))
        cells += leaves
    dealt = vocabulary.select("word", "n").mapInPandas(_deal(trees), "word string, n long, size int, leaf int, held boolean")
    # The rows are few and the work on them is not, so there is a partition for each cell, however small.
    found = (
        dealt.repartition(max(1, cells), "size", "leaf")
        .groupBy("size", "leaf")
        .applyInPandas(_compare, "word string, n_near long, near_n long, near string")
    )
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))
    )


def spelling_variants(words: DataFrame, word: str = "word", min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Per distinct word: n (occurrences), n_near, form, form_n and root.

    `words` has a row per occurrence. Words of fewer than min_chars code points
    or min_count occurrences are left out, nulls too. n_near counts the words
    one edit away. The most frequent of them (of equals, the first in
    code-point order) is the word's form if it is at least `ratio` times as
    frequent, as a correct spelling is next to a slip. root is where the forms
    lead to in the end, the word itself if it has none.
    """
    vocabulary = cut_lineage(
        words.select(F.col(word).alias("word"))
        .where(F.length("word") >= min_chars)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )
    is_form = F.col("near_n") >= ratio * F.col("n")
    known = cut_lineage(
        vocabulary.join(near_words(vocabulary), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("near")).alias("form"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        )
    )
    # Each round doubles the steps that a root is away, and counts grow by `ratio` a step: a few rounds reach every root.
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root"), "_further"))
        if roots.where("_further is not null").isEmpty():
            break
        roots = roots.drop("_further")
    return known.join(roots.drop("_further"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def letter_runs(docs: DataFrame, text: str = "text", min_chars: int = 6) -> DataFrame:
    """`docs` with a row for each run of Latin letters (A-Z, a-z and U+00C0 to U+00FF) of at least min_chars, in column `word`.

    Only A-Z are lower-cased. A null text has no runs.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[A-Za-z\u00C0-\u00FF]{{{min_chars},}}"), F.lit(0))
    return docs.withColumn("word", F.explode(runs)).withColumn("word", lower_ascii(F.col("word")))
