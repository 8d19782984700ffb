"""Toxic text: undo disguised spelling under a character model, then look for words that mark toxic documents."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters that digits and signs stand for in disguised words.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}

_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[a-z](?=[^a-z]*[a-z])[^a-z]*[0-9@$!|+]|[0-9@$!|+][a-z]{2}|([^\W\d_])\1\1|[a-z][.\-_*][a-z][.\-_*][a-z]")
_SPACED = re.compile(r"(?<!\w)\w(?:[ .\-_*]\w){3,}(?!\w)")
#: Where words can meet inside a token: at signs that neither join nor stand for letters, at those that join too, and at any sign.
_CUTS = (re.compile(r"[^\w@$!|+.\-*]+"), re.compile(r"(?:[^\w@$!|+]|_)+"), re.compile(r"[\W_]+"))
#: Lengths of word beginnings that can mark a document, beside whole words.
STEMS = (4, 5, 6, 7, 8)

_SYMBOLS = 27  # a-z, and 0 for anything else


def letter_triples(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Counts of letter triples over all documents: 27 x 27 x 27, with 0 for anything but a-z.

    Each task adds up its own texts, so at most 19,683 numbers reach the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_SYMBOLS**3, np.int64)
        code = np.zeros(256, np.int32)
        code[97:123] = code[65:91] = np.arange(1, 27)
        for b in batches:
            for t in b["text"]:
                c = code[np.frombuffer(f" {t or ''} ".encode("utf-8", "surrogatepass"), np.uint8)]
                if len(c) > 2:
                    total += np.bincount((c[:-2] * _SYMBOLS + c[1:-1]) * _SYMBOLS + c[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"triple": seen, "n": total[seen]})

    rows = (
        docs.select(F.col(text).alias("text"))
        .mapInPandas(count, "triple int, n long")
        .groupBy("triple")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    counts = np.zeros(_SYMBOLS**3)
    for r in rows:
        counts[r["triple"]] = r["n"]
    return counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)


class Restorer:
    """Finds the likeliest plain spelling of a disguised word.

    A word is a lattice: a digit or sign may be any letter that it stands for,
    signs between letters may go, and a letter repeated three times or more
    was written once or twice. The Viterbi algorithm picks the path that the
    counts of letter triples make likeliest.
    """

    def __init__(self, triples: np.ndarray):
        smooth = triples + 0.5
        self.log = np.log(smooth / smooth.sum(axis=2, keepdims=True)).tolist()

    def restore(self, word: str) -> str:
        steps, i = [], 0
        while i < len(word):
            run = i
            while run < len(word) and word[run] == word[i]:
                run += 1
            letters = [word[i]] if word[i].isalpha() else list(STANDS_FOR.get(word[i], ""))
            if letters:
                times = (1, 2) if run - i > 2 else (run - i,)
                steps.append([x * n for x in letters for n in times])
            i = run
        # A path links to the one before it, so that long words take time in proportion to their length.
        paths = {(0, 0): (0.0, None)}
        for options in [*steps, [" "]]:
            ahead: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (score, before) in paths.items():
                for option in options:
                    x, y, s = a, b, score
                    for c in option:
                        z = ord(c) - 96 if "a" <= c <= "z" else 0
                        s += self.log[x][y][z]
                        x, y = y, z
                    if (x, y) not in ahead or s > ahead[x, y][0]:
                        ahead[x, y] = (s, (before, option))
            paths = ahead
        best = max(score for score, _ in paths.values())
        return max(self.spelled(path) for score, path in paths.values() if score == best).strip()

    @staticmethod
    def spelled(path: tuple | None) -> str:
        parts = []
        while path:
            path, option = path
            parts.append(option)
        return "".join(reversed(parts))

    def plain(self, token: str) -> set[str]:
        """Plain spellings of a token and of the words that signs part in it, as far as they are disguised."""
        if not _DISGUISED.search(token):
            return set()
        parts = {token, *(part for cut in _CUTS for part in cut.split(token))}
        return {self.restore(part) for part in parts if _DISGUISED.search(part)}


def words_of(text: str | None, restorer: Restorer, memory: dict[str, list[str]]) -> set[str]:
    """The distinct words of a text in lower case, with the plain spelling of disguised ones."""
    low = (text or "").lower()
    found: set[str] = set()
    for token in set(low.split()):
        words = memory.get(token)
        if words is None:
            if len(memory) > 300_000:
                memory.clear()
            words = memory[token] = [*_WORD.findall(token), *restorer.plain(token)]
        found.update(words)
    for spaced in _SPACED.findall(low):
        # The first letter may be a word of its own, as in 'a s p a c e d word'.
        joined = re.sub(r"[ .\-_*]", "", spaced)
        found.update((restorer.restore(joined), restorer.restore(joined[1:])))
    return found


def marks_of(word: str) -> list[int]:
    """Hashes of a whole word and of its beginnings."""
    return [zlib.crc32(f"{word} ".encode("utf-8", "surrogatepass"))] + [
        zlib.crc32(word[:n].encode("utf-8", "surrogatepass")) for n in STEMS if len(word) >= n
    ]


@dataclass
class ToxicityModel:
    """Marks (hashed words and word beginnings) with the chance that a document holding one is toxic."""

    triples: np.ndarray
    marks: dict[int, float] = field(default_factory=dict)
    otherwise: float = 0.0


def choose_marks(documents: list[np.ndarray], toxic: np.ndarray, doubt: float = 3.0, least: float = 0.3) -> tuple[dict[int, float], float]:
    """Marks that explain the toxic documents, and the chance that one without any is toxic.

    Again and again the mark is taken that best tells the toxic documents not
    yet explained from all clean ones, so words that merely accompany an
    insult, as in copies of one text, get no credit for it. `doubt` weighs the
    overall rate against what was seen of a mark.
    """
    if not len(toxic) or not toxic.any():
        return {}, 0.0
    rate = float(toxic.mean())
    of = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    names, terms = np.unique(np.concatenate(documents), return_inverse=True)
    seen = np.bincount(terms, minlength=len(names))
    hits = np.bincount(terms[toxic[of]], minlength=len(names))
    useful = (hits >= 2) & (2 * hits >= seen)
    keep = useful[terms] & toxic[of]
    terms, of = terms[keep], of[keep]
    by_doc, by_term = np.argsort(of, kind="stable"), np.argsort(terms, kind="stable")
    doc_at, term_at = np.searchsorted(of[by_doc], np.arange(len(documents) + 1)), np.searchsorted(terms[by_term], np.arange(len(names) + 1))
    open_, left, clean = toxic.copy(), np.where(useful, hits, 0), seen - hits
    marks = {}
    while True:
        score = np.where(useful, (left + doubt * rate) / (left + clean + doubt), 0)
        best = int(score.argmax())
        if score[best] < least or left[best] < 2:
            return marks, float(open_.sum() / max(1, (~toxic).sum() + open_.sum()))
        marks[int(names[best])] = float((hits[best] + doubt * rate) / (seen[best] + doubt))
        for d in of[by_term[term_at[best] : term_at[best + 1]]]:
            if open_[d]:
                open_[d] = False
                left[terms[by_doc[doc_at[d] : doc_at[d + 1]]]] -= 1


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, doc_id: str = "doc_id", text: str = "text", label: str = "toxic"
) -> ToxicityModel:
    """Learn from at most about sample_rows labelled documents; the character model counts all documents.

    labels has doc_id and a 0/1 label; rows with a null in either are left out.
    Without labels, every text gets the score 0.
    """
    model = ToxicityModel(letter_triples(docs, text))
    known = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).select(F.col(doc_id).alias("_id"), F.col(label).alias("toxic"))
    share = sample_rows / max(1, known.count())
    drawn = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).limit(2 * sample_rows)
    triples = model.triples

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer, memory = Restorer(triples), {}
        for b in batches:
            found = [np.unique([m for w in words_of(t, restorer, memory) for m in marks_of(w)]).astype(np.uint32) for t in b["text"]]
            yield pd.DataFrame({"toxic": b["toxic"], "marks": [f.tobytes() for f in found]})

    # The labelled sample has a fixed size, so it can go to where the texts are.
    sample = (
        docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
        .join(F.broadcast(drawn), "_id")
        .select("text", "toxic")
        .mapInPandas(marks, "toxic int, marks binary")
        .toPandas()
        .drop_duplicates()
        .sort_values(["toxic", "marks"])
    )
    documents = [np.frombuffer(m, np.uint32) for m in sample["marks"]]
    model.marks, model.otherwise = choose_marks(documents, sample["toxic"].to_numpy() == 1)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """`docs` with score, the chance (0 to 1) that a text is toxic, and evidence, the word that speaks most for it.

    Columns so named are replaced. A null or empty text has no evidence and
    the score of a text without marks.
    """

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        restorer, memory, known = Restorer(model.triples), {}, {}
        get = model.marks.get
        for series in texts:
            out = []
            for t in series:
                best, evidence = model.otherwise, None
                for w in words_of(t, restorer, memory):
                    s = known.get(w)
                    if s is None:
                        if len(known) > 300_000:
                            known.clear()
                        s = known[w] = max(get(m, 0.0) for m in marks_of(w))
                    if s > best or s == best and evidence and w < evidence:
                        best, evidence = s, w
                out.append((best, evidence))
            yield pd.DataFrame(out, columns=["score", "evidence"])

    found = F.pandas_udf(score, "score double, evidence string", F.PandasUDFType.SCALAR_ITER)(F.col(text))
    others = [c for c in docs.columns if c not in ("score", "evidence")]
    return docs.withColumn("_found", found).select(*others, "_found.score", "_found.evidence")
