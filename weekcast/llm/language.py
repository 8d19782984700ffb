"""Language identification: averaged embeddings of hashed character runs under a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a text is said to be when no language can be told.
UNKNOWN = "und"

BUCKET_BITS, WIDTH = 12, 16
#: Fewest texts that a language is learned from where it has them.
LEAST_TEXTS = 20
_BUCKETS = 1 << BUCKET_BITS

# Runs are taken over lower-case letters and spaces: ASCII digits and punctuation say nothing of the language.
_KEEP = bytes(b + 32 if 65 <= b <= 90 else 32 if b in b"\t\n\x0b\f\r" else b for b in range(256))
_DROP = bytes(b for b in range(128) if not (65 <= b <= 90 or 97 <= b <= 122 or b in b" \t\n\x0b\f\r"))


def profile(text: str | None) -> np.ndarray:
    """Share of each hash bucket among the runs of 2, 3 and 4 bytes of a whole text."""
    data = f" {text or ''} ".encode("utf-8", "surrogatepass").translate(_KEEP, _DROP)
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    counts = np.zeros(_BUCKETS)
    run = codes
    for n in (2, 3, 4):
        if len(codes) < n:
            break
        run = run[:-1] * np.uint32(263) + codes[n - 1 :]
        hashed = (run * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
        counts += np.bincount(hashed, minlength=_BUCKETS)
    return (counts / max(1.0, counts.sum())).astype(np.float32)


@dataclass
class LanguageModel:
    """Learned languages, and the score that each bucket gives each of them (embedding times softmax weights)."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, profiles: np.ndarray) -> np.ndarray:
        scores = (profiles @ self.weights + self.bias) / self.temperature
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def train(profiles: np.ndarray, languages: list[str], epochs: int = 30, rate: float = 0.05, seed: int = 0) -> LanguageModel:
    """Stochastic gradient descent in small batches with per-weight step sizes, then calibration.

    A fifth of the rows is held back from training; the temperature that makes
    their probabilities most likely is then applied to every score.
    """
    names = sorted(set(languages))
    y = np.array([names.index(x) for x in languages])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    back, fit = order[: len(y) // 5], order[len(y) // 5 :]
    scale = np.float32(np.sqrt(_BUCKETS))  # averages of many runs are small
    params = [rng.normal(0, 0.1, (_BUCKETS, WIDTH)).astype(np.float32), np.zeros((WIDTH, len(names)), np.float32), np.zeros(len(names), np.float32)]
    params[1] += rng.normal(0, 0.1, params[1].shape).astype(np.float32)
    squares = [np.full_like(p, 1e-6) for p in params]
    for _ in range(epochs):
        rng.shuffle(fit)
        for i in range(0, len(fit), 64):
            rows = fit[i : i + 64]
            x = profiles[rows] * scale
            hidden = x @ params[0]
            scores = hidden @ params[1] + params[2]
            p = np.exp(scores - scores.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), y[rows]] -= 1
            p /= len(rows)
            for w, s, g in zip(params, squares, (x.T @ (p @ params[1].T), hidden.T @ p, p.sum(axis=0))):
                s += g * g
                w -= rate * g / np.sqrt(s)
    model = LanguageModel(names, scale * params[0] @ params[1], params[2])
    if len(back):
        def loss(t: float) -> float:
            model.temperature = t
            return -np.log(model.probabilities(profiles[back])[np.arange(len(back)), y[back]] + 1e-9).mean()

        model.temperature = min((0.5, 0.7, 1.0, 1.5, 2.0, 3.0, 5.0), key=loss)
    return model


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = 3000) -> LanguageModel | None:
    """Learn from about sample_rows distinct texts, spread evenly over all languages; None without labelled texts.

    With very many languages there are more texts, as each language has LEAST_TEXTS if that many are labelled.

    Texts are drawn by their own hash, so a text that many rows copy is drawn
    once. Only their profiles reach the driver (16 KB each).
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang).count().orderBy(lang).collect()}
    if not counts:
        return None
    each = max(sample_rows / len(counts), LEAST_TEXTS)
    shares = known.sparkSession.createDataFrame([(k, min(1.0, each / n)) for k, n in counts.items()], "lang string, _share double")
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"lang": b["lang"], "profile": [profile(t).tobytes() for t in b["text"]]})

    drawn = (
        known.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
        .join(F.broadcast(shares), "lang")
        .where(place < F.col("_share"))
        .dropDuplicates(["text"])
        .mapInPandas(profiles, "lang string, profile binary")
        .limit(int(2 * each * len(counts)))
        .toPandas()
        .sort_values(["lang", "profile"])
    )
    if drawn.empty:
        return None
    return train(np.frombuffer(b"".join(drawn["profile"]), np.float32).reshape(len(drawn), -1), list(drawn["lang"]))


def identify_language(
    docs: DataFrame, model: LanguageModel | None, text: str = "text", reject_below: float = 0.5
) -> DataFrame:
    """`docs` with lang_pred and score, the calibrated probability of the best language, in place of columns so named.

    lang_pred is 'und' for a null text, one without a letter, and one whose
    score is below reject_below; without a model every text is. The score of
    a text without letters is 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            if model is None or not any(map(str.isalpha, t or "")):
                out.append((UNKNOWN, 0.0))
                continue
            p = model.probabilities(profile(t)[None, :])[0]
            best = int(p.argmax())
            out.append((model.languages[best] if p[best] >= reject_below else UNKNOWN, float(p[best])))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    found: Column = predict(F.col(text))
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_found", found).select(*others, "_found.lang_pred", "_found.score")
