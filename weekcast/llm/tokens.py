"""Token counts of a byte-pair vocabulary by dynamic programming over a trie of distinct pre-tokens."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the public rank files split a text before any merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Most bytes of vocabulary that are sent to the executors.
MOST_BYTES = 64 << 20


def load_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks, from a file with a base64 string and a number on each line."""
    if os.path.getsize(path) > MOST_BYTES:
        raise ValueError(f"{path} is larger than {MOST_BYTES} bytes; vocabularies are sent to every executor")
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


class PrefixCounts:
    """Token counts of pre-tokens, worked out once per shared beginning.

    The last token of a prefix's encoding is the one vocabulary entry that
    ends there and can follow the last token before it, so counts run forward
    from prefix to prefix. Sorted pre-tokens are a walk through their trie:
    what two neighbours share at the start is kept, the rest is computed, and
    the count at a pre-token's end is stored.
    """

    def __init__(self, ranks: dict[bytes, int], most: int = 500_000):
        self.ranks, self.longest, self.most = ranks, max(map(len, ranks), default=1), most
        self.counts: dict[bytes, int] = {}
        self.follows: dict[tuple[bytes, bytes], bool] = {}

    def merged(self, piece: bytes) -> list[bytes]:
        """Plain byte-pair encoding of a short string: merge the pair of lowest rank until none is left."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def can_follow(self, before: bytes, token: bytes) -> bool:
        ok = self.follows.get((before, token))
        if ok is None:
            if len(self.follows) > self.most:
                self.follows.clear()
            ok = self.follows[before, token] = self.merged(before + token) == ([before, token] if before else [token])
        return ok

    def add(self, pieces: Iterable[bytes]) -> None:
        """Store the counts of pre-tokens not seen yet."""
        if len(self.counts) > self.most:
            self.counts.clear()
        before, last, count = b"", [b""], [0]
        for piece in sorted(set(pieces) - self.counts.keys()):
            shared = 0
            while shared < len(before) and shared < len(piece) and before[shared] == piece[shared]:
                shared += 1
            del last[shared + 1 :], count[shared + 1 :]
            for end in range(shared + 1, len(piece) + 1):
                for start in range(max(0, end - self.longest), end):
                    token = piece[start:end]
                    if token in self.ranks and self.can_follow(last[start], token):
                        break
                last.append(token)
                count.append(count[start] + 1)
            self.counts[piece] = 1 if piece in self.ranks else count[-1]
            before = piece


def count_tokens(docs: DataFrame, ranks_file: str, text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """`docs` with n_tokens, the length of each whole text under the vocabulary; 0 for a null or empty text.

    The counts are those of the tokenizer itself. ranks_file is read where
    the job is started and sent to the executors.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_file))

    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter, split = PrefixCounts(shared.value), regex.compile(pattern).findall
        for series in texts:
            out = []
            for i in range(0, len(series), 500):
                pieces = [[p.encode("utf-8", "surrogatepass") for p in split(t or "")] for t in series.iloc[i : i + 500]]
                counter.add(p for ps in pieces for p in ps)
                out += [sum(map(counter.counts.__getitem__, ps)) for ps in pieces]
            yield pd.Series(out, dtype="int64")

    counted = F.pandas_udf(count, "long", F.PandasUDFType.SCALAR_ITER)(F.col(text))
    return docs.withColumn("n_tokens", counted)
