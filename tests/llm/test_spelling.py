import random
import re

import pytest

from weekcast.llm import spelling
from weekcast.llm.spelling import letter_runs, spelling_variants


def near(a, b):
    """One inserted, deleted or replaced code point, by trying all."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(count, ratio=5):
    found = {}
    for w, n in count.items():
        others = [v for v in count if near(w, v)]
        best = min(others, key=lambda v: (-count[v], v), default=None)
        form = best if best and count[best] >= ratio * n else None
        found[w] = (n, len(others), form, count.get(form))
    out = {}
    for w, values in found.items():
        root = w
        while found[root][2]:
            root = found[root][2]
        out[w] = (*values, root)
    return out


@pytest.mark.parametrize("cell", [10_000, 20])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    rng = random.Random(5)
    count = {}
    for _ in range(60):
        word = "".join(rng.choice("abcdeéà") for _ in range(rng.randint(5, 9)))
        for n in (400, 60, 9, 5):
            count[word] = n + rng.randint(0, 4)
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "b", "zc"]) + word[at + 1 :]
    count |= {"abcdef": 30, "abcdeg": 30, "abcdeh": 6, "fedcba": 30, "zzzzzz" * 20: 5, "zzzzzz" * 20 + "z": 25}
    words = spark.createDataFrame([(w, "clash") for w, n in count.items() for _ in range(n)] + [(None, "")], "word string, n string")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(words).collect()}
    expected = plain_variants({w: n for w, n in count.items() if len(w) >= 6 and n >= 5})
    assert got == expected
    assert got["abcdeh"] == (6, 2, "abcdef", 30, "abcdef")


def test_no_words_give_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    texts = ["Éclair-SOUFFLÉ short x" + "y" * 3000, None, "", "ŒuvresŒ façade9façades"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.word) for r in letter_runs(docs).collect())
    expected = []
    for i, t in enumerate(texts):
        runs = re.findall("[A-Za-zÀ-ÿ]+", t or "")
        expected += [(i, re.sub("[A-Z]", lambda m: m[0].lower(), r)) for r in runs if len(r) >= 6]
    assert got == sorted(expected)
