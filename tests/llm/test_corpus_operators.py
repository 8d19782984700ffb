"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.llm import contamination
from weekcast.llm import near_duplicates as near
from weekcast.llm.components import connected_components
from weekcast.llm.contamination import find_benchmark_passages
from weekcast.llm.exact import exact_duplicates
from weekcast.llm.lines import apply_keep_bitmaps, line_keep_bitmaps
from weekcast.llm.mixing import mix_sources
from weekcast.llm.near_duplicates import near_duplicates, sample, sample_allows

WORDS = [a + b for a in "ka lo mi ne ru so ti va".split() for b in "ba de fi go hu ja ke li mo nu".split()]
#: Null, empty, blank, long, non-ASCII and odd-spaced texts.
ODD = [None, "", " \n\t ", "\n\n", "É é", "a" * 50_000, "Ünï çødé ñ", "\x0b x \x0c\n", "tab\tand\r\nreturn", "0"]


def some_text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    """Documents with extra columns whose names operators might use themselves."""
    rows = [(i, t, "x", 1.5, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, band string, score double, hash string").repartition(3)


def test_exact_duplicates_equal_grouping_by_text(spark):
    rng = random.Random(1)
    texts = [some_text(rng, 60) for _ in range(20)]
    texts += texts[:7] * 3 + [t + "x" for t in texts[:5]] + [t[:-1] + "?" for t in texts[:5]] + ODD * 2
    got = {r["doc_id"]: r for r in exact_duplicates(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        same = [j for j, u in enumerate(texts) if (u or "") == (t or "")]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(same), len(same), i == max(same))


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_lines_equal_a_plain_count(spark, keep_first):
    rng = random.Random(2)
    shared = [some_text(rng, 6) for _ in range(5)]
    texts = []
    for i in range(30):
        lines = [some_text(rng, 5) for _ in range(rng.randrange(1, 150))] + [f" {rng.choice(shared).upper()}\t" for _ in range(i % 5)]
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    texts += ODD
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    found = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        left = []
        for line in (lines := (t or "").split("\n")):
            k = key(line)
            if not k or found[k] < 4 or keep_first and k not in seen:
                left.append(line)
            seen.add(k)
        expected[i] = (len(lines), len(lines) - len(left), "\n".join(left))
    docs = documents(spark, texts)
    left = apply_keep_bitmaps(docs, line_keep_bitmaps(docs, min_docs=4, keep_first=keep_first))
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in left.collect()} == expected
    assert sum(e[1] for e in expected.values()) > 0


def test_near_duplicates_equal_components_of_all_links(spark):
    rng = random.Random(3)
    texts = list(ODD)
    for size in (5, 30, 80, 200):
        base = some_text(rng, size).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + size // 20)):
                copy[rng.randrange(size)] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    texts += [texts[12]] * 5 + ["one two three", "One  two\nthree", "one two four"]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 230)]
    got = dict(connected_components(spark.createDataFrame(chain + star + [(5, 5)], "a long, b long")).collect())
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 230)]}


@pytest.mark.parametrize("pass_bytes", [1 << 20, 300])
def test_benchmark_passages_equal_a_search_at_every_position(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr("weekcast.llm.contamination.PASS_BYTES", pass_bytes)
    rng = random.Random(4)
    items = [(i, some_text(rng, n)) for i, n in enumerate([25, 12, 10, 10, 4, 1, 30])] + [(7, None), (8, " - "), (9, "É-é 1")]
    texts = [some_text(rng, 40) for _ in range(10)] + ODD
    texts += [f"{some_text(rng, 8)}, {t.upper()}! {some_text(rng, 3)}" for _, t in items if t]
    texts += [" ".join(items[0][1].split()[3:15]), " ".join(items[0][1].split()[3:12]), "é É 1"]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = {}
    for d, t in enumerate(texts):
        words, hit, found = split(t), set(), set()
        for i, item in items:
            w = split(item)
            n = min(10, len(w))
            for k in range(len(w) - n + 1 if w else 0):
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == w[k : k + n]:
                        hit.update(range(at, at + n))
                        found.add(str(i))
        expected[d] = (len(words), len(hit), sorted(found))
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_passages(documents(spark, texts), tests).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got} == expected


def test_mix_fills_siblings_before_other_domains(spark):
    sizes = {("web", "en", "a"): 400, ("web", "en", "b"): 30, ("web", "de", "c"): 300, ("books", "en", "d"): 50, (None, "en", "e"): 100}
    rows = [(n, *leaf, "one two three four five") for leaf, k in sizes.items() for n in range(k)]
    docs = spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)], "doc_id long, domain string, lang string, source string, text string")
    weights = {"web": 0.5, "books": 0.4, "(none)": 0.1, "web/en": 0.5, "web/de": 0.5}
    mix = mix_sources(docs, ["domain", "lang", "source"], weights, budget_share=0.5, max_epochs=2)
    got = {tuple(r)[:3]: r["n"] for r in mix.groupBy("domain", "lang", "source").agg(F.sum("epochs").alias("n")).collect()}
    # 440 documents: books can give 100 of its 176, so web and the rest share 340 as 5 to 1; in web/en, b gives 60 at most.
    expected = {("books", "en", "d"): 100, ("web", "de", "c"): 141, ("web", "en", "b"): 60, ("web", "en", "a"): 81, (None, "en", "e"): 56}
    assert set(got) == set(expected)
    assert all(abs(got[k] - n) <= 1 for k, n in expected.items())
    again = mix_sources(docs.repartition(7), ["domain", "lang", "source"], weights, budget_share=0.5, max_epochs=2)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, mix.collect()), key=str)


def test_operators_take_empty_tables_and_repeated_rows(spark):
    tests = spark.createDataFrame([(1, "some words to look for")], "item_id long, text string")
    docs = documents(spark, ["the same text here now"] * 2).withColumn("doc_id", F.lit(4).cast("long"))
    for table, rows in ((docs.limit(0), 0), (docs, 2)):
        assert exact_duplicates(table).count() == rows
        assert near_duplicates(table).count() == rows
        assert apply_keep_bitmaps(table, line_keep_bitmaps(table)).count() == rows
        assert find_benchmark_passages(table, tests).count() == rows
        assert mix_sources(table, ["band", "hash"], {}, budget_share=1.0).count() == rows
    assert find_benchmark_passages(docs, tests.limit(0)).where("n_hit > 0").count() == 0


def test_samples_rule_out_only_pairs_below_the_similarity():
    rng = np.random.default_rng(5)
    for n in (1, 8, 200, 3000):
        for share, keep in ((0.76, True), (0.75, True), (1.0, True), (0.4, False)):
            common = round(2 * n * share / (1 + share))
            pool = rng.integers(0, 2**63, 2 * n - common, dtype=np.uint64) * np.uint64(2)
            x, y = np.sort(pool[:n]), np.sort(pool[n - common :])
            exact = common / len(pool)
            got = sample_allows(sample(x)[None], sample(y)[None], np.array([n]), np.array([n]), 0.75)[0]
            if exact >= 0.75:
                assert got
            elif not keep and n >= 200:
                assert not got


@pytest.mark.parametrize("pass_bytes", [4 << 20, 300])
def test_contamination_keeps_rows_and_ids_apart(spark, monkeypatch, pass_bytes):
    """Rows with one id, or none, stay apart however many passes the benchmark takes, and large ids stay exact."""
    monkeypatch.setattr(contamination, "PASS_BYTES", pass_bytes)
    rng = random.Random(9)
    items = [some_text(rng, 14) for _ in range(12)]
    docs = [(2**60 + 1, items[0]), (2**60 + 1, "clean"), (None, items[1]), (None, f"so {items[2]} {items[3]}"), (2**60 + 3, None)]
    tests = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    got = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), tests).collect()
    rows = sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in got)
    assert rows == [(0, 14, 14, ["1"]), (0, 29, 28, ["2", "3"]), (2**60 + 1, 1, 0, []), (2**60 + 1, 14, 14, ["0"]), (2**60 + 3, 0, 0, [])]


def plain_budgets(leaves, weights, budget, epochs, path=()):
    """Token budgets per leaf: weights among children, what a child can't take going to its siblings."""
    if path in leaves:
        return {path: min(budget, leaves[path] * epochs)}
    children = {leaf[: len(path) + 1] for leaf in leaves if leaf[: len(path)] == path}
    room = {c: sum(n for leaf, n in leaves.items() if leaf[: len(c)] == c) * epochs for c in children}
    share, free = {}, set(children)
    while free:
        left, weight = budget - sum(share.values()), sum(weights.get("/".join(c), 1.0) for c in free)
        full = {c for c in free if room[c] <= left * weights.get("/".join(c), 1.0) / weight}
        share |= {c: room[c] if full else left * weights.get("/".join(c), 1.0) / weight for c in (full or free)}
        free -= full or free
    return {leaf: n for c in children for leaf, n in plain_budgets(leaves, weights, share[c], epochs, c).items()}


@pytest.mark.parametrize("seed", range(4))
def test_mix_spends_the_budgets_of_a_plain_division(spark, seed):
    rng = random.Random(seed)
    domains = ["one"] if seed == 0 else ["web", "books", "code"]
    rows = [(i, rng.choice(domains), rng.choice("ab"), " ".join("w" * rng.randrange(1, 9))) for i in range(116 if seed == 0 else 400)]
    if seed == 0:
        rows = [(i, d, "a", t) for i, d, _, t in rows]
    weights = {"one": 0.55} if seed == 0 else {d: rng.random() for d in domains} | {f"{d}/a": rng.random() for d in domains}
    share, epochs = (1.0, 2.0) if seed == 0 else (rng.uniform(0.3, 1.5), rng.choice([1.0, 2.0, 2.5]))
    leaves, longest = Counter(), Counter()
    for _, d, s, t in rows:
        leaves[d, s] += len(t.split())
        longest[d, s] = max(longest[d, s], len(t.split()))
    docs = spark.createDataFrame(rows, "doc_id long, domain string, source string, text string")
    spent = Counter()
    for r in mix_sources(docs, ["domain", "source"], weights, budget_share=share, max_epochs=epochs).collect():
        spent[r.domain, r.source] += r.epochs * len(r.text.split())
    budgets = plain_budgets(leaves, weights, min(share, epochs) * sum(leaves.values()), epochs)
    for leaf, budget in budgets.items():
        assert budget - longest[leaf] < spent[leaf] + 1e-6 and spent[leaf] <= budget + 1e-6, (leaf, budget)


def test_one_outsider_in_a_large_bucket_and_ids_beside_a_null(spark, monkeypatch):
    """Parts of ten documents give the same groups as one part, and ids above 2^53 survive beside a null."""
    rng = random.Random(11)
    base = some_text(rng, 200).split()
    texts = [base] + [[*base[:i], "x", *base[i + 1 :]] for i in range(0, 200, 4)] + [base[:150] + some_text(rng, 40).split(), base[70:]]
    rows = [(2**60 + i, " ".join(t)) for i, t in enumerate(texts)] + [(None, " ".join(base))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect())
    monkeypatch.setattr(near, "PART", 10)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect()) == whole
    sets = {i: {tuple(t[k : k + 5]) for k in range(len(t) - 4)} for i, t in enumerate(texts)}
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    assert [x for x in whole if x[0]] == [(2**60 + i, 2**60 + g) for i, g in group.items()]
