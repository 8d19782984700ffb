import re

import pytest
import xxhash

from weekcast.llm.simhash import simhash_groups, similar_fingerprints


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= max_bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


@pytest.mark.parametrize("max_bits", [1, 2])
def test_groups_equal_those_of_all_pairs(spark, max_bits):
    words = "the quick brown fox jumps over a lazy dog while seven wizards mix jolly quartz vows in big bleak towers".split()
    base = " ".join(words * 6)
    texts = [base, base.upper(), base + " end", base + " END  more", *[base.replace(w, "x") for w in words[:8]], "one two", "Two", None, "", " \t", "Á B c", "á b C"]
    rows = [(2**60 + i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash_groups(docs, max_bits).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    groups = plain_groups(prints, max_bits)
    assert got == {i: (prints[i], groups[i]) for i in prints}


def test_every_close_pair_is_found_once_in_a_dense_group(spark):
    # All values of ten bits that lie in two bytes: one list of the index holds them all.
    prints = [(a << 6 | b << 56) - (1 << 63) for a in range(32) for b in range(32)]
    got = [tuple(r) for r in similar_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long")).collect()]
    expected = {(x, y) for x in prints for y in prints if x < y and ((x ^ y) % 2**64).bit_count() <= 2}
    assert len(got) == len(set(got)) and set(got) == expected


def test_rows_without_an_id_link_nothing_and_empty_tables_give_none(spark):
    docs = spark.createDataFrame([(None, "same text here"), (2**60 + 1, "same text here"), (2**60 + 3, "other")], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in simhash_groups(docs).collect()}
    assert got == {None: None, 2**60 + 1: 2**60 + 1, 2**60 + 3: 2**60 + 3}
    assert simhash_groups(docs.limit(0)).count() == 0
