"""Page extraction, token counts and the trained scorers, on small rows made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.llm.language import fit_language_model, identify_language
from weekcast.llm.pages import extract_main_text
from weekcast.llm.resampling import kth_largest, resample
from weekcast.llm.tokens import PATTERN, count_tokens, load_ranks
from weekcast.llm.toxicity import Restorer, fit_toxicity, letter_triples, score_toxicity, words_of

ODD = [None, "", " \n ", "12 + 3", "x" * 30_000, "Ünï çødé", "\x00 ퟿", "🙂🙂 !!"]
SYLLABLES = {"aa": "ka lo mi ne ru".split(), "bb": "sch ung eit ber ich".split(), "cc": "que eau oux ais ent".split()}


def some_text(rng, parts, n):
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(2, 5))) for _ in range(n))


def page(*parts):
    return f"<html><head><title>T</title></head><body>{''.join(parts)}</body></html>"


def test_an_article_is_taken_whole_without_marked_parts(spark):
    html = page(
        "<nav><ul><li>Menu</ul></nav><div>Before</div><article><h1>A &amp; B</h1><script>var t='</p>';</script>",
        "<p>One\n  two <b>three<br>four<p>Five &lt;5&gt;<div class='share ad'>Buy</div><section id=comments><p>First!</section>",
        "<ul><li>x<li>y</ul></article><footer>End</footer>",
    )
    got = extract_main_text(spark.createDataFrame([(1, "http://h/1", html)], "page_id long, url string, html string")).first()
    assert got["text"] == "A & B\nOne two three four\nFive <5>\nx\ny"


def test_names_are_read_whole_and_comment_articles_left_out(spark):
    html = page(
        "<article><div class='article-header'><h1>Title</h1></div><p class='share-price'>Up 3 %</p><div class='site-nav top'>Menu</div>",
        "<p id='comments-section'>Nice!</p><article class='comment'>First!</article></article>",
        "<article class='comment'>Second!</article><article class='related box'>More</article>",
    )
    got = extract_main_text(spark.createDataFrame([(1, "http://h/1", html)], "page_id long, url string, html string")).first()
    assert got["text"] == "Title\nUp 3 %"


def test_parts_that_a_site_repeats_are_deleted_on_its_pages_only(spark):
    bar = "<div><span>Our site</span><p>All rights kept</p></div>"
    rows = [(i, f"https://a.example/{i}", page(bar, f"<div><p>Story {i}</p></div>")) for i in range(12)]
    rows += [(20, "https://b.example/", page(bar)), (21, None, None), (22, "x", ""), (23, "http://c/", "<p>open <b>text"), (24, "http://c/", "<![x[ a <")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), min_pages=10)
    text = {r["page_id"]: r["text"] for r in got.collect()}
    assert all(text[i] == f"Story {i}" for i in range(12))
    assert (text[20], text[21], text[22], text[23]) == ("Our site\nAll rights kept", "", "", "open text")
    assert len(text) == len(rows)


def test_pages_with_an_article_count_for_what_a_site_repeats(spark):
    bar = "<div><span>Our site</span><p>All rights kept</p></div>"
    rows = [(i, f"https://a.example/{i}", page(bar, f"<article><p>Same words</p><p>Story {i}</p></article>")) for i in range(11)]
    rows += [(11, "https://a.example/", page(bar, "<div><p>Front page</p></div>"))]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), min_pages=10)
    text = {r["page_id"]: r["text"] for r in got.collect()}
    assert text == {i: f"Same words\nStory {i}" for i in range(11)} | {11: "Front page"}


def test_token_counts_are_those_of_the_tokenizer(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
    if not os.path.exists(path):
        pytest.skip("no vocabulary file")
    rng = random.Random(1)
    texts = [some_text(rng, SYLLABLES[k], 200) for k in SYLLABLES] + ["The quick brown fox's   jump, isn't it? unbelievably"] + ODD
    encode = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=load_ranks(path), special_tokens={}).encode_ordinary
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, path).collect()}
    assert got == {i: len(encode(t or "")) for i, t in enumerate(texts)}


def test_languages_are_told_apart_on_texts_not_seen(spark):
    rng = random.Random(2)
    rows = [(i, k, some_text(rng, SYLLABLES[k], 30)) for i in range(100) for k in SYLLABLES] + [(i, None, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("score", F.lit("clash"))
    model = fit_language_model(docs.where("doc_id < 50"))
    got = identify_language(docs.where("doc_id >= 50 or lang is null"), model)
    told = got.where("lang is not null")
    assert told.where("lang = lang_pred").count() >= 0.98 * told.count()
    blank = {r["text"]: (r["lang_pred"], r["score"]) for r in got.where("lang is null").collect()}
    assert all(blank[t] == ("und", 0.0) for t in (None, "", " \n ", "12 + 3", "🙂🙂 !!"))
    assert fit_language_model(docs.limit(0)) is None
    assert {r["lang_pred"] for r in identify_language(docs.limit(3), None).collect()} == {"und"}


def test_disguised_words_are_restored(spark):
    text = "the idiot said a stupid word and the loser was angry about that stupid idiot " * 20
    restorer = Restorer(letter_triples(spark.createDataFrame([(text,), (None,)], "text string")))
    assert [restorer.restore(w) for w in ("1d10t", "idiooooot", "s.t.u.p.1.d", "l0$er")] == ["idiot", "idiot", "stupid", "loser"]


def test_disguised_words_are_found_in_tokens_of_any_length(spark):
    text = "the idiot said a stupid word and the loser was angry about that stupid idiot " * 20
    restorer = Restorer(letter_triples(spark.createDataFrame([(text,)], "text string")))
    # Insults and texts without white space, made up for the test.
    tokens = ["idi" + "o" * 100 + "t", "well,1d10t", "so,it,was,said," * 10 + "you,1d10t,there", "stop!" * 20 + "1d10t!now",
              "one.more.word." * 10 + "1d10t", "go,on," * 20 + "id-10t,now", "1a,3," * 20_000 + "1d10t", "a" + "1" * 100_000 + ",1d10t"]
    assert [t[:20] for t in tokens if "idiot" not in words_of(t, restorer, {})] == []


def test_toxic_documents_are_found_when_spelled_differently(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        words = some_text(rng, SYLLABLES["aa"] + SYLLABLES["cc"], 40).split()
        if i % 5 == 0:
            words[rng.randrange(40)] = rng.choice(["idiot", "moron", "stupid", "loser"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 300] + [(1, None), (None, 1)], "doc_id long, toxic int")
    more = [(1000, "you 1d10t here", 1), (1001, "such a s t u p i d thing", 1), (1002, "MORON!", 1), (1003, None, 0), (1004, "", 0), (1005, "12 33", 0)]
    docs = spark.createDataFrame(rows + more, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, labels)
    got = score_toxicity(docs.where("doc_id >= 300"), model).collect()
    assert {r["doc_id"] for r in got if r["score"] >= 0.3} == {r["doc_id"] for r in got if r["toxic"]}
    assert all(0 <= r["score"] <= 1 for r in got)
    none = score_toxicity(docs.limit(5), fit_toxicity(docs.limit(0), labels.limit(0))).collect()
    assert {r["score"] for r in none} == {0.0}


def test_resampling_prefers_texts_like_the_target(spark):
    rng = random.Random(4)
    rows = [(i, some_text(rng, SYLLABLES["aa" if i % 2 else "bb"], 30)) for i in range(200)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = resample(docs, docs.where("doc_id % 2 = 1 and doc_id < 60").select("doc_id"), keep_share=0.4).collect()
    chosen = {r["doc_id"] for r in got if r["selected"]}
    assert len(got) == 202 and len(chosen) == 81
    assert sum(i % 2 for i in chosen) >= 79
    assert resample(docs.limit(0), docs.select("doc_id").limit(0)).count() == 0


@pytest.mark.parametrize("k", [1, 7, 500, 999, 1000])
def test_the_kth_largest_is_found_by_narrowing(spark, k):
    values = np.round(np.random.default_rng(5).normal(size=1000) ** 3, 2)
    rows = spark.createDataFrame([(float(v),) for v in values], "v double")
    assert kth_largest(rows, "v", k, most_rows=20) == sorted(values)[-k]


def test_every_language_is_learned_and_fractions_are_no_letters(spark):
    """Six hundred made-up languages, each with a letter pair of its own."""
    pairs = [a + b for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"][:600]
    rows = [(f"{p} {p * k}", p) for p in pairs for k in (2, 3)]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == sorted(pairs)
    odd = spark.createDataFrame([("½ ² 12",), (None,), ("",)], "text string")
    assert {r.lang_pred for r in identify_language(odd, model).collect()} == {"und"}
