"""Learned labels on held-out rows, and page extraction."""

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm.language import (SAMPLE_CHARACTERS, CrossParser, identified, labelled_samples, language_job, laid_out,
                                   suffix_automaton)
from eventide.llm.main_text import main_text, main_texts
from eventide.llm.toxicity import fit, toxicity_job, word_cells
from tests.conftest import data_dir


def test_suffix_automaton_accepts_exactly_the_substrings():
    word = [1, 2, 1, 1, 2, 3, 1, 2]
    moves = suffix_automaton(word)

    def accepts(some):
        state = 0
        for c in some:
            if c not in moves[state]:
                return False
            state = moves[state][c]
        return True
    parts = {tuple(word[a:b]) for a in range(8) for b in range(a + 1, 9)}
    assert all(accepts(p) for p in parts)
    assert not any(accepts(q) for q in [(3, 3), (2, 2), (1, 1, 1), (3, 2)])


def test_laid_out_automaton_has_the_same_moves():
    rng = np.random.default_rng(4)
    to = suffix_automaton(rng.zipf(1.5, 3000).clip(1, 199).tolist())
    cells, start = laid_out(to, 200)
    places, left = {0: start}, [0]
    for state in left:
        found = {c: int(cells[places[state] + c]) for c in range(200) if cells[places[state] + c] >> 32 == places[state]}
        assert found.keys() == to[state].keys()
        for c, after in to[state].items():
            name = found[c] & 0xFFFFFFFF
            if after not in places:
                places[after] = name
                left.append(after)
            assert places[after] == name
    assert len(set(places.values())) == len(to)


def test_samples_hold_whole_texts(spark):
    """A language with only very long texts is learnt from the shortest; odd rows take no part or count once."""
    rows = [(i, "ab " * 900, "x") for i in range(70)] + [(100, "c" * 70_000, "y"), (101, "d" * 80_000, "y"), (None, "e", "z"), (None, "ee", "z"),
                                                        (5, None, "x"), (6, "f", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = labelled_samples(docs, F.lit(True))
    assert samples == {"x": " ".join(["ab " * 900] * (SAMPLE_CHARACTERS // 2700)), "y": "c" * 70_000, "z": "e"}


def test_phrases_equal_greedy_parsing():
    parser = CrossParser({"x": "abab cab bca", "y": "zzz ab"})
    for text in ["abcab zz", "", "q", "bcabab  ab!!", "zzzz"]:
        for k, sample in enumerate(["abab cab bca", "zzz ab"]):
            clean = "".join(c if c.isalpha() else " " for c in text)
            clean = " ".join(clean.split(" ")) if "  " not in clean else clean.replace("  ", " ").replace("  ", " ")
            phrases, at = 0, 0
            while at < len(clean):
                size = 1
                while at + size < len(clean) and clean[at:at + size + 1] in sample:
                    size += 1
                phrases, at = phrases + 1, at + (size if clean[at:at + size] in sample else 1)
            assert abs(int(parser.phrases([text])[0][0, k]) - phrases) <= (1 if text else 0)


def test_language_of_odd_texts(spark):
    parser = CrossParser({"en": "the cat and the dog are here", "de": "der hund und die katze sind hier"})
    docs = spark.createDataFrame([(1, "the dog"), (2, None), (3, "123 !"), (4, "die katze")], "doc_id long, text string")
    got = {r["row"]["doc_id"]: r["identified"] for r in identified(docs, parser).collect()}
    assert [got[i]["language"] for i in (1, 2, 3, 4)] == ["en", "und", "und", "de"]
    assert identified(docs.where("false"), parser).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_held_out_accuracy(spark, scale):
    found = language_job(spark, data_dir(scale)).where("held_out")
    truth = spark.read.parquet(os.path.join(data_dir(scale), "documents.parquet")).select("doc_id", "lang")
    rows = found.join(truth, "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    scores = toxicity_job(spark, data_dir("sf0.1")).where("held_out")
    labels = spark.read.parquet(os.path.join(data_dir("sf0.1"), "labels.parquet"))
    rows = scores.join(labels, "doc_id").collect()
    assert np.mean([r["toxic"] == r["predicted"] for r in rows]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_swapped_identities_keep_weights_small():
    # Made-up sentences in which a group is mostly named next to an insult.
    texts = [b"the gay idiot here"] * 30 + [b"a nice day here"] * 30 + [b"what an idiot"] * 10
    toxic = np.array([1] * 30 + [0] * 30 + [1] * 10)
    cells = [np.unique(word_cells([t])[1]) for t in texts]
    gay = word_cells([b"gay"])[1][0]

    def weight(fairness):
        known, weights, _ = fit(cells, toxic, (30, 40), fairness=fairness)
        return dict(zip(known.tolist(), weights.tolist())).get(int(gay), 0.0)
    assert weight(50.0) < 0.5 * weight(0.0)


def test_swapped_identities_keep_the_score_of_long_terms():
    # Made-up sentences in which a group is mostly named next to an insult.
    texts = [b"the muslim idiot here"] * 30 + [b"a nice day here"] * 30 + [b"what an idiot"] * 10
    toxic = np.array([1] * 30 + [0] * 30 + [1] * 10)
    cells = [np.unique(word_cells([t])[1]) for t in texts]

    def change(fairness):
        known, weights, _ = fit(cells, toxic, (30, 40), fairness=fairness)
        return weights[np.isin(known, word_cells([b"muslim"])[1])].sum()
    assert abs(change(50.0)) < 0.2 * change(0.0)


def test_main_text():
    page = """<html><head><title>t</title></head><body><header>Site</header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies, yes.</div><div id=content><h1>Title &amp; more</h1><div><p>First, long
    paragraph with <a href=x>a link</a>, and text.<p>Second<br>line.</div><ul><li>one<li>two</ul></div>
    <aside>side</aside><div class="comments"><p>Nice, post, indeed, yes, I, agree.</p></div>
    <form><p>Name, please, now</p></form><footer>&copy;</footer><script>var a="<p>x,,,</p>";</script></body></html>"""
    assert main_text(page) == "Title & more\nFirst, long paragraph with a link, and text.\nSecond line.\none\ntwo"
    assert [main_text(t) for t in (None, "", "plain", "<article><p>cut &am", "<p>a < b")] == ["", "", "plain", "cut &am", "a < b"]


def test_short_parts_beside_the_main_block_are_kept():
    long = "<p>One, two, three, four, five, six, seven, eight, nine, ten, eleven, twelve.</p>" * 3
    page = f"""<body><h4>Head</h4><blockquote>Quote</blockquote><div>{long}</div><pre>code</pre><ul><li>item</ul>
    <ul><li><a href=x>link</a></ul><div class="related">more</div></body>"""
    lines = main_text(page).split("\n")
    assert lines[:2] == ["Head", "Quote"] and lines[-2:] == ["code", "item"] and len(lines) == 7


def test_parts_of_an_article_with_names_like_page_parts_are_kept():
    page = """<div class="site-header">Shop</div><div class="search form">Find</div><article><header class="article-header"><h1>Title</h1></header>
    <p>Energy is <math><mi>m</mi></math> here.</p><section class="related-work"><p>Others did so.</p></section>
    <div class="related-articles">More</div><div class="article-comments">Nice</div></article>"""
    assert main_text(page) == "Title\nEnergy is m here.\nOthers did so."


def test_deep_pages_take_linear_time():
    def seconds(page):
        start = time.process_time()
        assert main_text(page)
        return time.process_time() - start
    for part in ("<div>a, b ", "<span><b>a</i>", "<ul><li>a"):
        seconds(part * 500)
        assert seconds(part * 16_000) < 16 * seconds(part * 2_000) + 0.2


def test_main_texts_of_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "r"), (1, "<p>x", "r")], "page_id long, html string, row string")
    assert sorted(r["main_text"] for r in main_texts(pages).collect()) == ["", "x"]
    assert main_texts(pages.where("false")).count() == 0
