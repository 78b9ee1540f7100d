"""Main text of pages: held-out made-up pages, odd markup, exact tree marginals."""

from __future__ import annotations

import itertools
import time

import numpy as np
import pytest

from starload.llm import page_text


def test_messages_give_exact_marginals():
    r = np.random.default_rng(1)
    parents, own, pair = [-1, 0, 0, 1, 1, 3], r.normal(size=6), r.normal(size=(2, 2))
    chance, pairs, total = np.zeros(6), np.zeros((2, 2)), 0.0
    for labels in itertools.product((0, 1), repeat=6):
        p = np.exp(sum(own[i] * y for i, y in enumerate(labels)) + sum(pair[labels[parents[i]], labels[i]] for i in range(1, 6)))
        total += p
        chance += p * np.array(labels)
        for i in range(1, 6):
            pairs[labels[parents[i]], labels[i]] += p
    got, got_pairs = page_text.marginals(parents, own.tolist(), pair)
    assert got == pytest.approx(chance / total)
    assert got_pairs == pytest.approx(pairs / total)


def test_held_out_pages():
    pages = list(page_text.labelled_pages(400))[240:]
    right = sum(page_text.main_text(page, *page_text.train()) == text for page, text in pages)
    assert right >= 0.9 * len(pages)


def test_odd_pages(spark):
    article = "<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One\n  <b>two</b>&eacute;.<br><p>Three.<script>x='</p>'</script></article><footer>&copy; us</footer>"
    rows = [(1, "u", f"<html><body>{article}</body></html>", 5), (2, None, None, 5), (3, "u", "", 5), (4, "u", "<<p <div></b></article", 5),
            (5, "u", "<article>" + "<p>long text here.</p>" * 20_000, 5), (5, "u", "<div>" * 5_000 + "<!-- open", 5), (None, "u", f"<body>{article}", 5)]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")).collect()
    text = "A & B\nOne twoé.\nThree."
    assert [(g["page_id"], g["url"]) for g in got] == [(i, u) for i, u, *_ in rows]
    assert [g["text"] for g in got][:3] == [text, "", ""]
    assert got[4]["n_chars"] == 20_000 * 16 - 1 and got[5]["text"] == "" and got[6]["text"] == text
    assert page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_long_odd_markup_takes_seconds():
    model = page_text.train()
    start = time.process_time()
    for odd in ("<a", "<div>", "<div></p>", "<!", "<a b='", '<p x="', "</div", "=", "<a =", "id=", "&amp"):
        page_text.main_text(odd * (1_000_000 // len(odd)), *model)
    assert time.process_time() - start < 120


def test_quoted_attributes_may_hold_any_character():
    page = """<article><p title="x>y" data-z='a"b>c'>One <a title="x>y" href=/>two</a><p class=a"b>It's = "three".</article>"""
    assert page_text.main_text(page, *page_text.train()) == "One two\nIt's = \"three\"."
