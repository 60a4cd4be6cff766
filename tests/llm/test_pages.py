"""URL filters by hand-written cases; main text on pages laid out like real sites."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clusterlens.llm.blocks import blocks_of
from clusterlens.llm.labeller import Labeller, sigmoid
from clusterlens.llm.main_text import extract, train
from clusterlens.llm.queries import URL_RULES
from clusterlens.llm.urls import judge
from tests.llm.corpus import sentences

URLS = {
    "https://www.example.org/es/a?x=1": ("www.example.org", "/es/a", "example.org/es/", "block"),
    "http://EXAMPLE.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org/": ("example.org", "/", "org/", "allow"),
    "http://casino.org/x": ("casino.org", "/x", "org/", "allow"),
    "http://a.com/de/casino": ("a.com", "/de/casino", "com/de/", "block"),
    "http://notcom/de/": ("notcom", "/de/", None, "allow"),
    "http://a.net/casino?q": ("a.net", "/casino", None, "block"),
    "http://a.net/occasino": ("a.net", "/occasino", None, "allow"),
    "http://a.net/cheap-pills": ("a.net", "/cheap-pills", None, "block"),
    "http://a.net/cheap-cheap": ("a.net", "/cheap-cheap", None, "allow"),
    "no scheme/casino": ("", "", None, "block"),
    None: ("", "", None, "allow"),
}


def test_urls(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, Verdict string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge(pages, URL_RULES).collect()}
    assert found == URLS


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p><p>no";</script></head><body>
<header class="site-header"><h2>My site</h2></header><nav><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul></nav>
<div class="cookie-notice">We use cookies.</div><!-- <p>hidden</p> -->
{open}<h1>A title &amp;&nbsp;more</h1><p>First <b>bold</b>
  <a href="/x">link</a>.<p>Second&#33;<br>line{close}
<aside><h3>Related</h3><p>Another story.</p></aside>
<section id="comments"><h3>2 comments</h3><article class="comment"><p>I like this.</p></article></section>
<form><label>Email</label><button>Subscribe</button></form><footer>&copy; 2024 All rights reserved.</footer>"""
TEXT = "A title & more\nFirst bold link.\nSecond! line"


@pytest.fixture(scope="module")
def model():
    rng = random.Random(6)
    return train([sentences(rng, rng.randint(1, 20)) for _ in range(300)])


def test_main_text(spark, model):
    wrappers = (("<article>", "</article>"), ('<div class="post-content">', "</div>"), ('<main id="main"><section>', "</section></main>"))
    pages = [PAGE.format(open=a, close=b) for a, b in wrappers] + [None, "", "<p></p>", "<p>" + "long " * 100_000]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    found = {r.page_id: r.text for r in extract(rows, model).collect()}
    assert [found[i] for i in range(6)] == [TEXT] * 3 + [""] * 3
    assert len(found[6]) == 499_999
    assert extract(rows.limit(0), model).collect() == []


def test_blocks_know_their_elements():
    found = blocks_of("<div class='a b'>x<p>y <i>z</i><li>one<li>two</div>end <unclosed")
    assert [(b.text, b.path) for b in found] == [
        ("x", ("<div", "a", "b")),
        ("y z", ("<div", "a", "b", "<p")),
        ("one", ("<div", "a", "b", "<li")),
        ("two", ("<div", "a", "b", "<li")),
        ("end", ()),
    ]


def test_gradients_equal_measured_slopes():
    rng = np.random.default_rng(0)
    lengths, x, labels = np.array([3, 1, 4]), rng.normal(size=(8, 3)), rng.integers(0, 2, 8).astype(float)
    network = Labeller(3, size=2)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}

    def loss():
        p = network.probabilities(x, lengths)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    slopes, into = network.gradients(x, lengths, labels)
    for values, slope in [*((network.weights[k], s) for k, s in slopes.items()), (x, into)]:
        for at in [tuple(rng.integers(0, n) for n in values.shape) for _ in range(12)]:
            before = values[at]
            values[at] = before + 1e-5
            high = loss()
            values[at] = before - 1e-5
            measured = (high - loss()) / 2e-5
            values[at] = before
            assert abs(measured - slope[at]) < 1e-6
    assert sigmoid(np.array([0.0]))[0] == 0.5
