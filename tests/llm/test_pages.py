from __future__ import annotations

import html
import os
import re

import numpy as np

from ngramkb.llm import pages

# A made-up page whose parts have no tags that say what they are.
PLAIN = """<html><head><title>x</title><style>p{}</style></head><body class="has-sidebar"><div id="cookie-notice"><p>We use cookies. <a href="#">OK</a></div>
<div class="site-header"><h1>My Site</h1><ul class="menu"><li><a href=/>Home</a><li><a href=/b>Blog</a></ul></div>
<div class="post"><h2>A &amp; B&#33;</h2><p>First&nbsp;part<br>with <a href="x>y">a link</a>
  and more words, which go on for a while.<script>document.write("<p>no</p>")</script><p>Second part.<div class="ad-box">Buy shoes now!</div></div>
<div id="comments"><h3>2 comments</h3><div class="comment"><p>I liked this very good article a lot.</p></div></div>
<div class="footer">© 2020 My Site"""


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    net = pages.Network(*(part.astype(np.float64) + rng.standard_normal(part.shape) * 0.1 for part in pages.new_network(rng)))
    samples = pages.labelled_pages(3, 4)
    known = pages.describe([b for blocks, _ in samples for b in blocks])
    cells, there = pages.lay_out(np.array([len(blocks) for blocks, _ in samples]))
    wanted = np.concatenate([w for _, w in samples])
    for part, grad in zip(net, pages.gradients(net, known, cells, there, wanted)[1]):
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        old, losses = part[at], []
        for step in (1e-2, -1e-2):
            part[at] = old + step
            losses.append(pages.gradients(net, known, cells, there, wanted)[0])
        part[at] = old
        assert abs((losses[0] - losses[1]) / 2e-2 - grad[at]) < 0.05 * abs(grad[at]) + 1e-5


def test_blocks_of_unseen_layouts():
    samples = pages.labelled_pages(300, seed=99)
    found = pages.article_blocks(pages.trained_network(), [blocks for blocks, _ in samples])
    assert np.mean(np.concatenate(found) == np.concatenate([wanted for _, wanted in samples])) > 0.995


def test_article_of_odd_pages(spark):
    long = "<article>" + "<p>One more part of it.</p>" * 20_000 + "</article><nav>Home</nav>"
    sources = [PLAIN, None, "", "no markup at all, but a text.", "<nav><a href=/>Home</a></nav>", "<!-- <p>open", '<p title="', long]
    rows = [(i, None, s, 7) for i, s in enumerate(sources)] + [(0, None, PLAIN, 7)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted((r.page_id, r.text) for r in pages.extract_articles(table).collect())
    article = "A & B!\n\nFirst part with a link and more words, which go on for a while.\n\nSecond part."
    assert [text for _, text in got[:2]] == [article] * 2
    assert [text for _, text in got[2:4]] == ["", ""] and got[5][1] == got[6][1] == ""
    assert got[8][1] == "\n\n".join(["One more part of it."] * 20_000)
    assert pages.extract_articles(table.limit(0)).count() == 0


def test_every_given_page(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    articles = {r.page_id: r for r in pages.page_articles(spark, folder).collect()}
    given = spark.read.parquet(f"{folder}/pages.parquet").collect()
    assert len(articles) == len(given)
    for page in given:
        inside = re.search("<article>(.*)</article>", page.html, re.S)[1]
        parts = (" ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split()) for part in re.split("</?(?:p|h1)>", inside))
        assert articles[page.page_id].text == "\n\n".join(filter(None, parts))
        assert articles[page.page_id].n_chars == len(articles[page.page_id].text)
