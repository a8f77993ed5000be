import itertools

import numpy as np
import pytest

from laneflow.llm import main_text
from laneflow.llm.labelled_pages import labelled_pages
from laneflow.llm.page_tree import PageTree

PAGES = "url string, page_id long, html string, text int"

# Pages made up for the tests, with layouts and names that the labelled pages lack in this combination.
BLOG = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="home page-id-7">
<div id="site-header"><a href="/">My blog</a></div><nav class="main-navigation"><ul><li><a href="/a">Travel</a>
<li><a href="/b">Food</a></ul></nav><div class="cookie-consent">This site uses cookies. <button>OK</button></div>
<div id="primary"><div class="entry-content"><h1>A week&nbsp;by the lake</h1><p>We arrived late &amp; tired,<br>but the
view<b>s</b> were worth it.<div class="ad-container">Buy boots now</div><p>Next morning it rained, so we stayed in and
read.<form class="newsletter-form"><label>Your e-mail</label><input></form></div></div>
<div id="comments" class="comments-area"><h2>2 thoughts</h2><ol class="comment-list"><li><p>What a lovely trip that must
have been, we went there last year and saw almost nothing for the fog.</p><li><p>Great!</p></ol></div>
<div class="widget-area sidebar"><h3>Archive</h3><ul><li><a href="/1">May</a></ul></div>
<footer>&copy; Me</footer><script>var x = "<p>no</p>";</script></body></html>"""
BLOG_TEXT = ("A week by the lake We arrived late & tired, but the views were worth it. "
             "Next morning it rained, so we stayed in and read.")
NEWS = """<body><header><h2>Daily</h2></header><main><article><h1>Bridge closed</h1><p>The old bridge is closed until
further notice, the town said on Monday.</p><aside>More on bridges: <a href="/x">ten facts</a></aside><p>Repairs will take
two months.</p></article></main><footer><p>Imprint"""
NEWS_TEXT = ("Bridge closed The old bridge is closed until further notice, the town said on Monday. "
             "Repairs will take two months.")


@pytest.fixture(scope="module")
def model():
    return main_text.Model(labelled_pages())


def test_probabilities_equal_those_summed_over_all_states():
    trees = [PageTree("<div id=a><p>one<ul><li>x<li>y</ul></div><nav>z</nav>"), PageTree("t"), PageTree(None)]
    features = {name: i for i, name in enumerate(sorted({f for t in trees for _, f in main_text._evidence(t)}))}
    rng = np.random.default_rng(3)
    weights, potentials = rng.normal(size=len(features)), rng.normal(size=(main_text.LINKS, 2, 2))
    forest = main_text.Forest(trees, features)
    found, _ = forest.marginals(weights, potentials)
    for first, last in zip(forest.first, forest.first[1:]):
        total, main = 0.0, np.zeros(last - first)
        for states in itertools.product((0, 1), repeat=int(last - first)):
            score = sum(weights[f] for n, f in zip(forest.node, forest.feature) if first <= n < last and states[n - first])
            score += sum(potentials[forest.kind[n], states[forest.parent[n] - first], states[n - first]]
                         for n in range(first + 1, last))
            total += np.exp(score)
            main += np.exp(score) * np.array(states)
        assert np.allclose(found[first:last], main / total)


def test_accuracy_on_held_out_pages(model):
    pages = labelled_pages(200, seed=77)
    right = 0
    for page, text in zip(pages, model.main_texts(pages)):
        tree = PageTree(page)
        right += text == " ".join(t for node, t in tree.runs if tree.marks[node] == "main" and not tree.hidden[node])
    assert right >= 0.93 * len(pages)


def test_pages_written_by_hand(model):
    assert model.main_texts([BLOG, NEWS]) == [BLOG_TEXT, NEWS_TEXT]


def test_odd_pages(spark):
    deep = "<article>" + "<div>" * 3000 + "<p>" + "deep down " * 50
    long = "<nav>menu</nav><article><h1>Long</h1>" + "<p>One more paragraph of text.</p>" * 20_000 + "</article>"
    rows = [("u", 1, NEWS, 5), ("u", 1, NEWS, 5), (None, None, NEWS, 5), ("v", 2, None, None), ("w", 3, "", 5),
            ("x", 4, "<nav><a>Home</a></nav>", 5), ("y", 5, deep, 5), ("z", 6, long, 5), ("q", 7, "<p <<b>>&#xZ; &am", 1)]
    found = main_text.main_texts(spark.createDataFrame(rows, PAGES).repartition(2))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    found = found.collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    texts = {r.page_id: r.text for r in found}
    assert texts[1] == texts[None] == NEWS_TEXT
    assert texts[2] == texts[3] == texts[4] == ""
    assert texts[6] == "Long" + " One more paragraph of text." * 20_000
    assert main_text.main_texts(spark.createDataFrame([], PAGES)).collect() == []
