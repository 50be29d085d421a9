"""Classifiers by held-out accuracy on made-up texts, page extraction and vector search by exact comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from equilake.llm import html_text, quality, topk, toxicity

WORDS = "river stone market garden window letter morning teacher bridge winter paper music doctor island forest".split()


def _sentence(rng, n=40):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: junk repeats words or adds symbols; insults stand for toxic ones."""
    rng, docs, labels = random.Random(0), [], []
    for i in range(600):
        junk, toxic = i % 5 == 0, i % 4 == 0
        text = _sentence(rng)
        if junk:
            text = " ".join(w + "&&&" for w in text.split()) if i % 2 else " ".join(w for w in text.split()[:8] for _ in range(6))
        if toxic:
            text = text.replace(" ", f" {rng.choice(['nitwits', 'nitwit', 'dunderhead'])} ", 2)
        docs.append((i, text))
        labels.append((i, int(not junk), int(toxic)))
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, good int, toxic int")


def _accuracy(scores, labels, column, limit):
    rows = scores.join(labels, "doc_id").where("doc_id % 3 = 0").collect()
    return np.mean([(r.score >= limit) == r[column] for r in rows])


def test_quality_is_learnt_from_positives_and_unlabelled_text(labelled):
    docs, labels = labelled
    seen = docs.where("doc_id % 3 <> 0")
    model = quality.train(seen, labels.where("doc_id % 3 <> 0").selectExpr("doc_id", "good as label"))
    assert _accuracy(quality.score(docs, model), labels, "good", 0.3) > 0.95


def test_toxicity_ignores_which_group_is_named(spark, labelled):
    docs, labels = labelled
    weights = toxicity.train(docs, labels.where("doc_id % 3 <> 0").selectExpr("doc_id", "toxic as label"))
    assert _accuracy(toxicity.score(docs, weights), labels, "toxic", 0.7) > 0.95
    named = [(i, f"the {t} neighbours met at the bridge") for i, t in enumerate(toxicity.IDENTITY_TERMS)]
    scores = [r.score for r in toxicity.score(spark.createDataFrame(named, "doc_id long, text string"), weights).collect()]
    assert max(scores) < 0.3 and max(scores) - min(scores) < 0.05


def test_swapped_names_pull_scores_together():
    x = np.array([[1, 0], [1, 0], [0, 1], [0, 1]] * 20, bool)  # the first name stands in toxic texts only
    toxic = np.array([True, True, False, False] * 20)
    apart = lambda swap: float(np.ptp(toxicity.fit(x, toxic, np.array([[1.0, -1.0]]), swap=swap)[0]))
    assert apart(10.0) < 0.2 * apart(0.0)


def test_scores_of_odd_texts_and_empty_tables(odd_documents, spark):
    none = spark.createDataFrame([], "doc_id long, label int")
    for module in (quality, toxicity):
        model = module.train(odd_documents, none)
        found = module.score(odd_documents, model).collect()
        assert len(found) == odd_documents.count() and {r.score for r in found} == {0.5}
        assert module.score(odd_documents.where("false"), module.train(odd_documents.where("false"), none)).count() == 0


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie-notice"><p>We use cookies, a lot of them, on this site.</p></div>
<article><header><h1>Head &amp; line</h1></header><p>First   para&shy;graph, with <b>bold</b> text.<br>Next line, and more of it.
<p>Second, &lt;short&gt;.<div class=ad>Buy now, buy cheap, buy more.</div><script>var t="</p>";</script><p>Third one, at last.</p>
<div id="comments"><p>Nice, really nice, so very nice.</p></div></article><aside><p>Related, and more.</p></aside><footer>&copy; us</footer></body></html>"""


def test_main_text_of_a_page():
    assert html_text.main_text(PAGE) == (
        "Head & line\nFirst para­graph, with bold text. Next line, and more of it.\nSecond, <short>.\nThird one, at last."
    )


def test_pages_without_an_article_element():
    text = "A long paragraph, with commas, full stops. And more of them, so it counts as text."
    page = f"<body><div><ul><li>Home</li><li>News</li><li>Help</li></ul></div><div><h2>Title</h2><p>{text}</p><p>{text}</p></div></body>"
    assert html_text.main_text(page) == f"Title\n{text}\n{text}"


STORY = "A long paragraph of the story, with commas, and full stops. " * 7
MENU = "<div><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></div>"


def test_layout_words_around_the_story_do_not_drop_it():
    body, aside = f"<h1>Title</h1><p>{STORY}</p><p>{STORY}</p>", '<div class="sidebar"><p>Read this, too.</p></div>'
    comments = '<div id="comments"><p>' + "Nice, really. " * 20 + "</p></div>"
    wanted = f"Title\n{STORY.strip()}\n{STORY.strip()}"
    for page in (
        f'<div class="content has-sidebar">{body}{comments}</div>{aside}',
        f'<div class="elementor-widget-container"><article>{body}{comments}</article></div>{aside}',
        f'<div class="post comments-open">{body}{comments * 9}</div><div>All rights, and more, reserved.</div>',
        f'<form id="page">{MENU}<div>{body}</div></form>{comments * 9}',
    ):
        assert html_text.main_text(f"<body>{MENU}{page}</body>") == wanted


def test_lists_and_tables_of_the_story_stay():
    lists = "<ul><li>Flour</li><li>Two eggs</li></ul><table><tr><td>Salt</td><td>5 g</td></tr></table>"
    for name in ("article", "div"):
        page = f"<body>{MENU}<{name}><h1>Title</h1><p>{STORY}</p>{lists}<p>{STORY}</p></{name}></body>"
        assert html_text.main_text(page).replace(STORY.strip(), "-").split("\n") == ["Title", "-", "Flour", "Two eggs", "Salt", "5 g", "-"]


def test_story_beside_teasers_in_articles():
    cards = "".join(f"<article><h3><a href=/{i}>Card {i}</a></h3><p>A teaser of some text, short.</p></article>" for i in range(5))
    for name in ("section", "main"):
        page = f"<body>{MENU}<{name}><div><h1>Title</h1><p>{STORY}</p></div><div>{cards}</div></{name}></body>"
        assert html_text.main_text(page) == f"Title\n{STORY.strip()}"


def test_odd_pages(spark):
    pages = [None, "", "plain", "<", "<p", "<!-- open", "<script>x", "</p></div>", "<p>" * 5000 + "deep", "&nbsp;", PAGE]
    df = spark.createDataFrame([(i, None, p, "clash") for i, p in enumerate(pages)], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in html_text.extract_text(df).collect()}
    assert found == {i: html_text.main_text(p or "") for i, p in enumerate(pages)}
    assert [found[i] for i in (0, 1, 2, 5, 6, 7, 8, 9)] == ["", "", "plain", "", "", "", "deep", ""]
    assert html_text.extract_text(df.where("false")).count() == 0


def _brute(rows, k):
    sound = [(i, np.floor(np.array(v, float) * 256).astype(int)) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for q, a in sound:
        if q % 5 == 0:
            best = sorted((-int(a @ b), i) for i, b in sound if i != q and len(a) == len(b))[:k]
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    return sorted(out)


def test_custom_elements_formulas_and_footers():
    body = lambda inner: html_text.main_text(f"<body>{inner}</body>")
    text, whole = STORY.strip(), f"<article><h1>Title</h1>{f'<p>{STORY}</p>' * 2}</article>"
    for extra in ("<svg-icon></svg-icon>", "<svg width=1 />", "<object>", "<!-->"):
        assert body(extra + whole) == f"Title\n{text}\n{text}"
    assert body(whole.replace("</h1>", "</h1><title-bar></title-bar>")) == f"Title\n{text}\n{text}"
    assert body(f"<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds, as we saw.</p><p class='ad-lib'>{STORY}</p></article>") == f"So x=2 holds, as we saw.\n{text}"
    assert body("<div class=story><p>Short news, today.</p></div><div class=footer><p>All rights reserved, 2024. Contact us, please.</p></div>") == "Short news, today."


def test_broken_pages_take_no_longer_than_others():
    """A quadratic search would take hours for each of these."""
    for broken in ("<p", '<a href="', "<svg>", "<a b='", "<", "<div>", "<object>"):
        assert STORY.strip()[-20:] in html_text.main_text(broken * 300_000 + f"'\"><p>{STORY}</p>")


def test_top_products_with_ties_and_odd_vectors(spark, monkeypatch):
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=6), 1)]) for i in range(150)]
    rows += [(150 + i, rows[i][1]) for i in range(40)]  # ties
    rows += [(200, None), (205, []), (210, [None] * 6), (215, [float("nan")] * 6), (220, [0.0] * 6), (225, [1.0, 2.0]), (230, [float("inf")] * 6)]
    df = spark.createDataFrame([(*r, "clash", 0) for r in rows], "vec_id long, embedding array<float>, v string, block int")
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    for cells in (1 << 22, 220):
        monkeypatch.setattr(topk, "BLOCK_CELLS", cells)
        assert sorted(map(tuple, topk.top_products(df, df.where("vec_id % 5 = 0"), k=4).collect())) == _brute(rows, 4)
    assert topk.top_products(df.where("false"), df).count() == 0
