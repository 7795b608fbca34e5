"""Language, toxicity and main text: small cases by hand, and accuracy on held-out documents."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from matchscope.llm import language, main_text, toxicity


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    joined = language.document_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(joined) > 200
    assert sum(r["lang_pred"] == r["lang"] for r in joined) / len(joined) > 0.97
    assert all(0 <= r["score"] <= 1 for r in joined)


def test_languages_of_odd_rows(odd_documents, no_documents):
    found = {r["doc_id"]: r["lang_pred"] for r in language.document_languages(odd_documents).collect()}
    assert found[1] == found[2] == found[3] == "und" and found[4] == found[7] == "en"
    assert language.document_languages(no_documents).count() == 0


def test_toxicity_of_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(root, f"{n}.parquet")) for n in ("documents", "labels"))
    scored = toxicity.document_toxicity(docs, labels).join(labels, "doc_id").where("held_out").collect()
    bad = [r["score"] for r in scored if r["toxic"]]
    good = [r["score"] for r in scored if not r["toxic"]]
    above = sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good))
    assert above > 0.85
    assert sum(g >= 0.5 for g in good) / len(good) < 0.02


def test_toxicity_learns_from_a_bounded_sample(spark, data_dir):
    """Any number of labels can be learned from, and columns named like a model's own pass through."""
    root = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(root, f"{n}.parquet")) for n in ("documents", "labels"))
    lexicon, *_ = toxicity.fit(docs, labels, labelled=400, lexicon_size=3)
    assert len(lexicon) <= 3
    named = docs.select("doc_id", "text", *(F.lit("own").alias(c) for c in ("prediction", "probability", "rawPrediction", "features")))
    scored = toxicity.score_toxicity(named, labels)
    assert scored.columns == [*named.columns, "score", "predicted"]
    assert scored.where("prediction = 'own' and features = 'own' and score between 0 and 1").count() == docs.count()


def test_toxicity_without_labels(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, toxic int")
    assert toxicity.document_toxicity(odd_documents, labels).where("score between 0 and 1").count() == odd_documents.count()
    assert toxicity.document_toxicity(no_documents, labels).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body class="with-sidebar">
<header><a href=/>Site</a></header><nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav><div class="cookie-notice">We use cookies, many.</div>
<div id=content>%s</div><aside>Other things, to read, now.</aside><section id="comments"><p>First, of all, I, disagree, with, everything.</p></section>
<form><p>Search</p><input></form><footer>&copy; 2020</footer></body></html>"""


def test_article_of_a_page():
    body = "<h1>Head &amp; line</h1><p>One,\n two&nbsp; <b>three<br>four</b> <p>Fünf &#8211; six.<ul><li>a<li>b</ul><div class=ad>Buy!</div>"
    want = "Head & line\n\nOne, two three four\n\nFünf – six.\n\na\n\nb"
    assert main_text.main_text(PAGE % body) == want
    assert main_text.main_text(PAGE % f"<article>{body}</article>") == want
    assert main_text.main_text("<p>Only this") == "Only this"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>x</nav>") == ""


def test_links_do_not_win(spark):
    links = "<div>" + "<p><a href=/x>Read, this, too, and, that</a></p>" * 20 + "</div>"
    text = "<div><p>A sentence, with a comma, of some length.</p><p>And another, as long as it.</p></div>"
    rows = [(1, "u", links + text), (2, None, None), (3, "u", "")]
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text.page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    want = "A sentence, with a comma, of some length.\n\nAnd another, as long as it."
    assert found == {1: (want, len(want)), 2: ("", 0), 3: ("", 0)}


STORY = "<h1>Title</h1>" + "".join(f"<p>Paragraph {i}, which says something, goes on for a while and then comes to its end.</p>" for i in range(4))


@pytest.mark.parametrize(
    "page",
    [
        '<article class="post has-sidebar">%s</article>', '<article class="post tag-social">%s</article>', '<main id="search">%s</main>',
        '<div id="content" class="no-comments">%s</div>', '<div class="page-with-sidebar"><div class="widget">Mine</div>%s</div>',
        '<form id="aspnetForm"><nav>Menu</nav><div>%s</div><div class="sidebar">Other</div></form>', '<span id="ctl_widget">%s</span>',
        '<div class="layout-sidebar"><main>%s</main></div><div>Some, other, text, with, commas</div><div>And, once, more, the, same</div>',
    ],
)
def test_class_words_and_forms_around_an_article(page):
    found = main_text.main_text(f"<body>{page % STORY}<div class=footer>Imprint</div></body>")
    assert found.startswith("Title\n\nParagraph 0") and found.endswith("end.") and found.count("Paragraph") == 4


def test_long_comments_stay_out():
    """The readers' comments are made up for this test."""
    comments = '<div class="comments">' + "<p>I, for one, disagree, strongly, as ever.</p>" * 50 + "</div>"
    story = "<p>" + "A short report about the bridge, which opened today. " * 3 + "</p>"
    for page in (f"<article>{story}</article>{comments}", f"<main><div>{story}</div>{comments}</main>", f"<div>{story}</div>{comments}"):
        assert "disagree" not in main_text.main_text(page) and "bridge" in main_text.main_text(page)


def test_text_beside_the_best_element():
    links = "<div><a href=/a>One</a> <a href=/b>Two</a></div>"
    page = f"<body>{links}<p>Lead</p><div>{STORY}</div><div><p>A short note.</p></div>Loose words<p>End</p>{links}</body>"
    blocks = main_text.main_text(page).split("\n\n")
    assert blocks[:2] == ["Lead", "Title"] and blocks[-3:] == ["A short note.", "Loose words", "End"] and len(blocks) == 9
    deeper = f"<body><div>{links}<div>{STORY}</div></div><section><p>One level away.</p></section></body>"
    assert main_text.main_text(deeper).endswith("end.\n\nOne level away.") and "Two" not in main_text.main_text(deeper)


@pytest.mark.parametrize(
    "page",
    ["<a " * 300_000 + ">", "<!--" * 250_000 + ">", "<div>" * 200_000, "<div>a" * 150_000, "<div class=ad>a" * 60_000, "<![x" * 200_000 + ">", "<b>" * 100_000 + "x<hr>" * 100_000],
    ids=["tag", "comment", "deep", "deep-text", "deep-adverts", "section", "inline"],
)
def test_long_broken_pages(page):
    """Each takes seconds: the time grows with the length alone."""
    started = time.monotonic()
    assert main_text.main_text(page + "<p>End").endswith("End") or "class=ad" in page
    assert time.monotonic() - started < 20


def test_articles_side_by_side():
    other = "<article><p>The second, just as good.</p></article><article><p><a href=/x>Read this, and that</a></p></article>"
    assert main_text.main_text(f"<body><article><p>The first, with text.</p></article>{other}") == "The first, with text.\n\nThe second, just as good."
    assert main_text.main_text("<p>Text & more <b class='cut off") == "Text & more"


def test_no_pages(spark):
    assert main_text.page_texts(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
