"""Tests for main content extraction from synthetic pages, with and without article markup."""

from __future__ import annotations

import random
import time
from collections import Counter

import pytest

from linkscore.llm.html_extraction import (
    ContentModel,
    find_max_subarray,
    train_content_model,
)
from linkscore.llm.html_tokens import LINK_WORD, WORD
from tests.llm.corpora import collect_multiset, create_documents_df, generate_text


def build_page(seed, wrapper_tag):
    """Return the HTML and main text of a page whose boilerplate has no identifying markup."""
    title = generate_text(seed, 3)
    paragraphs = [generate_text(seed + n, 15 + 9 * n) for n in range(1, 4)] + ["Fin."]
    menu = "".join(
        f'<li><a href="/{n}">{generate_text(n, 2)}</a></li>' for n in range(8)
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    html = (
        f"<html><head><title>{title}</title></head><body><div><ul>{menu}</ul></div>"
        f"<div><span>{generate_text(-seed, 4)}</span></div><{wrapper_tag}><h1>{title}</h1>{body}</{wrapper_tag}>"
        f"<div><span>{generate_text(-seed, 3)}</span></div></body></html>"
    )
    return html, " ".join([title, *paragraphs])


def test_model_trained_on_labelled_pages_extracts_unlabelled_pages(spark):
    examples = {
        n: build_page(n, "article" if n < 100 else "section") for n in range(1, 150)
    }
    examples[200] = f"<p>{generate_text(1, 200_000)}", generate_text(1, 200_000)
    rows = [(n, html, text) for n, (html, text) in examples.items()]
    rows += [rows[0], (None, None, ""), (201, "", ""), (202, "<br><p> </p>", "")]
    pages = create_documents_df(spark, rows, "page_id", "html")
    pages = pages.withColumn("text", pages.page_id)
    model = train_content_model(pages)
    assert all(
        (score > 0) == (kind in (WORD, LINK_WORD))
        for kind, score in model.scores.items()
    )
    assert model.scores["<p>"] > model.scores["<li>"]
    assert model.scores[WORD] > model.scores[LINK_WORD]
    assert collect_multiset(model.extract(pages), "page_id", "html", "text") == Counter(
        rows
    )


def test_empty_training_set_uses_default_scores(spark):
    pages = create_documents_df(spark, [], "page_id", "html")
    model = train_content_model(pages)
    assert model.extract(pages).collect() == []
    assert model.main_text("<p>Some plain words</p>") == "Some plain words"


@pytest.mark.parametrize(
    ("middle", "text"),
    [
        ("<p>A &amp; B&#33; &lt;b&gt; &amp;lt;\n\t x</p>", "A & B! <b> &lt; x"),
        (
            "<p>un<b>broken</b> <a title='a > b'>link</a><br>line<p>next",
            "unbroken link line next",
        ),
        (
            '<script>var t="</p>";</script><style>p{}</style><!-- <p>no -->1 < 2',
            "1 < 2",
        ),
        (
            '<div class="ad"><div>Buy</div> now</div>on<form><label>Name</label></form>',
            "on",
        ),
        (
            '<section id="reader_comments"><article><p>First!</article></section>on',
            "on",
        ),
        (
            '<aside>See also</aside><p hidden>no</p><div class="has-sidebar shadow">on</div>',
            "on",
        ),
        ('<p class="cookie-notice">We use cookies<p>on</i></div>', "on"),
        ("<header><h2>Part two</h2></header><footer>Posted today</footer>", "Part two"),
    ],
)
def test_strips_markup_and_boilerplate_inside_article(middle, text):
    filler = generate_text(1, 40)
    html = f"<header>{filler}</header><article><p>{filler}</p>{middle}<p>{filler}</p></article>"
    assert ContentModel({}).main_text(html) == f"{filler} {text} {filler}"


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<a b="', "<!--", "<script>", "<div>", "</b>", "9"]
)
def test_parses_malformed_markup_in_linear_time(unit):
    start_time = time.process_time()
    ContentModel({}).main_text("&#" + unit * 50_000)
    assert time.process_time() - start_time < 5


def test_max_subarray_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(12))]
        subarray_sums = [
            sum(scores[start:end]) for end in range(13) for start in range(end + 1)
        ]
        assert sum(scores[slice(*find_max_subarray(scores))]) == max(subarray_sums)
