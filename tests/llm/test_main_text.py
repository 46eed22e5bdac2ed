"""Main text of made-up pages, and marginals against all label combinations."""

import itertools

import pytest

from climstar.llm.dom import Node, read_blocks
from climstar.llm.labelled_pages import LABELLED_PAGES
from climstar.llm.main_text import (
    add_main_text, fill_words, fit, kind_of, main_text, node_labels, signs)

STORY = "A long sentence about the weather in the valley, and about the rain. " * 4


@pytest.fixture(scope="module")
def model():
    return fit(map(fill_words, LABELLED_PAGES))


def test_menus_adverts_forms_and_comments_are_left_out(model):
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style>
      <script>var a = "</p><p>no";</script></head><body><header><a href="/">Home</a></header>
      <nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
      <div class="cookie-notice">We use cookies.</div>
      <article><h1>Rain &amp;\n sun</h1><p><b>{STORY}<br><p>Short.</p><!-- <p>no</p> -->
      <div class="ad">Buy this now.</div><p>{STORY}&lt;end&gt;</p></article>
      <aside class="sidebar"><p>Other stories</p></aside>
      <section id="comments"><p>Nice story, thank you for it.</p></section>
      <form><label>Name</label></form><footer>&copy; 2024</footer></body></html>"""
    story = STORY.strip()
    assert main_text(page, model) == f"Rain & sun\n\n{story}\n\nShort.\n\n{story} <end>"


@pytest.mark.parametrize("part", [
    "<ul><li>own one</li><li>own two</li><li>own three</li></ul>",
    "<ol>" + "<li><p>own step</p></li>" * 9 + "</ol>",
    "<ul>" + "<li><a href='/s'>own source</a></li>" * 9 + "</ul>",
    "<ul class='bullets'><li>own one</li><li>own two</li></ul>",
    "<section><p>own line</p></section>",
    f"<section id='past'><h2>own title</h2><p>own {STORY}</p><ul><li>own</li></ul></section>",
    "<div>own line</div>", "<div><div><p>own line</p></div></div>"])
@pytest.mark.parametrize("around", ["article", "main", "div class='content'"])
def test_lists_and_sections_of_an_article_are_kept(model, part, around):
    page = f"""<body><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
      <{around}><h1>Rain</h1><p>{STORY}</p>{part}<p>{STORY}</p>
      <ul class="share"><li><a>Send</a></li><li><a>Print</a></li></ul>
      <ol class="comments"><li>Nice story, thank you.</li><li>Yes.</li></ol></{around.split()[0]}>
      <aside><ul><li><a href="/c">Other stories</a></li></ul></aside></body>"""
    text = main_text(page, model)
    assert text.count("own") == part.count("own") and text.count(STORY.strip()) >= 2
    assert not any(word in text for word in ("A\n", "Send", "Nice", "Yes", "Other"))


def test_an_svg_element_that_closes_itself_hides_no_text(model):
    icon = "<svg class='i' viewBox='0 0 9 9'/>"
    page = f"""<body><nav>{icon}<a href="/">Home</a></nav><article><h1>Rain</h1>
      <p>{icon}{STORY}</p><p>Then <svg/>sun.<svg><title>no</title><path d="M0"/></svg></p>
      <p>{STORY}</p></article></body>"""
    story = STORY.strip()
    assert main_text(page, model) == f"Rain\n\n{story}\n\nThen sun.\n\n{story}"


def test_labelled_pages_are_told_apart(model):
    right = total = 0
    for i, page in enumerate(LABELLED_PAGES):
        others = fit(map(fill_words, LABELLED_PAGES[:i] + LABELLED_PAGES[i + 1:]))
        nodes = read_blocks(fill_words(page))
        for node, label, p in zip(nodes, node_labels(nodes), others.marginals(nodes)):
            if node.parts is not None:
                right += (p > 0.5) == label
                total += 1
    assert right / total > 0.85


def test_messages_give_exact_marginals(model):
    nodes = [Node(-1, "page"), Node(0, "div", {"ad"}), Node(0, "div"), Node(2, "p"),
             Node(3, "text", parts=["some words here"]), Node(1, "text", parts=["x"]),
             Node(2, "aside")]
    weight, total = [0.0] * len(nodes), 0.0
    for labels in itertools.product((0, 1), repeat=len(nodes) - 1):
        labels = (0, *labels)
        p = 1.0
        for node, label in list(zip(nodes, labels))[1:]:
            p *= model.follow[kind_of(node)][labels[node.parent]][label]
            for sign in signs(node):
                p *= model.evidence.get((kind_of(node), sign), (1, 1))[label]
        total += p
        for i, label in enumerate(labels):
            weight[i] += p * label
    assert model.marginals(nodes) == pytest.approx([w / total for w in weight])


def test_odd_pages(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "<p", "x"), (4, "</p></div>><", "x"),
            (5, "<article><p>" + "word " * 100_000, "x"), (6, "<div>" * 3000, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {r.page_id: r.text for r in add_main_text(pages).collect()}
    assert found[1] == found[2] == found[6] == ""
    assert len(found[5]) == 499_999
    assert add_main_text(pages.limit(0)).count() == 0
