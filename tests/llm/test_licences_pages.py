"""Licence notices against a plain search, and page texts against their articles."""

import html
import itertools
import math
import re

import pytest

from tests.conftest import data_dir
from tripwire.llm import licences, pages, queries


def test_notices(spark):
    mit = licences.NOTICES["MIT"][2]
    texts = [None, "", "mit license", "so. Released under the MIT License. and", "a " * 300 + mit + " b" * 5000 + " " + mit,
             "x " + mit.replace("hereby", "now") + " y", "Licensed under CC BY-NC 4.0."] + ["Licensed under CC BY 4.0."] * 2
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, licence int")
    got = sorted((r.doc_id, r.licence, r.first_word, r.last_word) for r in licences.find_notices(df).collect())
    n = len(re.findall(r"\w+", mit))
    assert got == [(3, "MIT", 1, 5), (4, "MIT", 300, 299 + n), (4, "MIT", 5300 + n, 5299 + 2 * n), (5, "MIT", 4, n),
                   (6, "CC-BY-NC-4.0", 0, 6), (7, "CC-BY-4.0", 0, 5), (8, "CC-BY-4.0", 0, 5)]
    assert licences.find_notices(df.limit(0)).count() == 0


def test_documents_with_notices(spark):
    root = data_dir("sf0.01")
    docs = {r.doc_id: r.text or "" for r in queries.read(spark, root, "documents").collect()}
    lines = re.compile("released under the mit license|licensed under the apache license, version 2.0|"
                       "this work is licensed under the gnu general public license, version 3|licensed under cc by-nc 4.0", re.I)
    want = {i for i, t in docs.items() if lines.search(t)}
    assert want <= {r.doc_id for r in queries.licence_notices(spark, root).collect()}


def test_pages_equal_their_articles(spark):
    root = data_dir("sf0.01")
    source = {r.page_id: r["html"] or "" for r in queries.read(spark, root, "pages").collect()}
    wrong = 0
    for r in queries.page_texts(spark, root).collect():
        article = re.search(r"<article>(.*?)(?:</article>|$)", source[r.page_id], re.S)[1]
        want = " ".join(html.unescape(re.sub(r"<(?!/?b>)[^>]*>", " ", article).replace("<b>", "").replace("</b>", "")).split())
        wrong += r.text != want
    assert wrong == 0


SENTENCE = "This is a sentence of the story that goes on for a while, as they do."


@pytest.fixture(scope="module")
def page_model():
    return pages.fit(pages.invented_pages())


# Pages made up for the test, with the text that a reader would call the article.
LAYOUTS = {
    "closing tags left out": ("""<html><head><title>T</title></head><body><div class=menu><a href=x>Home</a></div><!-- <p>no</p> --><div class="content"><h1>A &amp; B</h1>
        <p>Some  <i>te</i>xt<p>More<script>"</div>"</script></div><div id="comments"><p>Me too</p></div><div class="cookie">OK</div></body>""", "A & B Some text More"),
    "a paragraph alone": (f"<body><p>{SENTENCE}</p></body>", SENTENCE),
    "text alone": (f"<body>{SENTENCE}<br>{SENTENCE}</body>", f"{SENTENCE} {SENTENCE}"),
    "short, with links": ("<body><article><h2>Head</h2><p>See <a>this one</a> now.</p><p><a>That link</a> too.</p></article></body>",
                          "Head See this one now. That link too."),
    "columns": (f"""<body><div class='wrapper'><div class='col'><ul><li><a>Home</a></li><li><a>News</a></li></ul></div>
        <div class='col'><h1>T</h1><p>{SENTENCE}</p></div></div></body>""", f"T {SENTENCE}"),
    "no names": (f"""<body><div><a>Home</a> <a>News</a></div><div><h1>T</h1><p>{SENTENCE}</p><p>Short.</p></div>
        <div><a>Imprint</a> <a>Terms</a></div></body>""", f"T {SENTENCE} Short."),
    "table": (f"<table><tr><td><a>Home</a><br><a>News</a></td><td><h1>T</h1><p>{SENTENCE}</p></td></tr></table>", f"T {SENTENCE}"),
    "form around the page": (f"""<body><form id='aspnetForm'><div><a>Home</a> <a>In</a></div><div id='articleBody'><h1>T</h1><p>{SENTENCE}</p></div>
        </form></body>""", f"T {SENTENCE}"),
    "many links": ("<body><nav><a>x</a></nav><div class='post'>" + "<p>The <a>first thing</a> and <a>the other thing</a> of it.</p>" * 5
                   + "<ul><li><a>Source one</a></li></ul></div></body>", "The first thing and the other thing of it. " * 5 + "Source one"),
    "boxes inside the article": (f"""<body><article><h1>T</h1><p>{SENTENCE}</p><form><p>Your mail</p></form><aside><p>{SENTENCE}</p></aside>
        <div class='newsletter-box'><p>Get our news by mail.</p></div><p>{SENTENCE}</p><span class='ad-label'>Advert</span>
        <section id='comments'><h3>Comments</h3>{f"<div><p>{SENTENCE}</p></div>" * 50}</section></article></body>""", f"T {SENTENCE} {SENTENCE}"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(page_model, layout):
    page, want = LAYOUTS[layout]
    assert pages.main_text(page, page_model) == want


def test_odd_pages(page_model):
    assert pages.main_text("", page_model) == "" and pages.main_text("<", page_model) == "<"
    assert isinstance(pages.main_text("<p" * 9999, page_model), str)
    assert pages.main_text("<div>" * 20000 + SENTENCE, page_model) in ("", SENTENCE)


def test_unseen_invented_pages(page_model):
    wrong = total = 0
    for page in pages.invented_pages(200, seed=99):
        nodes, pieces = pages.parse(page)
        main = [False] * len(nodes)
        for i, node in enumerate(nodes[1:], 1):
            main[i] = "data-main" in node.names or "data-off" not in node.names and main[node.parent]
        chance = pages.boilerplate_chances(nodes, page_model)
        total += sum(len(t) for i, t in pieces if i >= 0)
        wrong += sum(len(t) for i, t in pieces if i >= 0 and (chance[i] < 0.5) != main[i])
    assert wrong < 0.04 * total


def test_messages_give_exact_marginals(page_model):
    """Against a sum over all states of a small tree."""
    nodes, _ = pages.parse(f"<div class='wrapper'><div class='menu'>a</div><section><p>{SENTENCE}</p><div class='post'>b c</div></section></div>")
    totals = [[0.0] * 3 for _ in nodes]
    for states in itertools.product(pages.STATES, repeat=len(nodes) - 1):
        states, weight = (pages.FRAME, *states), 1.0
        for i, node in enumerate(nodes[1:], 1):
            named = pages.name_words(node).intersection(page_model.names)
            moves = page_model.moves[pages.kind_of(node, named), pages.amount(node, nodes[0])]
            weight *= moves[states[node.parent]][states[i]] * math.prod(page_model.names[w][states[i]] for w in named)
        for i, s in enumerate(states):
            totals[i][s] += weight
    want = [t[pages.BOILERPLATE] / sum(t) for t in totals]
    assert pages.boilerplate_chances(nodes, page_model) == pytest.approx(want, abs=1e-9)
