"""Main text of pages: how they are read, and how well unseen layouts are labelled."""

from __future__ import annotations

import random

import numpy as np
import pytest

from brickyard.llm.main_text import chances, extract_main_text, features, train_labeller
from brickyard.llm.markup import blocks
from brickyard.llm.page_layouts import practice_pages

SCHEMA = "page_id long, url string, html string, text string, n_chars string"


def sentence(draw: random.Random) -> str:
    return " ".join("".join(draw.choices("abcdeioust", k=draw.randint(2, 8))) for _ in range(draw.randint(4, 40))).capitalize() + "."


@pytest.fixture(scope="module")
def model():
    draw = random.Random(5)
    return train_labeller([blocks("".join(f"<p>{sentence(draw)}</p>" for _ in range(10))) for _ in range(30)])


def test_blocks_of_careless_markup():
    html = """<title>no</title><div class='Main x1'>a&nbsp;b<b>c</b>d<br>e<p>f &amp;lt;<p>g <a href='x>y'>h</a><ul><li>1<li>2</ul> k < 3 & 4
        <script>if(a<b)"</p>"</script>l<!-- <p>x > --> m</div>tail <a hr"""
    found = blocks(html)
    assert [b.text for b in found] == ["a bcd e", "f &lt;", "g h", "1", "2", "k < 3 & 4 l m", "tail"]
    assert found[3].path == (("div", "main", "x"), ("ul",), ("li",)) and found[2].linked == 1
    assert blocks("") == blocks("<p> </p><script>never closed") == []


def test_unseen_layouts(model):
    draw, known = random.Random(6), {}
    pages = practice_pages([sentence(draw) for _ in range(200)], 200, seed=8)
    bounds = np.r_[0, np.cumsum([len(labels) for _, labels in pages])]
    found = chances(features([b for page, _ in pages for b in page], known), bounds, model) > 0.5
    assert (found == np.concatenate([labels for _, labels in pages])).mean() > 0.99


def test_articles_of_whole_pages(spark, model):
    draw = random.Random(7)
    paragraphs = [sentence(draw) for _ in range(6)]
    menu = '<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>'
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    comments = f'<section class="comments"><h3>2 comments</h3><div class="comment"><p>{paragraphs[0]}</p></div></section>'
    page = f'<html><body>{menu}<div class="ad">{sentence(draw)}</div><article><h1>A &amp; B</h1>{body}</article>{comments}<footer>&copy; me</footer></body></html>'
    long_page = page.replace(body, body * 700)
    rows = [(1, "u", page), (1, "u", page), (2, None, None), (3, "v", ""), (None, "w", "<nav><a>Home</a></nav>"), (5, "z", long_page)]
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(2)
    whole = "\n\n".join(["A & B", *paragraphs])
    got = sorted(((r["page_id"] or 0, r["url"], r["text"], r["n_chars"]) for r in extract_main_text(pages, model).collect()), key=str)
    longest = "\n\n".join(["A & B", *paragraphs * 700])
    expected = [(1, "u", whole), (1, "u", whole), (2, None, ""), (3, "v", ""), (0, "w", ""), (5, "z", longest)]
    assert got == sorted(((*e, len(e[2])) for e in expected), key=str)
    assert extract_main_text(pages.limit(0), model).count() == 0
