"""The main text of made-up web pages."""

from __future__ import annotations

import random
import time

import pytest

from folio.llm.page_text import extract_main_text, learn_weights, main_text, tokens

# Links and lists stand mostly outside main texts.
WEIGHTS = {"": 1.0, "p": -0.05, "/p": -0.05, "h1": -0.05, "/h1": -0.05, "a": -4.0, "/a": -4.0, "li": -5.0, "/li": -5.0}


def words(name: str, n: int) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


BOXES = {
    "advert": f'<div class="ad">{words("ad", 40)}</div>',
    "notice": f'<div class="notice"><p>{words("notice", 40)}</p></div>',
    "form": f"<form><p>{words('form', 40)}</p><button>Send</button></form>",
    "links": f'<aside class="related"><ul>{"<li><a href=x>Read this too</a></li>" * 20}</ul></aside>',
}


@pytest.mark.parametrize("box", BOXES)
@pytest.mark.parametrize("holder", ["article", "div"])
def test_a_box_inside_an_article_does_not_cut_it(box, holder):
    title, lead, body, end = words("title", 4), words("lead", 8), words("body", 200), words("end", 25)
    article = f"<h1>{title}</h1><p>{lead}</p>{BOXES[box]}<p>{body}</p>{BOXES[box]}<p>{end}</p>"
    page = f"<html><body><nav><a>Home</a></nav><{holder}>{article}</{holder}><footer>Imprint</footer></body></html>"
    assert main_text(page, WEIGHTS) == "\n\n".join([title, lead, body, end])


TITLE, BODY = words("title", 4), words("body", 60)
CONTENT = f"<h1>{TITLE}</h1><p>{BODY}</p>"


@pytest.mark.parametrize(
    "page",
    [
        f'<body class="no-sidebar"><div>{CONTENT}</div></body>',
        f'<body class="search"><div>{CONTENT}</div></body>',
        f'<html class="share"><head><title>x</title><body><div>{CONTENT}</div></body></html>',
        f'<div id="content" class="has-sidebar">{CONTENT}</div>',
        f'<div><div class="article-header"><h1>{TITLE}</h1></div><p>{BODY}</p></div>',
        f'<article><div class="header"><h1>{TITLE}</h1></div><p>{BODY}</p></article>',
        f'<form><div class="nav">Home</div><div>{CONTENT}</div><footer>Imprint</footer></form>',
        f'<div class="share"><main class="comment"><div class="social"><article class="ad">{CONTENT}</article></div></main></div>',
        f'<form class="search"><article>{CONTENT}</article></form>',
    ],
)
def test_names_and_forms_around_the_main_text_do_not_hide_it(page):
    assert main_text(page, WEIGHTS) == f"{TITLE}\n\n{BODY}"


@pytest.mark.parametrize(
    "side",
    [
        '<div class="wide sidebar">{}</div>', '<div id="comments"><article class="comment">{}</article></div>', "<form><p>{}</p></form>",
        '<article class="comment">{}</article>', '<ol><li class="comment">{}</li></ol>', '<p class="advertisement">{}</p>', '<div class="user-comments">{}</div>',
        "<div class=footer title=don't>{}</div>", '<div class="ad-12">{}</div>', '<div class="cookie_banner">{}</div>', '<div role="navigation">{}</div>', '<section class="related"><article>{}</article></section>',
    ],
)
def test_side_parts_stay_out(side):
    page = f"<body><article>{CONTENT}</article>{side.format(words('side', 40))}</body>"
    assert main_text(page, WEIGHTS) == f"{TITLE}\n\n{BODY}"


INSIDE = {
    "comment article": '<article class="comment">{}</article>',
    "comment items": '<ul><li class="comment">{}<li class=comment>{}</ul>',
    "advert paragraph": '<p class="advertisement">{}',
    "advert span": '<span class="top-ad"><span>x</span> {}</span>',
}


@pytest.mark.parametrize("side", INSIDE)
def test_comments_and_adverts_inside_an_article_stay_out(side):
    box = INSIDE[side].replace("{}", words("side", 30))
    page = f"<body><article>{CONTENT}{box}<p>{words('end', 30)}</p></article></body>"
    assert main_text(page, WEIGHTS) == f"{TITLE}\n\n{BODY}\n\n{words('end', 30)}"


def test_pages_with_comments_but_no_article_element():
    comments = "".join(f'<article class="comment">{words("c", 20)}</article>' for _ in range(9))
    assert main_text(f'<div class="no-comments">{CONTENT}</div><div>{comments}</div>', WEIGHTS) == f"{TITLE}\n\n{BODY}"


def test_deep_nesting_and_stray_tags_take_linear_time():
    page = "<div>" * 30_000 + "</section>" * 30_000 + f"<p>{BODY}</p>" + "<a title='" * 2000
    began = time.perf_counter()
    assert main_text(page, {**WEIGHTS, "div": -0.01, "/section": -0.01}) == BODY
    assert time.perf_counter() - began < 5


def best_of_all(values):
    """The highest sum of neighbouring values, by trying all stretches."""
    return max([0.0] + [sum(values[i:j]) for i in range(len(values)) for j in range(i + 1, len(values) + 1)])


def test_the_stretch_is_the_best_of_all():
    rng = random.Random(7)
    for _ in range(200):
        parts = [rng.choice(["<a>", "</a>", "<h1>", "<li>", "w ", "w w w ", "w w w w w w w "]) for _ in range(rng.randint(1, 25))]
        page = "".join(parts)
        found = [(kind, value) for kind, value, _, _ in tokens(page)]
        scores = [WEIGHTS[v] if k == "tag" else len(v.split()) for k, v in found]
        n = len(main_text(page, WEIGHTS).split())
        lost = [s for s in scores if s < 0]
        assert best_of_all(scores) <= n <= best_of_all(scores) - sum(lost)
        assert (n == 0) == (best_of_all(scores) == 0)


def test_weights_are_learned_and_odd_pages_have_texts(spark):
    good = f'<body><nav>{"<li><a>x</a>" * 9}</nav><article>{CONTENT}</article></body>'
    rows = [(i, good, "x") for i in range(20)] + [(50, None, "x"), (51, "", "x"), (None, good, "x"), (0, good, "x"), (52, "<br>", None), (53, "&lt;b&gt; &amp;\u00a0é", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    weights = learn_weights(pages)
    assert weights[""] > 0.5 and weights["a"] < weights["p"] < 0
    out = extract_main_text(pages, weights)
    got = [(r["page_id"], r["text"]) for r in out.collect()]
    assert len(got) == len(rows) and out.columns == pages.columns
    assert [t for i, t in got if i is None or i < 50] == [f"{TITLE}\n\n{BODY}"] * 22
    assert {i: t for i, t in got if i and i >= 50} == {50: "", 51: "", 52: "", 53: "<b> & é"}
    assert learn_weights(pages.limit(0)) == {} and extract_main_text(pages.limit(0), {}).count() == 0
