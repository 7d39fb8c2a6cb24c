"""Test main text extraction by DOM tree scoring on synthetic HTML pages."""

import time

import pytest

from mastline.llm.main_text import html_to_main_text
from mastline.llm.page_furniture import BOILERPLATE_WORDS
from tests.llm.corpus import random_text

A, B, C, NOISE = (
    f"{random_text(seed, 20)}, {random_text(-seed, 25)}, {random_text(9 * seed, 8)}."
    for seed in (1, 2, 3, 4)
)
LINKS = "".join(f'<li><a href="/{i}">{random_text(i, 6)}, more</a>' for i in range(30))
BODY = f"<p>{A}</p><p>{B}</p><p>{C}</p>"

LAYOUTS = {
    "semantic tags": f"<header><p>{NOISE}</header><nav>{LINKS}</nav><main>{BODY}</main><aside>{NOISE}</aside>",
    "class names": f'<div class="cookie-notice">{NOISE}</div><div id="story">{BODY}</div><div id="siteFooter">{NOISE}',
    "no hints at all": f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div></div><div><p>All rights reserved.</div>",
    "a table": f"<table><tr><td><ul>{LINKS}</ul><td>{A}<br><br>{B}<br>{C}<tr><td>Contact us</table>",
    "longer comments": f'<div>{BODY}</div><section id="comments">{f"<div><p>{NOISE}</div>" * 9}</section>',
    "split by an advert": f'<div class="x"><p>{A}<p>{B}</div><div class="ad">{NOISE}</div><div class="x"><p>{C}</div>',
    "wrapped paragraphs": "<div>"
    + "".join(f"<div><p>{text}</p></div>" for text in (A, B, C))
    + f"</div><ul>{LINKS}",
    "furniture inside": f"<article><p>{A}<form>{NOISE}</form><p>{B}<script>x('</p>')</script><ul>{LINKS}</ul><p>{C}",
    "hidden parts": f'<div>{BODY}<p hidden>{NOISE}</p><div style="display: none">{NOISE}</div><!-- {NOISE} --></div>',
    "a form around everything": f"<form><ul>{LINKS}</ul><main>{BODY}</main></form>",
    "a form around the only article": f"<form><a href=x>Home</a><article>{BODY}</article></form>",
    "a form around a page without landmarks": f'<a href=x>Skip</a><form><ul id="menu">{LINKS}</ul><div>{BODY}</div>',
    "a layout named after its sidebar": f'<div class="layout-sidebar-left"><div class="sidebar">{NOISE}</div>{BODY}',
    "a menu that is never closed": f"<nav><a href=x>Home</a><article>{BODY}</article>",
    "a header that is never closed": f"<header><a href=x>Home</a><main>{BODY}</main>",
    "a layout named after its header": f'<div class="page fixed-header"><main>{BODY}</main></div>',
    "a class that states a setting": f'<article class="post comments-open">{BODY}</article>',
    "an id made from a title": f'<article><p>{A}<section id="social-history-of-tea"><p>{B}</section><p>{C}</article>',
    "inline adverts": f'<article><p>{A}<span class="ad">Buy <b>now</b></span><p>{B}</p><ins class=ads>Buy</ins><p>{C}',
    "loose controls": f'<article>{BODY}<a class="share" href=x>Share this</a> <label>Name <input></label></article>',
    "a custom element": f"<div><cookie-banner>We use cookies</cookie-banner>{BODY}</div>",
    "comments as inner articles": f"<article>{BODY}<section>{f'<article><p>{NOISE}</article>' * 5}</section></article>",
    "comments in microdata": f'<div>{BODY}<div itemprop="comment"><p>{NOISE}</div></div>',
    "comments under a title": f"<div><div>{BODY}</div><div><h3>12 Comments</h3>{f'<div><p>{NOISE}</div>' * 12}</div>",
    "an article inside a bare one": f"<article><article>{BODY}</article></article>",
    "a post in a widget": f'<div class="widget Blog">{BODY}</div><div class=sidebar><div class="widget Text">{NOISE}',
    "a wrapper named after both columns": f'<h1>Site</h1><div class="content-sidebar-wrap"><article>{BODY}</article>',
    "a widget for each paragraph": "<div>"
    + "".join(f'<div class="text-widget"><p>{text}</div>' for text in (A, B, C)),
    "sections on related work": f'<article><p>{A}<section id="related-work"><p>{B}</section><section id=cookies><p>{C}',
    "related links": f'<article>{BODY}<section id="related-posts"><h2>Related posts</h2><p><a href=x>{NOISE}</a>',
    "many long adverts": f"<article>{BODY}"
    + f'<div class="ad-slot wide"><p>{NOISE}</div>' * 12,
    "a live blog": f"<article><p>{A}<div><article><p>{B}</article><article><p>{C}</article></div></article>",
    "comments under a bare title": f"<div>{BODY}<h3>Comments</h3>{f'<div><p>{NOISE}</div>' * 5}</div>",
    "comments as a discussion": f'<article>{BODY}<div class="discussion">{f"<p>{NOISE}" * 40}</div></article>',
    "a longer article in a sidebar": f"<div>{BODY}</div><aside><article>{f'<p>{NOISE}' * 9}</article></aside>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
    assert html_to_main_text(page) == f"{A} {B} {C}"


def test_keeps_short_article_blocks_in_document_order():
    page = f"<div><h1>Title</h1><p>{A}<ul><li>one<li>two</ul><blockquote>No.</blockquote><p>See <a href=x>this</a>."
    assert html_to_main_text(page) == f"Title {A} one two No. See this."


def test_selects_article_with_headline_despite_misleading_wrapper_and_longer_comments():
    article = f"<article><header><h1><span>Title</span></h1><div>Posted today</div><p>Lead.</header>{BODY}</article>"
    page = f'<div class="sidebar-layout">{article}</div><div id="comments">{f"<p>{NOISE}" * 9}</div>'
    assert html_to_main_text(page) == f"Title Lead. {A} {B} {C}"


@pytest.mark.parametrize(
    "layout",
    [
        '<article class="post topic-{}"><h1>Title</h1>{}</article>',
        '<div class="column {}"><h2>Title</h2>{}</div>',
        '<div class="{}"><article><h1>Title</h1>{}</article></div>',
        '<article><h1>Title</h1><div class="article-body js-{}-selection">{}</div></article>',
        '<article><h1>Title</h1><div class="builder-{}-container wide">{}</div></article>',
    ],
)
def test_boilerplate_word_in_class_name_does_not_drop_article(layout):
    page_template = f'<div class="cookie-notice">{NOISE}</div><nav>{LINKS}</nav>{{}}<div class="sidebar"><p>{NOISE}</div>'
    text_by_word = {
        word: html_to_main_text(page_template.format(layout.format(word, BODY)))
        for word in BOILERPLATE_WORDS
    }
    assert [
        word for word, text in text_by_word.items() if text != f"Title {A} {B} {C}"
    ] == []


def test_selects_first_container_when_scores_tie():
    assert (
        html_to_main_text(
            "<div><article><p>One two.</article></div><div><article><p>Two one.</article></div>"
        )
        == "One two."
    )


@pytest.mark.parametrize(
    ("part", "text"),
    [
        ('<table><tr class="header"><th>Name<tr><td>Tea</table>', "Name Tea"),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (
            '<p>See the <a class="related" href=x>older</a> study of tea.',
            "See the older study of tea.",
        ),
        (
            "<section><h2>Comments</h2><p>They start with a hash.</section>",
            "Comments They start with a hash.",
        ),
        (
            "<h2>Comments</h2><p>One.<p>Two.<h2>Strings</h2><p>Three.",
            "Comments One. Two. Strings Three.",
        ),
        (
            '<div class="section" id="discussion"><h2>Discussion</h2><p>It works.</div>',
            "Discussion It works.",
        ),
    ],
)
def test_keeps_article_elements_named_like_boilerplate(part, text):
    assert (
        html_to_main_text(f"<article>{BODY}{part}</article>") == f"{A} {B} {C} {text}"
    )


def test_removes_site_header_even_if_longer_than_article():
    assert (
        html_to_main_text(
            f'<div class="header"><h1>Site</h1><p>{NOISE}</div><div class="post"><p>Hi.</div>'
        )
        == "Hi."
    )


def test_decodes_entities_once_and_joins_text_across_inline_tags():
    page = "<p> a&amp;lt;b \n\t <B title='>'>bo</b>ld &#x1F600;&eacute; 1 < 2 </p>"
    assert html_to_main_text(page) == "a&lt;b bold 😀é 1 < 2"


@pytest.mark.parametrize(
    "page",
    [None, "", "<html><body></body>", f"<nav>{A}</nav><ul>{LINKS}</ul>", "<script>x"],
)
def test_returns_empty_string_for_pages_without_article(page):
    assert html_to_main_text(page) == ""


@pytest.mark.parametrize(
    "part",
    [f"<form><p>{A}<label>Name</label>", f'<div class="sidebar"><nav>Home</nav><p>{A}'],
)
def test_returns_empty_string_for_form_only_or_sidebar_only_pages(part):
    assert html_to_main_text(f'<div class="page"><nav>Home</nav>{part}') == ""


def test_parses_deeply_nested_and_long_pages_without_truncation():
    assert html_to_main_text("<div>" * 50_000 + A) == A
    assert html_to_main_text("<article>" + f"<p><b>{A}" * 5000) == " ".join([A] * 5000)
    assert html_to_main_text(f"<p>{A} &#{'9' * 5000}; <![odd[ ]]></p>").startswith(A)


@pytest.mark.parametrize(
    "unit", ["<a ", "<!--", "<a b='", "</", "<script>", "&", "<p><a href=x>"]
)
def test_parses_unterminated_markup_in_linear_time(unit):
    start = time.process_time()
    assert html_to_main_text(f"<p>{A}</p>{unit * 100_000}").startswith(A)
    assert time.process_time() - start < 20
