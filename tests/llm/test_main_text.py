"""Test article extraction on synthetic HTML pages with a variety of layouts."""

import random
import re
import time

import pytest

from tests.llm.plain_pages import extract_tag_text
from tests.llm.support import with_conflicting_columns, random_text
from tests.support import assert_rows_equal, collect_rows, table
from tillmark.llm import main_text as extraction
from tillmark.llm.main_text import extract_main_text, extract_page_text
from tillmark.llm.queries import page_articles, read_table

PAGES_SCHEMA = "page_id long, url string, html string"
FIRST_PARAGRAPH = "The harbour reopened on Monday, after three weeks of repairs. Ferries run again, hourly."
SECOND_PARAGRAPH = "Fishermen, who had moved north, are returning. The market, however, stays shut until May."
TITLE_HTML = "<h1>Harbour news</h1>"
CONTENT_HTML = (
    f"<p>{FIRST_PARAGRAPH}</p><ul><li>Ferries<li>Fish</ul><p>{SECOND_PARAGRAPH}<p>Yes."
)
BODY_HTML = TITLE_HTML + CONTENT_HTML
ARTICLE_TEXT = "\n\n".join(
    ["Harbour news", FIRST_PARAGRAPH, "Ferries", "Fish", SECOND_PARAGRAPH, "Yes."]
)
NAV_LINKS_HTML = "".join(
    f"<li><a href='/{n}'>Section number {n}, with news.</a>" for n in range(30)
)
COMMENTS_HTML = (
    f"<div class='c'><p>{FIRST_PARAGRAPH} I disagree, strongly.</p></div>" * 12
)
SIGNED_COMMENT_HTML = (
    f"<div><div>Sam, 3 May</div><p>{SECOND_PARAGRAPH} Good, I say.</p></div>"
)
WRAPPED_CONTENT_HTML = "".join(
    f"<div class='part'><p>{text}</p></div>" for text in ARTICLE_TEXT.split("\n\n")[1:]
)
HEADER_HTML = (
    f"<div><h1><a href='/'>Site</a></h1></div><div><ul>{NAV_LINKS_HTML}</ul></div>"
)
FOOTER_HTML = (
    "<div><p>© Site, 2026. All rights are reserved, here and abroad.</p></div>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><article>{BODY_HTML}</article>"
    f"<aside><p>{FIRST_PARAGRAPH * 9}</p></aside><footer>© Site, 2026.</footer>",
    "classes": f"<div id='topMenu'>Home</div><div class='post'>{BODY_HTML}<div class='ad-slot'>Buy, now."
    f"</div></div><div id='comments'>{COMMENTS_HTML}</div><div class='cookie-bar'>{SECOND_PARAGRAPH}</div>",
    "unnamed": f"<div class='q'><ul>{NAV_LINKS_HTML}</ul></div><div class='x'><div class='y'>{BODY_HTML}</div>"
    "<div class='z'><p>Weather: rain.</p></div></div><div class='w'>© Site, 2026.</div>",
    "tables": f"<table><tr><td class='l'><ul>{NAV_LINKS_HTML}</ul><td class='r'>{BODY_HTML}</table><p>© Site",
    "wrapped": f"<form><div class='has-sidebar'><main><article>{BODY_HTML}</article></main></div>",
    "wrapped without tags": f"<div class='with-sidebar'><div class='story'>{BODY_HTML}</div></div>",
    "sections": f"<article><header><h1>Harbour news</h1></header><section><p>{FIRST_PARAGRAPH}</section>"
    f"<section><ul><li>Ferries<li>Fish</ul><div><p>{SECOND_PARAGRAPH}<p>Yes.</div></section>"
    f"<form><p>Write to us, please.</p></form></article><div>{COMMENTS_HTML}</div>",
    "comment articles": f"<article>{BODY_HTML}</article><section class='comments'>"
    f"<article><p>{FIRST_PARAGRAPH * 9}",
    "topics as classes": f"<article class='post category-social tag-cookies has-comments'>{BODY_HTML}",
    "page classes": f"<html hidden><body class='ads'><div class='story'>{BODY_HTML}</div>",
    "microdata": f"<article>{BODY_HTML}<div itemprop='comment'>{COMMENTS_HTML}</div></article>",
    "open for comments": f"<article class='post comments-open'>{BODY_HTML}</article>{FOOTER_HTML}",
    "blog widget": f"{HEADER_HTML}<div class='widget Blog'>{BODY_HTML.replace('h1', 'h3')}</div>{FOOTER_HTML}",
    "one form": f"<form>{HEADER_HTML}<div>{BODY_HTML.replace('h1', 'h2')}</div>{FOOTER_HTML}</form>",
    "page builder": f"<div>{TITLE_HTML}<div class='elementor-widget-container'>{CONTENT_HTML}</div></div>{FOOTER_HTML}",
    "free of adverts": f"<article>{TITLE_HTML}<div class='article-body ad-free'>{CONTENT_HTML}</div></article>",
    "misnamed body": f"<div>{TITLE_HTML}<div class='sidebar-layout'>{CONTENT_HTML}</div></div>{FOOTER_HTML}",
    "header in a post": f"<div class=post><header class=entry-header>{TITLE_HTML}</header>{CONTENT_HTML}</div>",
    "bare comments": f"{HEADER_HTML}<div>{BODY_HTML}</div><div>{f'<div><p>{FIRST_PARAGRAPH}</div>' * 30}</div>{FOOTER_HTML}",
    "signed comments": f"<div>{BODY_HTML}</div><div><h3>30 Stimmen</h3>{SIGNED_COMMENT_HTML * 30}</div>{FOOTER_HTML}",
    "foreign comments": f"<article>{BODY_HTML}<div class='kommentare'>{SIGNED_COMMENT_HTML * 4}</div></article>",
    "nested drawings": f"<article>{BODY_HTML}<svg><svg></svg><text>Axis, left.</text></svg></article>",
    "custom elements": f"{BODY_HTML}</p><cookie-banner class=cookie>We use cookies.</cookie-banner>",
    "wrapped paragraphs": f"<div>{TITLE_HTML}<div>{WRAPPED_CONTENT_HTML}</div></div>{FOOTER_HTML}",
}


def scrambled(html):
    """Return ``html`` with every class and id value obfuscated by letter substitution."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    translation = str.maketrans(
        letters, "".join(random.Random(0).sample(letters, len(letters)))
    )
    attr_pattern = re.compile(
        r"""(?:(?<= class=)|(?<= id=))(?:'[^']*'|"[^"]*"|[^ >]+)"""
    )
    return attr_pattern.sub(lambda match: match[0].translate(translation), html)


@pytest.mark.parametrize("renamed", [str, scrambled])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout, renamed):
    page = f"<html><head><title>Site.</title></head><body>{LAYOUTS[layout]}"
    assert extract_page_text(renamed(page)) == ARTICLE_TEXT


@pytest.mark.parametrize("renamed", [str, scrambled])
@pytest.mark.parametrize("holder", ["article", "div"])
@pytest.mark.parametrize(
    "parts",
    [
        f"<section id=discussion><h2>Discussion</h2><p>{SECOND_PARAGRAPH}</section>"
        "<section id=related-work><h2>Related work</h2><p>Little.</section>",
        "<h2><a href=#a>Ferries</a></h2><ul><li><a href=b>Times</a><li><a href=c>Fares</a></ul>"
        f"<p>{SECOND_PARAGRAPH}",
        "<table><tr><th>Boat<th>Seats<tr><td>Gull<td>40<tr><td>Tern<td>9</table><pre>x = 1</pre>",
        f"<section><h2>Part</h2><p>{SECOND_PARAGRAPH}</section>" * 5,
    ],
    ids=["named sections", "links", "table", "alike sections"],
)
def test_preserves_all_article_content(parts, holder, renamed):
    article = f"<main>{TITLE_HTML}<p>{FIRST_PARAGRAPH}</p>{parts}</main>"
    page = f"{HEADER_HTML}{article.replace('main>', holder + '>')}{FOOTER_HTML}"
    assert extract_page_text(renamed(page)) == extract_tag_text(article, "main")


def test_excludes_comments_but_includes_body_after_lead_paragraph():
    lead = f"<div>{TITLE_HTML}<p>{FIRST_PARAGRAPH}</p></div>"
    assert (
        extract_page_text(f"{lead}<div>{COMMENTS_HTML * 3}</div>")
        == f"Harbour news\n\n{FIRST_PARAGRAPH}"
    )
    page = f"<main>{lead}<div>{f'<p>{SECOND_PARAGRAPH}' * 4}</div></main>"
    assert extract_page_text(page + FOOTER_HTML) == extract_tag_text(page, "main")


def random_page(seed):
    """Generate a page with random class names, marking its article with the unknown inline tag ``truth``."""
    rng = random.Random(seed)

    def random_sentences(max_sentences):
        lengths = (rng.randint(9, 20) for _ in range(rng.randint(1, max_sentences)))
        return " ".join(f"{random_text(rng.random(), n)}." for n in lengths)

    def wrap(content, tags=("div",)):
        tag = rng.choice(tags)
        class_attr = rng.choice(["", f" class={random_text(rng.random(), 1, 'qxz')}"])
        return f"<{tag}{class_attr}>{content}</{tag}>"

    def sample_parts(*parts):
        return "".join(part for part in parts if rng.random() < 0.6)

    extras = (
        "<h2>On</h2>",
        "<ul><li>One<li><a href=x>Two</a></ul>",
        "<blockquote>So.</blockquote>",
    )
    body = "".join(
        f"{sample_parts(*extras)}<p>{random_sentences(4)}</p>"
        for _ in range(rng.randint(3, 9))
    )
    article = f"<h1>{random_text(seed, 5)}</h1>{rng.choice([body, wrap(body)])}"
    comments = (
        f"<div><div>Kim</div><p>{random_sentences(3)}</div>"
        for _ in range(rng.randint(2, 40))
    )
    main_column = f"<truth>{wrap(article, ('div', 'article'))}</truth>{sample_parts(wrap(''.join(comments)))}"
    sidebar = wrap(
        f"<h3>About</h3><p>{random_sentences(1)}</p><ul>{NAV_LINKS_HTML}</ul>",
        ("div", "aside"),
    )
    columns = rng.sample([wrap(main_column), sample_parts(sidebar)], 2)
    header = sample_parts(
        wrap(f"<ul>{NAV_LINKS_HTML}</ul>", ("div", "nav")), wrap(random_sentences(1))
    )
    return (
        header
        + wrap("".join(columns))
        + sample_parts(wrap(f"<p>{random_sentences(1)}", ("div", "footer")))
    )


def test_random_layouts_match_reference_parser():
    pages = [random_page(seed) for seed in range(300)]
    assert [extract_page_text(page) for page in pages] == [
        extract_tag_text(page, "truth") for page in pages
    ]


def test_text_ratios_break_ties_between_containers(monkeypatch):
    labels = "".join(f"<p>label number {n}" for n in range(20))
    page = f"<div class=q>{labels}</div><div class=x><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>"
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    monkeypatch.setattr(extraction, "_ratios", lambda blocks: (bool(blocks),) * 2)
    assert "label" in extract_page_text(page)


def test_full_table_extraction_matches_article_tag_text(spark, typical_extract):
    pages = collect_rows(
        read_table(spark, typical_extract, "pages").select("page_id", "html")
    )
    expected = [(page_id, extract_tag_text(html, "article")) for page_id, html in pages]
    assert_rows_equal(
        page_articles(spark, typical_extract).select("page_id", "text"), expected
    )
    assert_rows_equal(
        [(page_id, extract_page_text(scrambled(html))) for page_id, html in pages],
        expected,
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a&amp;b &lt;p&gt; &eacute;&#x41;&#66; &amp;lt;", "a&b <p> éAB &lt;"),
        ("<p> un<b>bro</b>ken\n\t<i>line<br>break&nbsp;</p>", "unbroken line break"),
        ("<div>one<br> <br>two</div>", "one\n\ntwo"),
        ('<p title="a > b">1 < 2<script>x="</p>"</SCRIPT><!-- <p>no -->!', "1 < 2!"),
        (
            "<p>seen<span hidden>not<span>nor</span>this</span>!<p style='display: none'>no",
            "seen!",
        ),
        (
            "<article><p>See <a href=x>the long report</a>.</article>",
            "See the long report.",
        ),
        (
            "<article><h2 id=related-work>Related work</h2><p>Much.",
            "Related work\n\nMuch.",
        ),
        (
            "<p>Rain <span class='ad'>Buy, now.</span>is <i class=comment>due</i>.",
            "Rain is due.",
        ),
        ("</div></p>plain text<style>p{", "plain text"),
        (
            f"<nav>{NAV_LINKS_HTML}</nav><div class=ad>Buy, now.</div><article></article>",
            "",
        ),
    ],
)
def test_strips_markup_and_normalizes_whitespace(html, text):
    assert extract_page_text(html) == text


@pytest.mark.parametrize(
    "unit", ["<div>", "<a ", "<p x='", "<!--", "</b>", "<main>", "<p a=\"b' "]
)
def test_malformed_pages_take_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(unit * 50_000)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    "unit", ["<div><h2>a</h2>", "<svg>", "<x-y>a", f"<div><p>{FIRST_PARAGRAPH}</div>"]
)
def test_deeply_nested_and_repetitive_pages_take_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(unit * 20_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(spark):
    tied_html = "<div class=a><p>One, two.</p></div><div class=b><p>Six, ten.</p></div>"
    long_text = "\n\n".join([FIRST_PARAGRAPH] * 50_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", tied_html),
        *[(3, "u", "<p>雲😀")] * 2,
    ]
    rows += [(4, "u", f"<p>{FIRST_PARAGRAPH}" * 50_000)]
    pages = with_conflicting_columns(table(spark, rows, PAGES_SCHEMA), "text")
    expected = [
        (1, None, "", 0),
        (2, "u", "", 0),
        (None, "u", "One, two.\n\nSix, ten.", 20),
    ]
    expected += [*[(3, "u", "雲😀", 2)] * 2, (4, "u", long_text, len(long_text))]
    assert_rows_equal(
        extract_main_text(pages, keep=["page_id", "url", "text"]), expected
    )
    assert_rows_equal(extract_main_text(table(spark, [], PAGES_SCHEMA)), [])
