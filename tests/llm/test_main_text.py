"""Tests for main text extraction. All HTML pages defined in this file are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_clashing_columns
from tests.support import bag, collect_rows
from threadlens.llm import queries
from threadlens.llm.main_text import Page, extract_main_text, main_text

FIRST_PARAGRAPH = "The ferry leaves at dawn, crosses the sound, and docks, weather allowing, before noon."
SECOND_PARAGRAPH = (
    "Tickets are sold on board, in cash, and bicycles, prams and dogs travel free."
)
UNRELATED_PARAGRAPH = (
    "Quite unrelated words, with commas, more commas, and yet more, and more, go here."
)
LINKS = "".join(
    f'<p><a href="/{n}">A story, a long one, numbered {n}</a></p>' for n in range(9)
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div>Short note</div>",
        f"<div><div><p>{FIRST_PARAGRAPH}</p></div><div>{LINKS}</div><div><div><p>{SECOND_PARAGRAPH}</p></div></div></div>",
        f"<p>{FIRST_PARAGRAPH}</p><div><p>{SECOND_PARAGRAPH}</p></div><p><a href='/'>Home</a></p>",
        f"<table><tr><td>{LINKS}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</table>",
        f"<header>{UNRELATED_PARAGRAPH}</header><nav>{UNRELATED_PARAGRAPH}</nav><main>{ARTICLE_HTML}</main><aside>{UNRELATED_PARAGRAPH}</aside>",
        f"<div class=post>{ARTICLE_HTML}</div><div id=readerComments>{f'<p>{UNRELATED_PARAGRAPH}' * 9}</div>",
        f"<article><p>{FIRST_PARAGRAPH}<div class='ad-slot'>{UNRELATED_PARAGRAPH}</div><form>{UNRELATED_PARAGRAPH}</form>{SECOND_PARAGRAPH}</article>",
        f"<article><section><p>{FIRST_PARAGRAPH}</section><ul><li>{SECOND_PARAGRAPH}</ul></article><p>{UNRELATED_PARAGRAPH}</p>",
        f"<body class=has-sidebar><form><div class=with-sidebar><main>{ARTICLE_HTML}</main></div></form>",
        f"<title>{UNRELATED_PARAGRAPH}</title><script>'<p>{UNRELATED_PARAGRAPH}'</script><!-- {UNRELATED_PARAGRAPH} --><div>{ARTICLE_HTML}",
        f"<head><style>p{{}}</style><body><div>{ARTICLE_HTML}<p hidden>x<p style='display: none'>y</div>",
        f"<div class=cookie-notice>{UNRELATED_PARAGRAPH}</div>{'<div>' * 5000}{ARTICLE_HTML}",
        f"<div class=content-with-sidebar><div>{ARTICLE_HTML}</div><div class=sidebar>{UNRELATED_PARAGRAPH}</div></div>",
        f"<article class='post has-comments'>{ARTICLE_HTML}</article><div class=comments>{UNRELATED_PARAGRAPH}</div>",
        f"<form><div class=story>{ARTICLE_HTML}</div><div class=footer>{UNRELATED_PARAGRAPH}</div></form>",
    ],
    ids=range(15),
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


TITLE = "<h1>The ferry</h1>"
COMMENTS_HTML = f"<p>{UNRELATED_PARAGRAPH}</p>" * 6
TITLED_PAGES = {
    "names run together": f"""<div id=topnav>{UNRELATED_PARAGRAPH}</div><div>{TITLE}{ARTICLE_HTML}</div>
        <ol class=commentlist><li>{COMMENTS_HTML}</ol><div id=sitefooter>{UNRELATED_PARAGRAPH}</div>
        <div class=cookiebar>{UNRELATED_PARAGRAPH}</div><div class=adbox>{UNRELATED_PARAGRAPH}</div>""",
    "a name that only sounds like furniture": f"<div class=commentary>{TITLE}{ARTICLE_HTML}</div>",
    "a long discussion": f"<div>{TITLE}{ARTICLE_HTML}</div><div id=discussion>{COMMENTS_HTML}</div>",
    "unnamed comments as articles": f"""<article>{TITLE}{ARTICLE_HTML}</article>
        <section><article>{COMMENTS_HTML}</article><article>{COMMENTS_HTML}</article></section>""",
    "comments nested in the article": f"""<article>{TITLE}{ARTICLE_HTML}
        <section><article>{COMMENTS_HTML}</article></section></article>""",
    "unnamed comments under their heading": f"""<main><div class=a1>{TITLE}{ARTICLE_HTML}</div>
        <div class=b2><h3>6 Comments</h3>{COMMENTS_HTML}</div></main>""",
    "an unnamed notice": f"<div class=x1>{UNRELATED_PARAGRAPH}</div><div class=x2>{TITLE}{ARTICLE_HTML}</div>",
    "the site's own heading": f"<h1>Island news</h1><article>{TITLE}{ARTICLE_HTML}</article>",
    "a title in the post's header": f"""<header><h1>Island news</h1></header>
        <div class=post><header>{TITLE}</header><div>{ARTICLE_HTML}</div></div>""",
    "a title in a box of its own": f"<div><div class=k1>{TITLE}</div><div class=k2>{ARTICLE_HTML}</div>",
    "a wrapper named after its sidebar": f"""<div class=sidebar-right>
        <div class=content>{TITLE}{ARTICLE_HTML}</div><div class=sidebar>{UNRELATED_PARAGRAPH}</div></div>""",
    "a story split by an advert": f"""<div class=k>{TITLE}<p>{FIRST_PARAGRAPH}</div>
        <div class=z><a href=/buy>{UNRELATED_PARAGRAPH}</a></div><div class=k><p>{SECOND_PARAGRAPH}</div>""",
    "a post in a widget": f"""<div class='widget Blog'><div class='post hentry'><h3>The ferry</h3>
        {ARTICLE_HTML}</div></div><div class=sidebar><div class=widget>{UNRELATED_PARAGRAPH}</div></div>""",
    "a layout named after its sidebar": f"""<div>Island news, daily</div><div class=layout-sidebar>
        <div class=content>{TITLE}{ARTICLE_HTML}</div><div class=sidebar>{UNRELATED_PARAGRAPH}</div></div>""",
    "an article in such a layout": f"""<div class=content-sidebar-wrap>
        <article><h2>The ferry</h2>{ARTICLE_HTML}</article></div>""",
    "a post open to comments": f"<article class='post comments-open'><h2>The ferry</h2>{ARTICLE_HTML}",
    "a page in a form": f"<form id=form1><div id=content><h2>The ferry</h2>{ARTICLE_HTML}</div></form>",
    "a text in widgets": f"""<article>{TITLE}<div class=builder-widget-container><p>{FIRST_PARAGRAPH}</div>
        <div class=ad>Buy a boat</div><div class=builder-widget-container><p>{SECOND_PARAGRAPH}</div>""",
    "hosted comments": f"<article>{TITLE}{ARTICLE_HTML}<div id=disqus_thread>{COMMENTS_HTML}</div></article>",
    "German comments": f"<article>{TITLE}{ARTICLE_HTML}<div id=kommentare>{COMMENTS_HTML}</div></article>",
    "comments under an unknown name": f"<div>{TITLE}{ARTICLE_HTML}</div><div id=yorumlar>{COMMENTS_HTML}</div>",
    "comments after a heading": f"<article>{TITLE}{ARTICLE_HTML}<h2>3 Comments</h2>{COMMENTS_HTML}</article>",
    "a thousand comments": f"<article>{TITLE}{ARTICLE_HTML}<div id=comments>{COMMENTS_HTML * 170}</div>",
}


@pytest.mark.parametrize("layout", TITLED_PAGES)
def test_extracts_titled_article_without_boilerplate(layout):
    assert (
        main_text(TITLED_PAGES[layout])
        == f"The ferry {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_keeps_content_sections_that_resemble_boilerplate():
    page = f"<article>{TITLE}<section id=discussion><h2>Comments on fares</h2>{ARTICLE_HTML}</article>"
    assert (
        main_text(page)
        == f"The ferry Comments on fares {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )
    chapters = f"<div class=k><h1>I</h1><p>{FIRST_PARAGRAPH}</div><div class=k><h1>II</h1>{ARTICLE_HTML}</div>"
    assert (
        main_text(chapters)
        == f"I {FIRST_PARAGRAPH} II {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_section_ids_and_inline_classes_do_not_drop_text():
    page = f"""<article>{TITLE}<section id=related-work><p>{FIRST_PARAGRAPH}</section>
        <div id=social-history><h2>Social history</h2><p>{SECOND_PARAGRAPH}</div>
        <p>Choose <span class=menuselection>File, Save</span> to keep it.</article>"""
    assert (
        main_text(page)
        == f"The ferry {FIRST_PARAGRAPH} Social history {SECOND_PARAGRAPH} Choose File, Save to keep it."
    )


@pytest.mark.parametrize(
    "loser, winner",
    [
        ("one two three four", "one, two, three, four"),
        ("word " * 10, "word " * 50),
        ("one, <a href=/>two, three, four</a>", "one, two, three, four"),
    ],
    ids=["commas", "length", "links"],
)
def test_selects_highest_scoring_container_without_class_or_id_hints(loser, winner):
    containers = [
        f"<div><div><div><p>{text}</div>-</div></div>" for text in (loser, winner)
    ]
    for page in ("".join(containers), "".join(reversed(containers))):
        assert main_text(page) == winner.strip()


# A paragraph is (plain text, link text); a container is (tag, class, children).
PARAGRAPHS = st.tuples(
    st.text("ab,", min_size=1, max_size=400), st.text("c,", max_size=40)
)
TREES = st.recursive(
    PARAGRAPHS,
    lambda child: st.tuples(
        st.sampled_from(["div", "section", "article"]),
        st.sampled_from(["", "plain", "content", "sidebar", "comments"]),
        st.lists(child, min_size=1, max_size=4),
    ),
)


def recursive_scores(tree, weight, scores):
    """Return a node's paragraphs with distances and weights, appending its score to ``scores``."""
    if len(tree) == 2:
        return [(*tree, 0, weight)]
    tag, css_class, children = tree
    weight *= {"sidebar": 0.1, "comments": 0.001}.get(css_class, 1)
    paragraphs = [
        paragraph
        for child in children
        for paragraph in recursive_scores(child, weight, scores)
    ]
    paragraph_scores = [
        (1 + (plain + link).count(",") + min(len(plain + link) / 100, 3))
        * paragraph_weight
        / divisor
        for plain, link, distance, paragraph_weight in paragraphs
        for divisor in [1, 2, 6, 9, 12][distance : distance + 1]
    ]
    non_link_ratio = sum(len(p) for p, *_ in paragraphs) / sum(
        len(p + link) for p, link, *_ in paragraphs
    )
    bonus = 25 if tag == "article" else 5 * (css_class == "content")
    scores += [(sum(paragraph_scores) + bonus * weight) * non_link_ratio] * bool(
        paragraph_scores
    )
    return [
        (plain, link, distance + 1, paragraph_weight)
        for plain, link, distance, paragraph_weight in paragraphs
    ]


@given(TREES)
@settings(deadline=None)
def test_scores_match_recursive_reference(tree):
    def render_html(node):
        if len(node) == 2:
            return "<p>{}<a href=/>{}</a></p>".format(*node)
        return f"<{node[0]} class='{node[1]}'>{''.join(map(render_html, node[2]))}</{node[0]}>"

    page, expected = Page(render_html(tree)), []
    recursive_scores(("html", "", [tree]), 1, expected)
    assert sorted(page.scores(page.weights()).values()) == pytest.approx(
        sorted(expected)
    )


def test_keeps_anchored_headings_and_highlighted_code():
    page = f"""<article><h2 id=the-menu>The menu</h2>{ARTICLE_HTML}<h3 id=ad-1>Buy a boat</h3>
        <pre>fare = 2 <span class=hljs-comment># each way</span></pre><div class=ad>Buy</div>
        <h2 id=comments>3 Comments</h2></article>"""
    assert (
        main_text(page)
        == f"The menu {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} fare = 2 # each way"
    )


@pytest.mark.parametrize(
    ("end", "text"),
    [
        ("<a href='/x", ""),
        ("<!-- a <b>note", ""),
        ("</p", ""),
        ("1 <", " 1 <"),
        ("R&D", " R&D"),
    ],
)
def test_truncated_page_does_not_leak_markup(end, text):
    assert (
        main_text(f"<article>{ARTICLE_HTML}<p>{end}")
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}{text}"
    )


DEEP_PAGES = {
    "quotations": lambda depth: "<blockquote>word " * depth,
    "lists": lambda depth: "<ul><li>word " * depth,
    "cells in unclosed tags": lambda depth: f"<td><table>{'<b>' * depth}{'<td>word</td>' * depth}",
    "unfinished tags": lambda depth: "word " * depth + "<a " * depth,
}


@pytest.mark.parametrize("layout", DEEP_PAGES)
def test_runtime_is_not_quadratic_in_nesting_depth(layout):
    start = time.process_time()
    assert main_text(DEEP_PAGES[layout](30_000)) == " ".join(["word"] * 30_000)
    assert time.process_time() - start < 15


def test_keeps_link_only_table_cell():
    page = f"<article>{ARTICLE_HTML}<table><tr><td><a href=/n>North</a><td>Twice a day</table></article>"
    assert main_text(page) == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH} North Twice a day"


def test_handles_short_blocks_inline_markup_and_html_entities():
    page = """<article><h1>Caf&eacute;  &amp; bar</h1><p>un<b>believ</b>able&#33;<br>Yes&nbsp;
        <p><a href="/">A link</a><ul><li>a<li>&lt;b&gt;</ul></article>"""
    assert main_text(page) == "Café & bar unbelievable! Yes A link a <b>"


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <a> <![ ]> <!-- <? </ < & &#x110000; <script> text , \x00"


@given(
    st.lists(
        st.sampled_from(HTML_FRAGMENTS.split(" ") + [" ", "<a href>", "<article>"])
    )
)
@settings(deadline=None)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<nav>x</nav>"), (4, "u", LINKS)]
    rows += [(None, "u", "🙂"), (5, "u", "plain"), (5, "u", "plain")]
    rows += [(6, "u", "<p>a, b" * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    expected_texts = [
        "",
        "",
        "",
        "",
        "🙂",
        "plain",
        "plain",
        " ".join(["a, b"] * 100_000),
    ]
    actual = extract_main_text(
        with_clashing_columns(pages.selectExpr("*", "1 text", "2 n_chars"))
    )
    assert bag(actual) == bag(
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    )


def test_extracts_articles_from_pages_table(spark, usual_site):
    expected = []
    for page_id, url, page in collect_rows(
        queries.read_corpus_table(spark, usual_site, "pages")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert bag(queries.page_texts(spark, usual_site)) == bag(expected)
