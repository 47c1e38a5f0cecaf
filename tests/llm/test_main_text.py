"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cvelake.llm import queries
from cvelake.llm.html_blocks import parse_blocks
from cvelake.llm.main_text import (
    CONTENT_SCORE_THRESHOLD,
    extract_main_text,
    get_scored_blocks,
)
from cvelake.llm.tag_paths import score_blocks
from tests.llm.corpora import (
    to_multiset,
    generate_text,
    read_snapshot_rows,
    with_clashing_columns,
)


def generate_line(seed, num_words):
    return " ".join(generate_text(seed, num_words).split())


LINES = [
    "The headline",
    generate_line(1, 90),
    "Yes.",
    "A heading",
    generate_line(2, 60),
    "one item",
    "another",
    "a quote",
    generate_line(3, 40),
]
HEADLINE = f"<h1>{LINES[0]}</h1>"
BODY = "<p>{}<p>{}<h2>{}</h2><p>{}<ul><li>{}<li>{}</ul><blockquote>{}</blockquote><p>{}</p>".format(
    *LINES[1:]
)
MENU_HTML = (
    "<ul>"
    + "".join(f"<li><a href=/{i}>{generate_line(i, 6)}</a>" for i in range(9))
    + "</ul>"
)
SHORT_PARAGRAPH = f"<p>{generate_line(4, 25)}</p>"
LONG_PARAGRAPH = f"<p>{generate_line(5, 400)}</p>"
COMMENTS_HTML = "".join(
    f"<div><b>reader {i}</b><p>{generate_line(i, 30)}</p></div>" for i in range(10, 30)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{SHORT_PARAGRAPH}</header><nav>{MENU_HTML}</nav><main><article><header>{HEADLINE}</header>
        {BODY}<footer>{SHORT_PARAGRAPH}</footer><form>{SHORT_PARAGRAPH}</form></article></main><aside>{LONG_PARAGRAPH}</aside><footer>{LONG_PARAGRAPH}""",
    "named": f"""<div class=cookieBanner>{LONG_PARAGRAPH}</div><div class="page has-sidebar"><div class=post>{HEADLINE}
        <div class=text>{BODY}<div class="ad-slot">{SHORT_PARAGRAPH}</div></div></div><div id=sidebar>{LONG_PARAGRAPH}</div></div>""",
    "unnamed": f"""<div>{MENU_HTML}</div><div>{SHORT_PARAGRAPH}</div><div>{HEADLINE}{BODY}</div><div>{SHORT_PARAGRAPH}{SHORT_PARAGRAPH}</div>
        <div>{COMMENTS_HTML}</div>""",
    "meaningless names": f"""<div class=k>{MENU_HTML}</div><div class=q><div class=z>{HEADLINE}{BODY}
        <div class=v>{SHORT_PARAGRAPH}</div>{MENU_HTML}</div><div class=j>{COMMENTS_HTML}</div></div><div class=w>{SHORT_PARAGRAPH}</div>""",
    "table": f"<table><tr><td colspan=3>{SHORT_PARAGRAPH}<tr><td>{MENU_HTML}<td>{HEADLINE}{BODY}<td>{SHORT_PARAGRAPH}<tr><td>{SHORT_PARAGRAPH}</table>",
    "flat": f"<div>{MENU_HTML}</div>{HEADLINE}{BODY}<div>{SHORT_PARAGRAPH}</div>",
    "long comments": f"""<article>{HEADLINE}{BODY}<section id=comments><article>{LONG_PARAGRAPH}</article></section>
        <div><h3>2 Comments</h3>{LONG_PARAGRAPH}{LONG_PARAGRAPH}</div></article>""",
    "wrapped in a form": f"<form><div class=sidebar-layout><nav>{MENU_HTML}</nav><div>{HEADLINE}{BODY}</div></div></form>",
    "div paragraphs": f"""<div>{SHORT_PARAGRAPH}</div><div><div class=post-header>{HEADLINE}</div><div class=k>{LINES[1]}</div>
        <div class=k>{LINES[2]}</div><h2 id=cookies>{LINES[3]}</h2>
        {"".join(f"<div class=k>{text}</div>" for text in LINES[4:])}</div>""",
    "custom elements": f"""<sidebar-layout><cookie-notice>{SHORT_PARAGRAPH}</cookie-notice>{HEADLINE}{BODY}
        <amp-ad><p>{generate_line(4, 25)}</amp-ad></sidebar-layout><site-footer>{SHORT_PARAGRAPH}</site-footer>""",
    "anchored headings": f"""<div>{HEADLINE}<ul><li><a href=#a>{LINES[3]}</a><li><a href=#top>Top</a></ul>
        {BODY.replace("<h2>", "<h2 id=a><a href=#a>").replace("</h2>", "</a></h2>")}
        <h3><a href=/next>{generate_line(7, 6)}</a></h3></div>""",
    "split by an advert": f"""<div>{HEADLINE}<div class=part>{BODY[: BODY.index("<h2>")]}</div><div>{SHORT_PARAGRAPH}</div>
        <div class=part>{BODY[BODY.index("<h2>") :]}</div></div>""",
}


def extract_main_blocks(page):
    elements, blocks = parse_blocks(page)
    return [
        block.text
        for block, score in zip(blocks, score_blocks(elements, blocks)[1])
        if score >= CONTENT_SCORE_THRESHOLD
    ]


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_clashing_columns(df).selectExpr(
        "*", "1 AS text", "2 AS blocks", "3 AS n_chars"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_main_blocks(
            f"<html><head><title>{generate_line(6, 9)}</title></head><body>{LAYOUTS[layout]}"
        )
        == LINES
    )


def test_text_ratios_identify_article_without_semantic_markup():
    assert (
        extract_main_blocks(
            f"<div>{MENU_HTML}</div><div>{SHORT_PARAGRAPH}</div><div>{BODY}</div><div>{SHORT_PARAGRAPH}</div>"
        )
        == LINES[1:]
    )
    unpunctuated = "many words without a mark " * 20
    punctuated = "Some words, with marks. " * 20
    assert extract_main_blocks(
        f"<div><p>{unpunctuated}<p>{unpunctuated}</div><div><p>{punctuated}<p>Short</div>"
    ) == [punctuated.strip(), "Short"]


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x1F642; &amp;lt; &copy",
            ["a&b <p> é\U0001f642 &lt; ©"],
        ),
        ("<p> a \n\t b&nbsp;　c </p><p> </p>", ["a b c"]),
        (
            "<P>un<B>bro</B>ken<!-- <p> --> <a href='>'>link</a><BR/>next",
            ["unbroken link", "next"],
        ),
        (
            'a<script>"</p><p>x"</script><style>p{}</style>b<button><p>no</p></button>c',
            ["abc"],
        ),
        (
            "<p>1 < 2 <3 > 0<p hidden>no<p style='display: none'>no<p>yes",
            ["1 < 2 <3 > 0", "yes"],
        ),
        ("</div></span>a<div>b</i></div>c<a href='never closed", ["a", "b", "c"]),
        ("<b><p>half</b> bold</p><h1>open<p>next", ["half bold", "open", "next"]),
        ("<p>seen <time-ago>today</time-ago>.<x-y><p>a</x-y>b", ["seen today.", "ab"]),
        ("<x-y><p>a</x-y>b", ["a", "b"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", ["�A"]),
    ],
)
def test_html_parsing_matches_browser_behavior(markup, blocks):
    assert [block.text for block in parse_blocks(markup)[1]] == blocks


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "p /p div /div b /b li ul /ul td tr table /table h1 /h2 a /a br nav /nav".split()
        )
    )
)
def test_any_tag_sequence_preserves_text_and_order(tags):
    page = "".join(f"<{tag}> w{i} " for i, tag in enumerate(tags))
    words = [f"w{i}" for i in range(len(tags))]
    assert " ".join(block.text for block in parse_blocks(page)[1]).split() == words
    assert set(" ".join(extract_main_blocks(page)).split()) <= set(words)


def test_edge_case_pages(spark):
    long_lines = [generate_line(seed, 50) for seed in range(4000)]
    cases = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (
            None,
            "u",
            "\N{BYTE ORDER MARK}plain \U0001f642 text",
            "plain \U0001f642 text",
        ),
        (
            3,
            "u",
            f"<nav>{MENU_HTML}</nav><div>{MENU_HTML}</div><footer>{SHORT_PARAGRAPH}",
            "",
        ),
        *[(4, "u", LAYOUTS["named"], "\n".join(LINES))] * 2,
        (5, "u", "<div>" * 50_000 + "deep" + "</span>" * 50_000, "deep"),
        (6, "u", "<p><b>".join(long_lines), "\n".join(long_lines)),
    ]
    result_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert to_multiset(result_df.collect()) == to_multiset(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert extract_main_text(pages(spark, [])).collect() == []


def test_blocks_with_same_tag_path_have_same_score(spark):
    blocks = get_scored_blocks(
        pages(spark, [(1, "u", LAYOUTS["meaningless names"])])
    ).collect()
    assert {row.score for row in blocks if row.tag_path == "body/div.q/div.z/p"} == {1}
    assert [
        row.text
        for row in sorted(blocks, key=lambda row: row.position)
        if row.score >= CONTENT_SCORE_THRESHOLD
    ] == LINES


def test_snapshot_main_text_matches_article_elements(spark, medium_snapshot):
    expected = {}
    for page_id, page in read_snapshot_rows(
        medium_snapshot, "pages", "page_id", "html"
    ):
        parts = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        expected[page_id] = "\n".join(filter(None, lines))
    assert (
        dict(
            queries.main_texts(spark, medium_snapshot)
            .select("page_id", "text")
            .collect()
        )
        == expected
    )
