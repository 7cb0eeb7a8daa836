"""All HTML pages in this module are synthetic test data."""

import random
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm.html_text import extract_main_text, select_main_text
from shelfrank.llm.tables import SCHEMAS
from tests.helpers import assert_same_rows, get_physical_plan, table
from tests.llm.corpus import prose, with_clashing_columns

FIRST, SECOND, OTHER = (prose(random.Random(seed), 70) for seed in range(3))
MENU_HTML = '<div><a href="/">Home</a> | <a href="/x">Shop</a></div>'
KEYWORDS = (
    "shoes boots sandals slippers sneakers loafers clogs moccasins brogues wellingtons"
)


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<article><h1>Tom &amp;\n Jerry</h1><p>a<b>b</b>c<br>d &#x1F600;&lt;p&gt;",
            "Tom & Jerry abc d 😀<p>",
        ),
        ('<main><script>x="</p>"</script><p title="a>b">1 < 2<!-- <p>no -->', "1 < 2"),
        ("<main><title>T</title>text<style>p{}</style>", "text"),
        (
            f"<article><p><b>Open<br><p>{KEYWORDS}</p><p>End.</article><footer>{OTHER}",
            f"Open {KEYWORDS} End.",
        ),
        (
            f"<article><header><h1>Title</h1><p>By someone</header><p>{FIRST}</article>",
            f"Title {FIRST}",
        ),
        (
            f"<form><div class=has-sidebar><article>{FIRST}</article></div>{OTHER}</form>",
            FIRST,
        ),
        (
            f"<article><p>{FIRST}<p><a href=x>Read more</a><p>Last word.</article>",
            f"{FIRST} Last word.",
        ),
        (f"{MENU_HTML}<div>Sign in</div>{MENU_HTML}", ""),
    ],
)
def test_extracts_main_text_from_markup(html, text):
    assert select_main_text(html) == text


@pytest.mark.parametrize(
    "digit, end, character",
    [
        ("9", ";", "\N{REPLACEMENT CHARACTER}"),
        ("0", ";", "\N{REPLACEMENT CHARACTER}"),
        ("0", "65;", "A"),
    ],
)
def test_decodes_numeric_character_references_of_any_length(digit, end, character):
    assert select_main_text(f"<article>a&#{digit * 10_000}{end}b") == f"a{character}b"


@pytest.mark.parametrize(
    "boilerplate",
    [
        *(
            f"<{tag}><p>{OTHER}</p></{tag}>"
            for tag in ("nav", "header", "footer", "aside", "form", "noscript")
        ),
        *(
            f'<div class="x {name}"><p>{OTHER}</div>'
            for name in ("ad", "cookie-notice", "left_sidebar", "hidden")
        ),
        f"<section id=comments><article><p>{OTHER}</p></article></section>",
        f'<div style="display: none">{OTHER}</div>',
    ],
    ids=lambda html: html[:28],
)
@pytest.mark.parametrize("container", ["article", "div"])
def test_removes_tagged_boilerplate_and_keeps_adjacent_short_blocks(
    boilerplate, container
):
    page = f"{boilerplate}<{container}><p>{FIRST}</p>{boilerplate}<p>Yes.</p><p>{SECOND}</p></{container}>{boilerplate}"
    assert select_main_text(page) == f"{FIRST} Yes. {SECOND}"


def test_uses_block_rules_and_neighbours_without_semantic_markup():
    content = f"<p>{FIRST}</p><ul><li>One<li>Two</ul><p>{SECOND}</p><p>The end.</p>"
    page = f"<div>Welcome</div>{MENU_HTML}<h1>Title</h1><div>{content}</div><div>Print</div><p>{KEYWORDS}</p><p>© {OTHER}</p>"
    assert select_main_text(page) == f"Title {FIRST} One Two {SECOND} The end."


@pytest.mark.parametrize("wrapper", ["div", "main"])
def test_removes_untagged_notices_and_comments_and_keeps_multi_section_content(wrapper):
    content = f"<h1>Title</h1><section><p>{FIRST}<p>{KEYWORDS}<p>{FIRST}</section><section><p>{SECOND}</section>"
    comments = (
        f"<div class=c7><h3>Replies</h3><div><p>Kim</p><p>{OTHER}</p></div></div>"
    )
    page = f"<{wrapper}><div class=n2><p>{OTHER}</p></div><div>{content}</div>{comments}</{wrapper}>"
    assert select_main_text(page) == f"Title {FIRST} {KEYWORDS} {FIRST} {SECOND}"


@pytest.mark.parametrize(
    "teaser",
    ["<p>Next week: boots.", f"<h2>New</h2><p>{OTHER[:250]}"],
    ids=["line", "prose"],
)
@pytest.mark.parametrize(
    "layout", ["{0}<{2}>{1}</{2}>", "<{2}>{1}</{2}>{0}", "<{2}>{1}{0}</{2}>"]
)
@pytest.mark.parametrize("wrapper", ["div", "main"])
def test_teaser_in_article_tag_does_not_replace_main_content(wrapper, layout, teaser):
    page = layout.format(
        f"<article>{teaser}</article>",
        f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>",
        wrapper,
    )
    assert select_main_text(MENU_HTML + page) == f"Title {FIRST} {SECOND}"


@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_keeps_article_when_untagged_comments_are_longer(heading):
    page = f"<article><{heading}>Title</{heading}><p>{FIRST}</article><div><p>{OTHER}<p>{SECOND[:200]}</div>"
    assert select_main_text(page).startswith(f"Title {FIRST}")


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/\"'=& x",
                "<p>",
                "</p>",
                "<a",
                "</html>",
                "<li>",
                "<!--",
                "<article>",
                "<svg",
            ]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = select_main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "piece", ["<div>", "<a x='", "<!--", "<script ", "</b>", "<", "<p>x"]
)
def test_runs_in_linear_time_on_pathological_html(piece):
    start = time.process_time()
    select_main_text(piece * 100_000)
    assert time.process_time() - start < 5


def test_handles_edge_case_rows(spark):
    long_html = "<article>" + "<p>é word</p>" * 100_000
    rows = [(1, None, None), (1, None, None), (None, "u", ""), (2, "u", long_html)]
    pages = with_clashing_columns(
        table(spark, SCHEMAS["pages"], rows), "text", "n_chars", "note"
    )
    extracted = extract_main_text(pages).select("page_id", "text", "n_chars", "note")
    expected_long_row = (2, " ".join(["é word"] * 100_000), 699_999, "mine")
    assert_same_rows(
        extracted,
        [*((page_id, "", 0, "mine") for page_id in (1, 1, None)), expected_long_row],
    )
    assert "Exchange" not in get_physical_plan(extracted)
    assert extract_main_text(pages.limit(0)).collect() == []
