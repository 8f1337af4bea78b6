"""Test main text extraction on synthetic HTML pages."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import main_text
from quotelake.llm.main_text import extract_main_text, extract_page, select_host_paths
from tests.llm.corpus import generate_words

ONE, TWO, OTHER = (" ".join(generate_words(seed, 30)) for seed in range(3))
ARTICLE = f"<p>{ONE}</p><p>{TWO}</p>"
LINKS = "".join(f'<li><a href="/{word}">{word}</a>' for word in generate_words(9, 40))

LAYOUTS = {
    "semantic": f"<header>{OTHER}</header><nav>{LINKS}</nav><main><article>{ARTICLE}</article><aside>{OTHER * 9}",
    "classes": f'<div class="topBar">{OTHER}</div><div id="content">{ARTICLE}</div><div id="comments"><p>{OTHER * 9}',
    "unnamed": f"<div><ul>{LINKS}</ul></div><div><div>{ARTICLE}</div><div>Made by nobody</div></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ONE}<br><br>{TWO}<tr><td>Made by nobody</table>",
    "furniture inside": f"""<article><p>{ONE}<div class="ad-slot">{OTHER}</div><form>{OTHER}<input></form>
        <p hidden>{OTHER}<p>{TWO}<button>Share</button></p><ul>{LINKS}</ul><section class="comments"><p>{OTHER}""",
    "comments as articles": f'<article>{ARTICLE}</article><div class="comments"><article><p>{OTHER * 9}</article>',
    "sections": f"<article><section><p>{ONE}</section><section><p>{TWO}</section></article>",
    "state classes": f'<body class="sidebar"><div class="has-sidebar"><div class="post tag-social">{ARTICLE}',
    "all in a form": f'<form><div class="menu">{LINKS}</div><div class="main">{ARTICLE}</div></form>',
    "misleading wrapper": f'Skip<div class="sidebar-left"><article class="post comments-open">{ARTICLE}</article>',
    "no containers": f"{ONE}<p>{TWO}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_common_layouts(layout):
    assert extract_page(LAYOUTS[layout], ())[0] == f"{ONE}\n{TWO}"


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    html = """<!DOCTYPE html><HEAD><title>No</title><style>p>a{}</style><SCRIPT>var end = "</p><p>no";</SCRIPT>
        <article><h1> A \n title </h2><!-- <p>no</p> --><p title="a > b"><b>bo</b>ld &amp;amp; 1 < 2 &#x41;&copy;
        <a href="/x">link</a>&nbsp; end<br><p></p><ul><li>one<li>two</ul></b></div>last</article><p unfinished="no"""
    assert extract_page(html, ()) == (
        "A title\nbold &amp; 1 < 2 A© link end\none\ntwo\nlast",
        "/article",
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <div> </div> <p> <a href> " = &# &#99999999; <!-- <td> x ſ \0 <br/>'.split()
        )
    )
)
def test_handles_malformed_html(fragments):
    text, _ = extract_page("".join(fragments), ["/div"])
    assert all(line == " ".join(line.split()) for line in text.split("\n"))


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<a ",
        '<a b="',
        "<!--",
        "</p>",
        "<script",
        "<span hidden>",
        "&#" + "9" * 5_000,
    ],
    ids=len,
)
def test_parses_pathological_html_in_linear_time(unit):
    start_time = time.process_time()
    extract_page(unit * (200_000 // len(unit)), ["/div"])
    assert time.process_time() - start_time < 5


def test_uses_top_ranked_matching_path_and_concatenates_split_content():
    html = f'<div>{LINKS}</div><div class="text">{ONE}</div><div class="c2">{OTHER * 9}</div><div class="text">{TWO}'
    assert extract_page(html, ["/main", "/div", "/div.text", "/div.c2"]) == (
        f"{ONE}\n{TWO}",
        "/div.text",
    )


def make_pages_df(spark, rows: list[tuple]):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
        2
    )
    return df.selectExpr("*", "'other' AS host", "'other' AS paths", "'other' AS text")


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_host_path_overrides_page_level_path(
    spark, monkeypatch, as_if_large, broadcast_bytes
):
    monkeypatch.setattr(main_text, "MAX_BROADCAST_BYTES", broadcast_bytes)

    def make_page(page_id: int, article: str) -> str:
        return f'<div class="a-{page_id:04d}">{article}</div><div class="b"><p>{OTHER[:60]}</p></div>'

    rows = [
        (page_id, f"https://One.example:8/{page_id}", make_page(page_id, ARTICLE))
        for page_id in range(5)
    ]
    rows += [
        (5, "http://one.example?5", make_page(5, "Short.")),
        (6, "http://one.example/6", LAYOUTS["sections"]),
    ]
    rows += [(7, "http://two.example/7", make_page(7, "Short."))]
    host_paths_df = select_host_paths(make_pages_df(spark, rows))
    assert dict(host_paths_df.collect()) == {"one.example": ["/div.a-#"]}
    texts = dict(
        extract_main_text(make_pages_df(spark, rows), host_paths_df)
        .select("page_id", "text")
        .collect()
    )
    assert OTHER[:50] in texts.pop(7)
    assert texts == dict.fromkeys(range(7), f"{ONE}\n{TWO}") | {5: "Short."}


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, ONE),
        (1, None, ONE),
        (None, "", None),
        (2, "::", ""),
        (3, "x", "<nav>Home</nav>"),
    ]
    rows += [(4, "x", ARTICLE * 2_000)]
    texts = [
        row.text for row in extract_main_text(make_pages_df(spark, rows)).collect()
    ]
    assert texts == [ONE, ONE, "", "", "", "\n".join([ONE, TWO] * 2_000)]
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()
