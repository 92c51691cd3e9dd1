"""Tests for main text extraction from synthetic pages, with and without semantic markup."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.extraction import extract_main_text
from shelfcast.llm.kernels.dom import parse_html
from shelfcast.llm.kernels.wrappers import match_trees, merged
from shelfcast.llm.queries import page_texts, read_corpus_table
from shelfcast.session import create_small_dataframe
from tests.llm.support import random_text, add_conflicting_columns
from tests.support import LARGE_TABLE_CONF, configured, group_rows_by_key

STORY = random_text(40, "story")
LONG = random_text(200_000, "long")
# Case name -> (HTML, expected main text). Each page is the only one on its host.
SINGLE_PAGES = {
    "named parts": (
        f"""<header><h1>Site</h1></header><nav>Home</nav><div class="cookieBanner">We use cookies</div><main><article>
        <header><h1>Title</h1></header><p>One <span class=ad>Buy <span>it</span> now</span></p><aside>Also</aside>
        <form><label>Mail</label></form><p hidden>No</p><h2 id="comments-in-c">Two</h2><section id="comments">
        <article><p>{STORY}</p></article></section></article><article>Teaser</article></main><footer>Legal</footer>""",
        "Title One Two",
    ),
    "unnamed parts": (
        f"<div><a href=/>Home</a> | <a href=/a>About</a></div><div><h1>Title</h1><div>{STORY}</div></div><div>Hi</div>",
        f"Title {STORY}",
    ),
    "unnamed replies": (
        f"<div class=sidebar-left><div><h1>Title</h1><p>{STORY}<p>End</div><div><div>Jo<p>{STORY}</div></div></div>",
        f"Title {STORY} End",
    ),
    "a form around all": (
        f"<body class=sidebar><form><h1>Title</h1><p>{STORY}<button>Go</button></form>",
        f"Title {STORY}",
    ),
    "references and spaces": (
        "<p> a&amp;b&#x20AC;\n\t&lt;p&gt;&nbsp;c<b>d</b>e<br>f </p><p></p><p>1 < 2",
        "a&b€ <p> cde f 1 < 2",
    ),
    "scripts and comments": (
        '<title>T</title><script>a="</p>"</script><!-- <p>x --><p title="a>b">y<style>p{}',
        "y",
    ),
    "lists and tables": (
        "<article><ul><li>a<li><a href=/>b</a></ul><table><tr><td>c<td>d<tr><td>e</table>f",
        "a b c d e f",
    ),
    "only a menu": ("<nav>Home</nav>", ""),
    "deep": ("<div>a" * 5000 + "<nav>b</nav>", " ".join("a" * 5000)),
    "wide": ("<article>" + "<div>a</div>" * 5000, " ".join("a" * 5000)),
    "long": (f"<p>{LONG}&#{'1' * 5000};", f"{LONG}�"),
    "empty": ("", ""),
    "null": (None, ""),
}


def make_site_page(page_number):
    """Return (HTML, expected text) for a page with unmarked boilerplate. Some pages add a banner before the article."""
    banner = "<section>Today only</section>" * (page_number % 4 > 0)
    notice = f"<div>{random_text(60, 'notice')}</div>"
    article = f"<h1>Story {page_number}</h1><p>{random_text(9, page_number)}</p><div>Please tell your friends</div><p>The end</p>"
    return (
        f"<div>Daily Site</div>{banner}<div>{article}</div>{notice}",
        f"Story {page_number} {random_text(9, page_number)} The end",
    )


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id bigint, url string, html string"),
        "host",
        "text",
        "wrapper",
    )


@pytest.fixture(scope="module")
def texts(spark):
    rows = [
        (i, f"http://{i}.test/", page)
        for i, (page, _) in enumerate(SINGLE_PAGES.values())
    ]
    rows += [
        (100 + i, f"http://Site.test/{i}", make_site_page(i)[0]) for i in range(30)
    ]
    rows += [
        (200, "http://copies.test/", f"<nav>{i % 2}</nav><div>{STORY}</div>")
        for i in range(4)
    ]
    rows += [
        (None, None, f"<div>Same</div><div>{word}</div>") for word in ("here", "there")
    ]
    with configured(spark, LARGE_TABLE_CONF):
        extracted_rows = extract_main_text(make_pages_df(spark, rows)).collect()
    assert all(row.n_chars == len(row.text) for row in extracted_rows)
    return {
        page_id: sorted(row.text for row in rows)
        for page_id, rows in group_rows_by_key(extracted_rows, "page_id").items()
    }


@pytest.mark.parametrize("case", SINGLE_PAGES)
def test_extracts_single_page_using_markup(texts, case):
    assert texts[list(SINGLE_PAGES).index(case)] == [SINGLE_PAGES[case][1]]


def test_removes_boilerplate_shared_by_pages_on_same_host(texts):
    assert [texts[100 + i] for i in range(30)] == [
        [make_site_page(i)[1]] for i in range(30)
    ]


def test_removes_boilerplate_even_when_page_is_too_long_to_align(spark):
    rows, expected = [], {}
    for host, (n_sections, n_parts) in enumerate([(60, 1), (30, 30)]):
        for page_id in range(10 * host, 10 * host + 10):
            sections = range(n_sections if page_id % 2 else 2)
            words = [
                [f"w{page_id}-{section}-{part}" for part in range(n_parts)]
                for section in sections
            ]
            body = "".join(
                f"<section><div>{'</div><div>'.join(parts)}</div></section>"
                for parts in words
            )
            page = f"<article>{body}<div class=end><div>Please tell your friends</div></div></article>"
            rows.append((page_id, f"http://{host}.test/{page_id}", page))
            expected[page_id] = " ".join(map(" ".join, words))
    assert {
        row.page_id: row.text
        for row in extract_main_text(make_pages_df(spark, rows)).collect()
    } == expected


def test_infers_no_template_from_duplicate_pages_or_null_hosts(texts):
    assert texts[200] == [STORY] * 4 and texts[None] == ["Same here", "Same there"]


def test_empty_input_returns_empty_result(spark):
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, data_root):
    def extract_article_text(page):
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    sample_rows = read_corpus_table(spark, f"{data_root}/sf0.01", "pages").collect()
    expected = {row.page_id: extract_article_text(row.html) for row in sample_rows}
    assert {
        row.page_id: row.text
        for row in page_texts(spark, f"{data_root}/sf0.01").collect()
    } == expected


def test_tree_matching_respects_depth_and_order_and_merge_contains_both_trees():
    left = ["", [["a", [["x", []], ["y", []]]], ["b", []], ["c", []]]]
    right = ["", [["b", []], ["a", [["y", []], ["z", []]]], ["x", []], ["c", []]]]
    assert match_trees(left, right) == (4, ((0, 1, ((1, 0, ()),)), (2, 3, ())))
    assert [match_trees(merged(left, right), tree)[0] for tree in (left, right)] == [
        6,
        7,
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> </table> <b> </b> <br> </a> x y".split()
        )
    )
)
def test_parser_preserves_text_in_malformed_html(fragments):
    parsed_text = "".join(
        block.text for block in parse_html("".join(fragments)).blocks()
    )
    assert parsed_text.replace(" ", "") == "".join(
        fragment for fragment in fragments if "<" not in fragment
    )
