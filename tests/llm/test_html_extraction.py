import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)
from wickline.llm import html_extraction
from wickline.llm.html_extraction import extract_text
from wickline.llm.html_tree import parse

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_texts_by_id(spark, rows, **options):
    result_rows = extract_text(
        spark.createDataFrame(rows, PAGE_SCHEMA), **options
    ).collect()
    assert len(result_rows) == len(rows)
    return {row.page_id: row.text for row in result_rows}


def make_non_semantic_page(seed):
    """Return synthetic HTML and its article text. Only cross-page comparison reveals its boilerplate."""
    blocks = [
        random_text(seed, 5),
        *(random_text(1000 * part + seed, 30) for part in range(1, 2 + seed % 3)),
    ]
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
    advert = random_text(-1 - seed % 5, 8)
    html = (
        f"<div>Home | News | Contact</div><div><h1>{blocks[0]}</h1>{paragraphs}"
        f"<div class=box>Tell a friend about it</div></div><div>{advert}</div>"
        f"<div><div>Imprint</div><div>Visitor {seed}</div><div>{random_text(seed + 77, 1)}</div></div>"
    )
    return html, "\n".join(blocks)


@pytest.mark.parametrize("broadcast_nodes", [0, 1000])
def test_removes_boilerplate_without_semantic_markup(
    spark, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(html_extraction, "BROADCAST_NODES", broadcast_nodes)
    pages = {seed: make_non_semantic_page(seed) for seed in range(40)}
    rows = [
        (seed, f"http://Site{seed % 2}.example/{seed}", pages[seed][0])
        for seed in pages
    ]
    rows += [(100 + i, "http://site0.example/hot", pages[0][0]) for i in range(200)]
    rows.append((99, "http://alone.example/", pages[1][0]))
    actual = extract_texts_by_id(spark, rows, use_markup=False)
    assert {seed: actual[seed] for seed in pages} == {
        seed: pages[seed][1] for seed in pages
    }
    assert actual[100] == pages[0][1]
    assert actual[99].startswith("Home | News | Contact\n")


def test_removes_boilerplate_from_single_page_using_markup(spark):
    # The reader comment and the advert are synthetic test data.
    html = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style></head><body>
        <script>var end = "</p>";</script><header><p>Site</p></header>
        <div class="wrap with-sidebar"><nav><a href="/">Home</a></nav><div>Stray teaser</div>
        <article><header><h1>Fish &amp;  chips</h1></header><!-- <p>no</p> -->
        <p><b>One <a href="?a>b">two</a>th<i>ree</i><span class=ad>Buy</span>.<br>Four
        <p>&lt;5&gt;&nbsp;&#233;<ul><li>six<li>seven</ul><div hidden>x</div>
        <form><label>Mail</label><input></form><table><tr><td>a<td>b</table>
        <section id="comments"><article><p>First!</p></article></section></article>
        <aside>More</aside></div><div class="cookie-notice">Accept</div><footer>End"""
    expected = "Fish & chips\nOne twothree.\nFour\n<5> é\nsix\nseven\na\nb"
    assert extract_texts_by_id(spark, [(1, "http://a.example/", html)]) == {1: expected}


def test_preserves_article_on_near_duplicate_pages(spark):
    body = f"<h1>Title</h1><p>{random_text(1, 50)}</p>"
    rows = [
        (page_id, "x://a", f"<nav>{random_text(page_id, 2)}</nav><article>{body}")
        for page_id in range(20)
    ]
    assert set(extract_texts_by_id(spark, rows).values()) == {
        f"Title\n{random_text(1, 50)}"
    }


def test_preserves_repeated_headline_adjacent_to_article(spark):
    rows = [
        (n, "x://a", f"<div>Home</div><div><h1>Daily</h1><p>{random_text(n, 9)}")
        for n in range(9)
    ]
    actual = extract_texts_by_id(spark, rows, use_markup=False)
    assert actual == {
        page_id: f"Daily\n{random_text(page_id, 9)}" for page_id in range(9)
    }


@pytest.mark.parametrize("broadcast_nodes", [0, 1000])
def test_removes_rotating_boilerplate_shared_across_sites(
    spark, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(html_extraction, "BROADCAST_NODES", broadcast_nodes)
    rows = []
    for page_id in range(36):
        site_index, page_index = divmod(page_id, 6)
        host = f"{'abcdef'[site_index]}.example"
        advert = random_text(100 + page_index, 9)
        tagline = random_text(200 + page_index, 7)
        html = f"<div>{advert}</div><div><p>{random_text(page_id, 6)}</div><div>{host}: {tagline}</div>"
        rows.append((page_id, f"http://{host}/{page_index}", html))
    assert extract_texts_by_id(spark, rows, use_markup=False) == {
        page_id: random_text(page_id, 6) for page_id in range(36)
    }


def test_preserves_articles_shared_across_mirror_sites(spark):
    def make_page(seed):
        title = random_text(seed, 4)
        body = random_text(50 + seed, 40)
        return (
            f"<div>Home</div><h1 class=a>{title}</h1><div><p>{body}",
            f"{title}\n{body}",
        )

    rows = [
        (page_id, f"x://{'abcdef'[page_id // 6]}.example", make_page(page_id % 6)[0])
        for page_id in range(36)
    ]
    assert extract_texts_by_id(spark, rows) == {
        page_id: make_page(page_id % 6)[1] for page_id in range(36)
    }


def test_handles_edge_case_pages(spark):
    long_text = random_text(1, 200_000)
    pages = {
        None: (None, ""),
        1: ("", ""),
        2: ("plain 1 < 2 text", "plain 1 < 2 text"),
        3: ("<p>cut <a href='x", "cut"),
        4: ("<div>" * 20_000 + "deep", "deep"),
        5: (f"<p>{long_text}", long_text),
        6: ("<p>a</p>" + "<!--" * 50_000, "a"),
        7: ("</div></p><nav>only a menu", ""),
        8: (
            "<form class=sidebar><main><h1>Wrapped</h1>in a form",
            "Wrapped\nin a form",
        ),
    }
    rows = [(page_id, None, html) for page_id, (html, _) in pages.items()] * 2
    assert extract_texts_by_id(spark, rows) == {
        page_id: text for page_id, (_, text) in pages.items()
    }


def test_handles_empty_input_and_conflicting_columns(spark):
    assert extract_texts_by_id(spark, []) == {}
    pages = spark.createDataFrame(
        [(1, "u", "<p>a", "old")], f"{PAGE_SCHEMA}, text string"
    )
    assert_conflicting_columns_preserved(extract_text(with_conflicting_columns(pages)))


HTML_FRAGMENTS = (
    "<p> </p> <li> <td> <div </div> <a> </a> <button> <svg/> <!-- &#x & ' > = x".split()
)


@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=3)))
def test_parses_arbitrary_markup_into_tree_with_normalized_whitespace(fragments):
    nodes = parse("".join(fragments))
    assert all(
        nodes.index(node.parent) < index for index, node in enumerate(nodes[1:], 1)
    )
    assert all(node.text == " ".join(node.text.split()) for node in nodes)
