"""Tests for main-text extraction. Sites and pages are synthetic, many deliberately malformed."""

import html
import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.extraction import (
    extract_main_text,
    extract_host,
    detect_site_templates,
)
from tallyhouse.llm.html_tree import parse
from tallyhouse.session import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns, generate_text
from tests.support import collect_sorted_rows, run_sql

SLOGAN = "All the news of the valley"


def pages(spark, rows):
    rows_with_ids = ((page_id, *row) for page_id, row in enumerate(rows))
    return create_small_dataframe(
        spark, rows_with_ids, "page_id bigint, url string, html string"
    )


def extract_texts(df, **kwargs) -> list[str]:
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(df, **kwargs), "page_id", "text"
        )
    ]


def make_non_semantic_page(page_id: int, article: str) -> str:
    """Build a page whose template has varying attributes and no semantic tags or class names."""
    return f'<div id="p{page_id}">{SLOGAN}</div><div><p>{article}</p><div>Tell a friend</div></div>'


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a<b>b</b> c<br>d<p>e</p>f</p>g<hr>h", "ab c d e f g h"),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F600; x&nbsp;\n y", "<p> &amp; é😀 x y"),
        (
            '<script>"</p><p>"</script>a<!-- <p>b -->c<STYLE>p{}</STYLE >d<!-- open',
            "acd",
        ),
        (
            "<head><title>t</title><body>1 < 2 <a title='>' href=x>go</a><img",
            "1 < 2 go",
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f",
            "a b c d e f",
        ),
        ("</div></b>a<script>never closed", "a"),
    ],
)
def test_parses_malformed_html(page, expected):
    assert parse(page).text() == expected


def test_removes_repeated_boilerplate_only_within_its_host(spark, at_scale):
    articles = [generate_text(40, seed) for seed in range(12)]
    rows = [
        (f"https://www.A.example:80/{n}", make_non_semantic_page(n, articles[n]))
        for n in range(12)
    ]
    other_host_rows = [
        (url, make_non_semantic_page(0, "story"))
        for url in ("http://b.example/", None, "no url")
    ]
    df = pages(spark, rows + other_host_rows)
    assert extract_texts(df) == articles + [f"{SLOGAN} story Tell a friend"] * 3
    assert (
        collect_sorted_rows(detect_site_templates(df), "host", "share")
        == [("a.example", 1.0)] * 2
    )
    new_df = pages(spark, [("//a.example/new", make_non_semantic_page(99, "fresh"))])
    assert extract_texts(new_df, templates=detect_site_templates(df)) == ["fresh"]


def test_duplicates_and_quoted_paragraphs_are_not_boilerplate(spark):
    article = generate_text(60, 1)
    quote = generate_text(10, 2)
    cases_by_host = {
        "copies": [(f"<p>{article}</p>", article)] * 5,
        "near": [
            (f"<article><p>{article}<p>v{n}</article>", f"{article} v{n}")
            for n in range(5)
        ],
        "quotes": [(f"<p>own{n}<p>{quote}", f"own{n} {quote}") for n in range(5)]
        + [(f"<p>other{n}", f"other{n}") for n in range(5)],
        "notice": [
            (f"<article><p>{generate_text(9, n)}<p>Join us", generate_text(9, n))
            for n in range(5)
        ],
    }
    rows = [
        (f"//{host}.example/", page)
        for host, cases in cases_by_host.items()
        for page, _ in cases
    ]
    assert extract_texts(pages(spark, rows)) == [
        text for cases in cases_by_host.values() for _, text in cases
    ]


@pytest.mark.parametrize("named", [True, False])
def test_removes_unmarked_boilerplate_with_varying_text_by_dom_position(spark, named):
    def make_page(page_id: int, article: str, comment_words: int) -> str:
        blocks = [
            generate_text(12, 100 + page_id),
            article,
            f"<p>{generate_text(comment_words, 200 + page_id)}",
        ]
        attributes = [
            f" class='c{n}' id='n{page_id}'" if named else ""
            for n in range(len(blocks))
        ]
        return "<div>" + "".join(
            f"<div{attrs}>{block}</div>" for attrs, block in zip(attributes, blocks)
        )

    # Long articles with short comments, then a very short one and one shorter than its comments.
    sizes = [(150, 10)] * 6 + [(2, 10), (60, 400)]
    articles = [
        (f"Title {n}", generate_text(num_words, n))
        for n, (num_words, _) in enumerate(sizes)
    ]
    html_pages = [
        make_page(n, "<h1>%s</h1><p>%s" % articles[n], size[1])
        for n, size in enumerate(sizes)
    ]
    expected = list(map(" ".join, articles))
    # Pages on the same host with a different layout keep their article text.
    html_pages += [
        "<div><div><h1>Split</h1></div><div>layout</div>",
        "<div><div>No headline</div>",
    ]
    expected += ["Split layout", "No headline"]
    assert (
        extract_texts(pages(spark, [("//a.example/", page) for page in html_pages]))
        == expected
    )


def test_keeps_article_body_in_separate_container_from_headline(spark):
    articles = [
        (generate_text(9, 50 + n), generate_text(2 if n < 8 else 200, n))
        for n in range(10)
    ]
    layout = "<div><div class=t><h1>%s</h1></div><div class=b>%s</div></div>"
    actual = extract_texts(
        pages(spark, [("//a.example/", layout % article) for article in articles])
    )
    assert actual == list(map(" ".join, articles))


def test_removes_repeated_notice_longer_than_article(spark):
    layout = f"<article><h1>Title %d</h1><p>Brief</p><div>{generate_text(40, 1)}</div></article>"
    df = pages(spark, [("//a.example/", layout % n) for n in range(5)])
    assert extract_texts(df) == [f"Title {n} Brief" for n in range(5)]


def test_removes_marked_boilerplate_without_site_template(spark):
    article = "<h1>Title</h1><p>A story with <a href=/x>a link</a> and more words than the rest.</p>"
    boilerplate = (
        "<header>Site</header><nav>Menu</nav><aside>Side</aside><form>Search</form>"
        "<div class='top adBox'>Buy</div><p hidden>Hid</p><div role=dialog>Cookies</div>"
        "<ul><li><a href=/>Home</a><li><a href=/b>Blog</a></ul>"
        "<section id='comments'><article>First!</article></section><footer>Legal</footer>"
    )
    layouts = [
        f"{boilerplate}<article>{article}</article><div>Stray</div>",
        f"<article class='tag-social'>{article}{boilerplate}</article>",
        f"<form><div class='has-sidebar'><div>Stray</div><main>{article}</main>{boilerplate}</form>",
        f"{boilerplate}<div>{article}</div><div>Stray</div>",
        "<article>"
        + article.replace("<h1>", "<header><h1>").replace("</h1>", "</h1></header>"),
    ]
    expected = "Title A story with a link and more words than the rest."
    assert extract_texts(pages(spark, [(None, page) for page in layouts])) == [
        expected
    ] * len(layouts)


def test_keeps_article_content_with_boilerplate_like_class_or_id(spark):
    page = (
        "<div class='no-sidebar'><h2 id='related-work'>Related work</h2>"
        "<pre>x = 1 <span class='comment'># one</span></pre></div>"
    )
    long_comments_page = (
        f"<p>Short</p><div class='comments'>{generate_text(50, 1)}</div>"
    )
    actual = extract_texts(pages(spark, [(None, page), (None, long_comments_page)]))
    assert actual == ["Related work x = 1 # one", "Short"]


def test_handles_edge_case_inputs(spark):
    long_text = generate_text(150_000, 1)
    url = "http://a.example/"
    df = pages(
        spark,
        [(url, None), (url, ""), (url, "<div><b>" * 20_000 + long_text), (None, "x")],
    )
    df = df.union(df.filter("page_id = 3")).replace(3, None, "page_id")
    assert extract_texts(
        with_conflicting_columns(df).withColumn("text", df["url"])
    ) == ["", "", long_text, "x", "x"]
    assert extract_texts(pages(spark, [])) == []


def test_extracts_normalized_host_from_url(spark):
    urls = [
        "HTTP://me@WWW.A.example:8/x?y",
        "ftp://[::1]:2",
        "https://b.example#top",
        "/x",
        None,
    ]
    hosts_df = pages(spark, zip(urls, urls)).select("page_id", extract_host("url"))
    assert [host for _, host in collect_sorted_rows(hosts_df)] == [
        "a.example",
        "[::1]",
        "b.example",
        None,
        None,
    ]


def test_extracts_article_text_from_sample_pages(spark, supplied):
    expected = []
    for page_id, url, page in run_sql(
        supplied, "SELECT * FROM pages ORDER BY 1"
    ).fetchall():
        article = page.partition("<article>")[2].partition("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, supplied)) == expected
