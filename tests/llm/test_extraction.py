"""Test that extraction returns the full article text without boilerplate. All pages and hosts are synthetic."""

import html
import re

from pyspark.sql import functions as F

from starcart.llm import queries
from starcart.llm.extraction import extract_articles
from tests.llm.support import make_df, collect_sorted, read_parquet_rows

PAGES_SCHEMA = "page_id long, url string, html string"
BOILERPLATE_HTML = """
    <header><h1>Site name</h1></header><nav><a href="/">Home</a></nav><aside>More to read</aside>
    <div class="cookie-notice">We use cookies</div><div id="adSlot1">Buy</div><div style="display: none">Hidden</div>
    <form>Your address <input name="mail"><button>Send</button></form><script>if (a<b) write("</p>")</script>
    <section class="comments"><article><p>A long comment that goes on and on and on</p></article></section>
    <style>p { margin: 0 }</style><!-- <p>gone</p> --><footer>Imprint</footer>
"""


def extract_texts(spark, pages):
    pages_df = make_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    name_collision_df = pages_df.withColumns(
        dict.fromkeys(
            ["text", "host", "paths", "winners", "digest", "outvoted"], F.lit(1)
        )
    )
    return [
        row.text
        for row in collect_sorted(extract_articles(name_collision_df), "page_id")
    ]


def make_post_html(post_id, article, comments):
    return f'<div class="c{post_id}-story"><p>{article}</p></div><div class="below"><p>{comments}</p></div>'


def test_extracts_articles_from_sample_pages(spark, corpus_dir):
    def extract_expected_text(page_html):
        blocks = re.split(
            r"</?(?:p|h1)>",
            re.search(r"<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        words = (
            html.unescape(re.sub(r"<\w+>", " ", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(block) for block in words if block)

    expected = {
        page["page_id"]: extract_expected_text(page["html"])
        for page in read_parquet_rows(corpus_dir, "pages")
    }
    rows = queries.page_articles(spark, corpus_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


def test_host_consensus_selects_article_over_longer_comments(spark):
    typical_pages = [
        (
            f"https://www.Blog.test/{post_id}",
            make_post_html(post_id, "A long enough story", "Hi"),
        )
        for post_id in range(4)
    ]
    outlier = make_post_html(9, "Brief", "Much unmarked chatter")
    outlier_pages = [
        ("http://blog.test:80/9", outlier),
        ("http://alone.test/", outlier),
        (None, outlier),
    ]
    other_template = ("https://blog.test/about", "<div id=about><p>About us</div>")
    texts = extract_texts(spark, [*typical_pages, *outlier_pages, other_template])
    assert texts == ["A long enough story"] * 4 + [
        "Brief",
        *["Much unmarked chatter"] * 2,
        "About us",
    ]


def test_host_consensus_is_computed_per_template(spark):
    pages, expected = [], []
    for template in range(40):
        posts = [("A long enough story", "Hi")] * (2 + template % 3) + [
            (f"Brief {template}", "Much unmarked chatter")
        ]
        wrapper = f'<div class="{"x" * (template + 1)}">'
        pages += [
            (
                f"https://large.test/{template}",
                f"{wrapper}{make_post_html(1, *parts)}</div>",
            )
            for parts in posts
        ]
        expected += [article for article, _ in posts]
    assert extract_texts(spark, pages) == expected


def test_handles_varied_layouts_and_malformed_html(spark):
    expected = {
        f"<title>T</title>{BOILERPLATE_HTML}<div><h1>Head</h1><p>Body</p></div>{BOILERPLATE_HTML}": "Head\n\nBody",
        f"{BOILERPLATE_HTML}<h1>Head</h1><div class=text><p>The body of it<p>goes on</div>": "Head\n\nThe body of it\n\ngoes on",
        "<article><header><h1>Head</h1></header><section>One long part</section><section class=b>Two</section>"
        "<div class=ad>Buy</div><ul><li>x<li><a href=y>y</a></ul></article>": "Head\n\nOne long part\n\nTwo\n\nx\n\ny",
        '<form><div class="has-sidebar"><article>Wrapped</article><div class=sidebar>No</div></div></form>': "Wrapped",
        "<P title='a>b'> a &lt;b&gt; &amp;amp;\n&#233;<B>t</b>&eacute;<br>1 < 2</span></i>": "a <b> &amp; été 1 < 2",
        "<table><tr><td class=menu>Links<td>First cell<td>Second</table>": "First cell\n\nSecond",
        "<div><p><b>Open<p>Next</b> one</div><a href='cut": "Open\n\nNext one",
        '<div class="wide with-sidebar"><div><p>Beside</div><div class=sidebar>No</div></div>': "Beside",
        "<div class=content-sidebar-wrap><div class=post-text>Inside</div>No</div>": "Inside",
        "plain text": "plain text",
        BOILERPLATE_HTML: "",
    }
    assert extract_texts(spark, [(None, page) for page in expected]) == list(
        expected.values()
    )


def test_handles_edge_case_pages(spark):
    long_page = "<p>word</p>" * 50_000
    nested_page = "<div>" * 20_000 + "deep"
    pages = [
        None,
        "",
        "<",
        "<!--",
        "<script>",
        "&#" + "9" * 5_000,
        "<a " * 50_000,
        nested_page,
        long_page,
        long_page,
    ]
    texts = extract_texts(spark, [("https://odd.test/", page) for page in pages])
    assert texts == [
        "",
        "",
        "<",
        "",
        "",
        "�",
        "",
        "deep",
        *["\n\n".join(["word"] * 50_000)] * 2,
    ]
    assert extract_texts(spark, []) == []
