"""All pages here, including the malformed ones, are synthetic test data."""

import html
import re
from collections import Counter
from itertools import chain
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import lit

from jobweave.llm import queries, site_style
from jobweave.llm.dom import parse
from tests.llm.corpus import collect_sorted, generate_prose, read_rows, table

STANDALONE_PAGES = {
    None: "",
    "": "",
    "just  text &lt;b&gt; 1 < 2": "just text <b> 1 < 2",
    "<nav><a href=/>Home</a></nav><footer>Imprint</footer>": "",
    "<ul><li><a href=/>Only</a><li><a href=/>links</a></ul>": "",
    "<P title='a>b'>caf&eacute;&nbsp;&#x1F600; <B>bo</B>ld\n text<P>next<br>line": (
        "café 😀 bold text\nnext\nline"
    ),
    '<script>s="</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes<script>cut': "yes",
    "<header><h1>Site</h1></header><main><article><header><h1>Title</h1></header><p>Body"
    "<div class='ad-slot'>Buy</div><ul><li>one<li>two</ul><p>End<span class=share>Share</span>"
    "<p hidden>no</p><form>Name<button>Go</button></form><section id=comments><article>"
    "A reader says much more than the article</article></section></article><aside>More</aside>": (
        "Title\nBody\none\ntwo\nEnd"
    ),
    "<form><div class=has-sidebar><div><h1>Title</h1><p>A body inside wrappers</div>"
    "<div class=sideBar>Other</div></div></form>": "Title\nA body inside wrappers",
    "<div><h1>Title</h1><p>A short article</div><div>A reader answers at greater length</div>": (
        "Title\nA short article"
    ),
    "<a name=top><p>An anchor is no link": "An anchor is no link",
    "<div><section><p>First part</section><section><p>The second part</section></div>": (
        "First part\nThe second part"
    ),
    "<article><table><tr><td>a<td>b<tr><td>c</table><pre><span class=comment># d</span></pre>": (
        "a\nb\nc\n# d"
    ),
    "<div>" * 5000 + "deep &#" + "9" * 5000 + ";": "deep �",
    "<article>" + "<p>same line" * 30_000: "\n".join(["same line"] * 30_000),
}


def generate_line(seed, n_words):
    return " ".join(generate_prose(seed, n_words).split())


def make_unlabelled_page(site, number):
    """Return (HTML, article text) for a page with no semantic markup and more boilerplate than content."""
    blocks = [generate_line(f"{site}{number}/{n}", 12) for n in range(2 + number % 3)]
    article_html = "".join(f"<p>{block}</p>" for block in blocks)
    return (
        f"<div>{generate_line(site, 80)}</div>"
        f"<div class=c{number}>{article_html}<p class=k>Read us daily.</p></div>"
        f"<div><div>{generate_line(site * 2, 60)}</div><div>Served in {number} ms</div></div>",
        "\n".join(blocks),
    )


def article(page):
    blocks = re.split(
        "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
    )
    text = "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )
    return page["page_id"], page["url"], text, len(text)


def test_extracts_article_text_from_sample_pages(spark, small_dir):
    expected = sorted(map(article, read_rows(small_dir, "pages")))
    assert collect_sorted(queries.page_texts(spark, small_dir)) == expected


def test_style_tree_extracts_articles_without_semantic_markup(spark, medium_dir):
    def strip_semantic_markup(page):
        plain_html = re.sub(
            "<(/?)(?:nav|article|footer|div)[^>]*>", r"<\1div>", page["html"]
        )
        return page["page_id"], page["url"], plain_html.replace("h1>", "p>")

    pages = read_rows(medium_dir, "pages")
    pages_per_host = Counter(urlsplit(page["url"]).hostname for page in pages)
    pages = [
        page for page in pages if pages_per_host[urlsplit(page["url"]).hostname] >= 5
    ]

    pages_df = spark.createDataFrame(table("pages", map(strip_semantic_markup, pages)))
    extracted = collect_sorted(site_style.extract_main_text(pages_df))

    assert len(pages) > 50
    assert [row.text for row in extracted] == [
        text for *_, text, _ in sorted(map(article, pages))
    ]


def test_extracts_all_unlabelled_sections_when_section_count_varies(spark):
    def generate_sections(page):
        counts = [1 + (page + n) % 3 for n in range(2 + page % 4)]
        return [
            [generate_line(f"{page}/{n}/{i}", 15) for i in range(k)]
            for n, k in enumerate(counts)
        ]

    def render_html(page):
        body = "".join(
            f"<div><p>{'<p>'.join(blocks)}</div>" for blocks in generate_sections(page)
        )
        return f"<div>{generate_line(f'advert {page}', 8)}</div><div>{body}</div>"

    pages_df = spark.createDataFrame(
        table("pages", [(n, "//a.example", render_html(n)) for n in range(24)])
    )

    expected = ["\n".join(chain.from_iterable(generate_sections(n))) for n in range(24)]
    assert [
        row.text for row in collect_sorted(site_style.extract_main_text(pages_df))
    ] == expected


def test_extracts_main_text_from_single_page_hosts(spark):
    rows = [
        (n, f"http://h{n}.example/" if n else None, page)
        for n, page in enumerate(STANDALONE_PAGES)
    ]
    extracted_df = site_style.extract_main_text(
        spark.createDataFrame(table("pages", rows))
    )
    assert [row.text for row in collect_sorted(extracted_df)] == list(
        STANDALONE_PAGES.values()
    )


@pytest.mark.parametrize("max_broadcast_nodes", [0, 1000])
def test_entropy_alone_removes_boilerplate_but_keeps_duplicated_articles(
    spark, max_broadcast_nodes
):
    page_numbers = [*range(12), *[3] * 40]
    cases = [
        (site, *make_unlabelled_page(site, number))
        for site in "ab"
        for number in page_numbers
    ]
    rows = [
        (n, f"https://{site}.Example:80/{n}", page)
        for n, (site, page, _) in enumerate(cases)
    ]
    conflicting_columns = dict.fromkeys(("text", "page", "nodes", "path"), lit("mine"))
    pages_df = spark.createDataFrame(table("pages", [*rows, rows[-1]])).withColumns(
        conflicting_columns
    )

    extracted_df = site_style.extract_main_text(
        pages_df, max_broadcast_nodes=max_broadcast_nodes
    )

    assert extracted_df.columns == pages_df.columns
    expected = [(text, "mine", "mine", "mine") for *_, text in [*cases, cases[-1]]]
    assert [row[3:] for row in collect_sorted(extracted_df)] == expected


def test_importance_equals_normalised_entropy(spark):
    rows = [
        (n, "//a.example", f"<div id=x>same</div><div id=y>{n % 2}</div>{n}")
        for n in range(4)
    ]
    tree_df = site_style.build_site_style_tree(
        spark.createDataFrame(table("pages", rows))
    )
    # (H + 0.5) / (ln 4 + 0.5) for H = 0, ln 2 and ln 4.
    content_scores = sorted(row.content for row in tree_df.collect())
    assert content_scores == pytest.approx([0.265, 0.633, 1.0], abs=0.001)


@pytest.mark.parametrize(
    "piece", ["<a", '<a b="', "<!--", "<script ", "</", "<b>", "</p>", "<li>"]
)
def test_pathological_markup_is_parsed_in_linear_time(piece):
    assert parse(piece * 100_000)[0].blocks == []
