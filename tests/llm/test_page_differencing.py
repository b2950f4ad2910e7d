"""Tests for main text extraction by page differencing. All pages are synthetic."""

import html
import random
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from flatsift.llm import queries
from flatsift.llm.html_lines import extract_lines
from flatsift.llm.key_ranges import IS_GUEST, RANGE, partition_with_overlap
from flatsift.llm.page_differencing import (
    common_subsequence,
    extract_main_text,
    extract_article,
)
from flatsift.session import overridden
from flatsift.sources.inline import create_inline_table
from tests.llm.corpora import collect_sorted_by_id, prose

COLUMNS = "page_id long, url string, html string"
LEGAL_BOILERPLATE = "This site and all that is on it belongs to its owners. " * 8
# Only "marked" identifies its content with semantic tags and class names. Ads and comments differ on every page.
LAYOUTS = {
    "flat": "<p>Home News Sport</p>{article}<p>" + LEGAL_BOILERPLATE,
    "boxes": "<div class=a><div>The Daily Page</div><div>Since 1900</div></div><div class=b>{advert}</div>"
    "<div class=c>{article}<div class=d>Tell your friends</div></div><div class=e><div>What readers say</div>"
    "<div class=f><b>Ann</b><p>{comment}</p></div><div class=f><b>Bo</b><p>{advert}</p></div></div><div>"
    + LEGAL_BOILERPLATE,
    "classless": "<div>The Daily Page</div><div>{article}<div><a href=x>{advert}</a></div><i class=ad>Buy</i></div>"
    "<div><h3>What readers say</h3><p>{comment}</p></div><div><p>{advert}</p></div>",
    "table": "<table><tr><td><a href=1>One</a> | <a href=2>Two</a> | <a href=3>{advert}</a><td>{article}"
    "<tr><td>" + LEGAL_BOILERPLATE,
    "marked": "<body class=nav-open><header><h1>The Daily Page</h1></header><div id=cookieBar>{advert}</div><main>"
    "<article class='post has-comments'>{article}<div class=ad-slot>{advert}</div>"
    "<div class=x>Thanks for reading</div><footer>Tags</footer></article>"
    "<section id=comments><article><p>{comment}</article></section></main><aside>{advert}</aside><form>Sign up</form>",
}


def make_page(rng, layout, *extra_paragraphs):
    blocks = [prose(rng, 4), prose(rng, 30), prose(rng, 20), *extra_paragraphs]
    article = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    return LAYOUTS[layout].format(
        article=article, advert=prose(rng, 8), comment=prose(rng, 60)
    ), "\n\n".join(blocks)


def extract_text(markup, *neighbours):
    return extract_article(
        extract_lines(markup),
        [extract_lines(neighbour) for neighbour in neighbours],
        quorum=4,
    )[0]


@pytest.mark.parametrize("partitions", [1, 13])
def test_removes_host_boilerplate_regardless_of_partition_boundaries(spark, partitions):
    rng = random.Random(1)
    layouts = (
        ["flat"] * 120 + ["boxes", "classless"] * 15 + ["table"] * 2 + ["marked"] * 5
    )
    markups, articles = zip(
        *[make_page(rng, layout) for layout in layouts], strict=True
    )
    urls = [f"https://{layout}.example/{rng.randrange(60)}?x=1" for layout in layouts]
    pages = create_inline_table(
        spark, zip(range(len(urls)), urls, markups, strict=True), COLUMNS
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        actual = collect_sorted_by_id(extract_main_text(pages))
    assert [(row.text, row.n_chars) for row in actual] == [
        (article, len(article)) for article in articles
    ]
    assert all(row.n_shared_lines > 0 for row in actual)


def test_compares_only_nearest_paths_on_same_host(spark):
    urls = [
        "http://a/news/1",
        "http://a/shop/1",
        "http://A/news/2",
        "http://a/other",
        "http://b/news/1",
        None,
        None,
    ]
    footers = ["News", "News", "News", "Other", "News", "News", "News"]
    rows = [
        (i, urls[i], f"<p>Text {i}<p>{footer}") for i, footer in enumerate(footers)
    ] + [(7, "http://c/", None)]
    actual = collect_sorted_by_id(
        extract_main_text(create_inline_table(spark, rows, COLUMNS), reach=1)
    )
    assert [row.n_shared_lines for row in actual] == [1, 0, 1, 0, 0, 0, 0, 0]
    assert (actual[0].text, actual[1].text, actual[7].text) == (
        "Text 0",
        "Text 1\n\nNews",
        "",
    )


def test_skewed_host_is_partitioned_evenly(spark):
    df = spark.range(4000).select(lit("hot").alias("host"), "id")
    counts_df = (
        partition_with_overlap(df, ["host", "id"], reach=2)
        .groupBy(RANGE)
        .agg(F.count("*"), count_if(IS_GUEST))
    )
    assert [
        overlap_count for _, _, overlap_count in collect_sorted_by_id(counts_df)
    ] == [2, 4, 4, 4, 4, 4, 4, 2]
    assert max(count for _, count, _ in counts_df.collect()) < 1000


@pytest.mark.parametrize("layout", LAYOUTS)
def test_duplicate_neighbours_do_not_remove_article_text(layout):
    rng = random.Random(2)
    (markup, article), (neighbour, _) = make_page(rng, layout), make_page(rng, layout)
    assert (
        extract_text(markup, markup, markup.replace("<p>", "<p>new ", 1), neighbour)
        == article
    )


@pytest.mark.parametrize("layout", ["boxes", "marked"])
def test_removes_article_paragraph_only_if_shared_by_all_neighbours(layout):
    rng = random.Random(3)
    (markup, article), *neighbours = (
        make_page(rng, layout, "Much quoted.") for _ in range(5)
    )
    assert extract_text(markup, neighbours[0][0], make_page(rng, layout)[0]) == article
    assert extract_text(
        markup, *[neighbour for neighbour, _ in neighbours]
    ) == article.removesuffix("\n\nMuch quoted.")


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<title>t</title><script>a='</p>b'</script><style>p{}</style><!-- <p>c --><p hidden>d",
            "",
        ),
        (
            "<p> A&amp;B&nbsp;&#233;\n\t<b>bo</b>ld<br>next <p>1 &lt; 2 < 3",
            "A&B é bold next\n\n1 < 2 < 3",
        ),
        (
            "one<br> <br>two</div></p><ul><li>three<li>four</ul>",
            "one\n\ntwo\n\nthree\n\nfour",
        ),
        (
            "<article><header><h1>Title</h1></header><p><a href=x>A link</a><p>Text",
            "Title\n\nA link\n\nText",
        ),
        (
            "<form><nav>Menu</nav><h1>Title</h1><p>A form wraps this page</form>",
            "Title\n\nA form wraps this page",
        ),
        ("<![if x]><p>Text<![bogus[ y ]]>", "Text"),
        ("<div>" * 5000 + "Deep", "Deep"),
    ],
    ids=["unseen", "inline", "blocks", "headline", "wrapper", "marked section", "deep"],
)
def test_parses_html_like_a_browser(markup, expected):
    assert extract_text(markup) == expected


@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(a, b):
        if not a or not b:
            return 0
        return (
            1 + lcs_length(a[1:], b[1:])
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    indices = common_subsequence(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices))
    assert len(indices) == lcs_length(left, right)
    assert all(left[i] in remaining for i in indices)


def test_page_texts_extracts_sample_articles(spark, sample):
    def parse_article(markup):
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = collect_sorted_by_id(queries.read_table(spark, sample("sf0.01"), "pages"))
    assert [
        row.text
        for row in collect_sorted_by_id(queries.page_texts(spark, sample("sf0.01")))
    ] == [parse_article(p.html) for p in pages]
