"""Tests for main text extraction. All pages, hosts and reader comments are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import LONG_TEXT, column, generate_text, with_conflicting_columns
from tests.support.rows import row_multiset
from tillhouse.llm.html_blocks import FURNITURE, parse_blocks
from tillhouse.llm.main_text import TemplateConfig, extract_main_text
from tillhouse.llm.suffix_array import find_shared_runs, build_suffix_array
from tillhouse.sources.values import create_local_dataframe

MENU = generate_text(901, 8)
NOTICE = generate_text(902, 14)
QUOTE = generate_text(903, 30)


def run_extraction(spark, rows, config=TemplateConfig()):
    pages = create_local_dataframe(spark, rows, "page_id long, url string, html string")
    return extract_main_text(with_conflicting_columns(pages), config)


def extract_site_texts(spark, sites, config=TemplateConfig()):
    pages = [
        (f"https://{host}/", html) for host, bodies in sites.items() for html in bodies
    ]
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return column(run_extraction(spark, rows, config), "text", "page_id")


@pytest.mark.parametrize("size", [0, 1, 3, 200])
def test_suffix_array_and_shared_runs_match_brute_force(size):
    rng = random.Random(size)
    tokens = rng.choices(range(3), k=size)
    pages = sorted(rng.choices(range(9), k=size))
    suffix_array, _ = build_suffix_array(np.array(tokens, int), size)
    assert suffix_array.tolist() == sorted(range(size), key=lambda i: tokens[i:])

    pages_by_run = defaultdict(set)
    for i in range(size - 3):
        if pages[i] == pages[i + 3]:
            pages_by_run[tuple(tokens[i : i + 4])].add(pages[i])
    starts, counts = find_shared_runs(np.array(tokens, int), np.array(pages, int), 4)
    actual = {tuple(tokens[i : i + 4]): count for i, count in zip(starts, counts)}
    assert actual == {
        run: len(page_ids)
        for run, page_ids in pages_by_run.items()
        if len(page_ids) > 1
    }


@pytest.mark.parametrize(
    ("html", "shown"),
    [
        (
            "<title>T</title><script>'</p>'</script><!-- c --><p>a<b>b</b>\n c<br>d",
            ["ab c", "d"],
        ),
        ("<p>1 &lt; 2 &amp;amp; &#233;&eacute; < 3", ["1 < 2 &amp; éé < 3"]),
        (
            "<p class=notice>x<p>a<ul><li class=ad>x<li>b</ul></i></div>c",
            ["a", "b", "c"],
        ),
        (
            "<p>a <span class='ad-box'>x</span> b<p hidden>x</p><![if x]><![ ?>",
            ["a", "b"],
        ),
        (
            "<body id=nav><form>x<main>a</main></form><div class=page-with-sidebar>b",
            ["a", "b"],
        ),
        ("<header>x</header><article><header><h1>a</h1></header><footer>x", ["a"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["markup", "references", "unclosed", "hidden", "wrapped", "headers", "deep"],
)
def test_parse_blocks_extracts_visible_content(html, shown):
    assert [
        block.text for block in parse_blocks(html) if block.role != FURNITURE
    ] == shown


@pytest.mark.parametrize("part_bytes", [1 << 20, 9000])
def test_learns_template_per_host_without_semantic_markup(spark, part_bytes):
    articles = [generate_text(seed) for seed in range(40)]
    site = [
        f"<p>{MENU}<p>{article}<p>{NOTICE} {n}" for n, article in enumerate(articles)
    ]
    actual = extract_site_texts(
        spark,
        {"a.test": site, "b.test": site[:1]},
        TemplateConfig(part_bytes=part_bytes),
    )
    assert actual == [*articles, f"{MENU} {articles[0]} {NOTICE} 0"]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_quotes_and_duplicate_articles_but_removes_sitewide_boilerplate(
    spark, tag
):
    articles = [
        [generate_text(n), QUOTE] if n < 3 else [generate_text(n)]
        for n in (0, 1, 2, 3, 4, 5, 5, 5)
    ]
    site = [
        f"<div>{MENU}</div><{tag}><p>{'<p>'.join(paragraphs)}<p>{NOTICE}</{tag}>"
        f"<div id=comments><article>{generate_text(100 + n)}</article></div><p><a href=/>{generate_text(n, 3)}</a>"
        for n, paragraphs in enumerate(articles)
    ]
    assert extract_site_texts(spark, {"a.test": site}) == [
        " ".join(paragraphs) for paragraphs in articles
    ]


def test_oversized_page_does_not_change_host_template(spark):
    articles = [*map(generate_text, range(8)), generate_text(8, 8000)]
    site = [f"<article><p>{article}<p>{NOTICE}</article>" for article in articles]
    assert (
        extract_site_texts(spark, {"a.test": site}, TemplateConfig(part_bytes=9000))
        == articles
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 40_000, 700])
def test_frequency_thresholds_are_exact_regardless_of_host_partitioning(
    spark, part_bytes
):
    # Across 200 distinct pages, each passage is exactly at the removal threshold or one page below.
    article_counts = {NOTICE: 160, QUOTE: 159}
    unmarked_counts = {generate_text(700 + n, 9): 20 - n % 2 for n in range(40)}
    article_pages = [
        [
            generate_text(n),
            *(text for text, count in article_counts.items() if n < count),
        ]
        for n in range(200)
    ]
    unmarked_pages = [[generate_text(n)] for n in range(200)]
    for text, count in unmarked_counts.items():
        for page in random.Random(text).sample(unmarked_pages, count):
            page.append(text)
    article_pages, unmarked_pages = (
        article_pages + article_pages[:30],
        unmarked_pages + unmarked_pages[:30],
    )
    sites = {
        "a.test": [f"<article><p>{'<p>'.join(page)}" for page in article_pages],
        "b.test": [f"<p>{'<p>'.join(page)}" for page in unmarked_pages],
    }
    boilerplate = {
        NOTICE,
        *(text for text, count in unmarked_counts.items() if count == 20),
    }
    expected = [
        " ".join(text for text in page if text not in boilerplate)
        for page in article_pages + unmarked_pages
    ]
    assert (
        extract_site_texts(spark, sites, TemplateConfig(part_bytes=part_bytes))
        == expected
    )


def test_removes_unique_fragments_around_unmarked_article_and_keeps_headline(spark):
    body = "".join(
        f"<div>{paragraph}</div>"
        for paragraph in (generate_text(1), generate_text(2), "End.")
    )
    page = f"<div>Buy now.</div><h1>Title</h1><div>{body}</div><div><p>First!<p>Me too.</div>"
    assert extract_site_texts(spark, {"a.test": [page]}) == [
        f"Title {generate_text(1)} {generate_text(2)} End."
    ]


def test_keeps_short_sections_of_unmarked_article(spark):
    sections = [
        [generate_text(n, 2), generate_text(10 + n, size)]
        for n, size in enumerate((20, 550, 165, 90))
    ]
    layouts = [
        "<section><h2>{}</h2><p>{}</section>",
        "<div><p>{}<p>{}</div>",
        "<div><div><p>{}<p>{}</div></div>",
        "<section><h2>{}</h2><div>{}</div></section>",
    ]
    bodies = [
        "".join(layout.format(*section) for section in sections) for layout in layouts
    ]
    comments = f"<div><p>{generate_text(20, 12)}<p>{generate_text(21, 12)}</div>"
    pages = bodies + [f"<div>{body}</div>{comments}" for body in bodies]
    pages += [
        f"<div>{generate_text(22, 12)}</div>{body}<div>{generate_text(23, 12)}</div>"
        for body in bodies
    ]
    actual = extract_site_texts(
        spark, {f"{n}.test": [page] for n, page in enumerate(pages)}
    )
    assert actual == [" ".join(map(" ".join, sections))] * len(pages)


def test_returns_one_row_per_edge_case_page(spark):
    rows = [(None, None, None), (1, "x://a", ""), (2, "x://b", "<nav>only</nav>")]
    rows += [(3, None, generate_text(1))] * 2 + [(4, "x://c", f"<p>{LONG_TEXT}")]
    texts = ["", "", "", generate_text(1), generate_text(1), LONG_TEXT]
    assert row_multiset(run_extraction(spark, rows)) == Counter(
        (*r[:2], text) for r, text in zip(rows, texts)
    )
    assert run_extraction(spark, []).isEmpty()
