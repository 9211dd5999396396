"""Tests for main text extraction from HTML. The pages are synthetic."""

import html
import random
import re
from itertools import combinations

import pytest

from logweir.llm import corpus, queries
from logweir.llm.html_extraction import (
    TokenWeights,
    max_subarray,
    extract_main_text,
    learn_weights,
    main_text,
)
from tests.llm.support import (
    run_corpus_sql,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.rows import values

PAGES_SCHEMA = "page_id bigint, html string"
LINKS_HTML = "".join(f'<li><a href="/{n}">link {n}</a>' for n in range(8))
ARTICLE_TEXT = generate_text(40, seed=1)


def extract_with_default_weights(page: str) -> str:
    return main_text(page, TokenWeights().scores())


def test_max_subarray_finds_maximum_sum():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.randint(-4, 3) for _ in range(rng.randrange(12))]
        sums = [
            sum(scores[start:end])
            for start, end in combinations(range(len(scores) + 1), 2)
        ]
        assert sum(scores[slice(*max_subarray(scores))]) == max([0, *sums])
    assert max_subarray([2, -5, 2]) == (0, 1)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><p>a&amp;lt; &#233;&#x1F6A2;&copy 1 < 2</article>",
            "a&lt; é🚢© 1 < 2",
        ),
        (
            "<ARTICLE><p>un<B>believ</b>able\n\t<p>next<br>line",
            "unbelievable next line",
        ),
        (
            '<main><p title="a > b">x<script>var p="</p>y"</script><!-- <p>z --></main>',
            "x",
        ),
        (
            "<title>t</title><style>p{}</style><main>kept<!-- never closed <p>lost",
            "kept",
        ),
        ("<main>cut <a href='/", "cut"),
        (f"<main>&#{'9' * 5000};</main>", "�"),
        (f"<nav><ul>{LINKS_HTML}</ul></nav><footer>{ARTICLE_TEXT}</footer>", ""),
        (
            f"""<body class="sidebar"><header><h1>Site</h1></header>
            <div class="cookieBanner">{ARTICLE_TEXT}</div><div class="page has-sidebar">
            <article class="tag-comments"><header><h1>Title</h1></header><p>One.
            <div class="ad-slot"><div>Buy</div> now</div><h2 id="social-life">Two</h2>
            <ul><li>a<li>b</ul><form><label>Mail</label></form><p hidden>unseen</p>
            <table><tr><td>c<td>d</table><footer>Share</footer></article>
            <section id="comments"><article><p>{ARTICLE_TEXT}</p></article></section></div>""",
            "Title One. Two a b c d",
        ),
        (
            f"<div><h1>Title</h1><p>{ARTICLE_TEXT}</p></div><div><article><p>A teaser</p></article></div>",
            f"Title {ARTICLE_TEXT}",
        ),
        (
            f"<div><ul>{LINKS_HTML}</ul></div><div><h1>Title</h1><p>{ARTICLE_TEXT}<p>End.</div>"
            f"<div><div><ul>{LINKS_HTML}</ul>Imprint</div></div>",
            f"Title {ARTICLE_TEXT} End.",
        ),
        (
            f"<form><nav>{LINKS_HTML}</nav><div><h1>Title</h1><p>{ARTICLE_TEXT}</div></form>",
            f"Title {ARTICLE_TEXT}",
        ),
        (
            f"<article><p>{ARTICLE_TEXT}</article><article><h1>Title</h1><p>Short.",
            "Title Short.",
        ),
        ('<main><pre><span class="comment"># kept</span></pre></main>', "# kept"),
    ],
)
def test_extracts_expected_main_text(page, text):
    assert extract_with_default_weights(page) == text


def test_learned_weights_generalize_to_unlabelled_pages(spark):
    def make_page(seed: int, opening_tag: str, closing_tag: str) -> str:
        return f"""<h4>Weather</h4><h4>Sport</h4>{opening_tag}<p>{generate_text(30, seed)}</p><p>Fin.</p>
            {closing_tag}<hr><blockquote>Daily saying</blockquote>"""

    train_df = table(
        spark,
        PAGES_SCHEMA,
        [(n, make_page(n, "<article>", "</article>")) for n in range(200)],
    )
    held_out_df = table(
        spark, PAGES_SCHEMA, [(n, make_page(n, "", "")) for n in range(200, 210)]
    )
    expected = sorted(f"{generate_text(30, n)} Fin." for n in range(200, 210))
    assert (
        values(extract_main_text(held_out_df, learn_weights(train_df)), "text")
        == expected
    )
    assert values(extract_main_text(held_out_df, TokenWeights()), "text") != expected


def make_non_semantic_page(seed: int) -> tuple[str, str]:
    """Return the HTML and expected article text for a page without semantic markup.

    The notice, sidebar and comments also contain prose.
    """
    rng = random.Random(seed)

    def make_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.randint(min_words, max_words), rng.randrange(10**6))

    def wrap_in_tag(tag: str, *fragments: str) -> str:
        return "".join(f"<{tag}>{fragment}</{tag}>" for fragment in fragments)

    blocks = [
        make_text(3, 9),
        make_text(30, 90),
        *(make_text(1, 90) for _ in range(rng.randrange(8))),
    ]
    container_tag = rng.choice(["div", "td"])
    paragraph_tag = rng.choice(["p", "p", "div"])
    title = wrap_in_tag(rng.choice(["h1", "h2"]), blocks[0])
    body = wrap_in_tag(paragraph_tag, *blocks[1:])
    article = rng.choice([title + body, wrap_in_tag("div", title, body)])
    comments = (
        f"<a>{make_text(1, 2)}</a><p>{make_text(5, 70)}</p>"
        for _ in range(rng.randrange(6))
    )
    sidebar = (
        f"<h3>{make_text(1, 2)}</h3><p>{make_text(5, 40)}</p><ul>{LINKS_HTML}</ul>"
    )
    boilerplate = [make_text(10, 40), sidebar, wrap_in_tag("div", *comments)]
    rng.shuffle(boilerplate)
    sections = [
        f"<ul>{LINKS_HTML}</ul>",
        boilerplate[0],
        article,
        *boilerplate[1:],
        make_text(3, 20),
    ]
    return f"<body>{wrap_in_tag(container_tag, *sections)}</body>", " ".join(blocks)


def test_extracts_articles_without_semantic_markup(spark, sample_dir):
    pages = [make_non_semantic_page(seed) for seed in range(300)]
    for weights in (
        TokenWeights(),
        learn_weights(corpus.PAGES.load(spark, sample_dir)),
    ):
        scores = weights.scores()
        assert sum(
            main_text(page, scores) == text for page, text in pages
        ) >= 0.95 * len(pages)


def test_handles_edge_cases_and_empty_input(spark):
    long_html = f"<article>{'<p>word</p>' * 50_000}"
    nested_html = f"{'<div>' * 20_000}deep{'</i>' * 20_000}"
    rows = [
        (1, None),
        (2, ""),
        (3, "bare"),
        (3, "bare"),
        (None, nested_html),
        (5, long_html),
    ]
    pages_df = with_conflicting_columns(table(spark, PAGES_SCHEMA, rows)).selectExpr(
        "*", "0 AS text"
    )
    texts = values(extract_main_text(pages_df, learn_weights(pages_df)), "text")
    assert texts == ["", "", "bare", "bare", "deep", " ".join(["word"] * 50_000)]
    assert extract_main_text(
        pages_df.limit(0), learn_weights(pages_df.limit(0))
    ).isEmpty()


def test_main_texts_query_extracts_article_from_each_sample_page(spark, sample_dir):
    expected = []
    for page in run_corpus_sql(sample_dir, "FROM pages ORDER BY page_id"):
        article = "".join(re.findall("(?s)<article>(.*)</article>", page["html"] or ""))
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], text, len(text)))
    assert (
        values(queries.main_texts(spark, sample_dir), "page_id", "text", "n_chars")
        == expected
    )
