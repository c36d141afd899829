"""Tests for min-cut labeling against brute force, and for text extraction from synthetic pages."""

import random
from itertools import product

import pytest
from hypothesis import given, strategies

from keeperbook.llm.main_text import (
    WEIGHTS,
    content_blocks,
    extract_main_text,
    fit_weights,
)
from keeperbook.llm.min_cut import find_optimal_labels
from tests.llm.support import generate_text
from tests.support import make_df, rows_of

MENU = "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a></li>' for n in range(6))

# Article page templates, with and without semantic tags and descriptive class names.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav><ul>{menu}</ul></nav></header><main><article>{article}
        </article><section id="comments"><article><p>{long}</p></article></section></main>
        <aside><p>{long}</p></aside><footer><p>{short}</p></footer>""",
    "named": """<div class="topBar">{menu}</div><div class="cookie-notice">{short}</div>
        <div class="post-content">{article}</div><div id="sidebar"><p>{long}</p></div>
        <div class="comments"><p>{long}</p><p>{long}</p></div><div class="footer">{short}</div>""",
    "anonymous": """<div class="c1"><ul>{menu}</ul></div><div class="c2">{short}</div>
        <div class="c3"><div class="c4">{article}</div><div class="c5"><h3>More</h3><ul>{menu}</ul>
        <p>{short}</p></div></div><div class="c6"><div><b>Kim</b><p>{long}</p></div>
        <div><b>Sam</b><p>{short}</p></div></div><div class="c7">&copy; {short}</div>""",
    "table": """<table><tr><td colspan=2>{menu}<tr><td><ul>{menu}</ul>{short}<td>{article}
        <tr><td>{short}</table>""",
    "wrapped": """<form id="page"><div class="layout with-sidebar"><div>{article}</div>
        <div class="sidebar">{short}</div></div><nav>{menu}</nav></form>""",
    "interrupted": """<article>{article}<div class="ad">{short}</div><aside>{long}</aside>
        <form><label>{short}</label><button>Send</button></form><p hidden>{short}</p>
        <footer>{short}</footer></article>""",
    "inset": """<div class="k1">{menu}</div><div class="k2">{article}<div class="k3">{short}</div>
        </div><div class="k4"><p>{long}</p><p>{long}</p><p>{long}</p></div>""",
    "flat": """<div id="a">{menu}</div><div id="b">{short}</div>{article}
        <div id="c">{short}</div>""",
    "teasers": """<div class="x">{article}</div><div class="y"><article><p>{long}</p></article>
        <article><p>{long}</p></article></div>""",
    "tagged": """<article class="post tag-social">{article}</article>
        <ol class="comment-list"><li>{long}<li>{long}<li>{long}<li>{long}</ol>""",
}


def extract_content_text(page, **settings):
    return " ".join(
        text for text, is_content in content_blocks(page, **settings) if is_content
    )


def test_min_cut_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        gains = [rng.randint(-9, 9) for _ in range(rng.randint(2, 8))]
        edges = [
            (*rng.sample(range(len(gains)), 2), rng.randint(0, 6)) for _ in range(9)
        ]

        def score_labels(labels):
            cut_cost = sum(weight for a, b, weight in edges if labels[a] != labels[b])
            return sum(
                gain for gain, label in zip(gains, labels) if label
            ) - cut_cost, -sum(labels)

        labelings = product([False, True], repeat=len(gains))
        assert tuple(find_optimal_labels(gains, edges)) == max(
            labelings, key=score_labels
        )


def make_page_and_expected_text(layout, seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, 3, 25, 60, 120]) for _ in range(rng.randint(1, 8))]
    blocks = [generate_text(rng.random(), count) + "." for count in (6, 40, *lengths)]
    tags = ["h1", "p", *rng.choices(["p", "p", "h2", "blockquote"], k=len(lengths))]
    article = "\n".join(f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, blocks))
    boilerplate = {
        "menu": MENU,
        "short": generate_text(-seed - 1, 12) + ".",
        "long": generate_text(seed, 70) + ".",
    }
    body = LAYOUTS[layout].format(article=article, **boilerplate)
    return f"<html><body>{body}</body></html>", " ".join(blocks)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text_from_each_layout(layout):
    for seed in range(40):
        page, expected = make_page_and_expected_text(layout, seed)
        assert extract_content_text(page) == expected, seed


def test_fitted_weights_generalize_to_unseen_layouts(spark):
    train_layouts = list(LAYOUTS)[:7]
    held_out_layouts = list(LAYOUTS)[7:]
    rows = [
        make_page_and_expected_text(layout, seed)
        for layout in train_layouts
        for seed in range(5)
    ]
    train_df = make_df(spark, [*rows, (None, None)], "html string, text string")
    weights = fit_weights(train_df)
    held_out = [
        make_page_and_expected_text(layout, seed)
        for layout in held_out_layouts
        for seed in range(9, 29)
    ]
    assert (
        sum(
            extract_content_text(page, weights=weights) == expected
            for page, expected in held_out
        )
        >= 57
    )
    assert weights != fit_weights(train_df.limit(0)) == WEIGHTS


@pytest.mark.parametrize(
    "body",
    [
        "<article><header><h1>{0}</h1><p>By Kim</p></header><p>{1}<p>{2}</article>",
        "<div><h2>{0}</h2><div class=a><p>{1}<p>{2}</div><div class=b><p>{3}</div></div>",
        "<div><h1>{0}</h1><div class=a><p>{1}</div><div class=b>Buy it.</div><div class=a><p>{2}",
        "<main><h1>{0}</h1><section><p>{1}</section><section><p>{2}</section></main><p>{3}",
        "<div id=a>Welcome.</div><div id=b><b>{0}</b><br>{1}<br><br>{2}</div><div id=c>Bye.</div>",
        "<div class=a><div>{0}</div><div>{1}</div><div>{2}</div></div><div class=b><p>{3}</div>",
        "<div><h1>{0}</h1><div><p>{1}</div><div><p>{2}</div></div><div><p>{3}</div>",
        "<div><h1>{0}</h1><p>{1}<p>{2}<div><h3>Two</h3><div>Kim<p>{3}</div><div>Sam<p>Yes.</div>",
        "<article><h1 class=header>{0}</h1><p>{1}<span hidden>no</span><h2 id=related>{2}</h2>",
    ],
)
def test_merges_article_split_across_elements(body):
    parts = [
        generate_text(1, 6),
        generate_text(2, 50),
        generate_text(3, 30),
        generate_text(4, 120),
    ]
    page = f"<title>{parts[0]} | Site</title><body><ul>{MENU}</ul>{body.format(*parts)}"
    assert extract_content_text(page) == " ".join(parts[:3])


def make_article_page(middle="", end="", wrapper="article"):
    """Return (HTML, article parts), with extra markup inserted between or after the paragraphs."""
    parts = [generate_text(1, 6), generate_text(2, 50), generate_text(3, 70)]
    boilerplate = {
        "short": generate_text(4, 20) + ".",
        "long": generate_text(5, 90) + ".",
        "menu": f"<ul>{MENU}</ul>",
    }
    middle = middle.format(**boilerplate)
    end = end.format(**boilerplate)
    body = f"<h1>{parts[0]}</h1><p>{parts[1]}</p>{middle}<p>{parts[2]}</p>{end}"
    return f"<body><ul>{MENU}</ul><{wrapper}>{body}</{wrapper}>", parts


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize(
    "middle",
    [
        "<span class=ad><span>Now:</span> {short}</span>",
        "<ins class=adsbygoogle>{short}</ins>",
        "<div aria-label=Advertisement><p>{short}</div>",
        "<div data-ad-slot=12><p>{short}</div>",
        "<div class=topadbox><p>{short}</div>",
        "<div class=x7><p>Advertisement<p>{short}</div>",
        "<p>- Anzeige -</p>",
        "<div aria-hidden=true><p>{short}</div>",
        "<p style='VISIBILITY: hidden'>{short}</p>",
        "<div><p>We use cookies to improve this site.<button>OK</button></div>",
    ],
)
def test_removes_inline_ads_and_notices(middle, wrapper):
    page, parts = make_article_page(middle=middle, wrapper=wrapper)
    assert extract_content_text(page) == " ".join(parts)


@pytest.mark.parametrize(
    "end",
    [
        "<section><h3>Comments</h3><div><b>Kim</b><p>{long}</div></section>",
        "<div><div><h2>Commentaires (9)</h2></div>" + "<p>{long}" * 9 + "</div>",
        "<h3>2 Responses</h3><p>{long}<p>{short}<h3>Leave a reply</h3><p>{short}",
        "<section><article><p>{long}</article><article><p>{long}</article></section>",
        "<ol class=commentlist><li><p>{long}</ol>",
        "<h3>Related articles</h3>{menu}",
    ],
)
def test_removes_trailing_comments_and_related_links(end):
    page, parts = make_article_page(end=end)
    assert extract_content_text(page) == " ".join(parts)


@pytest.mark.parametrize(
    "middle, text",
    [
        (
            "<h2>Comments</h2><p>Start with #.<h2>Loops</h2>",
            "Comments Start with #. Loops",
        ),
        (
            "<section id=side-effects><h2>Side effects</h2><p>Few.</section>",
            "Side effects Few.",
        ),
        (
            "<p>We use cookies as the base of this cake.",
            "We use cookies as the base of this cake.",
        ),
        ("<p>Advertisement pays for most sites.", "Advertisement pays for most sites."),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        ("<p>A <x-term>new</x-term>er <label>tag</label>.", "A newer tag."),
    ],
)
def test_keeps_content_that_resembles_boilerplate(middle, text):
    page, (*before, after) = make_article_page(middle=middle)
    assert extract_content_text(page) == " ".join([*before, text, after])


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = """<!DOCTYPE html><head><title>No</title><style>p{}</style><script>x="</p>";</script>
        <body><!-- <p>no</p> --><ARTICLE><h1>A &amp;amp; B&#33;</h1>
        <p title="a > b">un<b>break</b>able
        &lt;p&gt; 1 < 2<br>next&#x1F600;<svg><text>no</text></svg> line
        <p><i>open<ul><li>one<li>two</ul>
        <p>See <a href=x>this link</a> for more &copy &unknown;"""
    assert extract_content_text(page) == (
        "A &amp; B! unbreakable <p> 1 < 2 next😀 line open one two "
        "See this link for more © &unknown;"
    )


def test_smoothing_labels_ambiguous_block_from_neighbors():
    page = f'<div><p>{generate_text(1, 50)}</p><p><a href="x">the source</a></p><p>{generate_text(2, 50)}</p></div>'
    assert "the source" in extract_content_text(
        page
    ) and "the source" not in extract_content_text(page, smoothness=0)


def test_returns_empty_text_for_pages_without_article():
    for page in (
        "",
        f"<nav>{MENU}</nav><footer>{generate_text(1, 80)}</footer>",
        f"<ul>{MENU}</ul>",
    ):
        assert extract_content_text(page) == ""


@given(
    strategies.lists(
        strategies.sampled_from([*"<>/='\"&#; a1", "p", "div", "script", "!--"])
    )
)
def test_parses_malformed_html_without_error(fragments):
    assert "  " not in extract_content_text("".join(fragments))


def test_fully_parses_large_deeply_nested_and_unclosed_html(spark):
    pages = [
        "<article>" + "<p>word after word.</p>" * 20_000,
        "<div>" * 20_000 + "deep down &#" + "9" * 5_000,
        "<p>said</p>" + "<a x='" * 20_000,
    ]
    rows = [(page_id, None, page) for page_id, page in enumerate(pages)]
    extracted_df = extract_main_text(
        make_df(spark, rows, "page_id long, url string, html string")
    )
    assert rows_of(extracted_df, "page_id", "n_chars") == [
        (0, 17 * 20_000 - 1),
        (1, 11),
        (2, 4),
    ]
