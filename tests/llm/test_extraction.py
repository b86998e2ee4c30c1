"""Tests for main-text extraction. The hand-written pages are synthetic."""

import html
import re
from random import Random

import numpy as np
import pytest

from tests.llm import held_out_pages
from tests.llm.support import random_text, stored_rows, with_conflicting_columns
from tests.support import sort_rows, rows_of
from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.extraction import (
    NUM_MARKUP_FEATURES,
    build_block_features,
    extract_main_text,
    fit_labeller,
)
from tillhouse.llm.html_blocks import ARTICLE, split_blocks
from tillhouse.llm.lstm import BiLstm
from tillhouse.llm.page_layouts import SyntheticLayout
from tillhouse.llm.queries import main_texts
from tillhouse.sources.readers import literal_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
TITLE, *PARAGRAPHS = STORY = [
    random_text(1, 6),
    *(random_text(n, 20 * n) + "." for n in (2, 3, 4)),
]
BODY = f"<h1>{TITLE}</h1><p>{'</p><p>'.join(PARAGRAPHS)}</p>"
NAV_LINKS = '<ul><li><a href="/a">Home</a></li><li><a href="/b">About us</a></li></ul>'
BOILERPLATE_HTML = f"<p>{random_text(7, 30)}.</p>"
LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1>{NAV_LINKS}</header><div role="dialog">{BOILERPLATE_HTML}</div>
        <main><article>{BODY}<aside>{BOILERPLATE_HTML}</aside><footer>{BOILERPLATE_HTML}</footer></article>
        <section id="comments"><article><div class="content">{BOILERPLATE_HTML}</div></article></section>
        </main><form>{BOILERPLATE_HTML}<button>Send</button></form>""",
    "classes": f"""<div id="cookie-notice">{BOILERPLATE_HTML}</div><div class="topMenu">{NAV_LINKS}</div>
        <div class="page has-sidebar"><div class="post-body">{BODY}<div class="ad">{BOILERPLATE_HTML}</div>
        </div><div class="sidebar">{BOILERPLATE_HTML}</div></div><div class="site_footer">{BOILERPLATE_HTML}</div>""",
    "wrapped in a form": f"<form>{NAV_LINKS}<article>{BODY}</article><p>Imprint</p></form>",
    "misnamed wrapper": f"""<div class="layout sidebar-right"><div class="content">{BODY}</div>
        <div class="sidebar">{BOILERPLATE_HTML}</div></div>""",
    "nameless": f"""<div>{NAV_LINKS}</div><div><div>{BODY}</div><div><h3>More</h3>{NAV_LINKS}</div></div>
        <div>© 2024 Someone</div>""",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{BODY}<tr><td>© Someone | <a href=/>Contact</a></table>",
    "bare": BODY,
    "state in a class": f'<nav>{NAV_LINKS}</nav><article class="post comments-open">{BODY}</article>',
    "state on a wrapper": f"""<div class="site nav-closed"><nav>{NAV_LINKS}</nav>
        <article>{BODY}</article><footer>{BOILERPLATE_HTML}</footer></div>""",
    "anchored sections": f"""<nav>{NAV_LINKS}</nav><article><h1>{TITLE}</h1><p>{PARAGRAPHS[0]}</p>
        <section id="side-effects"><p>{PARAGRAPHS[1]}</p></section>
        <section id="related-work"><p>{PARAGRAPHS[2]}</p></section>
        <div class="related-posts">{BOILERPLATE_HTML}</div><div class="share-x7">{NAV_LINKS}</div></article>""",
}


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return fit_labeller(read_corpus(spark, small_dir, "pages"))


def extract_texts(spark, labeller, html_pages) -> list[str]:
    pages = literal_rows(
        spark, [(n, None, page) for n, page in enumerate(html_pages)], PAGES_SCHEMA
    )
    return [row[2] for row in rows_of(extract_main_text(pages, labeller))]


def test_extracts_exact_article_text_from_held_out_pages(spark, medium_dir, labeller):
    expected = []
    for page_id, url, page in stored_rows(
        medium_dir, "pages", ["page_id", "url", "html"]
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    pages = read_corpus(spark, medium_dir, "pages")
    assert rows_of(extract_main_text(pages, labeller)) == sorted(expected)
    assert rows_of(main_texts(spark, medium_dir)) == sorted(expected)


def test_keeps_section_headings_and_short_table_cells(spark, labeller):
    section = f'<section id="side-effects"><h2>Side effects</h2><p>{PARAGRAPHS[0]}</p></section>'
    table = "<table><tr><td>Dose</td><td>20 mg</td></tr></table>"
    pages = [
        f"<nav>{NAV_LINKS}</nav><article>{BODY}{suffix}</article>"
        for suffix in (section, table)
    ]
    assert extract_texts(spark, labeller, pages) == [
        "\n".join([*STORY, "Side effects", PARAGRAPHS[0]]),
        "\n".join([*STORY, "Dose", "20 mg"]),
    ]


def test_labels_most_blocks_correctly_without_markup_features(medium_dir, labeller):
    pages = [
        split_blocks(page) for (page,) in stored_rows(medium_dir, "pages", ["html"])
    ]
    features = build_block_features(pages)
    features[:, :NUM_MARKUP_FEATURES] = 0
    is_main = labeller.chances(features, np.array(list(map(len, pages)))) > 0.5
    in_article = [block.element.zone == ARTICLE for page in pages for block in page]
    assert (is_main == in_article).mean() > 0.98


def test_extracts_article_from_hand_written_layouts(spark, labeller):
    texts_by_layout = dict(
        zip(LAYOUTS, extract_texts(spark, labeller, LAYOUTS.values()))
    )
    assert texts_by_layout == dict.fromkeys(LAYOUTS, "\n".join(STORY))


def test_precision_and_recall_on_held_out_site_templates(spark, labeller):
    texts = extract_texts(spark, labeller, held_out_pages.PAGES.values())
    extracted_blocks = [block for text in texts for block in text.split("\n")]
    correct_chars = sum(
        len(block) for block in extracted_blocks if block in held_out_pages.ARTICLE
    )
    assert correct_chars > 0.95 * len(texts) * sum(map(len, held_out_pages.ARTICLE))
    assert correct_chars > 0.95 * sum(map(len, extracted_blocks))


def test_precision_and_recall_on_held_out_random_layouts(spark, labeller):
    rng = Random(7)
    filler = random_text(0, 3_000).split()
    articles = []
    for n in range(1, 201):
        paragraphs = (
            random_text(50 * n + k, rng.randint(2, 120)) + "."
            for k in range(1, 2 + n % 9)
        )
        articles.append([random_text(n, 7), *paragraphs])
    texts = extract_texts(
        spark,
        labeller,
        (SyntheticLayout(rng, filler).page(article) for article in articles),
    )
    correct_chars = sum(
        len(b)
        for article, text in zip(articles, texts)
        for b in text.split("\n")
        if b in article
    )
    assert correct_chars > 0.95 * sum(
        len(block) for article in articles for block in article
    )
    assert correct_chars > 0.95 * sum(map(len, texts))


def test_handles_edge_case_pages(spark, labeller):
    long_article = [random_text(n, 5 + n % 40) + "." for n in range(3_000)]
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (2, "u", f"<nav>{NAV_LINKS}</nav><script>alert('<p>x</p>')", ""),
        (3, None, f"<article>{BODY}", "\n".join(STORY)),
        (3, None, f"<article>{BODY}", "\n".join(STORY)),
        (
            4,
            "u",
            f"<article><p><b>{'<p><b>'.join(long_article)}</article>",
            "\n".join(long_article),
        ),
    ]
    pages = with_conflicting_columns(
        literal_rows(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert rows_of(extract_main_text(pages.repartition(8), labeller)) == sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None), (1, "u", "")]], ids=["empty", "blank"]
)
def test_training_succeeds_without_usable_pages(spark, rows):
    pages = literal_rows(spark, rows, PAGES_SCHEMA)
    texts = extract_main_text(pages, fit_labeller(pages))
    assert [row.text for row in texts.collect()] == [""] * len(rows)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p> a\n<b>b</b>c<br>d&nbsp;&amp;lt;&#233;&copy </p>x",
            ["a bc d &lt;é©", "x"],
        ),
        ("<title>t</title><style>p{}</style><script>'</p>'</script><!-- c -->a", ["a"]),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul><hr>1 < 2", ["a", "b", "c", "d", "1 < 2"]),
        (
            "<p>a<span hidden><span>b</span>c</span>d<div style='display: none'>e</div>",
            ["ad"],
        ),
        ("<p>a<noscript><p>b</p></noscript>c</i></div>", ["ac"]),
        ("<p hidden>a<p>b<svg><title>c</title><text>d</text></svg>", ["b"]),
        ("<![odd[ x ]]>a&#" + "9" * 5_000 + ";&#0000000065;", ["a�A"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ('<p>a &amp b<a href="/cut', ["a & b"]),
        ("<p>a<!-- <p>cut", ["a"]),
        ("<p>a" + "<a " * 100_000, ["a"]),
    ],
    ids=range(11),
)
def test_split_blocks_handles_malformed_markup(page, blocks):
    assert [block.text for block in split_blocks(page)] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(3, 2, rng)
    network.weights = {
        name: value.astype(float) for name, value in network.weights.items()
    }
    features = rng.normal(size=(8, 3))
    lengths = np.array([2, 0, 5, 1])
    labels = np.array([1, 0, 0, np.nan, 1, 1, 0, 1])

    def compute_loss() -> float:
        return (
            -np.nansum(np.log(1 - abs(labels - network.chances(features, lengths)))) / 8
        )

    for name, gradient in network.gradients(features, lengths, labels).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-2
        )


def test_bilstm_learns_labels_that_depend_on_both_sequence_ends():
    rng = np.random.default_rng(0)

    def make_batch() -> tuple:
        endpoint_bits = rng.integers(0, 2, (32, 2))
        features = np.zeros((32, 7, 2), np.float32)
        features[:, :, 0], features[:, [0, -1], 1] = 1, 2 * endpoint_bits - 1
        return (
            features.reshape(-1, 2),
            np.full(32, 7),
            np.repeat(endpoint_bits.all(axis=1), 7).astype(float),
        )

    network = BiLstm(2, 8, rng)
    network.fit(iter(make_batch, None), 150)
    features, lengths, labels = make_batch()
    assert (network.chances(features, lengths).round() == labels).all()
