"""Main text extraction (boilerplate removal) for web pages using a sequence labelling model.

A bidirectional LSTM reads each page as a sequence of text blocks, each encoded by its tag path and
hashed words, and labels every block in the context of the whole page (Leonhardt, Anand and
Khosla, "Boilerplate removal using a neural sequence labeling model", 2020). It is trained on a
bounded sample with weak supervision: labels come from the pages' own article markup, and the data
is augmented by embedding those articles in synthetic layouts. Inference is one pass with no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, octet_length

from tillhouse.llm.arrays import sizes_to_offsets, ranges, split_batches_by_bytes
from tillhouse.llm.corpus import sample_by_hash, null_to_empty
from tillhouse.llm.html_blocks import (
    ARTICLE,
    HEADINGS,
    MAIN,
    PATH_BITS,
    ZONES,
    Block,
    split_blocks,
)
from tillhouse.llm.lstm import Batch, BiLstm
from tillhouse.llm.minhash import ngram_hashes
from tillhouse.llm.page_layouts import BOILERPLATE_NOTICES, SyntheticLayout

Page = Sequence[Block]

WORD_BUCKETS = 32
NUM_STRUCTURAL_FEATURES = 24
# The path, zone and hint features, which encode the names that a page uses in its markup.
NUM_MARKUP_FEATURES = PATH_BITS + 2 * len(ZONES)
MARKUP_DROPOUT_RATE = 0.2
HIDDEN_SIZE = 32
BATCH_PAGES = 24
BATCH_BYTES = 1 << 20
LEAF_TAG_CODES = dict.fromkeys(HEADINGS, 1) | {
    "h1": 2,
    "p": 3,
    "div": 4,
    "li": 5,
    "td": 6,
    "th": 6,
}


def fit_labeller(
    pages: DataFrame, max_pages: int = 300, max_page_bytes: int = 300_000
) -> BiLstm:
    """Train on a sample of up to ``max_pages`` pages, skipping any over ``max_page_bytes``."""
    eligible = pages.where(octet_length("html") <= max_page_bytes).select(
        "page_id", "url", "html"
    )
    sample = sample_by_hash(eligible, max_pages, "page_id", "url")
    return train_labeller(sorted(sample.toArrow()["html"].to_pylist()))


def train_labeller(
    htmls: Sequence[str],
    layouts: int = 2_500,
    max_excerpt_blocks: int = 24,
    steps: int = 800,
    seed: int = 0,
) -> BiLstm:
    """Train on real pages plus ``layouts`` synthetic pages built from excerpts of their articles.

    An excerpt has up to ``max_excerpt_blocks`` blocks and can start anywhere in its article. If no
    page has a paragraph (for example, on empty input), the synthetic pages use stock phrases.
    """
    real_pages = [split_blocks(html) for html in htmls]
    examples = [(page, _labels_from_markup(page)) for page in real_pages]
    examples += islice(
        _generate_synthetic_examples(examples.copy(), max_excerpt_blocks, Random(seed)),
        layouts,
    )

    chunks = (
        examples[i : i + BATCH_PAGES] for i in range(0, len(examples), BATCH_PAGES)
    )
    features = np.vstack(
        [build_block_features([page for page, _ in chunk]) for chunk in chunks]
    )
    labels = np.array([label for _, page_labels in examples for label in page_labels])
    lengths = np.array([len(page) for page, _ in examples])
    starts = sizes_to_offsets(lengths)
    rng = np.random.default_rng(seed)

    def generate_batches() -> Iterator[Batch]:
        while True:
            page_indices = rng.choice(len(lengths), BATCH_PAGES)
            row_indices = ranges(starts[page_indices], lengths[page_indices])
            batch_features = features[row_indices]
            # Apply feature dropout, since markup names and vocabulary vary across sites. Mask some
            # hashed features on every page, and all markup features on some pages.
            keep_mask = (
                rng.random((BATCH_PAGES, NUM_MARKUP_FEATURES + WORD_BUCKETS)) < 0.8
            )
            keep_mask[:, PATH_BITS:NUM_MARKUP_FEATURES] = True
            keep_mask[
                rng.random(BATCH_PAGES) < MARKUP_DROPOUT_RATE, :NUM_MARKUP_FEATURES
            ] = False
            batch_features[:, : keep_mask.shape[1]] *= np.repeat(
                keep_mask, lengths[page_indices], axis=0
            )
            yield batch_features, lengths[page_indices], labels[row_indices]

    labeller = BiLstm(features.shape[1], HIDDEN_SIZE, rng)
    labeller.fit(generate_batches(), steps)
    return labeller


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` (one main content block per line) and ``n_chars``.

    Pages are parsed in full, even if long or malformed. A null or empty page, or one with no main
    content, produces an empty string. Ids and URLs pass through unchanged, including nulls and
    duplicates. Other columns are dropped. Empty input produces empty output.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            parsed_pages = [split_blocks(html) for html in batch["text"].to_pylist()]
            lengths = np.array([len(page) for page in parsed_pages])
            is_main = iter(
                labeller.chances(build_block_features(parsed_pages), lengths) > 0.5
            )
            texts = [
                "\n".join(block.text for block in page if next(is_main))
                for page in parsed_pages
            ]
            yield batch.set_column(
                2, batch.field(2), pa.array(texts, batch["text"].type)
            )

    rows = pages.select("page_id", "url", null_to_empty("html").alias("text"))
    texts = rows.mapInArrow(extract_partition, rows.schema)
    return texts.withColumn("n_chars", length("text").cast("long"))


def build_block_features(pages: Sequence[Page]) -> np.ndarray:
    """Build one row per block: hashed tag path, zone, hint, hashed words, leaf tag, structure."""
    blocks = [block for page in pages for block in page]
    paths = np.array([block.element.path for block in blocks], "<u8")
    texts = pc.utf8_lower(pa.array([block.text for block in blocks], pa.string()))
    hashes, word_counts = ngram_hashes(texts, 1)
    flat_indices = np.repeat(np.arange(len(blocks)) * WORD_BUCKETS, word_counts)
    flat_indices += (hashes % WORD_BUCKETS).astype(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    feature_groups = [
        0.25 * np.unpackbits(paths.view(np.uint8)).reshape(-1, PATH_BITS),
        2 * np.eye(len(ZONES))[[block.element.zone for block in blocks]],
        np.eye(len(ZONES))[[block.element.hint.zone for block in blocks]],
        bucket_counts / word_counts[:, None],
        np.eye(7)[[LEAF_TAG_CODES.get(block.element.tag, 0) for block in blocks]],
        np.array([row for page in pages for row in _structural_features(page)]).reshape(
            -1, NUM_STRUCTURAL_FEATURES
        ),
    ]
    return np.hstack(feature_groups, dtype=np.float32)


def _structural_features(page: Page) -> Iterator[tuple[float, ...]]:
    """Yield features for each block's length, link density and position in the DOM tree."""
    text_sizes = Counter()
    hint_sizes = Counter()
    parents_by_path = defaultdict(set)
    for block in page:
        _, parent, grandparent = block.element.lineage
        parents_by_path[grandparent, block.element.path].add(parent)
        size = len(block.text) * (1 - block.link_share) + 1
        hint_sizes[block.element.hint.root] += size * bool(block.element.hint.root)
        for ancestor in {0, parent, grandparent}:
            text_sizes[ancestor] += size
    sibling_counts = Counter(block.element.lineage[1] for block in page)
    h1_parents = {
        block.element.lineage[1] for block in page if block.element.tag == "h1"
    }
    seen_parents, prev_level = set(), 0
    for block in page:
        _, parent, grandparent = block.element.lineage
        num_closed, num_opened = (
            n - block.common_level for n in (prev_level, block.element.block_level)
        )
        yield (
            1.0,
            math.log(len(block.text)) / 2 - 2,
            block.link_share,
            block.in_title,
            block.text[-1] in ".!?",
            "©" in block.text,
            *(
                levels > threshold
                for levels in (num_closed, num_opened)
                for threshold in (0, 1, 2)
            ),
            *(
                ancestor in ids
                for ancestor in (parent, grandparent)
                for ids in (seen_parents, h1_parents)
            ),
            1 / sibling_counts[parent],
            1 / len(parents_by_path[grandparent, block.element.path]),
            text_sizes[parent] / text_sizes[0],
            text_sizes[grandparent] / text_sizes[0],
            hint_sizes[block.element.hint.root] / text_sizes[0],
            math.log1p(hint_sizes[block.element.hint.root]) / 6,
            2.0 * block.element.hint.is_anchor,
            any(map(str.isdigit, block.text[-2:])),
        )
        seen_parents.add(parent)
        prev_level = block.element.block_level


def _labels_from_markup(page: Page) -> list[float]:
    """Derive weak labels from markup: 1 for article blocks, 0 for the rest, NaN if ambiguous."""
    content_zones = {block.element.zone for block in page} & {MAIN, ARTICLE}

    def label_block(block: Block) -> float:
        zone = block.element.zone
        if zone in content_zones:
            return (
                1.0
                if zone == max(content_zones) and block.link_share < 0.5
                else math.nan
            )
        return 0.0 if content_zones or zone > ARTICLE else math.nan

    return [label_block(block) for block in page]


def _generate_synthetic_examples(
    examples: Sequence[tuple[Page, list[float]]], max_blocks: int, rng: Random
) -> Iterator[tuple[Page, list[float]]]:
    """Endlessly embed labelled articles in synthetic layouts, falling back to any paragraphs."""
    labelled_articles = (
        [b.text for b, label in zip(*example) if label == 1] for example in examples
    )
    paragraphs = (
        [b.text for b in page if b.element.tag in ("h1", "p")] for page, _ in examples
    )
    articles = (
        list(filter(None, labelled_articles))
        or list(filter(None, paragraphs))
        or [list(BOILERPLATE_NOTICES)]
    )
    block_texts = [text for article in articles for text in article]
    for headline, *body in cycle(articles):
        size = rng.randrange(1, max_blocks)
        start = rng.randrange(max(len(body) - size, 0) + 1)
        excerpt = [headline] * (rng.random() < 0.7) + body[start : start + size] or [
            headline
        ]
        layout = SyntheticLayout(rng, " ".join(rng.choices(block_texts, k=20)).split())
        article = layout.with_short_blocks(excerpt)
        page = split_blocks(layout.page(article))
        yield page, [float(block.text in article) for block in page]
