"""Check that every operator processes a text over 8 MB, larger than any batch, without truncation."""

import numpy as np
import pytest

from tests.llm.support import random_text, write_documents
from tests.support import rows_of
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.extraction import extract_main_text, train_labeller
from tillhouse.llm.lexical_search import search
from tillhouse.llm.text_statistics import compute_text_statistics
from tillhouse.llm.toxicity import ToxicityModel, score_toxicity
from tillhouse.sources.readers import literal_rows

# The insult and the password are synthetic test data.
TEXT_SUFFIX = f"{random_text(1, 60)}. You fool. password=correct-horse"
NUM_WORDS = 450_000


@pytest.fixture(scope="module")
def text():
    vocabulary = np.array([random_text(n, 4).replace(" ", "") for n in range(5_000)])
    lines = np.random.default_rng(0).choice(vocabulary, (NUM_WORDS // 150, 150))
    long_text = "\n".join([*map(" ".join, lines), TEXT_SUFFIX])
    assert len(long_text.encode()) > 9 * 2**20
    return long_text


@pytest.fixture(scope="module")
def folder(text, tmp_path_factory):
    return write_documents(
        tmp_path_factory.mktemp("long"), [(1, TEXT_SUFFIX, "a"), (2, text, "a")]
    )


def test_removes_repeated_passage_at_end_of_text(spark, folder):
    removed_df = queries.repeated_passages(spark, folder).select("doc_id", "n_removed")
    assert rows_of(removed_df) == [(1, 0), (2, len(TEXT_SUFFIX.encode()))]


def test_word_counts_cover_full_text(spark, folder):
    expected_counts = [(63,), (NUM_WORDS + 63,)]
    assert (
        rows_of(queries.quality_verdicts(spark, folder).select("n_words"))
        == expected_counts
    )
    assert rows_of(queries.source_mix(spark, folder).select("size")) == expected_counts
    statistics = compute_text_statistics(read_corpus(spark, folder), "doc_id").collect()
    assert sorted((row.n_words,) for row in statistics) == expected_counts


def test_finds_secret_toxicity_and_search_term_at_end_of_text(spark, folder):
    docs = read_corpus(spark, folder)
    items = [(0, "horse")]
    assert rows_of(queries.secret_spans(spark, folder).select("n_assign")) == [
        (1,),
        (1,),
    ]
    assert rows_of(score_toxicity(docs, ToxicityModel()).select("n_clauses")) == [
        (1,),
        (1,),
    ]
    hits_df = search(docs, literal_rows(spark, items, "item_id int, text string"))
    assert rows_of(hits_df.select("rank", "doc_id")) == [(1, 1), (2, 2)]


def test_texts_differing_in_last_character_are_near_but_not_exact_duplicates(
    spark, text, in_dir
):
    data_dir = write_documents(
        in_dir, [(1, text, "a"), (2, text, "a"), (3, text[:-1] + "!", "a")]
    )
    assert rows_of(queries.exact_copies(spark, data_dir).select("keep_id")) == [
        (2,),
        (2,),
        (3,),
    ]
    assert rows_of(queries.near_copies(spark, data_dir)) == [
        (1, 1, 2),
        (2, 1, 2),
        (3, 1, 2),
    ]


def test_all_tokens_are_packed_and_written(spark, text, folder, ids_of):
    num_tokens = len(ids_of(text)) + len(ids_of(TEXT_SUFFIX))
    assert (
        queries.packed_pieces(spark, folder).groupBy().sum("length").first()[0]
        == num_tokens
    )
    assert (
        queries.token_matrices(spark, folder).groupBy().sum("n_tokens").first()[0]
        == num_tokens
    )


def test_extracts_full_article_from_long_page(spark, text):
    page = "<article><p>" + text.replace("\n", "<p>") + "</article>"
    pages = literal_rows(
        spark, [(1, None, page)], "page_id bigint, url string, html string"
    )
    labeller = train_labeller([page[:20_000]], layouts=100, steps=100)
    assert extract_main_text(pages, labeller).first().text == text
