import math
import re
from collections import Counter
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, sort_rows, rows_of
from tillhouse.llm import lexical_search
from tillhouse.llm.lexical_search import Bm25, search, split_terms
from tillhouse.llm.queries import benchmark_matches
from tillhouse.llm.query_sharing import QuerySharingGraph, SumNode
from tillhouse.sources.readers import literal_rows

ITEMS_SCHEMA = "item_id bigint, text string"
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def reference_tokenize(text: str | None) -> list[bytes]:
    matches = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower() for term in matches]


def brute_force_search(
    rows: list[tuple], items: list[tuple], top_k: int = 20
) -> list[tuple]:
    docs = [
        (row[0], Counter(reference_tokenize(row[1])))
        for row in rows
        if reference_tokenize(row[1])
    ]
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in docs)

    def bm25_score(terms: list[bytes], term_freqs: Counter) -> int:
        length_norm = 75 + 25 * term_freqs.total() * len(docs) // total_terms
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 12 * length_norm))
            for term in terms
        )

    hits = []
    for item_id, text in set(items):
        terms = reference_tokenize(text)
        top_docs = sort_rows(
            (-bm25_score(terms, term_freqs), doc_id) for doc_id, term_freqs in docs
        )[:top_k]
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_docs, 1)
            if neg_score
        ]
    return sort_rows(hits)


def test_query_matches_brute_force_and_sql(spark, medium_dir):
    result = benchmark_matches(spark, medium_dir)
    items = stored_rows(medium_dir, "benchmark", ["item_id", "text"])
    assert rows_of(result) == brute_force_search(stored_rows(medium_dir), items)
    assert_matches_sql(result, benchmark_matches, medium_dir)


def test_edge_case_rows_across_multiple_blocks_and_partitions(at_scale, monkeypatch):
    monkeypatch.setattr(lexical_search, "ACCUMULATORS", 16)
    rows = edge_case_rows() + [
        (doc_id, "Tied É é") for doc_id in (*range(130, 100, -1), None, 101)
    ]
    items = [
        (1, None),
        (2, " ?!"),
        (3, "unheard"),
        (None, "X x ab"),
        (4, "tied É"),
        (4, random_text(6)),
    ]
    items += [
        (5, random_text(5, 9)),
        (5, random_text(5, 9)),
        (6, random_text(9, 3_000)),
        (7, "漢字 😀"),
    ]
    docs = with_conflicting_columns(documents(at_scale, rows))
    items_df = with_conflicting_columns(literal_rows(at_scale, items, ITEMS_SCHEMA))
    assert rows_of(
        search(docs, items_df, size=3, block_bytes=2_000)
    ) == brute_force_search(rows, items, 3)


def test_query_blocks_share_corpus_scans(spark, monkeypatch):
    scan_spy = Mock(wraps=lexical_search._term_frequencies)
    monkeypatch.setattr(lexical_search, "_term_frequencies", scan_spy)
    rows = [(n, random_text(n)) for n in range(9)]
    items = [(n, random_text(n, 8)) for n in range(6)]
    items_df = literal_rows(spark, items, ITEMS_SCHEMA)
    result = search(
        documents(spark, rows), items_df, block_bytes=256, blocks_per_scan=4
    )
    assert (
        rows_of(result) == brute_force_search(rows, items) and scan_spy.call_count == 2
    )


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])],
    ids=range(3),
)
def test_empty_corpus_or_queries_return_no_hits(spark, rows, items):
    result = search(documents(spark, rows), literal_rows(spark, items, ITEMS_SCHEMA))
    assert (result.columns, result.collect()) == (
        ["item_id", "rank", "doc_id", "score"],
        [],
    )


def test_term_in_nearly_all_documents_scores_zero(spark):
    docs = documents(spark, [(n, "the end" if n == 7 else "the") for n in range(600)])
    result = search(
        docs, literal_rows(spark, [(1, "the"), (2, "The End")], ITEMS_SCHEMA)
    )
    assert [row[:3] for row in rows_of(result)] == [(2, 1, 7)]


def test_length_normalization_does_not_overflow_int64():
    assert Bm25().damping(np.array([10**8]), 10**11, 10**14).tolist() == [
        12 * (75 + 25 * 10**5)
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.text(
            st.sampled_from("aZ09 _@[`{/:\x7f\x80É\n") | st.characters(codec="utf-8")
        )
    )
)
def test_split_terms_matches_reference_tokenizer(texts):
    terms, counts = split_terms(pa.array(["dropped", *texts])[1:])
    assert terms.to_pylist() == [
        term for text in texts for term in reference_tokenize(text)
    ]
    assert counts.tolist() == [len(reference_tokenize(text)) for text in texts]


def test_shared_term_sets_reuse_shared_subsets():
    graph = QuerySharingGraph.mine(
        [[0, 1, 2, 3, 4], [0, 1, 2, 3, 5], [0, 1, 6, 6], [7]]
    )
    assert graph.shared == [SumNode({0: 1, 1: 1}, []), SumNode({2: 1, 3: 1}, [0])]
    assert graph.queries == [
        SumNode({4: 1}, [1]),
        SumNode({5: 1}, [1]),
        SumNode({6: 2}, [0]),
        SumNode({7: 1}, []),
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.integers(0, 7), max_size=12), max_size=12))
def test_graph_scores_match_naive_per_query_sums(queries):
    term_scores = np.random.default_rng(0).integers(0, 10**9, (8, 3))
    scores = QuerySharingGraph.mine(queries).evaluate(
        lambda term: (np.arange(3), term_scores[term]), 3
    )
    assert scores.tolist() == [
        term_scores[terms].sum(axis=0).tolist() for terms in queries
    ]


def test_query_sharing_avoids_most_posting_reads():
    rng = Random(0)
    zipf_weights = [1 / rank for rank in range(1, 2_001)]
    queries = [rng.choices(range(2_000), zipf_weights, k=30) for _ in range(200)]
    baseline_cost = sum(zipf_weights[term] for terms in queries for term in set(terms))
    shared_cost = sum(
        zipf_weights[term]
        for node in QuerySharingGraph.mine(queries).nodes
        for term in node.terms
    )
    assert shared_cost < baseline_cost / 3
