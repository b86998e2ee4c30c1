import hashlib

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    PYTHON_PLAN_OPERATORS,
    documents,
    edge_case_rows,
    random_text,
    stored_rows,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_matches_sql, sort_rows, get_query_plan, rows_of
from tillhouse.llm import exact_dedup, skew
from tillhouse.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tillhouse.llm.queries import exact_copies


def test_query_matches_sql_without_python_udfs(spark, medium_dir):
    result = exact_copies(spark, medium_dir)
    assert not [
        operator
        for operator in PYTHON_PLAN_OPERATORS
        if operator in get_query_plan(result)
    ]
    assert_matches_sql(result, exact_copies, medium_dir)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_and_empty_tables_match_sql(at_scale, in_dir, rows):
    data_dir = write_documents(in_dir, rows)
    assert_matches_sql(exact_copies(at_scale, data_dir), exact_copies, data_dir)


def test_query_matches_brute_force(at_scale, medium_dir, in_dir):
    rows = stored_rows(medium_dir) + edge_case_rows()
    expected = []
    for doc_id, text, _ in rows:
        matching_ids = [
            other_id
            for other_id, other_text, _ in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(matching_ids), doc_id == keep_id, digest))
    assert rows_of(exact_copies(at_scale, write_documents(in_dir, rows))) == sort_rows(
        expected
    )


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(spark, monkeypatch):
    hashed_ids = []

    def spy_store_salted(df):
        hashed_ids.extend(row.doc_id for row in df.collect())
        return skew.store_salted(df)

    monkeypatch.setattr(exact_dedup, "store_salted", spy_store_salted)
    prefix = random_text(1)
    rows = [
        (1, prefix + "a"),
        (2, prefix + "b"),
        (3, prefix + "a"),
        (4, "x" + prefix),
        (5, prefix),
    ]
    assert rows_of(mark_exact_duplicates(documents(spark, rows), ["doc_id"])) == [
        (1, 3, 2, False),
        (2, 2, 1, True),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]
    assert sorted(hashed_ids) == [1, 2, 3]


def test_saturated_bloom_filter_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(skew, "SIEVE_BLOCKS", 1)
    monkeypatch.setattr(skew, "WORDS_PER_BLOCK", 1)
    docs = documents(spark, [(n, "x" * (n % 400)) for n in range(600)])
    assert rows_of(drop_exact_duplicates(docs).select("doc_id")) == [
        (n,) for n in range(200, 600)
    ]


def test_dedup_keeps_one_unchanged_row_per_text(at_scale):
    docs = with_conflicting_columns(documents(at_scale, edge_case_rows()))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    rows = deduped_df.collect()
    assert sorted(row.text or "" for row in rows) == sorted(
        {r[1] or "" for r in edge_case_rows()}
    )
    assert {tuple(row[3:]) for row in rows} == {tuple(CONFLICTING_COLUMN_NAMES)}


def test_dedup_shuffles_once_and_prefers_non_null_ids(unaided):
    rows = [(None, "a"), (-3, "a"), (-5, "a"), (None, "b"), (None, "b")]
    deduped_df = drop_exact_duplicates(documents(unaided, rows))
    assert get_query_plan(deduped_df).count("hashpartitioning(") == 1
    assert rows_of(deduped_df.select("doc_id", "text")) == [(-3, "a"), (None, "b")]
