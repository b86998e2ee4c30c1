import hashlib
import os
import re
from random import Random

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
from tests.support import sort_rows, rows_of
from tillhouse.llm import substring_dedup
from tillhouse.llm.queries import repeated_passages
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.llm.suffix_array import build_suffix_array


def brute_force_substring_dedup(rows: list[tuple], window: int = 50) -> list[tuple]:
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_ids = {}
    for doc_id, text in sort_rows(texts):
        for start in range(len(text) - window + 1):
            first_doc_ids.setdefault(text[start : start + window], doc_id)
    results = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if first_doc_ids[text[start : start + window]] != doc_id:
                duplicate_mask[start : start + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(text), spans, deduped))
    return sort_rows(results)


def found(result_df) -> list[tuple]:
    rows = result_df.collect()
    return sort_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


def make_overlapping_docs(count: int) -> list[tuple]:
    """Build documents from random substrings of one source text, so that matches of every length occur."""
    rng = Random(1)
    source = random_text(1, 500) + "z" * 300 + "ab" * 150
    starts_per_doc = (
        [rng.randrange(len(source)) for _ in range(4)] for _ in range(count)
    )
    texts = (
        "".join(source[start : start + rng.randint(5, 140)] for start in starts)
        for starts in starts_per_doc
    )
    return list(enumerate(texts, 100))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 98, 255]), max_size=90),
    st.integers(1, 20),
    st.data(),
)
def test_two_stage_suffix_sort_matches_naive_sort(values, depth, data):
    text = bytes(values)
    starts = [
        start for start in range(len(text) - depth + 1) if data.draw(st.booleans())
    ]
    suffix_array, lcp_array = build_suffix_array(
        np.frombuffer(text, np.uint8), np.array(starts, int), depth
    )
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == starts
    assert prefixes == sorted(prefixes)
    assert list(lcp_array) == [
        len(os.path.commonprefix(p)) for p in zip([b"", *prefixes], prefixes)
    ]


def test_removes_50_byte_matches_and_keeps_49_byte_matches(spark):
    shared = "é" + random_text(1, 30).encode("ascii", "ignore").decode()[:48]
    rows = [(3, f"<{shared}>"), (1, shared), (2, f"[{shared[:-1]}]"), (4, shared * 2)]
    assert found(remove_duplicate_substrings(documents(spark, rows), passes=1)) == [
        (1, 50, [], shared.encode()),
        (2, 51, [], f"[{shared[:-1]}]".encode()),
        (3, 52, [(1, 51)], b"<>"),
        (4, 100, [(0, 100)], b""),
    ]


def test_repeated_passages_matches_brute_force(spark, small_dir):
    assert rows_of(repeated_passages(spark, small_dir)) == [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_substring_dedup(
            stored_rows(small_dir)
        )
    ]


@pytest.mark.parametrize(
    "rows", [edge_case_rows() + make_overlapping_docs(200), []], ids=["odd", "empty"]
)
def test_edge_case_and_empty_inputs_match_brute_force(at_scale, rows):
    docs = with_conflicting_columns(documents(at_scale, rows))
    assert found(
        remove_duplicate_substrings(docs, passes=2)
    ) == brute_force_substring_dedup(rows)


def test_hot_anchors_and_small_blocks_do_not_change_result(spark, monkeypatch):
    for name, value in {
        "SAMPLE_SHARE": 1.0,
        "BLOCK_FRAGMENTS": 300,
        "SLICE_BYTES": 777,
    }.items():
        monkeypatch.setattr(substring_dedup, name, value)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rows = make_overlapping_docs(150)
    result = remove_duplicate_substrings(
        documents(session, rows), window=23, passes=2, crowded_fragments=4
    )
    assert found(result) == brute_force_substring_dedup(rows, 23)


def test_candidate_passages_include_only_potential_duplicates(at_scale):
    rng = Random(2)
    shared = rng.randbytes(200)
    duplicated = rng.randbytes(3_000)
    rows = [
        (n, n, rng.randbytes(2_000) + shared + rng.randbytes(2_000)) for n in range(5)
    ]
    rows += [(5, 5, rng.randbytes(4_000)), (6, 6, duplicated), (7, 6, duplicated)]
    texts_df = at_scale.createDataFrame(
        rows, "rank bigint, text_hash int, content binary"
    )
    passages = sorted(
        substring_dedup._find_candidate_passages(texts_df.coalesce(1), 50, 2).collect()
    )
    assert [row.rank for row in passages] == [0, 1, 2, 3, 4, 6, 7]
    assert all(shared in row.content and len(row.content) < 300 for row in passages[:5])
    assert [(row.span, row.content) for row in passages[5:]] == [
        (3_000, duplicated),
        (3_000, None),
    ]


def test_hot_fingerprint_is_emitted_in_pairs():
    batch = pa.record_batch({"text_hash": range(1_000), "content": [b"x" * 50] * 1_000})
    (fingerprints,) = substring_dedup._compute_fingerprints([batch], 50, 1, 0)
    assert list(np.bincount(fingerprints["pair_no"])) == [2] * 500


@pytest.mark.parametrize("window", [16, 50])
def test_null_and_duplicate_ids_with_duplicate_texts_match_brute_force(
    at_scale, window
):
    first, second, third = (random_text(seed, 60) for seed in range(3))
    rows = [
        (1, first),
        (1, first),
        (1, first + second),
        (2, first),
        (3, None),
        (4, third * 2),
    ]
    rows += [(None, second), (None, second), (None, None), (5, "")]
    docs = at_scale.createDataFrame(rows, "doc_id bigint, text string")
    assert found(
        remove_duplicate_substrings(docs, window, passes=3)
    ) == brute_force_substring_dedup(rows, window)


def test_hot_fragment_duplicates_are_streamed_not_buffered():
    emitted_ranks = []

    def generate_batches():
        for batch_index in range(10):
            assert (
                batch_index < 2
                or sum(map(len, emitted_ranks)) >= (batch_index - 1) * 10_000 - 1
            )
            ranks = np.arange(10_000) - 10_000 * batch_index
            constant_columns = {
                "text_hash": 0,
                "span": 50,
                "anchor": 7,
                "fragment": b"x" * 50,
            }
            yield pa.record_batch(
                {"rank": ranks} | {k: [v] * 10_000 for k, v in constant_columns.items()}
            )

    for spans in substring_dedup._search_fragment_blocks(generate_batches(), 50):
        emitted_ranks.append(spans["rank"].to_numpy())
    assert sorted(np.concatenate(emitted_ranks)) == list(range(-89_999, 10_000))
