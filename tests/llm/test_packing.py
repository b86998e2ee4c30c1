import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    edge_case_rows,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, get_query_plan
from tillhouse.llm import packing
from tillhouse.llm.packing import (
    SequenceLimits,
    dot_product_packing,
    pack_conversations,
    pack_documents,
    pack_examples,
)
from tillhouse.llm.queries import packed_conversations, packed_pieces
from tillhouse.sources.readers import literal_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def group_and_assert_contiguous(
    pieces: list, key_col: str, position_col: str
) -> list[list]:
    """Group pieces by key and assert that each group's positions are contiguous from 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        expected_positions = accumulate(
            (piece.length for piece in group[:-1]), initial=0
        )
        assert [piece[position_col] for piece in group] == list(expected_positions)
    return list(groups.values())


def assert_within_limits(limits: SequenceLimits, pieces: list) -> int:
    sequences = group_and_assert_contiguous(pieces, "sequence_id", "offset")
    for sequence in sequences:
        assert len(sequence) <= limits.segments
        assert sum(piece.length for piece in sequence) <= limits.tokens
        assert sum(piece.loss_tokens or 0 for piece in sequence) <= limits.loss_tokens
    return len(sequences)


def test_packed_pieces_covers_each_token_once_with_low_padding(
    spark, medium_dir, ids_of
):
    ids_by_doc = {
        doc_id: np.array(ids_of(text), "<u4")
        for doc_id, text, _ in stored_rows(medium_dir)
    }
    result = packed_pieces(spark, medium_dir)
    assert "binary" not in get_query_plan(result)
    pieces = result.collect()
    for piece in pieces:
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    ends = {
        g[0].doc_id: g[-1].start + g[-1].length
        for g in group_and_assert_contiguous(pieces, "doc_id", "start")
    }
    assert ends == {doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()}
    lengths = [
        g[-1].offset + g[-1].length
        for g in group_and_assert_contiguous(pieces, "sequence_id", "offset")
    ]
    assert max(lengths) == 2_048 and np.mean(lengths) > 0.99 * 2_048


@pytest.mark.parametrize(
    "rows", [[*edge_case_rows(), (9, "a <|endoftext|> b")], []], ids=["odd", "none"]
)
def test_edge_case_and_empty_inputs_round_trip(at_scale, vocabulary, ids_of, rows):
    limits = SequenceLimits(tokens=512, segments=3, loss_tokens=500)
    docs = with_conflicting_columns(documents(at_scale, rows))
    pieces = pack_documents(docs, vocabulary, limits).collect()
    assert_within_limits(limits, pieces)
    restored = (
        (
            group[0].doc_id,
            np.frombuffer(b"".join(piece.ids for piece in group), "<u4").tolist(),
        )
        for group in group_and_assert_contiguous(pieces, "row_no", "start")
    )
    assert sort_rows(restored) == sort_rows((row[0], ids_of(row[1])) for row in rows)


def test_conversations_round_trip_with_loss_masks(
    at_scale, small_dir, vocabulary, ids_of, monkeypatch
):
    monkeypatch.setattr(packing, "STRETCH_SEQUENCES", 1)
    turns = stored_rows(small_dir, "conversations", ["conv_id", "turn", "role", "text"])
    # Add synthetic turns with null IDs, roles or text, including one duplicate.
    turns += [(None, 1, None, "Hello"), *[(None, 2, "assistant", None)] * 2]
    expected = defaultdict(list)
    for conv_id, _, role, text in sort_rows(turns):
        expected[conv_id] += [(token, role == "assistant") for token in ids_of(text)]

    limits = SequenceLimits(tokens=600, segments=4, loss_tokens=300)
    turns_df = with_conflicting_columns(literal_rows(at_scale, turns, TURNS_SCHEMA))
    examples = pack_conversations(turns_df, vocabulary, limits).collect()
    assert_within_limits(limits, examples)
    assert all(example.loss_tokens == sum(example.loss_mask) for example in examples)
    assert expected == {
        group[0].conv_id: [
            p for e in group for p in zip(np.frombuffer(e.ids, "<u4"), e.loss_mask)
        ]
        for group in group_and_assert_contiguous(examples, "conv_id", "start")
    }


def test_conversations_split_only_at_limits_and_saturate_loss_limit(spark, medium_dir):
    examples = packed_conversations(spark, medium_dir).collect()
    assert_within_limits(SequenceLimits(loss_tokens=1_024), examples)
    splits = [
        pair
        for group in group_and_assert_contiguous(examples, "conv_id", "start")
        for pair in pairwise(group)
    ]
    assert all(
        a.length == 2_048 or a.loss_tokens == 1_024 and b.loss_mask[0]
        for a, b in splits
    )
    sequences = group_and_assert_contiguous(examples, "sequence_id", "offset")
    assert (
        np.median(
            [sum(example.loss_tokens for example in sequence) for sequence in sequences]
        )
        > 1_000
    )


def test_long_prompt_is_not_split_at_loss_limit(spark, vocabulary):
    # Synthetic turns of 70, 15, 15 and 100 tokens.
    turn_specs = {
        0: ("user", 70),
        1: ("assistant", 15),
        2: ("assistant", 15),
        3: ("user", 100),
    }
    turns = [
        (1, turn, role, " a" * (size - 1)) for turn, (role, size) in turn_specs.items()
    ]
    examples = pack_conversations(
        literal_rows(spark, turns, TURNS_SCHEMA), vocabulary, SequenceLimits(100, 9, 20)
    )
    splits = sort_rows(examples.select("start", "length", "loss_tokens").collect())
    assert splits == [(0, 90, 20), (90, 100, 10), (190, 10, 0)]


def test_empty_turns_table_returns_no_examples(spark, vocabulary):
    assert (
        pack_conversations(literal_rows(spark, [], TURNS_SCHEMA), vocabulary).collect()
        == []
    )


def reference_packing(
    items: list[list[int]], limits: list[int], damping: float
) -> list[list[int]]:
    def score(item: int) -> float:
        shares = [demand / limit for demand, limit in zip(items[item], limits)]
        dot_product = sum(
            share * free / limit
            for share, free, limit in zip(shares, remaining_capacity, limits)
        )
        return dot_product / sum(share**2 for share in shares) ** (damping / 2)

    unassigned, bins = list(range(len(items))), []
    while unassigned:
        remaining_capacity = limits
        bins.append([])
        while candidates := [
            n for n in unassigned if all(map(int.__le__, items[n], remaining_capacity))
        ]:
            bins[-1].append(best := max(candidates, key=score))
            unassigned.remove(best)
            remaining_capacity = [
                free - demand for free, demand in zip(remaining_capacity, items[best])
            ]
    return bins


@pytest.mark.parametrize("seed", range(5))
def test_dot_product_packing_matches_reference(seed):
    rng = np.random.default_rng(seed)
    limits = [10_007, 7, 4_999]
    lengths = rng.integers(100, 4_000, 120).tolist()
    items = [[length, 1, int(length * rng.random())] for length in lengths]
    bins, offsets = dot_product_packing(np.array(items).T, np.array(limits))
    actual = [
        sorted(np.flatnonzero(bins == n), key=offsets.item)
        for n in range(bins.max() + 1)
    ]
    reference_results = (
        reference_packing(items, limits, damping) for damping in (0, 0.75, 1)
    )
    assert actual == min(reference_results, key=len)


def test_packing_respects_all_limits_and_approaches_lower_bound(spark):
    rng = np.random.default_rng(0)
    limits = SequenceLimits(tokens=1_000, segments=6, loss_tokens=450)
    lengths = rng.integers(10, 350, 1_500)
    loss_tokens = (lengths * rng.random(1_500) * 0.9).astype(int)
    rows = [(n, 0, *sizes, "kept") for n, sizes in enumerate(zip(lengths, loss_tokens))]
    schema = "row_no bigint, start int, length int, loss_tokens int, pool string"
    examples = literal_rows(spark, [*rows, (None, None, 5, None, "kept")], schema)
    pieces = pack_examples(examples, limits, pool_examples=800).collect()
    assert [piece.pool for piece in pieces] == ["kept"] * 1_501
    lower_bound = max(lengths.sum() / 1_000, 1_500 / 6, loss_tokens.sum() / 450)
    assert assert_within_limits(limits, pieces) < 1.15 * lower_bound


def test_complementary_examples_share_a_sequence():
    demands = np.array([[6, 1, 1], [4, 1, 1], [4, 1, 7], [6, 1, 7]]).T
    bins, offsets = dot_product_packing(demands, np.array([10, 4, 8]))
    assert (list(bins), list(offsets)) == ([1, 0, 1, 0], [4, 6, 0, 0])


def test_rejects_example_exceeding_a_limit():
    with pytest.raises(ValueError, match="does not fit"):
        dot_product_packing(np.array([[5], [1], [5]]), np.array([10, 4, 4]))
