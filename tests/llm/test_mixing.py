from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    edge_case_rows,
    expected_mix_targets,
    stored_rows,
    with_conflicting_columns,
    words_in,
)
from tests.support import sort_rows, rows_of
from tillhouse.llm.mixing import (
    LANDING_PHASE_UNITS,
    apply_mix,
    run_flight_phase,
    run_landing_phase,
    plan_mix,
)
from tillhouse.llm.queries import source_mix


def skewed_corpus() -> list[tuple]:
    """Return rows with a hot source, two that hit their caps in turn, a zero-word source and a null source."""
    counts = {"B": 8, "a": 900, "b": 200, "c": 120, "é": 150, None: 100}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [(n, "w " * (n * 37 % 101), source) for n, source in enumerate(sources)] + [
        (-1, "", "d")
    ]


def test_source_mix_meets_all_targets(spark, medium_dir):
    rows = stored_rows(medium_dir)
    sizes, targets = expected_mix_targets(rows)
    result = rows_of(source_mix(spark, medium_dir))
    sampled_words = Counter()
    for (doc_id, text, source), actual in zip(sorted(rows), result, strict=True):
        size = len(words_in(text))
        assert actual[:4] == (
            doc_id,
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert actual[4] in (0, size, 2 * size, 3 * size)
        sampled_words[source] += actual[4]
    assert sampled_words == pytest.approx(targets, rel=0.005)


def test_blockwise_sampling_of_hot_source_balances_word_and_document_counts(
    spark, at_scale
):
    rows = skewed_corpus()
    sizes, targets = expected_mix_targets(rows)
    assert targets["B"] == 3 * sizes["B"] and targets["c"] == 3 * sizes["c"]
    plan = plan_mix(documents(at_scale, rows), block_units=128).collect()
    for source in sizes:
        source_rows = [row for row in plan if row.key.source == source]
        sampling_rate = targets[source] / max(sizes[source], 1)
        assert source_rows[0].target == pytest.approx(targets[source])
        assert sum(row.taken for row in source_rows) == pytest.approx(
            targets[source], abs=2
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            sampling_rate * len(source_rows), abs=1.5
        )
        assert all(abs(row.copies - sampling_rate) < 1 for row in source_rows)
    repartitioned_plan = plan_mix(
        documents(spark, rows[::-1], partitions=7), block_units=128
    ).collect()
    assert sorted(repartitioned_plan) == sorted(plan)


def test_apply_mix_replicates_edge_case_rows_as_planned(at_scale):
    rows = edge_case_rows() + [(9, "the same row", "b")] * 40
    docs = with_conflicting_columns(documents(at_scale, rows))
    plan = plan_mix(docs)
    plan_rows, (_, targets) = plan.collect(), expected_mix_targets(rows)
    assert len(plan_rows) == len(rows)
    assert {row.key.source: row.target for row in plan_rows} == pytest.approx(targets)
    mixed = apply_mix(docs, plan)
    assert mixed.dtypes == docs.dtypes
    actual = sort_rows(
        (r.doc_id, len(words_in(r.text)), *r[2:]) for r in mixed.collect()
    )
    assert actual == sort_rows(
        (r.doc_id, r.size, r.key.source, *CONFLICTING_COLUMN_NAMES)
        for r in plan_rows
        for _ in range(r.copies)
    )


def test_plan_mix_accepts_weights_by_source_name(spark):
    docs = documents(spark, [(n, "w", "abc"[n % 3]) for n in range(60)])
    plan = plan_mix(docs, {"a": 3, "b": 1})
    assert rows_of(plan.groupBy("key.source").sum("taken")) == [
        ("a", 45),
        ("b", 15),
        ("c", 0),
    ]


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, [])).collect() == []


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.random(60)
    sizes = rng.integers(0, 20, 60).astype(float)
    trials = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(1_000)]
    )
    assert ((trials % 1 > 0).sum(axis=1) <= LANDING_PHASE_UNITS).all()
    assert trials @ sizes == pytest.approx(probabilities @ sizes)
    assert trials.sum(axis=1) == pytest.approx(probabilities.sum())
    assert trials.mean(axis=0) == pytest.approx(probabilities, abs=0.06)


def test_landing_phase_finds_optimal_rounding():
    assert list(
        run_landing_phase(np.array([0.25, 1, 0.25, 0.25]), np.array([50.0, 7, 10, 20]))
    ) == [0, 1, 0, 1]
