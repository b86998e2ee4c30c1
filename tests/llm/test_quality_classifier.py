"""Tests for the quality classifier. The low-quality texts defined here are synthetic."""

import zlib

import numpy as np
import pytest

from tests.llm.support import (
    PYTHON_PLAN_OPERATORS,
    documents,
    edge_case_rows,
    random_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import get_query_plan, rows_of
from tillhouse.llm import queries
from tillhouse.llm.corpus import materialize_labelled_sample, read_corpus
from tillhouse.llm.lasso import fit_lasso, sigmoid
from tillhouse.llm.quality_classifier import fit_quality, score_quality
from tillhouse.llm.rule_ensemble import (
    Condition,
    Rule,
    RuleEnsemble,
    fit_rule_ensemble,
    generate_tree_rules,
)
from tillhouse.llm.text_statistics import compute_text_statistics
from tillhouse.sources.readers import literal_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
HIGH_CAPITAL_SHARE_RULE = Rule((Condition("capital_share", True, 0.5),))
HIGH_WORD_COUNT_RULE = Rule((Condition("n_words", True, 2.0),))


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def make_conjunction_dataset(
    seed: int, size: int, noise: float
) -> tuple[dict, np.ndarray]:
    """Generate six random features, with labels determined by two conjunctions of the first three."""
    rng = np.random.default_rng(seed)
    features = dict(zip("abcdef", rng.random((6, size))))
    a, b, c = (features[name] for name in "abc")
    true_labels = (a > 0.6) & (b <= 0.5) | (a <= 0.3) & (c > 0.4)
    return features, (true_labels ^ (rng.random(size) < noise)).astype(float)


def chances(model: RuleEnsemble, features: dict) -> np.ndarray:
    contributions = (
        weight * rule.holds(features) for rule, weight in model.weights.items()
    )
    return sigmoid(model.intercept + sum(contributions))


def test_held_out_accuracy_without_label_leakage(spark, medium_dir, monkeypatch):
    training_ids = []

    def spy_fit_quality(docs, labels):
        training_ids.extend(row.doc_id for row in labels.collect())
        return fit_quality(docs, labels)

    monkeypatch.setattr(queries, "fit_quality", spy_fit_quality)
    result = queries.quality_scores(spark, medium_dir)
    assert not [
        operator
        for operator in (*PYTHON_PLAN_OPERATORS, "Exchange")
        if operator in get_query_plan(result)
    ]
    scores = result.collect()
    labels = dict(stored_rows(medium_dir, "labels", ["doc_id", "quality"]))
    assert training_ids and not any(map(is_held_out, training_ids))
    assert len(scores) == len(stored_rows(medium_dir))
    assert all(row.held_out == is_held_out(row.doc_id) for row in scores)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    for label in (0, 1):
        predictions = [
            r.predicted for r in scores if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= 0.97 * len(predictions) > 0


def test_sparse_ensemble_recovers_conjunctions_from_noisy_labels():
    features, labels = make_conjunction_dataset(0, 3_000, noise=0.1)
    model = fit_rule_ensemble(features, labels)
    assert (
        len(model.weights)
        < len(set(generate_tree_rules(features, labels, 60, 3, seed=0))) / 20
    )
    test_features, test_labels = make_conjunction_dataset(1, 3_000, noise=0)
    assert ((chances(model, test_features) > 0.5) == test_labels).mean() > 0.98


@pytest.mark.parametrize(
    "values", [[1.0, 2.0], [3.0] * 10], ids=["too few", "all alike"]
)
def test_unsplittable_examples_produce_empty_ensemble(values):
    model = fit_rule_ensemble({"a": np.array(values)}, np.arange(len(values)) % 2.0)
    assert model == RuleEnsemble(0.0, {})


def test_compiled_rules_match_numpy_predictions(spark):
    features, labels = make_conjunction_dataset(2, 500, noise=0.05)
    model = fit_rule_ensemble(features, labels)
    schema = ", ".join(f"{name} double" for name in features)
    predictions_df = literal_rows(spark, zip(*features.values()), schema).select(
        model.probability()
    )
    assert [row[0] for row in predictions_df.collect()] == pytest.approx(
        chances(model, features), rel=1e-9
    )


def test_lasso_matches_reference_proximal_gradient_descent():
    rng, penalty = np.random.default_rng(0), 0.01
    features = rng.random((400, 25)) < 0.3
    labels = (rng.random(400) < sigmoid(features[:, :3] @ [2.0, -2.0, 1.0])).astype(
        float
    )
    design_matrix = np.column_stack([np.ones(400), features])
    expected = np.zeros(26)
    for _ in range(5_000):
        expected -= design_matrix.T @ (sigmoid(design_matrix @ expected) - labels) / 400
        expected[1:] = np.sign(expected[1:]) * np.maximum(
            abs(expected[1:]) - penalty, 0
        )
    coefficients = fit_lasso(features, labels, penalty)
    assert coefficients == pytest.approx(expected, abs=0.01)
    assert 3 <= np.count_nonzero(coefficients[1:]) < 15


def test_text_statistics_match_hand_computed_values(spark):
    text = "Go go, 42 ##\n \nCafé is open.\nCafé is open."
    (row,) = (
        compute_text_statistics(documents(spark, [(1, text)]), "doc_id")
        .drop("doc_id")
        .collect()
    )
    assert row.asDict() == pytest.approx(
        {
            "n_words": 10,
            "chars_per_word": 42 / 10,
            "words_per_sentence": 10 / 2,
            "words_per_line": 10 / 3,
            "capital_share": 3 / 42,
            "digit_share": 2 / 42,
            "punctuation_share": 3 / 42,
            "symbol_share": 2 / 42,
            "short_word_share": 3 / 10,
            "vocabulary_growth": np.log(8) / np.log(11),
            "distinct_pair_share": 8 / 10,
            "distinct_line_share": 2 / 3,
            "closed_line_share": 2 / 3,
        }
    )


def test_scoring_prunes_unused_statistics_and_computes_the_rest_once(spark, small_dir):
    model = RuleEnsemble(1.0, {HIGH_CAPITAL_SHARE_RULE: -3.0})
    plan = get_query_plan(
        score_quality(read_corpus(spark, small_dir), model).where("score < 0.5")
    )
    assert plan.count("regexp_") == 1


def test_score_explanations_and_boundary_values(spark):
    model = RuleEnsemble(
        0.0, {HIGH_WORD_COUNT_RULE: 1.0, HIGH_CAPITAL_SHARE_RULE: -3.0}
    )
    docs = documents(spark, enumerate(["one two three", "BUY NOW", "on bound"]))
    assert rows_of(score_quality(docs, model)) == [
        (0, pytest.approx(sigmoid(1.0)), None),
        (1, pytest.approx(sigmoid(-3.0)), "capital_share > 0.5"),
        (2, 0.5, "NOT (n_words > 2)"),
    ]


def test_handles_edge_case_rows_and_labels(at_scale):
    good = [(100 + n, random_text(n)) for n in range(30)]
    junk = [(200 + n, random_text(n).replace(" ", "$$$ ")) for n in range(30)]
    label_rows = [(row[0], int(row in good)) for row in good + junk]
    label_rows += [(None, 1), (5, None), (6, 0), (6, 1), (999, 1), (1, 1)]
    docs = with_conflicting_columns(documents(at_scale, good + junk + edge_case_rows()))
    labels = literal_rows(at_scale, label_rows * 2, LABELS_SCHEMA)
    model = fit_quality(docs, labels)
    assert fit_quality(docs.repartition(5), labels) == model

    scores = rows_of(score_quality(docs, model))
    assert len(scores) == len(good + junk + edge_case_rows())
    assert all(0 < score < 1 for _, score, _ in scores)
    scores_by_id = {doc_id: score for doc_id, score, _ in scores}
    assert all((scores_by_id[row[0]] > 0.5) == (row in good) for row in good + junk)
    assert scores_by_id[1] == scores_by_id[2]


def test_labelled_sample_respects_size_limit(spark, medium_dir):
    docs = read_corpus(spark, medium_dir)
    labels = read_corpus(spark, medium_dir, "labels")
    assert materialize_labelled_sample(docs, labels, "quality", 50).count() == 50


@pytest.mark.parametrize("marks, score", [([], 0.5), ([(n, 1) for n in range(8)], 0.9)])
def test_learns_only_base_rate_when_a_class_is_missing(spark, marks, score):
    docs = documents(spark, [(n, random_text(n, 5 + n)) for n in range(8)])
    model = fit_quality(docs, literal_rows(spark, marks, LABELS_SCHEMA))
    scores = score_quality(docs, model).drop("doc_id")
    assert rows_of(scores) == [(pytest.approx(score), None)] * 8


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    assert (
        score_quality(
            docs, fit_quality(docs, literal_rows(spark, [], LABELS_SCHEMA))
        ).collect()
        == []
    )
