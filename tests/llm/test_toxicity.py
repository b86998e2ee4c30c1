"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

import zlib
from itertools import product
from math import isclose, prod

import pytest

from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import rows_of
from tillhouse.llm import queries
from tillhouse.llm import toxic_grammar as grammar
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillhouse.llm.transducers import Transducer
from tillhouse.sources.readers import literal_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_TEXTS = [
    "You are an IDIOT.",
    "What a moron",
    "I will find you and kill you!",
    "I’ll hurt you",
    "That is not what I asked for, you idiot",
    "She said hello. You are stupid.",
    "Du bist ein Trottel.",
    "No, you idiot!",
    'The sign read "Stop. Keep out." You are an idiot.',
    'It is 5" wide. You are an idiot.',
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I will never hurt you.",
    "He said you are an idiot.",
    'The word "moron" is rude.',
    "Kill the process and restart it.",
    "This will kill the process.",
    "Du bist kein Trottel.",
    "What a lovely day.",
    'He wrote "Go away. You are an idiot." and left.',
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize(
    "fitted", [False, True], ids=["defaults", "as the query fits it"]
)
def test_scoring_uses_clause_context(spark, medium_dir, monkeypatch, fitted):
    models = [ToxicityModel()]
    texts = TOXIC_TEXTS + NON_TOXIC_TEXTS

    def score_spy(docs, model):
        models.append(model)
        return score_toxicity(docs, model)

    if fitted:
        monkeypatch.setattr(queries, "score_toxicity", score_spy)
        queries.toxicity_scores(spark, medium_dir)
    rows = rows_of(score_toxicity(documents(spark, enumerate(texts)), models[-1]))
    assert [text for text, row in zip(texts, rows) if row[1] >= 0.3] == TOXIC_TEXTS
    assert rows[0][1] > rows[1][1]
    assert rows[5][2:] == (1, "you are stupid .")


def test_composition_matches_applying_transducers_sequentially():
    swap = Transducer.from_rules(
        "ab", {0: 1.0}, [(0, "a", "b", 0.5, 0), (0, "a", "a", 0.1, 0)]
    )
    requires_b = Transducer.from_rules("ab", {0: 0.0, 1: 0.8}, [(0, "b", "b", 1.0, 1)])
    composed = swap.compose(requires_b)
    assert composed.best_weight([("a", 1.0), ("a", 1.0)], "") == pytest.approx(
        0.5 * 0.5 * 0.8
    )
    assert composed.best_weight([("a", 0.1), ("a", 0.5)], "b") == pytest.approx(
        0.1 * 0.25 * 0.8
    )
    assert composed.best_weight([], "") == 0


def enumerate_paths(
    transducer: Transducer, symbols: tuple[str, ...]
) -> list[tuple[tuple[str, ...], float]]:
    """Return the output and weight of every path through the transducer for the input symbols."""
    paths = [(transducer.start, (), 1.0)]
    for symbol in symbols:
        paths = [
            (next_state, (*outputs, output), weight * arc_weight)
            for state, outputs, weight in paths
            for output, arc_weight, next_state in transducer.arcs[state][symbol]
        ]
    return [
        (outputs, weight * transducer.finals[state]) for state, outputs, weight in paths
    ]


def test_grammar_matches_brute_force_search_on_all_short_clauses():
    stages = (grammar.INSULT, grammar.THREAT, grammar.NEGATION, grammar.REPORTED_SPEECH)
    input_symbols = [
        symbol for symbol in grammar.ALPHABET if symbol not in grammar.MATCH_LABELS
    ]
    token_weights = (0.9, 0.3, 0.7, 0.5)
    for clause in (
        clause
        for length in range(5)
        for clause in product(input_symbols, repeat=length)
    ):
        paths = [(clause, 1.0)]
        for stage in (*stages, grammar.TARGET):
            paths = [
                (out, w * stage_w)
                for seq, w in paths
                for out, stage_w in enumerate_paths(stage, seq)
            ]
        expected = max(
            weight
            * prod(
                factor
                for symbol, factor in zip(out, token_weights)
                if symbol in grammar.MATCH_LABELS
            )
            for out, weight in paths
        )
        assert isclose(
            grammar.GRAMMAR.best_weight(
                zip(clause, token_weights), grammar.MATCH_LABELS
            ),
            expected,
        )


def test_held_out_accuracy_without_label_leakage(spark, medium_dir, monkeypatch):
    train_ids = []

    def fit_spy(docs, labels):
        train_ids.extend(row.doc_id for row in labels.collect())
        return fit_toxicity(docs, labels)

    monkeypatch.setattr(queries, "fit_toxicity", fit_spy)
    scores = queries.toxicity_scores(spark, medium_dir).collect()
    labels = dict(stored_rows(medium_dir, "labels", ["doc_id", "toxic"]))
    assert train_ids and not any(map(is_held_out, train_ids))
    assert len(scores) == len(stored_rows(medium_dir))
    assert all(row.held_out == is_held_out(row.doc_id) for row in scores)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    for label, min_recall in ((1, 0.85), (0, 0.95)):
        predictions = [
            r.predicted for r in scores if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions)


def test_fit_learns_toxic_stem_but_not_benign_words_from_duplicates(at_scale):
    def make_toxic_text(seed: int) -> str:
        return ". ".join(
            f"{random_text(seed + n, 9)} grobl{random_text(seed - n, 1)}"
            for n in (1, 2, 3)
        )

    toxic = [(100 + n, make_toxic_text(10 * n)) for n in range(12)] + [
        (200 + n, make_toxic_text(0)) for n in range(40)
    ]
    clean = [(300 + n, random_text(1_000 + n, 30)) for n in range(100)]
    labels = [(row[0], int(row in toxic)) for row in toxic + clean] + [
        (None, 1),
        (5, None),
        (1, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(at_scale, toxic + clean + edge_case_rows())
    )
    model = fit_toxicity(docs_df, literal_rows(at_scale, labels * 2, LABELS_SCHEMA))
    assert model.insults.keys() - ToxicityModel().insults.keys() == {"grobl"}
    unseen_df = documents(
        at_scale, [(0, make_toxic_text(5_000)), (1, random_text(1, 9))]
    )
    assert [row[1] > 0.3 for row in rows_of(score_toxicity(unseen_df, model))] == [
        True,
        False,
    ]


def test_edge_case_rows_get_baseline_score_and_long_text_is_not_truncated(spark):
    rows = [*edge_case_rows(), (99, random_text(1, 30_000) + ". You fool")]
    scores = rows_of(
        score_toxicity(
            with_conflicting_columns(documents(spark, rows)), ToxicityModel()
        )
    )
    assert len(scores) == len(rows)
    ((baseline_score, *match_fields),) = {row[1:] for row in scores if row[0] != 99}
    assert 0 < baseline_score < 0.05 and match_fields == [0, None]
    assert [row[2:] for row in scores if row[0] == 99] == [(1, "you fool")]


def test_empty_input_returns_default_model_and_no_scores(spark):
    docs_df = documents(spark, [])
    assert (
        fit_toxicity(docs_df, literal_rows(spark, [], LABELS_SCHEMA)) == ToxicityModel()
    )
    assert score_toxicity(docs_df, ToxicityModel()).collect() == []
