"""Score documents for toxicity, clause by clause, using the grammar in ``toxic_grammar``.

The grammar weights each insult or threat by its context in the clause, and a document's evidence
is the sum of its clause weights. Training learns two things from labels: a lexicon of insult words
and stems, and a logistic regression on the evidence and its density. Only explicit matches count
towards density, so that a short text does not cancel out the grammar's down-weighting.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    get,
    inline,
    left,
    lit,
    log,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    replace,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.corpus import bind_once, materialize_labelled_sample, null_to_empty
from tillhouse.llm.toxic_grammar import (
    ALPHABET,
    CLAUSE_DELIMITERS,
    GRAMMAR,
    MATCH_LABELS,
    SEED_INSULTS,
    WORD_CLASSES,
)
from tillhouse.operators.joins import look_up
from tillhouse.sources.scratch import materialize

# Maps entries to weights. An entry is a word prefix, or a whole word with a trailing space.
Lexicon = Mapping[str, float]

TOKEN_PATTERN = rf"""[\p{{L}}\p{{M}}]+(?:'\p{{L}}+)?|[{CLAUSE_DELIMITERS},:"“”„«»]"""
STEM_LENGTHS = range(4, 9)
SEED_WEIGHT = 0.6
SEED_LEXICON = {f"{word} ": SEED_WEIGHT for word in SEED_INSULTS}
MIN_RATE_RATIO = 10
ROWS_PER_SLICE = 1_000
# A match is explicit if it retains at least this fraction of its weight after applying the grammar.
EXPLICIT_MATCH_THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """An insult lexicon and logistic regression coefficients (intercept, evidence, density)."""

    insults: Lexicon = field(default_factory=SEED_LEXICON.copy)
    coefficients: tuple[float, ...] = (1.0, 2.5, 0.0)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents with a 0/1 ``toxic`` value in ``labels``.

    Label rows containing a null are skipped. An id with multiple labels is toxic if any label is
    positive, and an id with multiple texts uses the lexicographically greatest. The default model
    is returned unless both classes are present.
    """
    examples = materialize_labelled_sample(docs, labels, "toxic", max_examples)
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel()
    insults = SEED_LEXICON | _learn_insult_lexicon(examples)
    evidence_df = _score_clauses(examples, "toxic", insults)
    *features, is_toxic = map(
        np.array, evidence_df.select(*_build_feature_columns(), "toxic").toArrow()
    )
    return ToxicityModel(
        insults, _fit_logistic_regression(np.column_stack(features), is_toxic)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``score`` from 0 to 1, matched ``n_clauses`` and ``worst_clause``.

    The score depends only on the full text, so duplicate rows get the same score. Null or empty
    text scores the same as any text without a match. Ties for the worst clause go to the first.
    Other columns are ignored, and empty input produces empty output.
    """
    logit = sum(
        feature * weight
        for feature, weight in zip(_build_feature_columns(), model.coefficients)
    )
    score = (1 / (1 + exp(-logit))).alias("score")
    evidence_df = _score_clauses(docs, "doc_id", model.insults)
    return evidence_df.select("doc_id", score, "n_clauses", "worst_clause")


def _tokenize_text() -> Column:
    text = replace(lower(null_to_empty()), lit("’"), lit("'"))
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def _build_feature_columns() -> list[Column]:
    density_pct = 100 * col("outright") / (col("n_tokens") + 1)
    return [lit(1.0), log(col("evidence") + 0.1), log1p(5 * density_pct)]


def _learn_insult_lexicon(examples: DataFrame) -> dict[str, float]:
    """Learn weights for the words and stems significantly overrepresented in toxic texts."""
    word_counts_df = materialize(_count_word_occurrences(examples))
    total_count, toxic_count = word_counts_df.agg(F.sum("uses"), F.sum("hits")).first()
    if not toxic_count or toxic_count == total_count:
        return {}
    base_rate = toxic_count / total_count
    hits = col("hits")
    misses = col("uses") - col("hits")
    is_seed = col("entry").isin(*SEED_LEXICON)
    # The null hypothesis is that the entry occurs at the same rate in both classes.
    log_likelihood_ratio = sum(
        zeroifnull(observed * log(observed / (expected_rate * col("uses"))))
        for observed, expected_rate in ((hits, base_rate), (misses, 1 - base_rate))
    )

    def select_significant(entries: DataFrame) -> DataFrame:
        totals_df = entries.groupBy("entry").agg(
            *(F.sum(name).alias(name) for name in ("uses", "hits"))
        )
        is_overrepresented = hits / base_rate >= MIN_RATE_RATIO * misses / (
            1 - base_rate
        )
        is_significant = is_overrepresented & (
            log_likelihood_ratio > math.log(total_count)
        )
        return totals_df.where(is_seed | is_significant).withColumn(
            "surprise", log_likelihood_ratio
        )

    # Assign each word to its best entry and test again. A short stem that was significant only
    # because of a longer one is then left with its non-toxic words and gets filtered out.
    whole_word = concat("word", lit(" "))
    stems = array_distinct(
        array(whole_word, *(left(whole_word, lit(n)) for n in STEM_LENGTHS))
    )
    entries_df = word_counts_df.withColumn("entry", explode(stems))
    candidates_df = look_up(
        entries_df,
        materialize(select_significant(entries_df).select("entry", "surprise")),
    )
    best_entry = max_by("entry", struct("surprise", F.length("entry"))).alias("entry")
    selected_df = select_significant(
        candidates_df.groupBy("word", "uses", "hits").agg(best_entry)
    )
    precision = (hits + 2 * when(is_seed, SEED_WEIGHT).otherwise(base_rate)) / (
        col("uses") + 2
    )
    return dict(selected_df.select("entry", precision).collect())


def _count_word_occurrences(examples: DataFrame) -> DataFrame:
    """Count each word's occurrences overall (``uses``) and in toxic texts (``hits``).

    Occurrences are deduplicated by their two adjacent tokens, so duplicate text adds no weight.
    """

    def build_occurrences(tokens: Column) -> Column:
        def add_context(word: Column, index: Column) -> Column:
            context_hash = F.hash(get(tokens, index - 1), get(tokens, index + 1))
            return struct(word.alias("word"), context_hash.alias("neighbours"))

        return transform(tokens, add_context)

    occurrences_df = examples.select(
        "toxic", inline(bind_once(_tokenize_text(), build_occurrences))
    ).distinct()
    grouped_by_word = occurrences_df.where(col("word").rlike(r"^\p{L}")).groupBy("word")
    return grouped_by_word.agg(
        count("*").alias("uses"), count_if("toxic").alias("hits")
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit by Newton's method with clipped steps and a unit normal prior centred on the defaults."""
    prior = weights = np.array(ToxicityModel.coefficients)
    for _ in range(100):
        probabilities = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (probabilities - labels) + weights - prior
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1.0, 4 * np.linalg.norm(step))
    return tuple(weights.round(6).tolist())


def _score_clauses(docs: DataFrame, key: str, insults: Lexicon) -> DataFrame:
    """Apply the grammar to each text and return its match statistics with the ``key`` column."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            b[start : start + ROWS_PER_SLICE]
            for b in batches
            for start in range(0, len(b), ROWS_PER_SLICE)
        )
        for batch in slices:
            evidence, explicit_evidence = np.zeros((2, len(batch)))
            clause_counts, worst_clauses = np.zeros(len(batch), np.int64), [
                (0.0, None)
            ] * len(batch)
            for row, clause, words in _iter_candidate_clauses(batch["tokens"], insults):
                weight = GRAMMAR.best_weight(clause, MATCH_LABELS)
                evidence[row] += weight
                explicit_evidence[row] += weight * (
                    GRAMMAR.best_weight(clause, ()) >= EXPLICIT_MATCH_THRESHOLD
                )
                clause_counts[row] += 1
                if weight > worst_clauses[row][0]:
                    worst_clauses[row] = weight, " ".join(words.to_pylist())
            yield pa.record_batch(
                {
                    key: batch[key],
                    "evidence": evidence,
                    "outright": explicit_evidence,
                    "n_tokens": batch["tokens"].value_lengths(),
                    "n_clauses": clause_counts,
                    "worst_clause": pa.array(
                        [text for _, text in worst_clauses], pa.string()
                    ),
                }
            )

    tokens_df = docs.select(key, _tokenize_text().alias("tokens"))
    numeric_fields = "evidence double, outright double, n_tokens int, n_clauses bigint"
    return tokens_df.mapInArrow(
        score_batches,
        f"{key} {tokens_df.dtypes[0][1]}, {numeric_fields}, worst_clause string",
    )


def _classify_words(words: pa.Array, insults: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's symbol index in ``ALPHABET`` and its token weight."""

    def look_up_values(keys: pa.Array, mapping: Mapping[str, float]) -> np.ndarray:
        indices = pc.index_in(keys, pa.array(list(mapping), pa.string())).fill_null(
            len(mapping)
        )
        return np.array([*mapping.values(), 0])[indices]

    whole_words = pc.binary_join_element_wise(words, "", " ")
    stems = (pc.utf8_slice_codeunits(whole_words, 0, length) for length in STEM_LENGTHS)
    weights = np.max(
        [look_up_values(entries, insults) for entries in (whole_words, *stems)], axis=0
    )
    symbol_by_word = {
        w: ALPHABET.index(name)
        for name, text in WORD_CLASSES.items()
        for w in text.split()
    }
    symbols = look_up_values(words, symbol_by_word)
    is_insult = (symbols == ALPHABET.index("word")) & (weights > 0)
    return np.where(is_insult, ALPHABET.index("insult"), symbols), np.where(
        is_insult, weights, 1.0
    )


def _iter_candidate_clauses(
    token_lists: pa.Array, insults: Lexicon
) -> Iterator[tuple[int, list, pa.Array]]:
    """Yield (row index, weighted symbols, tokens) for each clause with an insult or a harm verb.

    Other clauses cannot match. A clause that starts inside a quotation is prefixed with a quote
    symbol.
    """
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    codes = encoded.indices.to_numpy()
    symbols, weights = _classify_words(encoded.dictionary, insults)
    can_match = np.isin(symbols, [ALPHABET.index("insult"), ALPHABET.index("harm")])
    is_delimiter = np.array(
        pc.is_in(encoded.dictionary, pa.array(list(CLAUSE_DELIMITERS)))
    )

    offsets = sizes_to_offsets(token_lists.value_lengths().to_numpy())
    clause_bounds = np.sort(np.append(offsets, np.flatnonzero(is_delimiter[codes]) + 1))
    clause_indices = np.unique(
        np.searchsorted(clause_bounds, np.flatnonzero(can_match[codes]), "right")
    )
    starts = clause_bounds[clause_indices - 1]
    ends = clause_bounds[clause_indices]
    quoted_mask = _is_inside_quotes(
        starts,
        marks=np.flatnonzero((symbols == ALPHABET.index("quote"))[codes]),
        lines=np.sort(np.append(offsets, np.flatnonzero(pc.equal(tokens, "\n")) + 1)),
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    for row, start, end, is_quoted in zip(
        row_indices, starts, ends, quoted_mask.tolist()
    ):
        clause_codes = codes[start:end]
        clause = zip(
            (ALPHABET[symbol] for symbol in symbols[clause_codes]),
            weights[clause_codes].tolist(),
        )
        yield row, [("quote", 1.0)] * is_quoted + list(clause), tokens[start:end]


def _is_inside_quotes(
    positions: np.ndarray, marks: np.ndarray, lines: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions between an opening and a closing quote on the same line."""
    line_indices = np.searchsorted(lines, positions, "right")
    first_mark, next_mark, end_mark = np.searchsorted(
        marks, [lines[line_indices - 1], positions, lines[line_indices]]
    )
    return ((next_mark - first_mark) % 2 == 1) & (next_mark < end_mark)
