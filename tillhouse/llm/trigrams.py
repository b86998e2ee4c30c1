"""Build a trigram inverted index and derive Boolean trigram queries from regular expressions.

The derivation follows Cox, "Regular expression matching with a trigram index" (2012). The index and
queries are case-insensitive, so a query may return false positives but never false negatives.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

from tillhouse.llm.corpus import null_to_empty

MAX_EXACT_STRINGS = 12


@dataclass(frozen=True)
class Query:
    """An AND (if ``needs_all``) or OR of terms, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: tuple[str | Query, ...]

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams for t in self.terms)
        )

    def holds(self, doc_trigrams: Column) -> Column:
        """Evaluate the query against an array column of each document's trigrams."""
        conditions = (
            (
                array_contains(doc_trigrams, term)
                if isinstance(term, str)
                else term.holds(doc_trigrams)
            )
            for term in self.terms
        )
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, conditions, lit(self.needs_all))


MATCH_ALL = Query(True, ())

# Analysis of a subpattern: the exact set of strings it can match, or a query all matches satisfy.
MatchInfo = set[str] | Query


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Return the (``trigram``, ``doc_id``) postings of the lowercased texts.

    A full index can be stored and reused for any pattern. An index restricted to ``trigrams`` is
    much smaller. Null texts and texts shorter than three characters produce no postings.
    """
    trigram_regex = "..."
    if trigrams:
        chars_by_position = (sorted(set(chars)) for chars in zip(*trigrams))
        trigram_regex = "".join(
            "[" + "".join(rf"\x{{{ord(c):x}}}" for c in cs) + "]"
            for cs in chars_by_position
        )
    matches = regexp_extract_all(
        lower(null_to_empty()), lit(f"(?s)(?=({trigram_regex}))"), 1
    )
    postings_df = docs.select(
        explode(array_distinct(matches)).alias("trigram"), "doc_id"
    )
    return (
        postings_df
        if trigrams is None
        else postings_df.where(col("trigram").isin(*trigrams))
    )


def build_trigram_query(pattern: str) -> Query:
    """Derive a query that every matching text satisfies, falling back to ``MATCH_ALL``."""
    return _to_query(_analyze_sequence(syntax.parse(pattern)))


def _all_of(terms: Iterable[str | Query]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(queries: Iterable[Query]) -> Query:
    terms = tuple(dict.fromkeys(queries))
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _to_query(known: MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(known)
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> MatchInfo:
    return _analyze_concatenation(_analyze_node(*node) for node in nodes)


def _analyze_concatenation(parts: Iterable[MatchInfo]) -> MatchInfo:
    """Expand consecutive parts into exact strings up to ``MAX_EXACT_STRINGS``, and AND the groups."""
    required, exact_strings = [], {""}
    for part in parts:
        if isinstance(part, Query):
            required += [_to_query(exact_strings), part]
            exact_strings = {""}
        elif len(exact_strings) * len(part) > MAX_EXACT_STRINGS:
            required.append(_to_query(exact_strings))
            exact_strings = part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return _all_of([*required, _to_query(exact_strings)]) if required else exact_strings


def _analyze_alternation(parts: list[MatchInfo]) -> MatchInfo:
    if all(isinstance(part, set) for part in parts):
        exact_strings = set().union(*parts)
        if len(exact_strings) <= MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_to_query, parts))


def _analyze_node(opcode: int, argument: int | tuple | list) -> MatchInfo:
    # Only ASCII is expanded, because Python and the JVM may case-fold other characters differently.
    match opcode, argument:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.RANGE, (low, high) if high < 128:
            return {chr(code).lower() for code in range(low, high + 1)}
        case syntax.IN, members:
            return _analyze_alternation([_analyze_node(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (*_, body):
            return _analyze_sequence(body)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (0, 1, body):
            return _analyze_alternation([{""}, _analyze_sequence(body)])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_count, max_count, body):
            repeats = [_analyze_sequence(body)] * min(min_count, 3)
            return _analyze_concatenation(
                repeats if len(repeats) == max_count else [*repeats, MATCH_ALL]
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return MATCH_ALL
