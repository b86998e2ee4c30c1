"""Common subexpression elimination for the scores of a batch of queries.

A query's score is a sum over its terms, so the partial sum for a set of terms shared by several
queries only needs to be computed once. Shared sets can be built from smaller ones, forming a
directed acyclic graph with terms as leaves and queries as roots.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np

# Maps a term to the distinct documents that contain it and its contribution to their scores.
PostingsLookup = Callable[[int], tuple[np.ndarray, np.ndarray]]


class SumNode(NamedTuple):
    """The sum of ``terms``, weighted by their counts, and the earlier nodes listed in ``parts``."""

    terms: dict[int, int]
    parts: list[int]


class _Operand(NamedTuple):
    """One occurrence of a term in a query, numbered from 1. Occurrence 0 denotes a shared node."""

    number: int
    occurrence: int


@dataclass(frozen=True)
class QuerySharingGraph:
    """A DAG of ``shared`` nodes in topological order, plus one node per query."""

    shared: list[SumNode]
    queries: list[SumNode]

    @classmethod
    def mine(cls, queries: Sequence[Sequence[int]]) -> QuerySharingGraph:
        """Build the graph by greedily factoring shared term sets out of lists of term IDs.

        Each step pairs the most frequent operand with the one it co-occurs with most often. The
        operands common to all queries containing both are replaced by a shared node, which then
        becomes an operand itself.
        """
        query_operands = [
            {
                _Operand(term, n + 1)
                for term, count in Counter(terms).items()
                for n in range(count)
            }
            for terms in queries
        ]
        queries_by_operand: dict[_Operand, set[int]] = defaultdict(set)
        for query_id, operands in enumerate(query_operands):
            for operand in operands:
                queries_by_operand[operand].add(query_id)

        shared = []
        heap = sorted(
            (-len(query_ids), operand)
            for operand, query_ids in queries_by_operand.items()
        )
        while heap and heap[0][0] < -1:
            priority, operand = heapq.heappop(heap)
            if -priority == len(queries_by_operand[operand]):
                cooccurrences = Counter(
                    chain.from_iterable(
                        query_operands[q] for q in queries_by_operand[operand]
                    )
                )
                del cooccurrences[operand]
                best_match = max(cooccurrences, key=cooccurrences.get, default=None)
                if cooccurrences[best_match] < 2:
                    continue
                node, matching_queries = (
                    _Operand(len(shared), 0),
                    queries_by_operand[operand] & queries_by_operand[best_match],
                )
                common = set.intersection(
                    *(query_operands[query_id] for query_id in matching_queries)
                )
                shared.append(_build_sum_node(common))
                for query_id in matching_queries:
                    query_operands[query_id] = query_operands[query_id] - common | {
                        node
                    }
                for member in common:
                    queries_by_operand[member] -= matching_queries
                queries_by_operand[node] = matching_queries
                heapq.heappush(heap, (-len(matching_queries), node))
            heapq.heappush(heap, (-len(queries_by_operand[operand]), operand))
        return cls(shared, list(map(_build_sum_node, query_operands)))

    @property
    def nodes(self) -> list[SumNode]:
        return self.shared + self.queries

    def evaluate(self, postings: PostingsLookup, num_docs: int) -> np.ndarray:
        """Accumulate scores per node and document, and return the rows for the query nodes."""
        accumulators = np.zeros((len(self.nodes), num_docs), np.int64)
        for accumulator, node in zip(accumulators, self.nodes):
            for part in node.parts:
                accumulator += accumulators[part]
            for term, count in node.terms.items():
                doc_indices, term_scores = postings(term)
                accumulator[doc_indices] += count * term_scores
        return accumulators[len(self.shared) :]


def _build_sum_node(operands: Iterable[_Operand]) -> SumNode:
    sorted_operands = sorted(operands)
    terms = Counter(number for number, occurrence in sorted_operands if occurrence)
    return SumNode(
        dict(terms),
        [number for number, occurrence in sorted_operands if not occurrence],
    )
