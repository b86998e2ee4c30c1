"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path, and the maximum-weight path determines the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Hashable, Iterable, Mapping
from dataclasses import dataclass

State = Hashable
Arc = tuple[str, float, State]
Rule = tuple[State, str, str, float, State]


@dataclass(frozen=True)
class Transducer:
    """A transducer whose ``arcs[state][symbol]`` lists (output, weight, next state) transitions."""

    start: State
    arcs: Mapping[State, Mapping[str, list[Arc]]]
    finals: Mapping[State, float]

    @classmethod
    def from_rules(
        cls,
        alphabet: Collection[str],
        finals: Mapping[State, float],
        rules: Iterable[Rule],
    ) -> Transducer:
        """Build a transducer from (state, input, output, weight, next state) rules.

        The first key of ``finals`` is the start state. A symbol with no rule in a state gets an
        identity self-loop.
        """
        explicit_arcs = defaultdict(list)
        for state, symbol, *arc in rules:
            explicit_arcs[state, symbol].append(tuple(arc))
        arcs = {
            state: {
                symbol: explicit_arcs[state, symbol] or [(symbol, 1.0, state)]
                for symbol in alphabet
            }
            for state in finals
        }
        return cls(next(iter(finals)), arcs, finals)

    def compose(self, other: Transducer) -> Transducer:
        """Feed this transducer's output into ``other``, keeping only reachable state pairs."""
        start = (self.start, other.start)
        arcs, pending = {}, [start]
        while pending:
            left, right = state = pending.pop()
            if state in arcs:
                continue
            arcs[state] = {
                symbol: [
                    (output, left_weight * right_weight, (left_next, right_next))
                    for intermediate, left_weight, left_next in transitions
                    for output, right_weight, right_next in other.arcs[right][
                        intermediate
                    ]
                    if left_weight * right_weight > 0
                ]
                for symbol, transitions in self.arcs[left].items()
            }
            pending += [
                target
                for transitions in arcs[state].values()
                for *_, target in transitions
            ]
        finals = {
            (left_state, right_state): self.finals[left_state]
            * other.finals[right_state]
            for left_state, right_state in arcs
        }
        return Transducer(start, arcs, finals)

    def best_weight(
        self, tokens: Iterable[tuple[str, float]], weighted_outputs: Collection[str]
    ) -> float:
        """Return the maximum path weight, using the Viterbi algorithm.

        A token's own weight is applied only when its output is in ``weighted_outputs``.
        """
        state_weights = {self.start: 1.0}
        for symbol, token_weight in tokens:
            next_weights: dict[State, float] = {}
            for state, path_weight in state_weights.items():
                for output, weight, target in self.arcs[state][symbol]:
                    total = (
                        path_weight
                        * weight
                        * (token_weight if output in weighted_outputs else 1.0)
                    )
                    next_weights[target] = max(total, next_weights.get(target, 0.0))
            state_weights = next_weights
        return max(
            (weight * self.finals[state] for state, weight in state_weights.items()),
            default=0.0,
        )
