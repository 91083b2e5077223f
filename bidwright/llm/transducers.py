"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed over paths (Mohri, Pereira and Riley, 2002).
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A weighted transition that emits ``output`` and moves to state ``target``."""

    output: str
    target: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """Arcs indexed by state and input symbol, plus final weights. State 0 is the start state."""

    arcs: list[dict[str, list[Arc]]]
    finals: list[float]

    @classmethod
    def explore(
        cls,
        alphabet: Sequence[str],
        start: Hashable,
        transition_fn: Callable[[Hashable, str], Iterable[Arc]],
        final_weight_fn: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> "Transducer":
        """Build a transducer from all states reachable from ``start`` via ``transition_fn``."""
        state_ids, states, arcs = {start: 0}, [start], []
        for state in states:
            arcs.append({symbol: [] for symbol in alphabet})
            for symbol in alphabet:
                for arc in transition_fn(state, symbol):
                    if arc.target not in state_ids:
                        state_ids[arc.target] = len(states)
                        states.append(arc.target)
                    arcs[-1][symbol].append(
                        Arc(arc.output, state_ids[arc.target], arc.weight)
                    )
        return cls(arcs, [final_weight_fn(state) for state in states])

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that applies this transducer and then ``other``."""

        def get_arcs(pair: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for left in self.arcs[pair[0]][symbol]:
                for right in other.arcs[pair[1]][left.output]:
                    yield Arc(
                        right.output,
                        (left.target, right.target),
                        left.weight * right.weight,
                    )

        def get_final_weight(pair: tuple[int, int]) -> float:
            return self.finals[pair[0]] * other.finals[pair[1]]

        return Transducer.explore(
            list(self.arcs[0]), (0, 0), get_arcs, get_final_weight
        )

    def weigh(self, tokens: Iterable[tuple[str, float]]) -> float:
        """Return the total weight of all paths over ``(symbol, weight)`` tokens.

        A token's weight applies only on arcs whose output differs from the input symbol.
        """
        state_weights = {0: 1.0}
        for symbol, token_weight in tokens:
            next_weights = defaultdict(float)
            for state, acc in state_weights.items():
                for output, target, weight in self.arcs[state][symbol]:
                    next_weights[target] += (
                        acc * weight * (1 if output == symbol else token_weight)
                    )
            state_weights = next_weights
        return sum(
            weight * self.finals[state] for state, weight in state_weights.items()
        )
