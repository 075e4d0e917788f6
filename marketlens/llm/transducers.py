"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A weighted transition taken on an input symbol."""

    output: str
    weight: float
    target: Hashable


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer with start state 0. States with final weight 0 are non-accepting."""

    arcs: Sequence[Mapping[str, Sequence[Arc]]]
    finals: Sequence[float]

    @classmethod
    def build(
        cls,
        alphabet: Iterable[str],
        start: Hashable,
        get_arcs: Callable[[Hashable, str], Iterable[Arc]],
        get_final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> Transducer:
        """Build a transducer from all states reachable from ``start`` via ``get_arcs``."""
        states, state_ids, arcs = [start], {start: 0}, []

        def index_target(arc: Arc) -> Arc:
            if arc.target not in state_ids:
                state_ids[arc.target] = len(states)
                states.append(arc.target)
            return arc._replace(target=state_ids[arc.target])

        for state in states:
            arcs.append(
                {
                    symbol: list(map(index_target, get_arcs(state, symbol)))
                    for symbol in alphabet
                }
            )
        return cls(arcs, [get_final_weight(state) for state in states])

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def get_arcs(pair: tuple[int, int], symbol: str) -> Iterator[Arc]:
            for left in self.arcs[pair[0]][symbol]:
                for right in other.arcs[pair[1]][left.output]:
                    yield Arc(
                        right.output,
                        left.weight * right.weight,
                        (left.target, right.target),
                    )

        def get_final_weight(pair: tuple[int, int]) -> float:
            return self.finals[pair[0]] * other.finals[pair[1]]

        return Transducer.build(self.arcs[0], (0, 0), get_arcs, get_final_weight)
