"""Weighted finite-state transducers in which weights multiply along a path and the maximum-weight path is selected."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

# (output symbol, next state, weight)
Arc = tuple[str, Hashable, float]


@dataclass(frozen=True)
class Transducer:
    """Emits one output symbol per input symbol. `arcs(state, symbol)` returns the outgoing transitions."""

    start: Hashable
    arcs: Callable[[Any, str], Iterable[Arc]]
    final_weight: Callable[[Any], float] = lambda state: 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, using the output of `first` as the input of `second`."""

    def arcs(state: tuple[Hashable, Hashable], symbol: str) -> Iterator[Arc]:
        for intermediate_symbol, first_state, first_weight in first.arcs(
            state[0], symbol
        ):
            for output_symbol, second_state, second_weight in second.arcs(
                state[1], intermediate_symbol
            ):
                yield output_symbol, (
                    first_state,
                    second_state,
                ), first_weight * second_weight

    def final_weight(state: tuple[Hashable, Hashable]) -> float:
        return first.final_weight(state[0]) * second.final_weight(state[1])

    return Transducer((first.start, second.start), arcs, final_weight)


class Matcher:
    """A transducer compiled into transition tables over its reachable states."""

    def __init__(self, transducer: Transducer, alphabet: Iterable[str]) -> None:
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._arcs: dict[str, list[list[tuple[int, float]]]] = {
            symbol: [] for symbol in alphabet
        }
        for state in states:
            for symbol, transitions in self._arcs.items():
                transitions.append([])
                for _, next_state, weight in transducer.arcs(state, symbol):
                    if state_ids.setdefault(next_state, len(states)) == len(states):
                        states.append(next_state)
                    transitions[-1].append((state_ids[next_state], weight))
        self._final_weights = [transducer.final_weight(state) for state in states]

    def best_weight(self, symbols: Iterable[str]) -> float:
        """Return the maximum weight of any path that consumes all `symbols`, or 0 if there is none."""
        active = {0: 1.0}
        for symbol in symbols:
            transitions, next_active = self._arcs[symbol], {}
            for state, path_weight in active.items():
                for next_state, weight in transitions[state]:
                    if path_weight * weight > next_active.get(next_state, 0.0):
                        next_active[next_state] = path_weight * weight
            active = next_active
        return max(
            (weight * self._final_weights[state] for state, weight in active.items()),
            default=0.0,
        )
