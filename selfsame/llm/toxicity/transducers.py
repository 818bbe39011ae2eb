"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    state: Hashable
    output: str
    weight: float = 1.0


# Transition table indexed by state id, then by input symbol. State 0 is the start state.
Transducer = list[dict[str, Arc]]


def build_transducer(
    transition: Callable[[Hashable, str], Arc], start: Hashable, alphabet: Sequence[str]
) -> Transducer:
    """Build the transition table for all states reachable from ``start`` via ``transition``."""
    states, state_ids, table = [start], {start: 0}, []
    while len(table) < len(states):
        arcs = {symbol: transition(states[len(table)], symbol) for symbol in alphabet}
        for arc in arcs.values():
            if arc.state not in state_ids:
                state_ids[arc.state] = len(states)
                states.append(arc.state)
        table.append(
            {
                symbol: arc._replace(state=state_ids[arc.state])
                for symbol, arc in arcs.items()
            }
        )
    return table


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second`` and multiplying their weights."""

    def transition(states: tuple[int, int], symbol: str) -> Arc:
        first_arc = first[states[0]][symbol]
        second_arc = second[states[1]][first_arc.output]
        return Arc(
            (first_arc.state, second_arc.state),
            second_arc.output,
            first_arc.weight * second_arc.weight,
        )

    return build_transducer(transition, (0, 0), list(first[0]))
