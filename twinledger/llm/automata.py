"""Probabilistic automata inferred from example strings by state merging (ALERGIA; Carrasco and Oncina, 1994)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

SIGNIFICANCE = 0.05
# Cost of a transition not seen in the examples. The automaton stays in its current state.
UNSEEN_TRANSITION_BITS = 12.0

_END_SYMBOL = ""


@dataclass(frozen=True)
class Automaton:
    """Per-state transitions as {symbol: (next state, cost in bits)}. State 0 is initial; "" is the end symbol."""

    steps: list[dict[str, tuple[int, float]]]

    def bits(self, symbols: str) -> float:
        """Return the negative log2 probability of the string."""
        state, total = 0, 0.0
        for symbol in (*symbols, _END_SYMBOL):
            state, cost = self.steps[state].get(symbol, (state, UNSEEN_TRANSITION_BITS))
            total += cost
        return total


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[str, _State] = field(default_factory=dict)


def infer_automaton(
    examples: Iterable[str], significance: float = SIGNIFICANCE
) -> Automaton:
    """Build a prefix tree from the examples and merge states with statistically equivalent suffix distributions.

    Uses red-blue state merging. The most visited blue (frontier) state is merged into the most visited
    compatible red (confirmed) state, or promoted to red if there is none.
    """
    red_states = [_build_prefix_tree(examples)]
    while frontier := [
        (state, *edge)
        for state in red_states
        for edge in state.children.items()
        if edge[1] not in red_states
    ]:
        parent, symbol, candidate = max(
            frontier, key=lambda edge: edge[2].counts.total()
        )
        ranked_states = sorted(red_states, key=lambda state: -state.counts.total())
        target = next(
            (
                state
                for state in ranked_states
                if _are_states_compatible(state, candidate, significance)
            ),
            None,
        )
        if target is None:
            red_states.append(candidate)
        else:
            parent.children[symbol] = target
            _fold(target, candidate)

    def build_transition(state: _State, symbol: str) -> tuple[int, float]:
        return red_states.index(state.children.get(symbol, state)), math.log2(
            state.counts.total() / state.counts[symbol]
        )

    return Automaton(
        [
            {symbol: build_transition(state, symbol) for symbol in state.counts}
            for state in red_states
        ]
    )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.children.setdefault(symbol, _State())
        state.counts[_END_SYMBOL] += 1
    return root


def _are_states_compatible(
    red_state: _State, candidate: _State, significance: float
) -> bool:
    """Apply Hoeffding's test to the symbol frequencies of both states and their corresponding descendants."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(red_state, candidate)]
    while pairs:
        a, b = pairs.pop()
        visits_a, visits_b = a.counts.total(), b.counts.total()
        tolerance = scale * (visits_a**-0.5 + visits_b**-0.5)
        if any(
            abs(a.counts[s] / visits_a - b.counts[s] / visits_b) > tolerance
            for s in {*a.counts, *b.counts}
        ):
            return False
        pairs += [
            (a.children[symbol], child)
            for symbol, child in b.children.items()
            if symbol in a.children
        ]
    return True


def _fold(red_state: _State, candidate: _State) -> None:
    """Merge the candidate's subtree into the automaton, starting at `red_state`."""
    pairs = [(red_state, candidate)]
    while pairs:
        target, source = pairs.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if symbol in target.children:
                pairs.append((target.children[symbol], child))
            else:
                target.children[symbol] = child
