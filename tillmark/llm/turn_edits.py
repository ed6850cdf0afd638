"""Find the minimum-cost edits that make the roles in a sequence of turns alternate.

The role initials of a valid conversation match ``(s?(ua)+)?``. The state of a repair is the last
initial it emitted. Dynamic programming tracks the minimum-cost edit sequence (the *audit*) that
reaches each state, breaking ties lexicographically.
"""

from collections.abc import Iterable, Sequence
from itertools import product
from typing import NamedTuple

from tillmark.llm.edit_prefixes import Prefix

START_STATE = "^"
# A turn is encoded as its role initial (``x`` for unknown roles) and a one-character fault code.
INITIALS = "suax"
SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
# Insertions needed to complete a conversation from each state.
FINAL_EDITS = {START_STATE: "", "s": "II", "u": "I", "a": ""}

# Costs of Keep, Reassign role, Delete and Insert, and the penalty for retaining a truncated turn.
_COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
_TRUNCATION_COST = 3
_NEXT_STATE = {START_STATE: "u", "s": "u", "u": "a", "a": "u"}
_END_STATE = "$"


class Transition(NamedTuple):
    """A weighted state transition. The symbol sequences within a step are prefix-free."""

    entry: str
    exit: str
    cost: int
    symbols: Sequence[int]


def find_min_cost_paths(
    steps: Iterable[Sequence[Transition]], entry: str
) -> dict[str, tuple[int, Prefix]]:
    """Return each reachable state's minimum cost and symbols, taking one transition per step."""
    best = {entry: (0, Prefix())}
    for transitions in steps:
        next_best = {}
        for source, target, step_cost, symbols in transitions:
            if source not in best:
                continue
            cost = best[source][0] + step_cost
            existing = next_best.get(target)
            if existing is None or cost <= existing[0]:
                prefix = best[source][1].extended(symbols)
                if existing is None or cost < existing[0] or prefix < existing[1]:
                    next_best[target] = cost, prefix
        best = next_best
    return best


def find_best_repair(initials: str, faults: str) -> tuple[int, str]:
    """Return the cost and audit of the best repair for a whole conversation."""
    steps = [_TURN_TRANSITIONS[turn] for turn in zip(initials, faults)]
    cost, prefix = find_min_cost_paths([*steps, _FINAL_TRANSITIONS], START_STATE)[
        _END_STATE
    ]
    return cost, bytes(prefix.symbols()).decode()


def find_segment_repairs(
    initials: str, faults: str, entry_states: Iterable[str]
) -> list[tuple]:
    """Return the best ``(entry, exit, cost, audit)`` for each pair of states, sorted by audit."""
    steps = [_TURN_TRANSITIONS[turn] for turn in zip(initials, faults)]
    repairs = [
        (entry, state, cost, bytes(prefix.symbols()).decode())
        for entry in entry_states
        for state, (cost, prefix) in find_min_cost_paths(steps, entry).items()
    ]
    return sorted(repairs, key=lambda repair: repair[-1])


def find_best_repair_chain(
    segments: Iterable[Sequence[tuple[str, str, int]]],
) -> tuple[int, list[int]]:
    """Return a conversation's minimum cost and the index of the repair chosen for each segment.

    :func:`find_segment_repairs` sorts repairs by audit, so comparing indices is equivalent to
    comparing audits.
    """
    steps = [
        [Transition(*repair, [index]) for index, repair in enumerate(segment)]
        for segment in segments
    ]
    final_step = [transition._replace(symbols=[]) for transition in _FINAL_TRANSITIONS]
    cost, prefix = find_min_cost_paths([*steps, final_step], START_STATE)[_END_STATE]
    return cost, prefix.symbols()


def written_turns(
    audit: str, initials: str, entry: str
) -> list[tuple[str, int | None, str]]:
    """Return ``(edit, source turn index or None, resulting state)`` for each non-delete edit."""
    state = entry
    turns = iter(enumerate(initials))
    output_turns = []
    for edit in audit:
        index, initial = (None, None) if edit == "I" else next(turns)
        if edit != "D":
            state = initial if edit == "K" else _NEXT_STATE[state]
            output_turns.append((edit, index, state))
    return output_turns


def _build_turn_transitions(initial: str, fault: str) -> list[Transition]:
    """Build the minimum-cost transitions for one turn, including any preceding insertions."""
    candidates_by_states = {}
    for entry in _NEXT_STATE:
        state = entry
        for insertions in ("", "I", "II"):
            exit_states = {"D": state}
            if fault not in (BLANK, DUPLICATE):
                exit_states["R"] = _NEXT_STATE[state]
                if initial == _NEXT_STATE[state] or (state, initial) == (
                    START_STATE,
                    "s",
                ):
                    exit_states["K"] = initial
            for edit, target in exit_states.items():
                cost = sum(_COSTS[op] for op in insertions + edit)
                cost += _TRUNCATION_COST * (fault == TRUNCATED and edit != "D")
                candidates_by_states.setdefault((entry, target), []).append(
                    (cost, (insertions + edit).encode())
                )
            state = _NEXT_STATE[state]
    transitions = (
        Transition(*states, *min(candidates))
        for states, candidates in candidates_by_states.items()
    )
    return sorted(transitions, key=lambda transition: transition.cost)


_TURN_TRANSITIONS = {
    turn: _build_turn_transitions(*turn)
    for turn in product(INITIALS, SOUND + BLANK + DUPLICATE + TRUNCATED)
}
_FINAL_TRANSITIONS = [
    Transition(state, _END_STATE, len(edits) * _COSTS["I"], edits.encode())
    for state, edits in FINAL_EDITS.items()
]
