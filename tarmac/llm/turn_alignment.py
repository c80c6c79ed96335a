"""Cheapest edits that make a sequence of chat turns alternate, found in linear space.

A repaired conversation is empty or an optional system turn followed by user and
assistant turns in pairs. While it is written, it is in one of four states: nothing
written yet, or after a system, user or assistant turn. Of the cheapest ways, the one
whose edits read least as text counts.
"""

from __future__ import annotations

import math
from functools import lru_cache

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLES = (None, "system", "user", "assistant")

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3

# The state after one more turn of the role that is due, and after a turn that is kept as it is.
_DUE = (USER, USER, ASSISTANT, USER)
_KEPT = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER,
}

#: What the end of a conversation adds after each state.
ENDINGS = ("", "II", "I", "")


@lru_cache
def turn_moves(turn: str) -> tuple:
    """``moves[before][after]``: cost and edits of the best way past one turn, or None.

    ``turn`` is the first letter of its role, in upper case if its text is cut off.
    Turns may be inserted before it.
    """
    moves = [[None] * 4 for _ in STATES]
    for before in STATES:
        state, inserts = before, ""
        while len(inserts) <= 2:
            cut = TRUNCATED * turn.isupper()
            ways = [(state, DELETE, "D"), (_DUE[state], REROLE + cut, "R"), (_KEPT.get((state, turn.lower())), cut, "K")]
            for after, cost, edit in ways:
                way = (INSERT * len(inserts) + cost, inserts + edit)
                if after is not None and (moves[before][after] is None or way < moves[before][after]):
                    moves[before][after] = way
            state, inserts = _DUE[state], inserts + "I"
    return tuple(map(tuple, moves))


def _moves(step) -> tuple:
    return turn_moves(step) if isinstance(step, str) else step


@lru_cache(1 << 16)
def _past(costs: tuple, step) -> tuple[tuple, int]:
    """Costs and order of the best ways to each state after one more step, and what was taken off all costs."""
    best = [None] * 4
    for here, moves in zip(costs, _moves(step)):
        for after, move in enumerate(moves if here else ()):
            # No way is the beginning of another one, so the first difference decides.
            if move and (best[after] is None or (here[0] + move[0], here[1], move[1]) < best[after]):
                best[after] = (here[0] + move[0], here[1], move[1])
    least, order = min(way[0] for way in best if way), sorted({way[1:] for way in best if way})
    return tuple(way and (way[0] - least, order.index(way[1:])) for way in best), least


@lru_cache(1 << 16)
def _before(step, costs: tuple) -> tuple[tuple, float]:
    """Costs from each state before a step to the end, and what was taken off all of them."""
    best = [min((move[0] + costs[after] for after, move in enumerate(moves) if move), default=math.inf) for moves in _moves(step)]
    least = min(best)
    return tuple(cost - least for cost in best), least


def costs_after(steps, entry: int) -> tuple:
    """For each state: cost and order of the best way there through all steps, or None."""
    costs, total = tuple((0, 0) if state == entry else None for state in STATES), 0
    for step in steps:
        costs, less = _past(costs, step)
        total += less
    return tuple(way and (way[0] + total, way[1]) for way in costs)


def _costs_before(steps, leaving: int) -> tuple:
    costs = tuple(0 if state == leaving else math.inf for state in STATES)
    for step in reversed(steps):
        costs, _ = _before(step, costs)
    return costs


def best_states(steps, entry: int, leaving: int) -> list[int]:
    """The state after each step on the best way from one state to another.

    Forward costs of the first half and backward costs of the second meet in the
    middle. The best crossing there splits the task into two smaller ones, so no more
    than eight numbers are kept at a time. ``steps`` holds turns, or whole blocks of
    them as ``costs_after`` for each entry state.
    """
    if len(steps) < 2:
        return [leaving] * len(steps)
    first, second = steps[: len(steps) // 2], steps[len(steps) // 2 :]
    ahead, back = costs_after(first, entry), _costs_before(second, leaving)
    crossing = min((s for s in STATES if ahead[s]), key=lambda s: (ahead[s][0] + back[s], ahead[s][1]))
    return best_states(first, entry, crossing) + best_states(second, crossing, leaving)


def best_ending(costs: tuple) -> tuple[int, int]:
    """Total cost and last state of the best whole way."""
    total = lambda s: costs[s][0] + INSERT * len(ENDINGS[s])
    last = min((s for s in STATES if costs[s]), key=lambda s: (total(s), costs[s][1]))
    return total(last), last


def written_roles(edits: str, before: int) -> list[str | None]:
    """The roles of the turns that edits write after a state; None for one that keeps its own."""
    roles = []
    for edit in edits:
        if edit in "IR":
            before = _DUE[before]
            roles.append(ROLES[before])
        elif edit == "K":
            roles.append(None)
    return roles
