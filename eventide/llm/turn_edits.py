"""Cheapest edits that give a conversation a legal order of roles, found block by block.

A legal conversation is empty or has an optional system turn, then user and assistant turns in pairs. Costs run
backward: what finishing takes, for each state that the turns before can leave. Only the costs at the ends of
blocks are kept. Walking forward, a block's inner costs are worked out again, and among equally cheap edits the
one with the least letter is taken.

Each turn is one letter: the first letter of its role (``o`` for other roles), a capital if its text breaks off,
or ``x`` if it must go.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

Costs = tuple[int, ...]
#: States: nothing kept yet, after a system turn, after a user turn, after an assistant turn.
STATES = range(4)
KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
#: The state after the user or assistant turn that can come next.
FILLED = (2, 2, 3, 2)
AT_END: Costs = (0, 4, 2, 0)
MISSING_AT_END = ("", "IuIa", "Ia", "")
NEVER = 1 << 40
DELETE, INSERT, REROLE, BROKEN_OFF = 3, 2, 2, 1


def _moves(letter: str, state: int) -> list[tuple[str, int, int, bool]]:
    """Edits by letter: name, cost, next state, and whether the turn is done with."""
    broken = BROKEN_OFF if letter.isupper() else 0
    found = [("D", DELETE, state, True), ("I", INSERT, FILLED[state], False)]
    if letter != "x":
        kept = KEPT[letter.lower()][state] if letter.lower() in KEPT else None
        if kept is not None:
            found.append(("K", broken, kept, True))
        found.append(("R", REROLE + broken, FILLED[state], True))
    return found


@lru_cache(1 << 16)
def _costs_before(letter: str, after: Costs) -> Costs:
    costs = [min(cost + after[to] for _, cost, to, done in _moves(letter, state) if done) for state in STATES]
    for _ in range(2):
        costs = [min(costs[state], INSERT + costs[FILLED[state]]) for state in STATES]
    return tuple(costs)


@lru_cache(1 << 16)
def _edits_at(letter: str, after: Costs, state: int) -> tuple[str, int]:
    """The least edits up to and with one turn, each with the first letter of the role it gives, and the next state."""
    costs, edits = _costs_before(letter, after), ""
    while True:
        name, _, to, done = next(m for m in _moves(letter, state) if costs[state] == m[1] + (after if m[3] else costs)[m[2]])
        edits, state = edits + name + ("-" if name == "D" else "-sua"[to]), to
        if done:
            return edits, state


def _from_least(costs: Sequence[int]) -> tuple[Costs, int]:
    """``costs`` from the least one on, so that few different ones occur, and the least."""
    least = min(costs)
    return tuple(min(c - least, NEVER) if c < NEVER else NEVER for c in costs), least


def block_costs(letters: str) -> list[int]:
    """The cost of a block from each state to each state, as 16 numbers."""
    columns = []
    for end in STATES:
        costs, total = tuple(0 if state == end else NEVER for state in STATES), 0
        for letter in reversed(letters):
            costs, least = _from_least(_costs_before(letter, costs))
            total += least
        columns.append([c + total if c < NEVER else NEVER for c in costs])
    return [columns[end][start] for start in STATES for end in STATES]


def costs_at_ends(blocks: Sequence[Sequence[int]]) -> list[Costs]:
    """For each block of a conversation, what finishing takes from each state that the block can end in."""
    after, found = AT_END, []
    for block in reversed(blocks):
        after = _from_least(after)[0]
        found.append(after)
        after = tuple(min(block[4 * start + end] + after[end] for end in STATES) for start in STATES)
    return found[::-1]


def block_edits(letters: str, after: Costs, last: bool) -> list[tuple[int, list[str]]]:
    """For each state before a block: the state after it, and the edits at each of its turns."""
    following = [after]
    for letter in reversed(letters[1:]):
        following.append(_from_least(_costs_before(letter, following[-1]))[0])
    following.reverse()
    found = []
    for state in STATES:
        edits = []
        for letter, costs in zip(letters, following, strict=True):
            step, state = _edits_at(letter, costs, state)
            edits.append(step)
        if last:
            edits[-1] += MISSING_AT_END[state]
        found.append((state, edits))
    return found


def states_before(ends: Sequence[Sequence[int]]) -> list[int]:
    """The state before each block, from the state that each block leaves for each state before it."""
    found = [0]
    for block in ends[:-1]:
        found.append(block[found[-1]])
    return found
