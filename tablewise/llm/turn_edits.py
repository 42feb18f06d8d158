"""The cheapest edits that give a conversation well-formed turns, worked out run by run.

A well-formed conversation is empty, or has an optional system turn and then pairs of a user and an assistant
turn. Every turn is one symbol of role and fault. A symbol moves between four states (nothing yet, after system,
after user, after assistant) at certain costs, which is a matrix in the min-plus algebra. A run of equal symbols is
a power of that matrix, put together from cached powers of two.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

#: Faults of a turn, in the order in which they are looked for.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Classes of roles by their first letter; all others are one class.
ROLES = "sua"
#: What a symbol stands for: 4 * class of the role + fault.
SYMBOLS = 16

NEVER = 1 << 60
KEEP = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: State after the next turn that a pattern of pairs asks for; such a turn can be inserted, or another made into it.
NEXT = (2, 2, 3, 2)
INSERT, REROLE, DELETE, CUT_OFF = 2, 2, 3, 1
#: Cost of the turns still missing at the end.
CLOSING = (0, 4, 2, 0)

Vector = tuple[int, int, int, int]


def _moves(symbol: int, state: int) -> dict[str, tuple[int, int]]:
    """Edits that use up the turn, with their cost and the state they lead to."""
    role, fault = divmod(symbol, 4)
    moves = {"D": (DELETE, state)}
    if fault in (SOUND, TRUNCATED):
        extra = CUT_OFF * (fault == TRUNCATED)
        kept = KEEP.get(ROLES[role:role + 1], {}).get(state)
        if kept is not None:
            moves["K"] = (extra, kept)
        moves["R"] = (REROLE + extra, NEXT[state])
    return moves


MOVES = [[_moves(symbol, state) for state in range(4)] for symbol in range(SYMBOLS)]


@lru_cache(maxsize=None)
def power(symbol: int, k: int) -> tuple[Vector, ...]:
    """Least cost from state to state over 2**k turns of one symbol; missing turns are inserted before a turn, not after."""
    if k:
        half = power(symbol, k - 1)
        return tuple(tuple(min(a + b[end] for a, b in zip(row, half)) for end in range(4)) for row in half)
    table = []
    for state in range(4):
        row, spent = [NEVER] * 4, 0
        for _ in range(4):
            for cost, end in MOVES[symbol][state].values():
                row[end] = min(row[end], spent + cost)
            state, spent = NEXT[state], spent + INSERT
        table.append(tuple(row))
    return tuple(table)


def before_run(symbol: int, turns: int, after: Vector) -> Vector:
    """Least cost to go from each state before a run, given that after it."""
    k = 0
    while turns:
        if turns & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in power(symbol, k))
        turns >>= 1
        k += 1
    return after


def runs(symbols: list[int]) -> list[tuple[int, int]]:
    return [(s, len(list(same))) for s, same in groupby(symbols)]


def costs(symbols: list[int]) -> list[list[int]]:
    """Least cost from each state (row) to each state over all symbols."""
    ends = [[0 if a == b else NEVER for a in range(4)] for b in range(4)]
    for symbol, turns in reversed(runs(symbols)):
        ends = [before_run(symbol, turns, tuple(end)) for end in ends]
    return [[min(end[state], NEVER) for end in ends] for state in range(4)]


def _unroll(symbol: int, turns: int, state: int, after: Vector, edits: list[str]) -> int:
    """Append the edits of a run, the alphabetically first of the cheapest; return the state after it."""
    if turns > 1:
        half = 1 << (turns - 1).bit_length() - 1
        state = _unroll(symbol, turns - half, state, before_run(symbol, half, after), edits)
        return _unroll(symbol, half, state, after, edits)
    left = before_run(symbol, 1, after)
    while True:
        moves = MOVES[symbol][state]
        if moves["D"][0] + after[state] == left[state]:
            edits.append("D")
            return state
        if INSERT + left[NEXT[state]] == left[state]:
            edits.append("I")
            state = NEXT[state]
            continue
        edits.append("K" if "K" in moves and moves["K"][0] + after[moves["K"][1]] == left[state] else "R")
        return moves[edits[-1]][1]


def cheapest_edits(symbols: list[int], state: int = 0, after: Vector = CLOSING, last: bool = True) -> tuple[str, int]:
    """Edits (Delete, Insert, Keep, Rerole) from ``state`` on, and the state after them.

    ``after`` is the least cost of what follows; if nothing does, the edits end with the turns still missing.
    """
    parts, ahead = runs(symbols), [after]
    for symbol, turns in reversed(parts):
        ahead.append(before_run(symbol, turns, ahead[-1]))
    ahead.pop()
    edits: list[str] = []
    for (symbol, turns), rest in zip(parts, reversed(ahead)):
        state = _unroll(symbol, turns, state, rest, edits)
    if last:
        edits += "I" * (CLOSING[state] // INSERT)
    return "".join(edits), state


def cost_of(symbols: list[int], edits: str) -> int:
    """What the edits cost; inserted turns use up no symbol."""
    used = zip(edits.replace("I", ""), symbols)
    return INSERT * edits.count("I") + REROLE * edits.count("R") + DELETE * edits.count("D") + CUT_OFF * sum(e != "D" and s % 4 == TRUNCATED for e, s in used)


def may_follow(before: int, after: int) -> bool:
    """Whether a turn of the second symbol's role may come right after one of the first's."""
    return (before // 4, after // 4) in {(ROLES.index(a), ROLES.index(b)) for a, b in ("su", "ua", "au")}


def edited_turns(symbols: list[int], edits: str, state: int) -> list[tuple[str, int | None, str | None]]:
    """For each edit its letter, the turn it applies to (None if inserted), and the role it gives (None if unchanged)."""
    out, turn = [], 0
    for edit in edits:
        if edit in "IR":
            state = NEXT[state]
            role = "user" if state == 2 else "assistant"
        else:
            role = None
            if edit == "K":
                state = MOVES[symbols[turn]][state]["K"][1]
        out.append((edit, None if edit == "I" else turn, role))
        turn += edit != "I"
    return out
