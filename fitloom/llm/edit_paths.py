"""Find the minimum-cost edits that make a conversation's roles alternate, encoding each path as one big integer.

A path's weight stores its cost in the high bits. The low bits store its edits as left-aligned octal digits,
zero-padded to a fixed width. The digits sort in the same order as the edit codes, so the smallest integer is the
cheapest path, with ties broken by the ASCII order of the audit string. Paths are selected solely by integer `min`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

# The state is the last role in the repaired conversation so far. `CLOSED` is the terminal state.
EMPTY, SYSTEM, USER, ASSISTANT, CLOSED = STATES = range(5)

# An outline encodes each message as its role's initial (`?` for other roles), then its defect's initial, if any.
ROLE_INITIALS = ("s", "u", "a")
END = "$"

_DIGITS = {"D": "1", "I": "2", "K": "3", "R": "4"}
_EDITS = {digit: edit for edit, digit in _DIGITS.items()}
_DIGIT_BITS = 3


@dataclass(frozen=True)
class EditCosts:
    """Positive integer costs per edit. Keeping a message is free, but retaining a `truncated` one adds a penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert, self.truncated) < 1:
            raise ValueError("Edit costs must be positive")


class Move(NamedTuple):
    """A state transition, encoded as nonzero octal digits."""

    source: int
    target: int
    cost: int
    digits: str


class Edit(NamedTuple):
    """An edit's code, cost, input `message` index, assigned role, and number of preceding output messages."""

    edit: str
    cost: int
    message: int | None
    role: str | None
    turn: int


Step = Sequence[Move]


def find_shortest_paths(steps: Sequence[Step], end: int) -> dict[int, Move]:
    """Return the minimum-weight path from each state that can reach `end` by taking one move per step."""
    width = sum(max(len(move.digits) for move in step) for step in steps)
    low_bits = _DIGIT_BITS * width
    low_mask = (1 << low_bits) - 1
    weights = {end: 0}
    for step in reversed(steps):
        next_weights, weights = weights, {}
        for source, target, cost, digits in step:
            if target in next_weights:
                encoded = (
                    int(digits or "0", 8) << low_bits | next_weights[target] & low_mask
                ) >> _DIGIT_BITS * len(digits)
                weight = (
                    (next_weights[target] >> low_bits) + cost
                ) << low_bits | encoded
                weights[source] = min(weight, weights.get(source, weight))
    return {
        source: Move(
            source,
            end,
            weight >> low_bits,
            f"{weight & low_mask:0{width}o}".rstrip("0"),
        )
        for source, weight in weights.items()
    }


def compose_steps(steps: Sequence[Step]) -> Step:
    """Compose consecutive steps into one that has the best path between each pair of states, encoded as its rank.

    No path through the steps is a prefix of another, so ranks break ties exactly as the full encodings would.
    """
    paths = [
        path for end in STATES for path in find_shortest_paths(steps, end).values()
    ]
    by_source = groupby(
        sorted(paths, key=attrgetter("source", "digits")), attrgetter("source")
    )
    return [
        path._replace(digits=str(rank))
        for _, group in by_source
        for rank, path in enumerate(group, 1)
    ]


def find_boundary_states(
    composed_steps: Sequence[Step], start: int, end: int
) -> list[int]:
    """Return the states before, between and after the composed steps along the best path."""
    states = [start]
    for step, digit in zip(
        composed_steps,
        find_shortest_paths(composed_steps, end)[start].digits,
        strict=True,
    ):
        states += [
            move.target
            for move in step
            if (move.source, move.digits) == (states[-1], digit)
        ]
    return states


def build_outline_steps(outline: str, costs: EditCosts) -> list[Step]:
    """Build two steps per space-separated outline symbol: optional insertions, then the symbol itself."""
    symbols = outline.split()
    steps = {symbol: _symbol_step(symbol, costs) for symbol in set(symbols)}
    insertions = []
    for source in STATES[:CLOSED]:
        targets = (
            source,
            _next_expected_role(source),
            _next_expected_role(_next_expected_role(source)),
        )
        insertions += [
            Move(source, target, n * costs.insert, n * _DIGITS["I"])
            for n, target in enumerate(targets)
        ]
    return [step for symbol in symbols for step in (insertions, steps[symbol])]


def find_best_edits(outline: str, start: int, end: int, costs: EditCosts) -> list[Edit]:
    """Return the edits along the best path through an outline from state `start` to state `end`."""
    symbols, edits = outline.split(), []
    state, message_index, turn = start, 0, 0
    for digit in find_shortest_paths(build_outline_steps(outline, costs), end)[
        start
    ].digits:
        edit = _EDITS[digit]
        role = (
            {USER: "user", ASSISTANT: "assistant"}[_next_expected_role(state)]
            if edit in "IR"
            else None
        )
        if edit == "I":
            edits.append(Edit(edit, costs.insert, None, role, turn))
            state = _next_expected_role(state)
        else:
            (move,) = [
                m
                for m in _message_moves(state, symbols[message_index], costs)
                if m.digits == digit
            ]
            edits.append(Edit(edit, move.cost, message_index, role, turn))
            state, message_index = move.target, message_index + 1
        turn += edit != "D"
    return edits


def _next_expected_role(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _symbol_step(symbol: str, costs: EditCosts) -> Step:
    if symbol == END:
        return [Move(source, CLOSED, 0, "") for source in (EMPTY, ASSISTANT)]
    return [
        move
        for source in STATES[:CLOSED]
        for move in _message_moves(source, symbol, costs)
    ]


def _message_moves(source: int, symbol: str, costs: EditCosts) -> list[Move]:
    role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(symbol[0])
    moves = [Move(source, source, costs.delete, _DIGITS["D"])]
    if symbol[1:] in ("", "t"):
        penalty = costs.truncated if symbol[1:] else 0
        moves.append(
            Move(
                source,
                _next_expected_role(source),
                costs.rerole + penalty,
                _DIGITS["R"],
            )
        )
        if role == _next_expected_role(source) or (source, role) == (EMPTY, SYSTEM):
            moves.append(Move(source, role, penalty, _DIGITS["K"]))
    return moves
