"""Minimum-cost path search over a sequence of steps, breaking ties by the lexicographically smallest edit string.

The search keeps one edit string (a ``Trail``) per state. Trails share prefixes as linked nodes, so appending needs
no copy, and comparison takes logarithmic time regardless of where two trails diverge.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

HASH_BASE = 1_000_003
HASH_MODULUS = (1 << 61) - 1


class Trail:
    """A persistent string with binary lifting: ``ancestors[k]`` is the prefix that is ``2**k`` letters shorter."""

    __slots__ = ("letter", "length", "hash", "ancestors")

    def __init__(self, parent: Trail | None = None, letter: str = "") -> None:
        self.letter = letter
        self.length = 0
        self.hash = 0
        self.ancestors = []
        if parent is not None:
            self.length = parent.length + 1
            self.hash = (parent.hash * HASH_BASE + ord(letter)) % HASH_MODULUS
            self.ancestors.append(parent)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def extended(self, letters: str) -> Trail:
        """Return this trail with ``letters`` appended."""
        trail = self
        for letter in letters:
            trail = Trail(trail, letter)
        return trail

    def prefix(self, length: int) -> Trail:
        """Return the first ``length`` letters, or the whole trail if it is shorter."""
        trail = self
        while trail.length > length:
            trail = trail.ancestors[(trail.length - length).bit_length() - 1]
        return trail

    def __lt__(self, other: Trail) -> bool:
        """Compare two trails lexicographically. Both must share the same root."""
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        for level in reversed(range(len(left.ancestors))):
            if (
                level < len(left.ancestors)
                and left.ancestors[level].hash != right.ancestors[level].hash
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]
        # Equal hashes may be a collision. Only a shared node proves a common prefix, so walk back until one is found.
        is_less = self.length < other.length
        while left is not right:
            if left.letter != right.letter:
                is_less = left.letter < right.letter
            left = left.ancestors[0]
            right = right.ancestors[0]
        return is_less

    def __str__(self) -> str:
        letters, trail = [], self
        while trail.length:
            letters.append(trail.letter)
            trail = trail.ancestors[0]
        return "".join(reversed(letters))


class Move(NamedTuple):
    """A state transition within a step. The ``letters`` of moves from the same state must be prefix-free."""

    source: int
    target: int
    cost: int
    letters: str


Step = Sequence[Move]


def find_min_cost_paths(steps: Iterable[Step], entry: int) -> dict[int, Move]:
    """Map each end state to its minimum-cost path from ``entry`` through all steps, collapsed into a single move."""
    best_paths = {entry: (0, Trail())}
    for moves in steps:
        prev_paths, best_paths = best_paths, {}
        for source, target, cost, letters in moves:
            if source in prev_paths:
                total_cost = prev_paths[source][0] + cost
                current_best = best_paths.get(target)
                if current_best is None or total_cost <= current_best[0]:
                    candidate = (total_cost, prev_paths[source][1].extended(letters))
                    best_paths[target] = (
                        candidate
                        if current_best is None
                        else min(candidate, current_best)
                    )
    return {
        state: Move(entry, state, cost, str(trail))
        for state, (cost, trail) in best_paths.items()
    }


def find_optimal_moves(steps: Sequence[Step], entry: int, goal: int) -> list[Move]:
    """Return the move taken at each step of the minimum-cost path from ``entry`` to ``goal``."""
    letters, state, offset, path = (
        find_min_cost_paths(steps, entry)[goal].letters,
        entry,
        0,
        [],
    )
    for moves in steps:
        path.append(
            next(
                move
                for move in moves
                if move.source == state and letters.startswith(move.letters, offset)
            )
        )
        state, offset = path[-1].target, offset + len(path[-1].letters)
    return path


def compose_steps(steps: Sequence[Step]) -> list[Move]:
    """Compose steps into one of bounded size, replacing each edit string with a single order-preserving letter."""
    moves = []
    for entry in sorted({move.source for move in steps[0]}):
        paths = sorted(
            find_min_cost_paths(steps, entry).values(), key=lambda path: path.letters
        )
        moves += [
            path._replace(letters=chr(ord("a") + rank))
            for rank, path in enumerate(paths)
        ]
    return moves
