"""Reference implementation of conversation repair using plain strings, for checking the library's results."""

from __future__ import annotations

import heapq
import re
from hashlib import sha256
from itertools import pairwise

WHITE_SPACE = " \t\n\v\f\r"


def count_violations(rows):
    seen, violations = set(), []
    for _, role, text in rows:
        last_char = (text or "").rstrip(WHITE_SPACE)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        violations.append(
            next((violation for violation, applies in checks.items() if applies), None)
        )
        seen.add((role, text))
    return violations


def find_min_cost_repair(rows, violations):
    """Search edit sequences by cost, then audit string, and return the first valid repair as (cost, audit, turns)."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, row_index, turns = heapq.heappop(heap)
        role_codes = "".join(role[0] for role, _ in turns)
        if row_index == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, turns
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (row_index, role_codes[-1:]) in visited
        ):
            continue
        visited.add((row_index, role_codes[-1:]))
        edits = [(2, "I", 0, ((role, ""),)) for role in ("user", "assistant")]
        if row_index < len(rows):
            (_, original_role, text), penalty = (
                rows[row_index],
                violations[row_index] == "truncated",
            )
            edits.append((3, "D", 1, ()))
            if violations[row_index] not in ("blank", "duplicate"):
                edits.append((penalty, "K", 1, ((original_role or "?", text),)))
                edits += [
                    (2 + penalty, "R", 1, ((role, text),))
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit_code, rows_consumed, new_turns in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    row_index + rows_consumed,
                    turns + new_turns,
                ),
            )


def reference_report(rows):
    """Return gap, violation and illegal transition counts, cost, audit and digest for (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    violations = count_violations(rows)
    turn_numbers = {turn for turn, *_ in rows} - {None}
    cost, audit, turns = find_min_cost_repair(rows, violations)
    role_codes = [(role or "?")[0] for _, role, _ in rows]
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(violations.count, ("blank", "duplicate", "truncated")),
        sum(
            prev + curr not in ("su", "ua", "au") for prev, curr in pairwise(role_codes)
        ),
        cost,
        audit,
        sha256(
            "\n".join(f"{role}:{text}" for role, text in turns).encode()
        ).hexdigest(),
    )
