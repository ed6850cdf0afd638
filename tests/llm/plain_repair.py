"""Reference implementation of conversation repair, using uniform-cost search over edit strings."""

import hashlib
import heapq
import re
from itertools import pairwise

WHITESPACE = " \t\n\v\f\r"


def detect_turn_faults(turns):
    """Yield a fault label for each ``(role, text)`` turn, or an empty string if it is valid."""
    for index, (role, text) in enumerate(turns):
        if not text.strip(WHITESPACE):
            yield "blank"
        elif (role, text) in turns[:index]:
            yield "duplicate"
        else:
            yield "" if text.strip(WHITESPACE)[-1] in ".!?" else "truncated"


def find_min_cost_repair(turns, faults):
    """Return the cost, audit and turns of the cheapest valid repair, breaking ties by audit."""
    queue, visited = [(0, "", 0, [])], set()
    while True:
        cost, audit, n_consumed, repaired = heapq.heappop(queue)
        role_initials = "".join(role[:1] or " " for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (n_consumed, role_initials) in visited
        ):
            continue
        visited.add((n_consumed, role_initials))
        if n_consumed == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired
        edits = [(3, "I", [(role, "")]) for role in ("user", "assistant")]
        if n_consumed < len(turns):
            edits.append((4, "D", []))
        if n_consumed < len(turns) and faults[n_consumed] not in ("blank", "duplicate"):
            penalty, text = (
                3 * (faults[n_consumed] == "truncated"),
                turns[n_consumed][1],
            )
            edits.append((penalty, "K", [turns[n_consumed]]))
            edits += [
                (3 + penalty, "R", [(role, text)]) for role in ("user", "assistant")
            ]
        for edit_cost, edit, added_turns in edits:
            next_state = (
                cost + edit_cost,
                audit + edit,
                n_consumed + (edit != "I"),
                repaired + added_turns,
            )
            heapq.heappush(queue, next_state)


def build_audit_row(conv_id, rows):
    """Build the audit row for one conversation from its ``(turn, role, text)`` rows."""
    filled_rows = [(turn, role or "", text or "") for turn, role, text in rows]
    turns = [
        row[1:]
        for row in sorted(
            filled_rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1:])
        )
    ]
    turn_numbers = {row[0] for row in rows} - {None}
    faults = list(detect_turn_faults(turns))
    cost, audit, repaired = find_min_cost_repair(turns, faults)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
