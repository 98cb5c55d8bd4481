"""Cheapest repair of a conversation's structure.

A sound conversation is empty or has an optional system turn, then pairs of a
user and an assistant turn. Blank and repeated turns must go. The repair
keeps, deletes, re-labels or inserts turns so that the total cost is least; of
equally cheap repairs the one whose edits read first in ASCII order wins.

The search is a lightest derivation in Knuth's sense. An item says that the
turns from a position on can be repaired, given what came before. A deduction
puts one edit in front of an item, which never makes it cheaper. An agenda
gives out items by (cost, turns covered, edit), so that the first way in which
an item comes up is its best one, and the search ends when the item for the
whole conversation does. Edits of one kind lead to one item only, so the first
letter decides between equally cheap ways, and no edit lists are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from heapq import heappop, heappush

from pyspark.sql import DataFrame

from cinerank.llm.text import map_column

_BLANKS = " \t\n\v\f\r"
_ROLES = {"u": "user", "a": "assistant"}
#: What may follow in a sound conversation: (state before, initial of the role, state after).
_MOVES = [("start", "s", "system"), ("start", "u", "user"), ("system", "u", "user"), ("user", "a", "end"), ("end", "u", "user")]
_ARRIVALS = {after: [(before, role) for before, role, to in _MOVES if to == after] for _, _, after in _MOVES} | {"start": []}
_REROLE, _DELETE, _INSERT, _TRUNCATED = 2, 3, 2, 1


def find_faults(turns: list[dict]) -> list[str | None]:
    """The first fault of each turn: ``blank``, ``duplicate`` (role and text came before), ``truncated`` or none."""
    seen, found = set(), []
    for turn in turns:
        text, key = (turn["text"] or "").rstrip(_BLANKS), (turn["role"], turn["text"])
        found.append("blank" if not text else "duplicate" if key in seen else None if text[-1] in ".!?" else "truncated")
        seen.add(key)
    return found


def cheapest_edits(roles: list[str], faults: list[str | None]) -> tuple[int, list[tuple[str, str]]]:
    """Cost and edits, each as its initial and the initial of the role that results.

    ``roles`` holds the turns' role initials.
    """
    n = len(roles)
    # An entry: cost, turns covered, edit, state before it, role it gives, item after it.
    agenda = [(0, 0, "", state, "", None) for state in ("end", "start")]
    best: dict[tuple[int, str], tuple] = {}
    while (n, "start") not in best:
        entry = heappop(agenda)
        cost, covered, _, state, _, _ = entry
        item = covered, state
        if item in best:
            continue
        best[item] = entry
        for before, role in _ARRIVALS[state]:
            if role in _ROLES:
                heappush(agenda, (cost + _INSERT, covered, "I", before, role, item))
        if covered == n:
            continue
        at = n - covered - 1
        heappush(agenda, (cost + _DELETE, covered + 1, "D", state, "", item))
        if faults[at] in ("blank", "duplicate"):
            continue
        kept = cost + (_TRUNCATED if faults[at] else 0)
        for before, role in _ARRIVALS[state]:
            if role == roles[at]:
                heappush(agenda, (kept, covered + 1, "K", before, role, item))
            elif role in _ROLES:
                heappush(agenda, (kept + _REROLE, covered + 1, "R", before, role, item))
    edits, item = [], (n, "start")
    while best[item][2]:
        _, _, edit, _, role, item = best[item]
        edits.append((edit, role))
    return best[n, "start"][0], edits


def repair_turns(turns: list[dict]) -> tuple:
    """The columns that ``repair`` adds, for one conversation."""
    roles, faults = [(t["role"] or "")[:1] for t in turns], find_faults(turns)
    cost, edits = cheapest_edits(roles, faults)
    repaired, left = [], iter(turns)
    for edit, role in edits:
        turn = {"text": ""} if edit == "I" else next(left)
        if edit != "D":
            repaired.append({"role": turn["role"] if edit == "K" else _ROLES[role], "text": turn["text"]})
    numbers = {t["turn"] for t in turns if t["turn"] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(roles, roles[1:]))
    counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, "".join(edit for edit, _ in edits), repaired


def repair(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Faults and cheapest repair of every conversation, given as ``turns.gather`` returns them.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the turns by their first fault, ``illegal`` the neighbours
    whose roles may not follow each other. ``audit`` has an initial for each
    edit (Keep, Delete, Rerole, Insert) and ``repaired`` the turns that
    result. A conversation without turns is sound.
    """
    fields = (
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired array<struct<role: string, text: string>>"
    )

    def make() -> Callable[[list[dict] | None], tuple]:
        return lambda turns: repair_turns(turns or [])

    return map_column(conversations, "turns", [id_col], fields, make)
