"""Repair the order of roles in conversations at the least cost.

A conversation is in order if its roles read: perhaps a system turn, then user and assistant
in turns, the assistant last; or nothing at all. Turns can be kept (free), given the next
role that fits (3), deleted (4), and empty turns can be inserted (3). Blank and repeated turns
must go; a turn that ends without a full stop costs 3 if it stays.

Each turn is a symbol for its role and fault. Sequences of many conversations are compressed
together: the pair of adjacent symbols that is most frequent becomes a symbol of its own, again
and again (Re-Pair). A symbol has one matrix: for each state before and after its turns the least
cost, worked out from the matrices of its two parts. Conversations share these matrices.

The edits behind a matrix cell form a rope: two cells of the symbol's parts. Among equally
cheap edits the first in the alphabet wins. Each cell knows its place among the edits that begin
in the same state, so ropes are compared without reading them.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
UNFINISHED_COST = 3
#: A pair gets a symbol of its own in advance if it occurs this often.
SHARED_PAIR = 4

# What the roles so far end with: nothing yet, a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_AFTER_KEEPING = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER,
                  (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
# Edits that bring a conversation to an end after its last turn.
_CLOSING = {NOTHING: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
_INFINITE = 1 << 60
_WHITE = " \t\n\x0b\x0c\r"

#: Signs of faults, one for each turn: none, blank, repeated, unfinished.
FINE, BLANK, REPEATED, UNFINISHED = ".", "b", "r", "t"


def _turn_edits(initial: str, fault: str) -> list[dict[int, tuple[int, str]]]:
    """For each state the cheapest edits of one turn that lead to another state.

    Turns inserted before it belong to its edits, so that every turn's edits end with its own.
    """
    out = []
    for state in STATES:
        best: dict[int, tuple[int, str]] = {}
        edits = ""
        # After three inserted turns the states repeat.
        for _ in range(4):
            ways = [(DELETE, state)]
            if fault in (FINE, UNFINISHED):
                ways.append((REROLE, _NEXT[state]))
                if (state, initial) in _AFTER_KEEPING:
                    ways.append((KEEP, _AFTER_KEEPING[state, initial]))
            for edit, after in ways:
                cost = sum(COSTS[e] for e in edits + edit)
                if fault == UNFINISHED and edit != DELETE:
                    cost += UNFINISHED_COST
                best[after] = min(best.get(after, (_INFINITE, "")), (cost, edits + edit))
            edits, state = edits + INSERT, _NEXT[state]
        out.append(best)
    return out


class Grammar:
    """Symbols for stretches of turns, with a matrix each.

    ``costs[x][i][j]`` is the least cost of the edits of symbol ``x`` that lead from state ``i`` to
    ``j``, ``places[x][i][j]`` their alphabetical place among those from ``i``, and ``middle[x][i][j]``
    the state between the symbol's two parts (or the edits themselves for a single turn).
    """

    def __init__(self) -> None:
        self.turns: dict[tuple[str, str], int] = {}
        self.rules: dict[tuple[int, int], int] = {}
        self.parts: list[tuple[int, int] | None] = []
        self.costs: list[list[list[int]]] = []
        self.places: list[list[list[int]]] = []
        self.middle: list[list[list]] = []

    def _add(self, parts, costs, keys, middle) -> int:
        places = []
        for row in keys:
            order = sorted((key, j) for j, key in enumerate(row) if key is not None)
            place = [0] * len(STATES)
            for at, (_, j) in enumerate(order):
                place[j] = at
            places.append(place)
        self.parts.append(parts)
        self.costs.append(costs)
        self.places.append(places)
        self.middle.append(middle)
        return len(self.parts) - 1

    def turn(self, initial: str, fault: str) -> int:
        """The symbol of one turn."""
        kind = (initial, fault) if fault in (FINE, UNFINISHED) else ("", BLANK)
        if kind not in self.turns:
            edits = _turn_edits(*kind)
            self.turns[kind] = self._add(
                None, [[row.get(j, (_INFINITE,))[0] for j in STATES] for row in edits],
                *[[[row[j][1] if j in row else None for j in STATES] for row in edits]] * 2)
        return self.turns[kind]

    def join(self, left: int, right: int) -> int:
        """The symbol of two adjacent symbols."""
        known = self.rules.get((left, right))
        if known is not None:
            return known
        costs, keys, middle = [], [], []
        for i in STATES:
            first, place = self.costs[left][i], self.places[left][i]
            best = [min((first[k] + self.costs[right][k][j], place[k], k) for k in STATES)
                    for j in STATES]
            costs.append([min(cost, _INFINITE) for cost, _, _ in best])
            keys.append([(at, self.places[right][k][j]) if cost < _INFINITE else None
                         for j, (cost, at, k) in enumerate(best)])
            middle.append([k for _, _, k in best])
        self.rules[left, right] = self._add((left, right), costs, keys, middle)
        return self.rules[left, right]

    def compress(self, sequences: list[list[int]]) -> list[int]:
        """One symbol for each sequence, which must not be empty."""
        # Sequences lie one after the other with a -1 behind each.
        line = np.array([x for sequence in sequences for x in (*sequence, -1)], np.int64)
        while True:
            pairs = np.where((line[:-1] >= 0) & (line[1:] >= 0), (line[:-1] << 32) | line[1:], -1)
            kinds, counts = np.unique(pairs[pairs >= 0], return_counts=True)
            if not len(kinds) or counts.max() < SHARED_PAIR:
                break
            pair = kinds[counts.argmax()]
            at = np.flatnonzero(pairs == pair)
            # In a run of one repeated symbol every other pair counts.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            line[at] = self.join(int(pair >> 32), int(pair & 0xFFFFFFFF))
            line = np.delete(line, at + 1)
        whole, symbols = [], None
        for x in line.tolist():
            if x < 0:
                whole.append(symbols)
                symbols = None
            else:
                symbols = x if symbols is None else self.join(symbols, x)
        return whole

    def cheapest(self, symbol: int) -> tuple[int, str]:
        """Cost and edits of a whole conversation, from nothing to an end in order."""
        costs, places = self.costs[symbol][NOTHING], self.places[symbol][NOTHING]
        cost, _, end = min((costs[j] + len(_CLOSING[j]) * COSTS[INSERT], places[j], j) for j in STATES)
        edits, open_cells = [], [(symbol, NOTHING, end)]
        while open_cells:
            x, i, j = open_cells.pop()
            between = self.middle[x][i][j]
            if self.parts[x] is None:
                edits.append(between)
            else:
                left, right = self.parts[x]
                open_cells += [(right, between, j), (left, i, between)]
        return cost, "".join(edits) + _CLOSING[end]


def repaired_turns(initials: str, edits: str) -> list[tuple[int | None, str | None]]:
    """What edits leave: each turn's number (none if inserted) and its new role (none if kept)."""
    out, state, at = [], NOTHING, 0
    for edit in edits:
        if edit == KEEP:
            out.append((at, None))
            state = _AFTER_KEEPING[state, initials[at]]
        elif edit != DELETE:
            state = _NEXT[state]
            out.append((at if edit == REROLE else None, _ROLES[state]))
        at += edit != INSERT
    return out


def repair_sequences(sequences: Iterable[tuple[str, str]]) -> dict[tuple[str, str], tuple]:
    """Cost, edits and repaired turns of each distinct pair of role initials and faults."""
    grammar, distinct = Grammar(), sorted(set(sequences))
    full = [s for s in distinct if s[0]]
    symbols = grammar.compress([[grammar.turn(*turn) for turn in zip(*s, strict=True)] for s in full])
    found = {s: grammar.cheapest(x) for s, x in zip(full, symbols, strict=True)}
    return {s: (*found.get(s, (0, "")), repaired_turns(s[0], found[s][1]) if s in found else [])
            for s in distinct}


_REPAIR = "faults string, cost long, audit string, kept array<struct<at:int,role:string>>"
_KEPT = pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())]))


def _repair(initials: pa.Array, faults: pa.Array, keys: pa.Array) -> pa.Array:
    """Mark repeated turns and repair each conversation."""
    sequences = []
    for roles, signs, texts in zip(initials.to_pylist(), faults.to_pylist(), keys.to_pylist(), strict=True):
        seen: set[bytes] = set()
        marks = []
        for sign, key in zip(signs, texts, strict=True):
            marks.append(REPEATED if sign != BLANK and key in seen else sign)
            seen.add(key)
        sequences.append((roles, "".join(marks)))
    repaired = repair_sequences(sequences)
    rows = [repaired[s] for s in sequences]
    return pa.StructArray.from_arrays(
        [pa.array([marks for _, marks in sequences], pa.string()),
         pa.array([cost for cost, _, _ in rows], pa.int64()),
         pa.array([edits for _, edits, _ in rows], pa.string()),
         pa.array([[{"at": at, "role": role} for at, role in kept] for _, _, kept in rows], _KEPT)],
        names=["faults", "cost", "audit", "kept"])


def _count(text: Column, sign: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(sign), F.lit("")))).cast("long")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults and its cheapest repair.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are put in order
    of ``turn`` (null first), then role and text. Returned are conv_id; ``gaps``, the missing turn
    numbers; ``blank``, ``duplicate`` and ``truncated``, the turns by their first fault: no visible
    character, role and text as in an earlier turn, no full stop, exclamation or question mark at the
    end; ``illegal``, the adjacent roles that don't follow each other; ``cost`` and ``audit`` of the
    repair, an initial for each edit; and ``repaired``, the turns after it.

    A null role or text counts as an empty one; a null conv_id is a conversation like any other; an
    empty table gives an empty result. A conversation is one row and must fit in memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    visible = F.rtrim(text, F.lit(_WHITE))
    # Role and text are kept apart by the role's length.
    key = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    turn = F.struct(
        F.col("turn"), role.alias("role"), text.alias("text"),
        F.when(role.rlike("^[sua]"), F.left(role, F.lit(1))).otherwise("-").alias("initial"),
        F.when(visible == "", BLANK).when(F.right(visible, F.lit(1)).isin(".", "!", "?"), FINE)
        .otherwise(UNFINISHED).alias("fault"), key.alias("key"))
    numbers = F.array_compact(F.array_distinct(F.transform("turns", lambda t: t.turn)))
    repair = F.arrow_udf(_repair, _REPAIR)
    marked = (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
              .select("conv_id", "turns", numbers.alias("numbers"),
                      F.array_join(F.transform("turns", lambda t: t.initial), "").alias("initials"),
                      F.array_join(F.transform("turns", lambda t: t.fault), "").alias("signs"),
                      F.transform("turns", lambda t: t.key).alias("keys"))
              .withColumn("repair", repair("initials", "signs", "keys")))
    pairs = F.transform(F.sequence(F.lit(1), F.length("initials")),
                        lambda i: F.substr(F.col("initials"), i, F.lit(2)))
    return marked.select(
        "conv_id",
        F.when(F.size("numbers") == 0, 0).otherwise(
            F.array_max("numbers") - F.array_min("numbers") + 1 - F.size("numbers")).cast("long").alias("gaps"),
        _count(F.col("repair.faults"), BLANK).alias("blank"),
        _count(F.col("repair.faults"), REPEATED).alias("duplicate"),
        _count(F.col("repair.faults"), UNFINISHED).alias("truncated"),
        F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin("su", "ua", "au")))
        .cast("long").alias("illegal"),
        "repair.cost", "repair.audit",
        F.transform("repair.kept", lambda k: F.struct(
            F.coalesce(k.role, F.get("turns", k.at).role).alias("role"),
            F.coalesce(F.get("turns", k.at).text, F.lit("")).alias("text"))).alias("repaired"))
