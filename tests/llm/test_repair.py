"""Conversation repair against a search through all edits."""

from __future__ import annotations

import heapq
import random
import re

from tradelens.llm import conversation_repair as repair

IN_ORDER = re.compile("(s?(ua)+)?")


def plain_repair(turns):
    """Least cost and first edits in the alphabet: cheapest first through whole edit strings."""
    seen_texts, rows = set(), []
    for role, text in turns:
        visible = text.strip(" \t\n\x0b\x0c\r")
        must_go = not visible or (role, text) in seen_texts
        rows.append((role[:1], must_go, 0 if must_go or visible[-1] in ".!?" else 3))
        seen_texts.add((role, text))
    # Cost, edits, turns read, roles so far: of equal places only what the roles end with matters.
    waiting, done = [(0, "", 0, "")], set()
    while waiting:
        cost, edits, at, roles = heapq.heappop(waiting)
        if at == len(rows) and IN_ORDER.fullmatch(roles):
            return cost, edits
        # A later insertion can overtake an edit string that it continues, so those stay apart.
        state = (at, roles[-1:], edits[len(edits.rstrip("I")):])
        if state in done or len(edits) > 3 * len(rows) + 3:
            continue
        done.add(state)
        ways = [(3, "I", at, r) for r in "ua"]
        if at < len(rows):
            initial, must_go, extra = rows[at]
            ways.append((4, "D", at + 1, ""))
            if not must_go:
                ways += [(extra, "K", at + 1, initial or "-"), *((3 + extra, "R", at + 1, r) for r in "ua")]
        for price, edit, after, role in ways:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(waiting, (cost + price, edits + edit, after, roles + role))
    raise AssertionError("no repair")


def random_turns(rng, most):
    # Made up: turns with faults of every kind.
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
             rng.choice([f"text {i}.", f"text {i}.", "same!", " \t", "no end", f"stops {i} "]))
            for i in range(rng.randrange(1, most))]


def signs(turns):
    seen, out = set(), ""
    for role, text in turns:
        visible = text.strip(" \t\n\x0b\x0c\r")
        out += ("b" if not visible else "r" if (role, text) in seen else "." if visible[-1] in ".!?" else "t")
        seen.add((role, text))
    return "".join(r[:1] if r[:1] in tuple("sua") else "-" for r, _ in turns), out


def test_repairs_match_a_search_through_all_edits():
    rng = random.Random(3)
    many = [random_turns(rng, 9) for _ in range(1500)]
    found = repair.repair_sequences(map(signs, many))
    for turns in many:
        assert found[signs(turns)][:2] == plain_repair(turns), turns


def test_long_conversations_share_symbols():
    turns = [("user", f"q {i}?") if i % 2 == 0 else ("assistant", f"a {i}.") for i in range(40_001)]
    cost, edits, kept = repair.repair_sequences([signs(turns)])[signs(turns)]
    assert (cost, edits) == (3, "K" * 40_001 + "I") and kept[-1] == (None, "assistant")


def test_report_of_odd_turns(spark):
    # Made up: turns in odd order, with nulls, repeats and faults.
    rows = [(1, 0, "user", "hello."), (1, 1, "assistant", "hi"), (1, 4, "assistant", "again."),
            (2, None, "system", "be kind."), (2, None, "system", "be kind."), (2, 3, "user", "x?"),
            (3, 7, None, None), (None, 1, "user", "é!"), (None, 2, "assistant", "日本.\n")]
    turns = spark.createDataFrame([(*r, "clash") for r in rows],
                                  "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: r for r in repair.repair_conversations(turns).collect()}
    assert len(got) == 4
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 0, 1, 1)
    assert (one.cost, one.audit) == (4, "KDK")
    assert [tuple(t) for t in one.repaired] == [("user", "hello."), ("assistant", "again.")]
    two = got[2]
    assert (two.gaps, two.duplicate, two.illegal, two.cost, two.audit) == (0, 1, 1, 7, "KDKI")
    assert [t.role for t in two.repaired] == ["system", "user", "assistant"]
    assert (got[3].blank, got[3].audit, got[3].repaired) == (1, "D", [])
    assert (got[None].cost, got[None].audit) == (0, "KK")
    assert repair.repair_conversations(turns.where("false")).count() == 0
