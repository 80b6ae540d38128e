"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from ledgerwatch.llm.conversations import REMEMBERED, apply_edits, cheapest, conversation_repairs, parse, repaired_turns

TURNS = "conv_id bigint, turn bigint, role string, text string, cost string, part int"


def brute_force(rows):
    """Uniform-cost search over edits of (role, text) rows in order: faults, cost and least edits."""
    seen, faults = set(), []
    for role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return faults, cost, edits
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        grown = [(3, "I", at, r) for r in "ua"]
        if at < len(rows):
            extra = 3 * (faults[at] == "truncated")
            grown.append((4, "D", at + 1, ""))
            if faults[at] in ("", "truncated"):
                grown += [(extra, "K", at + 1, rows[at][0][:1])] + [(3 + extra, "R", at + 1, r) for r in "ua"]
        for more, edit, place, role in grown:
            if not role and edit != "D" or not re.fullmatch("s?(ua)*u?", roles + role):
                continue
            heapq.heappush(queue, (cost + more, edits + edit, place, roles + role if role else roles))


def some_turns(rng, n):
    texts = ["Yes.", "No!", "Why?", "cut off", " ", "", "An answer. ", "More text, then more."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", " "]
    return [(rng.choice(roles), rng.choice(texts) + rng.choice(["", "", f" {k}."])) for k in range(n)]


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(3)
    conversations = {k: some_turns(rng, rng.randint(1, 9)) for k in range(150)}
    conversations[150] = some_turns(rng, 3 * REMEMBERED)
    rows = [(k, turn, role, text, "clash", 7) for k, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).repartition(6)
    got = {r.conv_id: r for r in conversation_repairs(turns).collect()}
    assert len(got) == len(conversations)
    mended = {}
    for r in repaired_turns(turns).orderBy("conv_id", "position").collect():
        mended.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for k, expected in conversations.items():
        faults, cost, edits = brute_force(expected)
        row = got[k]
        assert (row.cost, row.audit) == (cost, edits), (expected, row)
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = zip(expected, expected[1:])
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairs)
        assert row.gaps == 0
        lines = [f"{role}:{text}" for _, role, text in apply_edits(edits, expected)]
        assert mended.get(k, []) == lines
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_a_conversation_over_many_partitions(spark):
    """One conversation with most rows, many of them equal, comes out as if in one piece."""
    rows = [(1, k // 2, "assistant" if k % 3 else "user", f"Turn {k % 50}." if k < 1500 else f"Turn {k}") for k in range(3000)]
    turns = spark.createDataFrame([(*r, "", 0) for r in rows] + [(2, 0, "user", "Hello.", "", 0)], TURNS)
    got = {r.conv_id: r for r in conversation_repairs(turns.repartition(7)).collect()}
    ordered = sorted((turn, role, text) for _, turn, role, text in rows)
    faults, cost, edits = brute_force([r[1:] for r in ordered])
    assert (got[1].cost, got[1].audit, got[1].duplicate) == (cost, edits, faults.count("duplicate"))
    assert (got[1].gaps, got[2].audit, got[2].cost) == (0, "KI", 3)


def test_every_split_of_a_span_gives_the_same_cost_and_edits():
    rng = random.Random(8)
    for _ in range(200):
        kinds = "".join(rng.choice("suaSUAx-O") for _ in range(rng.randint(2, 40)))
        cut = rng.randrange(1, len(kinds))
        assert cheapest([parse(kinds)]) == cheapest([parse(kinds[:cut]), parse(kinds[cut:])]) == cheapest(map(parse, kinds))


def test_odd_rows(spark):
    """Nulls count as one space, missing turns as gaps, a null conversation as one of its own."""
    rows = [
        (None, None, None, None), (None, 4, "user", "Hi."),
        (1, None, "user", "First?"), (1, 2, "assistant", "Yes."), (1, 7, "user", "Yes."), (1, 7, "user", "Yes."),
        (2, None, "user", "x" * 300_000 + "."), (2, None, "assistant", "Long."),
    ]
    got = {r.conv_id: r for r in conversation_repairs(spark.createDataFrame([(*r, None, None) for r in rows], TURNS)).collect()}
    assert (got[None].blank, got[None].gaps, got[None].audit) == (1, 0, "DKI")
    assert (got[1].gaps, got[1].duplicate, got[1].audit, got[1].illegal) == (4, 1, "KKKDI", 1)
    assert (got[2].illegal, got[2].gaps, got[2].audit) == (0, 0, "IKKI")
    empty = conversation_repairs(spark.createDataFrame([], TURNS))
    assert empty.count() == 0 and repaired_turns(spark.createDataFrame([], TURNS)).count() == 0
