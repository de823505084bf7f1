"""Conversation repair against a uniform-cost search over all edits, on turns made up here."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from starmart.llm.conversation_repair import BLANK, DUPLICATE, SYSTEM, audit, cheapest_edits, hash_conversations, repair

SOUND = re.compile("(s?(ua)+)?")
BEGUN = re.compile("(s?(ua)*u?)?")


def cheapest(turns):
    """Cost, letters and resulting roles of the cheapest edits; the first letters win ties."""
    heap, reached = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, roles = heapq.heappop(heap)
        # What may follow depends on the last role, and on whether there is one.
        if (i, roles[-1:]) in reached:
            continue
        reached.add((i, roles[-1:]))
        if i == len(turns) and SOUND.fullmatch(roles):
            return cost, edits, roles
        steps = [(3, "I", i, r) for r in "ua"]
        if i < len(turns):
            steps.append((4, "D", i + 1, ""))
            if turns[i] not in (BLANK, DUPLICATE):
                flaw = 3 * turns[i].isupper()
                steps += [(flaw, "K", i + 1, turns[i].lower()), *((3 + flaw, "R", i + 1, r) for r in "ua")]
        for c, letter, after, role in steps:
            if BEGUN.fullmatch(roles + role):
                heapq.heappush(heap, (cost + c, edits + letter, after, roles + role))


def test_search_finds_the_first_of_the_cheapest_edits():
    rng = random.Random(2)
    for _ in range(300):
        turns = "".join(rng.choices("suaoSUAO-=", [2, 6, 6, 1, 1, 1, 1, 1, 1, 1], k=rng.randint(0, 6)))
        assert cheapest_edits(turns) == cheapest(turns)[:2], turns


def test_no_edit_adds_a_system_turn():
    assert cheapest_edits("ua-S", end=SYSTEM) == (15, "DDDK")
    assert cheapest_edits("ua-", end=SYSTEM) is None


@pytest.fixture(scope="module")
def turns():
    """Made-up conversations: damaged, repeated, NULL and out of order turns, and a long one."""
    rng = random.Random(4)
    rows = []
    for conversation in range(60):
        n = 90 if conversation == 5 else rng.randint(1, 9)
        for turn in range(n):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.2 else ("user", "assistant")[turn % 2]
            text = rng.choice(["", " \n", "Cut off", "Done. \t", "Is it?", None] if rng.random() < 0.3 else [f"Text {rng.random()}."])
            number = None if rng.random() < 0.05 else turn
            rows += [(conversation, number, rng.choice(["system", None, "tool", role, role, role, role]), text)] * rng.choice([1, 1, 1, 1, 2])
    rows += [(None, 0, "user", "Who?"), (None, 1, "assistant", "Me."), (99, None, None, None)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_reports_and_repaired_turns(spark, turns, partitions):
    # More range partitions than conversations need, so that some lie in several tasks.
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = spark.createDataFrame([(*r, 1) for r in turns], "conv_id long, turn long, role string, text string, edits int")
        reports = audit(table)
        got = {r.conv_id: r for r in reports.collect()}
        repaired = repair(table, reports)
        hashes = {r.conv_id: r.sha256 for r in hash_conversations(repaired).collect()}
        left = {}
        for r in repaired.collect():
            left.setdefault(r.conv_id, []).append(r)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    grouped = {}
    for conversation, turn, role, text in turns:
        grouped.setdefault(conversation, []).append((turn is not None, turn or 0, role or "", hashlib.md5((text or "").encode()).hexdigest(), text or ""))
    assert got.keys() == grouped.keys()
    for name, rows in grouped.items():
        seen, letters = set(), ""
        for _, _, role, _, text in sorted(rows):
            initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
            end = text.rstrip(" \t\n\v\f\r")[-1:]
            letters += BLANK if not end else DUPLICATE if (role, text) in seen else initial if end in ".!?" else initial.upper()
            seen.add((role, text))
        cost, edits, roles = cheapest(letters)
        numbers = {t for known, t, *_ in rows if known}
        initials = [r[2][:1] for r in sorted(rows)]
        r = got[name]
        assert (r.cost, r.edits) == (cost, edits)
        assert (r.blank, r.duplicate, r.truncated) == (letters.count(BLANK), letters.count(DUPLICATE), sum(map(str.isupper, letters)))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        kept = sorted(left.get(name, []), key=lambda t: t.position)
        assert "".join(t.role[0] for t in kept) == roles and [t.position for t in kept] == list(range(len(kept)))
        assert "".join(t.edit for t in kept) == edits.replace("D", "")
        source = [r[4] for r, e in zip(sorted(rows), edits.replace("I", "")) if e != "D"]
        assert [t.text for t in kept if t.edit != "I"] == source
        if kept:
            assert hashes[name] == hashlib.sha256("\n".join(f"{t.role}:{t.text}" for t in kept).encode()).hexdigest()


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    reports = audit(table)
    assert reports.count() == 0 and repair(table, reports).count() == 0
