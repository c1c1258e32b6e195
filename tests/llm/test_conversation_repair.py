"""Conversation repair against all possible edits of short conversations.

The chat turns here are made up for the tests.
"""

import hashlib
import random
import re
import time
from collections import defaultdict
from heapq import heappop, heappush

import pytest

from dailywx.llm.conversation_repair import cheapest_edits, repair_conversations, report_repairs

LEGAL = re.compile(r"(s?(ua)+)?\Z")


def all_edits(letters):
    """Cost and edits by trying every edit sequence in order of cost and text."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, edits, turn, roles = heappop(waiting)
        if turn == len(letters) and LEGAL.match(roles):
            return cost, edits
        if edits.count("I") < 2:
            for role in "ua":
                heappush(waiting, (cost + 5, edits + "I", turn, roles + role))
        if turn < len(letters):
            letter = letters[turn]
            heappush(waiting, (cost + 2, edits + "D", turn + 1, roles))
            if letter != "x":
                kept, more = letter.lower().replace("_", "-"), 0 if letter in "sua-" else 5
                heappush(waiting, (cost + more, edits + "K", turn + 1, roles + kept))
                for role in "ua":
                    heappush(waiting, (cost + more + 1, edits + "R", turn + 1, roles + role))


def test_search_finds_the_first_of_the_cheapest():
    chance = random.Random(3)
    cases = {"", "s", "u", "a", "su", "sa", "ssua", "U", "uA", "SUA", "x", "-_"}
    cases |= {"".join(chance.choices("suaSUA-_x", (4, 9, 9, 1, 2, 2, 1, 1, 1), k=chance.randint(1, 4))) for _ in range(300)}
    for letters in cases:
        assert cheapest_edits(letters) == all_edits(letters), letters


def test_long_conversations_stay_quick():
    chance = random.Random(4)
    began = time.monotonic()
    for letters in ("ua" * 20_000 + "u", "a" + "ua" * 20_000, "".join(chance.choices("suaA-x", k=40_000)), "s" * 20_000, "A" * 20_000):
        cost, edits = cheapest_edits(letters)
        assert len(edits) - edits.count("I") == len(letters)
    assert time.monotonic() - began < 60


def plain_report(turns):
    """Expected rows without the digest's edits being searched anew."""
    found = {}
    by_conversation = defaultdict(list)
    for conv, turn, role, text in turns:
        by_conversation[conv].append((turn, " " if role is None else role, " " if text is None else text))
    for conv, rows in by_conversation.items():
        rows.sort(key=lambda r: (r[0] is not None, r[0]))
        seen, faults, letters = set(), [0, 0, 0], ""
        for _, role, text in rows:
            initial = role[:1] if role[:1] in ("s", "u", "a") else "-"
            end = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
            fault = 0 if not end else 1 if (role, text) in seen else 2 if end[0] not in ".!?" else None
            if fault is not None:
                faults[fault] += 1
            letters += "x" if fault in (0, 1) else initial.upper().replace("-", "_") if fault == 2 else initial
            seen.add((role, text))
        numbers = {t for t, *_ in rows if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        cost, edits = all_edits(letters)
        lines, rest, last = [], iter(rows), ""
        for edit in edits:
            role, text = ("", "") if edit == "I" else next(rest)[1:]
            if edit != "D":
                role = role if edit == "K" else "assistant" if last == "u" else "user"
                last = role[0]
                lines.append(f"{role}:{text}")
        found[conv] = (gaps, *faults, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return found


def made_turns(seed, conversations):
    chance = random.Random(seed)
    rows = []
    for conv in [None, *range(conversations)]:
        for turn in range(chance.randint(1, 4)):
            role = chance.choice(["user", "assistant"] * 5 + ["system", "tool", "", None]) if chance.random() < 0.3 else ("user", "assistant")[turn % 2]
            text = chance.choice(["Yes.", "No!\n", "Why", "", None, " \x0b", "é. è", "Ja?\t "])
            rows.append((conv, None if turn == 0 and chance.random() < 0.2 else turn * chance.choice([1, 1, 2]) if turn == 3 else turn, role, text))
            if turn == 1 and chance.random() < 0.2:
                rows.append(rows[-1])
    return rows


def test_report_equals_plain_python(spark):
    rows = made_turns(1, 200)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn int, role string, text string, plan string, words int")
    got = {r["conv_id"]: tuple(r)[1:] for r in report_repairs(table.repartition(7)).collect()}
    assert got == plain_report(rows)


def test_repaired_turns_are_legal_and_match_the_digest(spark):
    rows = made_turns(2, 100)
    table = spark.createDataFrame([(f"c{r[0]}", *r[1:]) for r in rows], "chat string, n int, who string, said string")
    names = {"conv_id": "chat", "turn": "n", "role": "who", "text": "said"}
    repaired = defaultdict(list)
    for r in sorted(repair_conversations(table, **names).collect(), key=lambda r: (r["conv_id"], r["position"])):
        assert r["position"] == len(repaired[r["conv_id"]])
        repaired[r["conv_id"]].append((r["role"], r["text"]))
    for r in report_repairs(table, **names).collect():
        turns = repaired[r["conv_id"]]
        assert LEGAL.match("".join(role[0] for role, _ in turns))
        assert hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest() == r["repaired_sha256"]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert report_repairs(empty).count() == repair_conversations(empty).count() == 0


@pytest.mark.parametrize("count", [30_000])
def test_one_long_conversation(spark, count):
    turns = spark.range(count).selectExpr("7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    row = report_repairs(turns).first()
    assert (row["cost"], row["audit"], row["gaps"]) == (0, "K" * count, 0)
