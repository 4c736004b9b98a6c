"""Conversation repair against a search through all edits, on chat turns made up for the tests."""

import hashlib
import heapq
import re

import numpy as np
import pytest

from panelforge.llm import conversations
from panelforge.llm.conversations import repair_report

COLUMNS = "conv_id int, turn int, role string, text string, cost string"


def best_repair(turns):
    """Cheapest edits by Dijkstra's algorithm over whole role sequences; ``turns`` are (role, text, fault)."""
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if (at, roles) in seen:
            continue
        seen.add((at, roles))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        ways = [(3, "I", 0, role, "") for role in ("user", "assistant")] if len(roles) < 2 * len(turns) + 2 else []
        if at < len(turns):
            role, text, fault = turns[at]
            queue_cost = 3 * (fault == "truncated")
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                ways += [(queue_cost, "K", 1, role, text), (queue_cost + 3, "R", 1, "user", text), (queue_cost + 3, "R", 1, "assistant", text)]
        for more, letter, step, role, text in ways:
            if re.fullmatch("s?(ua)*u?", roles + (role[:1] or "?")):
                heapq.heappush(queue, (cost + more, audit + letter, at + step, roles + role[0], (*lines, f"{role}:{text}")))


def wanted(rows):
    turns, seen = [], set()
    for _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " ")):
        role, text = role or " ", text or " " if text is None else text
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        turns.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"))
        seen.add((role, text))
    numbers = [t for t, _, _ in rows if t is not None]
    faults = [f for _, _, f in turns]
    initials = [r[:1] for r, _, _ in turns]
    cost, audit, digest = best_repair(turns)
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)), cost, audit, digest)


@pytest.mark.parametrize("least_block", [1024, 2])
def test_repairs_are_the_cheapest(spark, monkeypatch, least_block):
    monkeypatch.setattr(conversations, "LEAST_BLOCK", least_block)
    draw = np.random.default_rng(1)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No?", "and so", " \n", "", None, "Well! ", "Ok."]
    chats = {i: [(int(draw.integers(0, 9)) if draw.random() < 0.9 else None, roles[int(draw.choice(6, p=[.35, .35, .15, .05, .05, .05]))],
                  texts[draw.integers(len(texts))] if draw.random() < 0.4 else f"Text {draw.integers(99)}.") for _ in range(draw.integers(1, 8))] for i in range(60)}
    chats[None] = [(1, "assistant", "Hello."), (1, "assistant", "Hello."), (3, "user", "Bye.")]
    rows = [(c, *turn, "x") for c, turns in chats.items() for turn in turns]
    found = {r[0]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, COLUMNS).repartition(5)).collect()}
    assert found == {c: wanted(turns) for c, turns in chats.items()}


def test_a_long_conversation_is_repaired_in_blocks(spark):
    # 5,000 turns in order but for every hundredth, which repeats the role before it.
    rows = [(1, i, "user" if (i + i // 100) % 2 == 0 else "assistant", f"Turn {i}.") for i in range(5000)]
    report = repair_report(spark.createDataFrame([(*r, "") for r in rows], COLUMNS)).first()
    assert report.illegal == 49 and report.gaps == 0 and report.audit.count("K") >= 4900
    assert report.cost == 3 * (report.audit.count("I") + report.audit.count("R")) + 4 * report.audit.count("D") <= 49 * 4 + 3
    assert repair_report(spark.createDataFrame([], COLUMNS)).count() == 0
