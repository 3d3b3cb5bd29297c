"""Conversation repair against a search through all edit sequences.  All messages are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

from marquee.llm import conversations

WHOLE = re.compile("(s?(ua)+)?")


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        said = (text or "").strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not said else "duplicate" if (role, text) in seen
                   else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, edits and messages: the first whole conversation that a search by cost and edits meets."""
    found = faults(rows)
    queue = [(0, "", 0, (), "")]
    while True:
        cost, edits, place, messages, roles = heapq.heappop(queue)
        if place == len(rows) and WHOLE.fullmatch(roles):
            return cost, edits, messages
        ways = [("I", 2, place, role, "") for role in ("user", "assistant")]
        if place < len(rows):
            (role, text), fault = rows[place], found[place]
            ways.append(("D", 3, place + 1, None, None))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                ways += [("K", cut, place + 1, role, text), *(("R", 2 + cut, place + 1, new, text) for new in ("user", "assistant"))]
        for edit, price, then, role, text in ways:
            now = roles + (role or "?")[0] if role is not None or edit == "K" else roles
            if re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(queue, (cost + price, edits + edit, then, messages if edit == "D" else (*messages, (role, text)), now))


def random_rows(rng):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?", "and then", " \t", "", None, "Fine. ", "cut,", "Well.", "Go.", "So?"]
    return [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 7))]


def test_repair_equals_search(spark):
    rng = random.Random(8)
    talks = {k: random_rows(rng) for k in range(250)}
    rows = [(k, turn, role, text, "x") for k, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, edits string")
    repaired = conversations.repair_conversations(turns)
    assert repaired.columns == ["conv_id", "place", "turn", "role", "text", "fault", "edits", "messages"]
    report = {r.conv_id: r for r in conversations.repair_report(repaired).collect()}
    by_talk = defaultdict(list)
    for r in sorted(repaired.collect()):
        by_talk[r.conv_id].append(r)
    for k, talk in talks.items():
        cost, edits, messages = cheapest(talk)
        assert "".join(r.edits for r in by_talk[k]) == edits == report[k].audit, talk
        assert [tuple(m) for r in by_talk[k] for m in r.messages] == list(messages), talk
        found = faults(talk)
        assert [r.fault for r in by_talk[k]] == found
        pairs = [(a or "")[:1] + (b or "")[:1] for (a, _), (b, _) in zip(talk, talk[1:])]
        assert report[k][1:7] == (0, *(found.count(f) for f in ("blank", "duplicate", "truncated")),
                                  sum(p not in ("su", "ua", "au") for p in pairs), cost)
        assert report[k].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in messages).encode()).hexdigest()


def test_gaps_ties_and_empty_tables(spark):
    turns = spark.createDataFrame(
        [("a", None, "user", "One."), ("a", 3, "assistant", "Two."), ("a", 7, "user", "Three."), ("a", 7, "user", "Three."),
         ("b", None, "user", "x" * 100_000)], "conv_id string, turn int, role string, text string")
    report = {r.conv_id: r for r in conversations.repair_report(conversations.repair_conversations(turns)).collect()}
    assert (report["a"].gaps, report["a"].duplicate, report["a"].audit) == (3, 1, "KKKDI")
    assert (report["b"].gaps, report["b"].truncated, report["b"].audit) == (0, 1, "D")
    assert conversations.repair_report(conversations.repair_conversations(turns.where("false"))).count() == 0


def test_long_conversations_repair_like_their_parts():
    tables = conversations.EditTables()
    assert len(tables.vectors) < 100
    rng = random.Random(1)
    symbols = bytes(rng.randrange(9) for _ in range(50_001))
    edits = [e for e, _ in tables.repair(symbols)]
    assert len(edits) == len(symbols) and set("".join(edits)) <= set("DIKR")
