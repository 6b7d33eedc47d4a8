"""Cheapest repairs of conversations against a search over all edits, on small made-up chats."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from riskstream.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, conv string, audit string"  # two further columns with names that the operator uses


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    seen, found = set(), []
    for role, text in turns:
        rest = text.rstrip(conversations.WHITE_SPACE)
        found.append("blank" if not rest else "duplicate" if (role, text) in seen else "" if rest[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest_by_search(turns: list[tuple[str, str]]) -> tuple:
    """Dijkstra's search over how many turns are done and what stands last, by cost and then by the edits."""
    faults, done, heap = faults_of(turns), set(), [(0, "", 0, "", ())]
    fits = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
    while heap:
        cost, audit, k, last, out = heapq.heappop(heap)
        if (k, last) in done:
            continue
        done.add((k, last))
        if k == len(turns) and last in ("", "a"):
            return cost, audit, list(out)
        able = [x for x in ("user", "assistant") if last in fits[x[0]]]
        for role in able:
            heapq.heappush(heap, (cost + 3, audit + "I", k, role[0], (*out, (role, ""))))
        if k == len(turns):
            continue
        (role, text), extra = turns[k], 3 * (faults[k] == "truncated")
        heapq.heappush(heap, (cost + 4, audit + "D", k + 1, last, out))
        if faults[k] not in ("blank", "duplicate"):
            if last in fits.get(role[:1], ()):
                heapq.heappush(heap, (cost + extra, audit + "K", k + 1, role[0], (*out, (role, text))))
            for other in able:
                heapq.heappush(heap, (cost + extra + 3, audit + "R", k + 1, other[0], (*out, (other, text))))


def chats(seed: int, n: int, most: int) -> list[list[tuple]]:
    draw = random.Random(seed)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "cut off", " \t", "", None, "Why?\n", "Um"]
    return [[(turn, draw.choice(roles), draw.choice(texts) if draw.random() < 0.5 else f"Text {draw.random()}.") for turn in range(draw.randint(1, most))] for _ in range(n)]


def check(found: dict, repaired: dict, turns: dict) -> None:
    assert set(found) == set(turns)
    for conv, rows in turns.items():
        plain = [tuple(" " if x is None else x for x in row[1:]) for row in rows]
        cost, audit, out = cheapest_by_search(plain)
        assert (found[conv].cost, found[conv].audit) == (cost, audit)
        assert repaired[conv] == out
        faults = faults_of(plain)
        assert [found[conv][x] for x in ("blank", "duplicate", "truncated")] == [faults.count(x) for x in ("blank", "duplicate", "truncated")]


def test_repairs_cost_as_little_as_a_search_finds(spark):
    turns = dict(enumerate(chats(1, 300, 9)))
    rows = [(conv, *row, "c", "a") for conv, chat in turns.items() for row in chat]
    random.Random(2).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    faults = conversations.conversation_faults(table)
    found = {r.conv: r for r in faults.collect()}
    edited = conversations.repaired_conversations(table, faults)
    repaired = defaultdict(list)
    for r in sorted(edited.collect(), key=lambda r: (r.conv, r.place)):
        assert r.place == len(repaired[r.conv])
        repaired[r.conv].append((r.role, r.text))
    check(found, repaired, turns)
    digests = {r.conv: r.sha256 for r in conversations.conversation_digests(edited).collect()}
    assert digests == {k: hashlib.sha256("\n".join(map(":".join, v)).encode()).hexdigest() for k, v in repaired.items() if v}


@pytest.mark.parametrize("block", [1, 7, conversations.BLOCK])
def test_long_conversations_are_repaired_block_by_block(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    letters = {"": 0, "truncated": 1, "blank": 2, "duplicate": 3}
    batches, expected = [], []
    for conv, chat in enumerate(chats(3, 4, 400)):
        plain = [tuple(" " if x is None else x for x in row[1:]) for row in chat]
        codes = [conversations.LETTERS[("sua".find(role[:1] or "?") % 4) * 4 + letters[fault]] for (role, _), fault in zip(plain, faults_of(plain))]
        for k in range(0, len(codes), 50):
            part = codes[k : k + 50]
            batches.append(pa.RecordBatch.from_pydict({"conv": [conv] * len(part), "turn": list(range(k, k + len(part))), "letter": part}))
        expected.append(cheapest_by_search(plain)[:2])
    rows = pa.Table.from_batches(conversations._reports(iter(batches))).to_pylist()
    assert [(r["cost"], r["audit"]) for r in rows] == expected


def test_gaps_ties_and_neighbours_of_one_conversation(spark):
    rows = [(7, 9, "user", "Hi."), (7, None, "system", "Be kind."), (7, 3, "user", "One."), (7, 3, "user", "One."), (7, 4, "assistant", "Two."), (None, None, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv: r for r in conversations.conversation_faults(table).collect()}
    assert tuple(found[7])[1:] == (4, 0, 1, 0, 1, 7, "KKDKKI")
    assert tuple(found[None])[1:] == (0, 0, 0, 1, 0, 4, "D")


def test_an_empty_table_gives_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    faults = conversations.conversation_faults(table)
    assert faults.count() == 0
    assert conversations.conversation_digests(conversations.repaired_conversations(table, faults)).count() == 0
