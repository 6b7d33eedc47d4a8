"""Repair of damaged conversations by their cheapest edits.

A conversation should be an optional system turn and then turns of a user and an assistant
that take turns, the assistant's last. Turns may be kept, given another role or deleted, and
empty turns inserted, each at a price. What that costs depends on nothing but the sequence of
roles and faults, written as one letter a turn.

A letter stands for a matrix: for each pair of states before and after the turn, the cost of
the cheapest edits and their initials. Matrices are multiplied by adding costs and taking the
least. Pairs of letters that occur together often, in any conversation, become letters of
their own (Re-Pair), whose matrix is made once, from the two it stands for. The initials in a
product are a rope: they refer to those of its factors and copy nothing.

The turns of a conversation pass through a task in order, as a stream that Spark has sorted, so
a long conversation takes time but no more memory than its letters.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

WHITE_SPACE = " \t\n\x0b\x0c\r"

#: One letter for each role (system, user, assistant, any other) and fault (none, truncated, blank, duplicate).
LETTERS = "ABCDEFGHIJKLMNOP"
ROLES, FAULTS = "sua", ("", "truncated", "blank", "duplicate")

#: Letters whose matrices are multiplied before they are applied to a conversation.
BLOCK = 2048

#: Letters that stand for pairs are taken from here on; with this many, a grammar is given up for a new one.
FIRST_PAIR, MOST_PAIRS = 0xF0000, 60000

#: States are what stands last in the repaired conversation: nothing, or one of ROLES.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
#: How many empty turns lead from one state to another.
INSERTS = {(START, USER): 1, (START, ASSISTANT): 2, (SYSTEM, USER): 1, (SYSTEM, ASSISTANT): 2, (USER, ASSISTANT): 1, (ASSISTANT, USER): 1} | {(k, k): 0 for k in range(4)}
#: How many empty turns end a conversation.
ENDINGS = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}


def precedes(one, other) -> bool:
    """Whether the initials in one rope come before those in the other, for edits of the same turns.

    Both ropes are split at the same turns. Each part ends with the edit of a turn, so none is
    the beginning of another, and the first part that differs decides.
    """
    left = [(one, other)]
    while left:
        a, b = left.pop()
        if a is b:
            continue
        if isinstance(a, str):
            if a != b:
                return a < b
            continue
        left += [(a[1], b[1]), (a[0], b[0])]
    return False


def letters_of(rope) -> str:
    """The initials in a rope."""
    found, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            found.append(part)
        else:
            left += [part[1], part[0]]
    return "".join(found)


def _improve(row: dict, state: int, cost: int, rope) -> None:
    known = row.get(state)
    if known is None or cost < known[0] or cost == known[0] and precedes(rope, known[1]):
        row[state] = (cost, rope)


def letter_matrix(letter: str) -> list[dict]:
    """For each state before a turn: the states after it, with the least cost and its edits."""
    role, fault = divmod(LETTERS.index(letter), len(FAULTS))
    extra = TRUNCATED_COST if FAULTS[fault] == "truncated" else 0
    matrix: list[dict] = [{} for _ in range(4)]
    for (before, between), n in INSERTS.items():
        row, cost, inserted = matrix[before], n * INSERT_COST, n * INSERT
        _improve(row, between, cost + DELETE_COST, inserted + DELETE)
        if FAULTS[fault] in ("blank", "duplicate"):
            continue
        for after, allowed in NEXT.items():
            if between in allowed:
                if after == role + 1:
                    _improve(row, after, cost + extra, inserted + KEEP)
                if after != SYSTEM:
                    _improve(row, after, cost + extra + REROLE_COST, inserted + REROLE)
    return matrix


def times(row: dict, matrix: list[dict]) -> dict:
    """The states that a matrix leads to from those in a row."""
    found: dict = {}
    for state, (cost, rope) in row.items():
        for after, (more, edits) in matrix[state].items():
            _improve(found, after, cost + more, (rope, edits))
    return found


@dataclass
class Grammar:
    """Letters that stand for pairs of letters, and the matrix of each letter."""

    pairs: dict[str, str] = field(default_factory=dict)
    matrices: dict[str, list[dict]] = field(default_factory=lambda: {x: letter_matrix(x) for x in LETTERS})

    def shorten(self, sequences: Iterable[str]) -> list[str]:
        """The sequences with pairs replaced, the known ones first, then the most frequent one until none occurs twice."""
        if len(self.pairs) > MOST_PAIRS:
            self.__init__()
        text = "\n".join(sequences)
        for pair, letter in self.pairs.items():
            text = text.replace(pair, letter)
        while True:
            counts = Counter(map(str.__add__, text, text[1:]))
            frequent = [(n, x) for x, n in counts.items() if n > 1 and "\n" not in x]
            if not frequent:
                return text.split("\n")
            pair = max(frequent)[1]
            letter = chr(FIRST_PAIR + len(self.pairs))
            shorter = text.replace(pair, letter)
            self.pairs[pair] = letter
            self.matrices[letter] = [times(row, self.matrices[pair[1]]) for row in self.matrices[pair[0]]]
            text = shorter

    def apply(self, row: dict, sequence: str) -> dict:
        """The states that a shortened sequence leads to."""
        for letter in sequence:
            row = times(row, self.matrices[letter])
        return row


def cheapest(row: dict) -> tuple[int, str]:
    """The least cost over all states, with the turns that end the conversation, and the edits' initials."""
    best: dict = {}
    for state, (cost, rope) in row.items():
        _improve(best, 0, cost + ENDINGS[state] * INSERT_COST, (rope, ENDINGS[state] * INSERT))
    return best[0][0], letters_of(best[0][1])


def turn_letters(turns: DataFrame) -> DataFrame:
    """Each turn's `letter` in place of its text: `conv`, `turn`, `role`, `text_key`, `letter`.

    Of a turn's faults the first counts: blank, without anything but white space; duplicate, with the role
    and text of an earlier turn; truncated, if the last character isn't one of . ! ?
    """
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    short = turns.select("conv", "turn", "role", "text_key", last.alias("last"))
    again = F.row_number().over(Window.partitionBy("conv", "role", "text_key").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(F.col("last") == "", 2).when(again, 3).when(F.col("last").isin(".", "!", "?"), 0).otherwise(1)
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return short.select("conv", "turn", "role", "text_key", F.substring(F.lit(LETTERS), role * 4 + fault + 1, F.lit(1)).alias("letter"))


def _in_order(rows: DataFrame, before: list[Column], after: list[str]) -> DataFrame:
    """All rows of a conversation in one task, in order of their turns; those of one turn by role, then by a hash of the text."""
    return rows.repartition("conv").sortWithinPartitions("conv", *before, F.asc_nulls_first("turn"), "role", "text_key", *after)


REPORT = pa.schema([(x, pa.int64()) for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())])
LEGAL = {"su", "ua", "au"}


@dataclass
class _Conversation:
    conv: object
    row: dict = field(default_factory=lambda: {START: (0, "")})
    letters: list[str] = field(default_factory=list)
    faults: list[int] = field(default_factory=lambda: [0] * len(FAULTS))
    illegal: int = 0
    role: str = ""
    first: int | None = None
    turn: int | None = None
    distinct: int = 0

    def add(self, turn: int | None, letter: str) -> None:
        role, fault = divmod(LETTERS.index(letter), len(FAULTS))
        role = "sua?"[role]
        self.faults[fault] += 1
        self.illegal += bool(self.role) and self.role + role not in LEGAL
        self.role = role
        self.letters.append(letter)
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.distinct += turn != self.turn
            self.turn = turn

    def report(self, cost: int, audit: str) -> tuple:
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.distinct
        return (self.conv, gaps, self.faults[2], self.faults[3], self.faults[1], self.illegal, cost, audit)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a sorted stream of letters."""
    grammar, now, done, kind = Grammar(), None, [], None

    def settled() -> pa.RecordBatch:
        sequences = ["".join(x.letters) for x in done]
        distinct = list(dict.fromkeys(sequences))
        short = dict(zip(distinct, grammar.shorten(distinct)))
        rows = [x.report(*cheapest(grammar.apply(x.row, short[letters]))) for x, letters in zip(done, sequences)]
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *map(pa.array, columns[1:], REPORT.types)], ["conv", *REPORT.names])

    for batch in batches:
        kind = batch["conv"].type
        for conv, turn, letter in zip(*(batch[x].to_pylist() for x in ("conv", "turn", "letter"))):
            if now is None or conv != now.conv:
                done += [now] if now else []
                now = _Conversation(conv)
            elif len(now.letters) == BLOCK:
                now.row = grammar.apply(now.row, grammar.shorten(["".join(now.letters)])[0])
                now.letters = []
            now.add(turn, letter)
        if done:
            yield settled()
            done = []
    if now:
        done = [now]
        yield settled()


def _turns(conversations: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns under fixed names; a null role or text counts as one space."""
    cols = [F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn")]
    cols += [F.coalesce(F.col(x), F.lit(" ")).alias(name) for x, name in ((role, "role"), (text, "text"))]
    return conversations.select(*cols).withColumn("text_key", F.md5("text"))


def conversation_faults(conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation, `conv`: its faults and its cheapest repair.

    `gaps` counts missing turn numbers; `blank`, `duplicate` and `truncated` count turns, and `illegal`
    neighbours whose roles may not follow each other. `audit` has the initials of the edits in
    order (keep, rerole, delete, insert); of equally cheap ones, the first by the alphabet. A null role or text counts as one
    space, and rows without a turn number come first. An empty table gives no rows.
    """
    letters = _in_order(turn_letters(_turns(conversations, conv, turn, role, text)), [], ["letter"]).select("conv", "turn", "letter")
    kind = letters.schema["conv"].dataType.simpleString()
    counts = ", ".join(f"{x} long" for x in REPORT.names[:-1])
    return letters.mapInArrow(_reports, f"conv {kind}, {counts}, audit string")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns of a sorted stream in which each conversation's edits stand before its turns."""
    place, edits, turns_end, at, last = 0, "", 0, 0, ""

    for batch in batches:
        rows: list[tuple] = []

        def put(conv, role: str | None, text: str, edit: str) -> None:
            nonlocal place, last
            role = role or ("assistant" if last == "u" else "user")
            rows.append((conv, place, role, text, edit))
            place, last = place + 1, role[0]

        for conv, audit, role, text in zip(*(batch[x].to_pylist() for x in ("conv", "audit", "role", "text"))):
            if audit is not None:
                place, edits, turns_end, at, last = 0, audit, len(audit.rstrip(INSERT)), 0, ""
                continue
            while edits[at] == INSERT:
                put(conv, None, "", INSERT)
                at += 1
            if edits[at] != DELETE:
                put(conv, role if edits[at] == KEEP else None, text, edits[at])
            at += 1
            if at == turns_end:
                for edit in edits[at:]:
                    put(conv, None, "", edit)
        columns = list(zip(*rows)) or [()] * 5
        kinds = [batch["conv"].type, pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["conv", "place", "role", "text", "edit"])


def repaired_conversations(
    conversations: DataFrame, faults: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of the repaired conversations: `conv`, `place` from 0, `role`, `text` and `edit`.

    `faults` are those that `conversation_faults` finds in the same table. The turns of a conversation
    stand in one partition, in order.
    """
    turns = _turns(conversations, conv, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    rows = turns.unionByName(faults.select("conv", "audit"), allowMissingColumns=True)
    ordered = _in_order(rows, [F.asc_nulls_last("audit")], []).select("conv", "audit", "role", "text")
    kind = turns.schema["conv"].dataType.simpleString()
    return ordered.mapInArrow(_edited, f"conv {kind}, place long, role string, text string, edit string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest, kind, found = None, None, None, []

    def settled() -> pa.RecordBatch:
        convs, hashes = zip(*found)
        return pa.RecordBatch.from_arrays([pa.array(convs, kind), pa.array(hashes)], ["conv", "sha256"])

    for batch in batches:
        kind = batch["conv"].type
        for conv, place, role, text in zip(*(batch[x].to_pylist() for x in ("conv", "place", "role", "text"))):
            if place == 0:
                found += [(now, digest.hexdigest())] if digest else []
                now, digest = conv, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
        if found:
            yield settled()
            found = []
    if digest:
        found = [(now, digest.hexdigest())]
        yield settled()


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """`conv` and the `sha256` of its turns as lines `role:text`, for conversations as `repaired_conversations` returns them.

    Conversations without a turn have no row.
    """
    return repaired.mapInArrow(_digests, f"conv {repaired.schema['conv'].dataType.simpleString()}, sha256 string")
