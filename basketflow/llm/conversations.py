"""Repair of chat transcripts whose turns are damaged or out of order.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. ``repair_conversations`` finds
the cheapest edits that make it so and reports them as an audit string:

=========  ====================================================  =====
letter     edit                                                  cost
=========  ====================================================  =====
``K``      keep the turn                                         0
``R``      give the turn to the user or the assistant            2
``D``      delete the turn                                       3
``I``      insert an empty user or assistant turn                2
=========  ====================================================  =====

Blank turns and turns that repeat an earlier one have to go; a turn that stays
although it breaks off in mid-sentence costs 1 more. Among equally cheap
repairs the audit that comes first in ASCII order wins, so results do not
depend on how the table is stored.

The edits of all repairs under consideration are linked nodes that share their
beginnings. Each node knows its ancestors at distances of powers of two and a
rolling hash of all edits up to it, so two long audits are compared by a search
for their longest common beginning; equal hashes are checked edit by edit.

Defined results: turns are taken by number, nulls first, ties by role, then
text; a null role or text counts as one space; rows with a null conversation
id form one conversation; an empty table gives an empty result. Other columns
are ignored. The turns of one conversation stream through one task in order,
since a digest of all its text has to be taken in order; only the audit grows
with the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

RETAG, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
SPACE = " \t\n\v\f\r"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# What a repaired conversation consists of so far: nothing, or a last turn of
# the system, the user or the assistant.
EMPTY, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
NEXT = {EMPTY: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLE = {USER: "user", ASSISTANT: "assistant"}
# From any of these points at most this much more reaches whatever another can.
CATCH_UP = 5

HASH_BASE, HASH_PRIME = 257, (1 << 61) - 1


class Edits:
    """A sequence of edits: its last one, and shorter sequences it shares with others."""

    __slots__ = ("letter", "length", "hash", "above")

    def __init__(self, before: Edits | None = None, letter: str = ""):
        self.letter = letter
        # above[k] is this sequence without its last 2**k edits.
        self.above: list[Edits] = []
        if before is None:
            self.length = self.hash = 0
            return
        self.length = before.length + 1
        self.hash = (before.hash * HASH_BASE + ord(letter)) % HASH_PRIME
        while before is not None:
            self.above.append(before)
            k = len(self.above) - 1
            before = before.above[k] if k < len(before.above) else None

    def first(self, length: int) -> Edits:
        """The first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.above[(node.length - length).bit_length() - 1]
        return node

    def equals(self, other: Edits) -> bool:
        """Whether both hold the same edits; equal hashes are verified up to a shared node."""
        a, b = self, other
        while a is not b:
            if a.hash != b.hash or a.letter != b.letter:
                return False
            a, b = a.above[0], b.above[0]
        return True

    def precedes(self, other: Edits) -> bool:
        """Whether this sequence comes first in ASCII order."""
        a, b = self.first(other.length), other.first(self.length)
        if a.equals(b):
            return self.length < other.length
        for k in reversed(range(len(a.above))):
            if k < len(a.above) and not a.above[k].equals(b.above[k]):
                a, b = a.above[k], b.above[k]
        return a.letter < b.letter

    def spelled(self) -> str:
        letters, node = [], self
        while node.above:
            letters.append(node.letter)
            node = node.above[0]
        return "".join(reversed(letters))


NO_EDITS = Edits()


def _chain(letters: str) -> Edits:
    node = NO_EDITS
    for letter in letters:
        node = Edits(node, letter)
    return node


class Repair:
    """The cheapest repairs of the turns seen so far, one for each way to go on."""

    def __init__(self, settle_every: int = 4096):
        # The end of the repaired part -> cost, edits and running digest.
        self.ways = {EMPTY: (0, NO_EDITS, hashlib.sha256())}
        self.settled: list[str] = []
        self.settle_every = self.settle_at = settle_every

    def _relax(self, found: dict, end: str, cost: int, edits: Edits, letter: str, origin: str, turn: str | None) -> None:
        """Take an edit if it is the cheapest way to ``end``, or as cheap and first in order."""
        held = found.get(end)
        if held is not None and held[0] < cost:
            return
        longer = Edits(edits, letter)
        if held is None or cost < held[0] or longer.precedes(held[1]):
            found[end] = (cost, longer, origin, turn)

    def _extend(self, found: dict) -> dict:
        """Bring the digests of the chosen edits up to date."""
        ways = {}
        for end, (cost, edits, origin, turn) in found.items():
            digest = self.ways[origin][2]
            if turn is not None:
                digest = digest.copy()
                digest.update(("\n" if origin else "").encode() + turn.encode("utf-8", "surrogatepass"))
            ways[end] = (cost, edits, digest)
        return ways

    def _insert(self) -> None:
        """Consider an inserted user turn, then an inserted assistant turn, at this place."""
        for end in (USER, ASSISTANT):
            found = {}
            if end in self.ways:
                found[end] = (*self.ways[end][:2], end, None)
            for origin, (cost, edits, _) in self.ways.items():
                if end in NEXT[origin]:
                    self._relax(found, end, cost + INSERT, edits, "I", origin, ROLE[end] + ":")
            self.ways |= self._extend(found)

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        self._insert()
        found: dict = {}
        extra = TRUNCATED if truncated else 0
        for origin, (cost, edits, _) in self.ways.items():
            self._relax(found, origin, cost + DELETE, edits, "D", origin, None)
            if must_go:
                continue
            for end in NEXT[origin]:
                if role[:1] == end:
                    self._relax(found, end, cost + extra, edits, "K", origin, f"{role}:{text}")
                elif end in ROLE:
                    self._relax(found, end, cost + RETAG + extra, edits, "R", origin, f"{ROLE[end]}:{text}")
        limit = min(way[0] for way in found.values()) + CATCH_UP
        self.ways = self._extend({end: way for end, way in found.items() if way[0] <= limit})
        if max(edits.length for _, edits, _ in self.ways.values()) >= self.settle_at:
            self._settle()

    def _settle(self) -> None:
        """Store the edits that all repairs agree on as text, and drop their nodes."""
        spelled = {end: way[1].spelled() for end, way in self.ways.items()}
        shared = len(commonprefix(list(spelled.values())))
        self.settled.append(next(iter(spelled.values()))[:shared])
        self.ways = {end: (cost, _chain(spelled[end][shared:]), digest) for end, (cost, _, digest) in self.ways.items()}
        self.settle_at = self.settle_every + 2 * max(len(s) - shared for s in spelled.values())

    def result(self) -> tuple[int, str, str]:
        """Cost, audit and SHA-256 of the cheapest sound conversation."""
        self._insert()
        cost, edits, digest = self.ways.get(EMPTY) or self.ways[ASSISTANT]
        other = self.ways[ASSISTANT]
        if other[0] < cost or other[0] == cost and other[1].precedes(edits):
            cost, edits, digest = other
        return cost, "".join(self.settled) + edits.spelled(), digest.hexdigest()


def audit_conversation(turns: Iterable[tuple]) -> tuple:
    """Counts, audit and digest of one conversation, given (turn, role, text, duplicate) in order."""
    repair = Repair()
    count = dict.fromkeys(COUNTS, 0)
    last_role, numbers, lowest, highest = None, 0, None, None
    for turn, role, text, duplicate in turns:
        body = text.rstrip(SPACE)
        truncated = bool(body) and not duplicate and body[-1] not in ".!?"
        fault = "blank" if not body else "duplicate" if duplicate else "truncated" if truncated else None
        if fault:
            count[fault] += 1
        if last_role is not None and last_role[:1] + role[:1] not in ("su", "ua", "au"):
            count["illegal"] += 1
        last_role = role
        if turn is not None and turn != highest:
            numbers, lowest, highest = numbers + 1, turn if lowest is None else lowest, turn
        repair.add(role, text, not body or duplicate, truncated)
    if numbers:
        count["gaps"] = highest - lowest + 1 - numbers
    count["cost"], audit, digest = repair.result()
    return *count.values(), audit, digest


def _ordered(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order in one partition, with repeated ones marked."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    # Both sorts work within the one shuffle by conversation.
    return (
        turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
        .repartition("conv_id")
        .withColumn("duplicate", F.row_number().over(same) > 1)
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "duplicate")
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``; the number of missing turn numbers (``gaps``), of turns
    by their first fault (``blank``, ``duplicate``, ``truncated``) and of
    neighbours whose roles may not follow each other (``illegal``); the ``cost``
    of the cheapest repair and its ``audit``; and ``repaired_sha256`` of the
    repaired turns as lines of ``role:text``.
    """
    schema = StructType(
        [turns.schema["conv_id"]]
        + [StructField(name, LongType()) for name in COUNTS]
        + [StructField(name, StringType()) for name in ("audit", "repaired_sha256")]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        done, size = [], 0
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            done.append((conv_id, *audit_conversation(row[1:] for row in group)))
            size += len(done[-1][-2]) + 200
            if size > 1 << 22:
                yield _batch(done)
                done, size = [], 0
        yield _batch(done)

    def _batch(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done) if done else [[] for _ in arrow_schema]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow_schema)], schema=arrow_schema)

    return _ordered(turns).mapInArrow(audit, schema)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (from 0), ``role``, ``text`` and ``edit``.

    ``audits`` is the result of ``repair_conversations`` for the same turns.
    """
    in_order = Window.partitionBy("conv_id").orderBy("step")
    steps = (
        audits.select("conv_id", F.posexplode(F.split("audit", "")).alias("step", "edit"))
        .where("edit <> ''")
        .select(
            "*",
            F.count_if(F.col("edit") != "I").over(in_order).alias("row"),
            F.count_if(F.col("edit") != "D").over(in_order).alias("place"),
            F.count_if(F.col("edit") != "D").over(Window.partitionBy("conv_id")).alias("places"),
        )
        .where("edit <> 'D'")
    )
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text", "duplicate")
    rows = _ordered(turns).select("conv_id", "role", "text", F.row_number().over(by_turn).alias("row"))
    # A conversation ends with the assistant, which settles whose turn every other one is.
    turn_of = F.when((F.col("places") - F.col("place")) % 2 == 0, "assistant").otherwise("user")
    kept = steps.alias("s").join(
        rows.alias("r"),
        F.col("s.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("s.row") == F.col("r.row")) & (F.col("edit") != "I"),
        "left",
    )
    return kept.select(
        "s.conv_id",
        (F.col("place") - 1).alias("turn"),
        F.when(F.col("edit") == "K", F.col("role")).otherwise(turn_of).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        "edit",
    )
