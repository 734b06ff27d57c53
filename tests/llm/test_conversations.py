"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import product

import pytest

from basketflow.llm.conversations import Edits, Repair, audit_conversation, repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, row int"


def every_repair(turns):
    """All edits of a short conversation that leave it sound, with cost, audit and lines."""
    inserted = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    options = []
    for role, text, must_go, truncated in turns:
        choice = [(3, "D", [])]
        if not must_go:
            choice += [(truncated, "K", [(role, text)])] + [(2 + truncated, "R", [(r, text)]) for r in ("user", "assistant")]
        options.append(choice)
    for gaps in product(inserted, repeat=len(turns) + 1):
        for choice in product(*options):
            cost, audit, lines = 0, "", []
            for gap, step in zip(gaps, [*choice, (0, "", [])]):
                cost += 2 * len(gap) + step[0]
                audit += "I" * len(gap) + step[1]
                lines += [(r, "") for r in gap] + step[2]
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in lines)):
                yield cost, audit, "\n".join(f"{r}:{t}" for r, t in lines)


def test_the_cheapest_first_audit_is_found():
    rng = random.Random(4)
    for n in [0, 1, 2, 3] * 25:
        turns = [(rng.choice(["user", "assistant", "system", "tool", ""]), f"t{i}", rng.random() < 0.2, rng.random() < 0.3) for i in range(n)]
        repair = Repair(settle_every=rng.choice([1, 2, 100]))
        for turn in turns:
            repair.add(*turn)
        cost, audit, text = min(every_repair(turns))
        assert repair.result() == (cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_edit_sequences_compare_like_their_texts():
    rng = random.Random(9)
    nodes = [Edits()]
    for _ in range(400):
        nodes.append(Edits(rng.choice(nodes[-30:]), rng.choice("DI")))
    for _ in range(2000):
        a, b = rng.choice(nodes), rng.choice(nodes)
        assert a.precedes(b) == (a.spelled() < b.spelled())
        assert a.equals(b) == (a.spelled() == b.spelled())


def test_a_hash_collision_does_not_hide_a_difference():
    start = Edits()
    a, b = Edits(Edits(start, "D"), "K"), Edits(Edits(start, "R"), "K")
    b.hash = a.hash
    b.above[0].hash = a.above[0].hash
    assert a.precedes(b) and not b.precedes(a)


def test_long_conversations_settle_their_edits():
    turns = [(i, "user", f"turn {i}.", False) for i in range(20_000)]
    *_, cost, audit, _ = audit_conversation(turns)
    assert (cost, audit) == (20_000, "KR" * 10_000)


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hi!", 0), (1, 2, "assistant", "Hello.", 0),
        (2, 0, "user", "Is it?", 0), (2, 0, "user", "Is it?", 0), (2, 3, "assistant", "It is", 0),
        (3, None, None, None, None), (3, 5, "user", " \n", 0),
        (4, 0, "assistant", "Yes.", 0), (4, 1, "user", "x" * 300_000 + "!", 0),
        (None, None, None, None, None), (None, 1, "user", "Lost.", 0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_faults_and_repairs_of_odd_conversations(turns):
    found = {r["conv_id"]: r for r in repair_conversations(turns).collect()}
    assert {k: r["audit"] for k, r in found.items()} == {1: "KKK", 2: "KDK", 3: "DD", 4: "IKKI", None: "DKI"}
    assert found[2].asDict() | {"repaired_sha256": None} == {
        "conv_id": 2, "gaps": 2, "blank": 0, "duplicate": 1, "truncated": 1, "illegal": 1, "cost": 4, "audit": "KDK", "repaired_sha256": None,
    }
    assert found[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert repair_conversations(turns.limit(0)).count() == 0


def test_repaired_turns_have_the_reported_digest(turns):
    audits = repair_conversations(turns)
    lines = {}
    for r in sorted(repaired_turns(turns, audits).collect(), key=lambda r: r["turn"]):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for r in audits.collect():
        assert hashlib.sha256("\n".join(lines.get(r["conv_id"], [])).encode()).hexdigest() == r["repaired_sha256"]
