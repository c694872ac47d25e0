"""Conversation repair against a plain search; all turns are made up for the tests."""

import hashlib
import random
import re
from itertools import product

import pytest

from bandwise.llm import conversations
from bandwise.llm.conversations import cheapest_edits, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place string"


def brute_force(letters):
    """Tries every edit of every turn with up to two insertions around each."""
    best = None
    for inserts in product(range(3), repeat=len(letters) + 1):
        for edits in product("KRD", repeat=len(letters)):
            audit = "I" * inserts[0] + "".join(e + "I" * n for e, n in zip(edits, inserts[1:]))
            cost, roles = 5 * sum(inserts), ["?"] * inserts[0]
            for letter, edit, n in zip(letters, edits, inserts[1:]):
                cost += {"K": 0, "R": 1, "D": 2}[edit] + (5 if letter.isupper() and edit != "D" else 0)
                cost += 10 ** 6 if letter == "d" and edit != "D" else 0
                roles += ([] if edit == "D" else [letter.lower() if edit == "K" else "?"]) + ["?"] * n
            # Free places take whatever role the order asks for.
            start = roles[0] == "s" if roles else False
            rest = roles[1:] if start else roles
            fits = len(rest) % 2 == 0 and (rest or not start) and all(r in ("?", "ua"[k % 2]) for k, r in enumerate(rest))
            if fits and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_cheapest_edits_match_brute_force():
    draw = random.Random(1)
    given = ["", "s", "u", "sua", "SUA"] + ["".join(draw.choice("suaxdUAS") for _ in range(draw.randint(1, 4))) for _ in range(40)]
    assert cheapest_edits(given) == [brute_force(g) for g in given]


def test_shared_parts_change_nothing():
    draw = random.Random(2)
    given = ["".join(draw.choice(["ua", "uuaa", "d", "U", "sx"]) for _ in range(60)) for _ in range(50)] + ["u" * 999, "ua" * 5000]
    assert cheapest_edits(given) == [cheapest_edits([g])[0] for g in given]
    assert cheapest_edits(["ua" * 5000]) == [(0, "K" * 10_000)]


TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
    (2, 1, "user", "Why?"), (2, 1, "user", "Why?"), (2, 4, "assistant", "Because of"), (2, 5, "assistant", " \n"), (2, None, "user", "Hm."),
    (3, 0, "assistant", None), (4, 7, None, "Hello."), (None, 0, "user", "Hi!"), (None, 1, "assistant", "Hi!"),
]


@pytest.mark.parametrize("chunk", [2, 4096])
def test_report_and_repaired_turns(spark, monkeypatch, chunk):
    monkeypatch.setattr(conversations, "CHUNK", chunk)
    turns = spark.createDataFrame([(*t, "x", "y") for t in TURNS], SCHEMA).repartition(3)
    extra = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (9,), (9,)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns, extra).collect()}
    repaired = {}
    for r in repair_conversations(turns).orderBy("conv_id", "place").collect():
        repaired.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert repaired[1] == ["system:Be brief.", "user:Why?", "assistant:So."] and 3 not in repaired
    assert repaired[2] == ["user:Hm.", "assistant:Why?"] and repaired.get(4) is None
    digest = lambda k: hashlib.sha256("\n".join(repaired.get(k, [])).encode()).hexdigest()
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest(1)), 2: (2, 1, 1, 1, 3, 7, "KRDDD", digest(2)),
        3: (0, 1, 0, 0, 0, 2, "D", digest(3)), 4: (0, 0, 0, 0, 0, 2, "D", digest(4)),
        None: (0, 0, 0, 0, 0, 0, "KK", digest(None)), 9: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}


def test_repaired_order_and_empty_table(spark):
    draw = random.Random(5)
    rows = [(c, t, draw.choice(["system", "user", "assistant", None]), draw.choice(["Yes.", "No", "", "Maybe!", f"{t}?"]), "", "")
            for c in range(60) for t in range(draw.randint(1, 9))]
    turns = spark.createDataFrame(rows, SCHEMA)
    roles = {}
    for r in repair_conversations(turns).orderBy("conv_id", "place").collect():
        roles[r["conv_id"]] = roles.get(r["conv_id"], "") + r["role"][0]
    assert roles and all(re.fullmatch("(s?(ua)+)?", r) for r in roles.values())
    assert repair_conversations(turns.limit(0)).count() == repair_report(turns.limit(0)).count() == 0
