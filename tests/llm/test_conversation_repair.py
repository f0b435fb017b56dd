"""Repairs against an exhaustive search over all edits, whole and in small chunks."""

import hashlib
import random
import re
from functools import cache

import pytest

from quayside.llm import conversation_repair
from quayside.llm.conversation_repair import conversation_digests

SOUND = re.compile(r"(s?(ua)+)?")
ROLES = ["user", "assistant", "system", "tool", "user", "assistant"]


def brute_force(rows):
    """Cheapest edits by direct search; the least audit among equal costs."""
    seen, faults = set(), []
    for role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else None)
        seen.add((role, text))

    def prefix(roles):
        return re.fullmatch(r"s?(ua)*u?", roles)

    @cache
    def rest(i, state):  # state: the last role that came out, or nothing
        best = (0, "", ()) if SOUND.fullmatch({"": "", "s": "s", "u": "u", "a": "ua"}[state]) else (10**6, "", ())
        def via(cost, edit, out, role, at):
            begin = {"": "", "s": "s", "u": "u", "a": "ua"}[state]
            if role is None:
                after = state
            elif role[:1] in "sua" and prefix(begin + role[:1]):
                after = role[:1]
            else:
                return (10**6, "", ())
            c, e, o = rest_or_insert(at, after) if edit != "I" else limited(at, after)
            return (cost + c, edit + e, out + o)
        found = [best] if i == len(rows) else []
        if i < len(rows):
            role, text = rows[i]
            stays = 5 if faults[i] == "truncated" else 0
            found.append(via(2, "D", (), None, i + 1))
            if faults[i] in (None, "truncated"):
                found.append(via(stays, "K", (f"{role}:{text}",), role, i + 1))
                found += [via(1 + stays, "R", (f"{r}:{text}",), r, i + 1) for r in ("user", "assistant")]
        return min(found, key=lambda x: x[:2])

    depth = [0]

    def limited(i, state):  # at most three insertions in a row can help
        depth[0] += 1
        out = rest_or_insert(i, state) if depth[0] < 3 else rest(i, state)
        depth[0] -= 1
        return out

    def rest_or_insert(i, state):
        found = [rest(i, state)]
        if depth[0] < 3:
            for role in ("user", "assistant"):
                begin = {"": "", "s": "s", "u": "u", "a": "ua"}[state]
                if prefix(begin + role[:1]):
                    c, e, o = limited(i, role[:1])
                    found.append((5 + c, "I" + e, (f"{role}:",) + o))
        return min(found, key=lambda x: x[:2])

    cost, audit, out = rest_or_insert(0, "")
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    return {
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(out).encode()).hexdigest(),
        "illegal": sum(p not in ("su", "ua", "au") for p in pairs), **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
    }


@pytest.mark.parametrize("chunk", [4096, 3])
def test_repairs_match_exhaustive_search(spark, monkeypatch, chunk):
    monkeypatch.setattr(conversation_repair, "CHUNK", chunk)
    r = random.Random(chunk)
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why?", "Fine. \t"]  # made up for the test
    chats = {i: [(r.choice(ROLES), r.choice(texts) if r.random() < 0.4 else f"Text {r.random()}.") for _ in range(r.randrange(1, 12))] for i in range(150)}
    chats[None] = [("assistant", "Hello."), ("user", "Hi.")]
    rows = [(i, 2 * t, role, text, "extra") for i, chat in chats.items() for t, (role, text) in enumerate(chat)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(4)
    ids = spark.createDataFrame([(i,) for i in [*chats, 999]], "conv_id long")
    got = {x["conv_id"]: x.asDict() for x in conversation_digests(df, ids).collect()}
    assert set(got) == {*chats, 999}
    for i, chat in chats.items():
        assert got[i]["gaps"] == len(chat) - 1
        want = brute_force(chat)
        assert {k: got[i][k] for k in want} == want, chat
    assert got[999]["audit"] == "" and got[999]["repaired_sha256"] == hashlib.sha256(b"").hexdigest() and got[999]["cost"] == 0


def test_nulls_and_no_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    df = spark.createDataFrame([(1, None, None, None), (1, None, "user", "Hi."), (1, 4, "assistant", "Yes.")], schema)
    got = conversation_digests(df, df).first()
    assert (got["gaps"], got["blank"], got["illegal"], got["audit"]) == (0, 1, 1, "DKK")
    assert conversation_digests(df.limit(0), df.limit(0)).count() == 0
