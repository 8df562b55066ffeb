"""Conversation operators against plain restatements. All conversations are made up for the tests."""

import hashlib
import random
from functools import cache

import pytest

from complaintlens.llm.conversation_repair import Edit, audit_conversations, comes_first, repair_conversations
from complaintlens.llm.prefix_trie import shared_beginnings

TURNS = "conv_id long, turn long, role string, text string, place string, step int"
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def cheapest(rows):
    """Cost, initials and mended lines of the best repair, from all repairs of ``(role, text)`` rows."""
    seen, faults = set(), []
    for row in rows:
        said = row[1].rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not said else "duplicate" if row in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add(row)

    @cache
    def rest(i, last, inserted):
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        add = lambda price, initial, line, after: found.append((price + after[0], initial + after[1], line + after[2]))
        if inserted < 3:
            add(2, "I", (f"{NEXT[last]}:",), rest(i, NEXT[last][0], inserted + 1))
        if i < len(rows):
            role, text = rows[i]
            add(3, "D", (), rest(i + 1, last, 0))
            if faults[i] in ("", "truncated"):
                extra = faults[i] == "truncated"
                add(2 + extra, "R", (f"{NEXT[last]}:{text}",), rest(i + 1, NEXT[last][0], 0))
                if role[:1] == NEXT[last][0] or (role[:1] == "s" and not last):
                    add(extra, "K", (f"{role}:{text}",), rest(i + 1, role[0], 0))
        return min(found, key=lambda x: x[:2], default=(10**6, "", ()))

    for i in reversed(range(len(rows))):  # from the end, so that no call goes deep
        for last in NEXT:
            rest(i, last, 0)
    cost, audit, lines = rest(0, "", 0)
    return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(), [faults.count(f) for f in ("blank", "duplicate", "truncated")]


@pytest.fixture(scope="module")
def conversations():
    r = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "Yes. "]
    found = {i: [(r.choice(["user", "assistant", "system", "tool", "user", "assistant"]), r.choice(texts) if r.random() < 0.5 else f"Turn {n}.") for n in range(r.randint(1, 9))] for i in range(120)}
    found[500] = [("assistant" if n % 3 else "user", f"{n}" + "." * (n % 2)) for n in range(300)]
    return found


def test_repairs_equal_the_best_of_all(spark, conversations):
    rows = [(c, n, role, text, "x", 1) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    got = {r.conv_id: r for r in audit_conversations(spark.createDataFrame(rows, TURNS).repartition(5)).collect()}
    assert len(got) == len(conversations)
    for c, turns in conversations.items():
        r = got[c]
        assert (r.cost, r.audit, r.repaired_sha256, [r.blank, r.duplicate, r.truncated]) == cheapest(turns)
        initials = [role[0] for role, _ in turns]
        assert r.gaps == 0 and r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_mended_conversations_alternate(spark, conversations):
    rows = [(c, n, role, text, "x", 1) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    mended = {}
    for r in sorted(repair_conversations(spark.createDataFrame(rows, TURNS)).where("edit <> 'D'").collect(), key=lambda r: (r.conv_id, r.step)):
        mended.setdefault(r.conv_id, []).append(r.role)
    for roles in mended.values():
        turns = roles[roles[0] == "system" :]
        assert turns and turns == ["user", "assistant"] * (len(turns) // 2)


def test_nulls_and_repeated_turn_numbers(spark):
    rows = [(None, None, "user", "Hello.", None, None), (None, 4, "assistant", "Hello.", None, None), (None, 7, None, "Well.", None, None), (1, None, "user", None, None, None), (2, 3, "user", "a.", None, None), (2, 3, "assistant", "b.", None, None)]
    got = {r.conv_id: r for r in audit_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert (got[None].gaps, got[None].audit, got[None].cost) == (2, "KKD", 3)
    assert (got[1].gaps, got[1].blank, got[1].audit, got[1].repaired_sha256) == (0, 1, "D", hashlib.sha256(b"").hexdigest())
    assert (got[2].gaps, got[2].audit) == (0, "IKKI")  # equal turn numbers go by role
    assert audit_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_order_of_repairs_survives_colliding_hashes():
    def chain(initials):
        edit = Edit("", None, None, None)
        for kind in initials:
            edit = Edit(kind, 0, None, edit)
        return edit

    r = random.Random(9)
    for _ in range(300):
        x, y = ("".join(r.choice("KD") for _ in range(r.randint(1, 9))) for _ in range(2))
        a, b = chain(x), chain(y)
        assert comes_first(a, b) == (x < y)
        for edit in (a, b):
            while edit.length:
                edit.code = 7
                edit = edit.above[0]
        assert comes_first(a, b) == (x < y)


ARRAYS = "conv_id long, turns array<struct<role:string,text:string>>, parent string, path string"


def beginnings(conversations):
    """Every node of the tree of beginnings, straight from the definition."""
    members = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(c)
    found = {}
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        leaf = lambda x: not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below)
        ends = sorted(c for c in ids if conversations[c] == node)
        found[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(ids),
            sum(len(x) == len(node) + 1 for x in below),
            sum(map(leaf, below)),
            sum((len(members[x]) - 1) * len((x[-1][1] or "").encode()) for x in below if x),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return found


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_beginnings_of_conversations(spark, ranges):
    r = random.Random(ranges)
    turns = [("user", "Hi."), ("user", "Hé"), ("assistant", ""), ("a", "b"), ("", "ab")]
    conversations = {c * 3000: tuple(r.choice(turns[: 2 + c % 4]) for _ in range(r.choice([0, 1, 2, 3, 3, 9]))) for c in range(120)}
    conversations |= {c: (turns[0],) * 5 for c in range(1, 60)}  # one conversation that many repeat
    conversations[7] = (turns[0],) * 60
    rows = [(c, list(t), "x", "y") for c, t in conversations.items()]
    got = shared_beginnings(spark.createDataFrame(rows + rows[:9], ARRAYS).repartition(4), ranges).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == beginnings(conversations)
    assert len(got) == len({(r.conv_id, r.depth) for r in got})


def test_beginnings_of_null_and_no_turns(spark):
    got = shared_beginnings(spark.createDataFrame([(4, None, None, None), (2, [], None, None), (None, [("user", "x")], None, None), (9, [(None, None)], None, None)], ARRAYS)).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == beginnings({4: (), 2: (), 9: ((None, None),)})
    assert shared_beginnings(spark.createDataFrame([], ARRAYS)).count() == 0
