"""Repairs and the trie of small conversations against plain searches. All turns are made up for the tests."""

import hashlib
import itertools
import random

from cinerank.llm import prefix_trie, turn_repair, turns

SCHEMA = "conv_id long, turn long, role string, text string"


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", "z"), (1, 2, "user", "a"), (1, 1, None, None), (2, 1, "user", "x"), (None, 1, "user", "y")]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'own' AS turns")
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in turns.gather(table, keep=table["text"] != "x").collect()}
    # Rows for which the condition is null are left out like those for which it is false.
    assert got == {1: [(None, "user", "z"), (2, "user", "a"), (2, "user", "b")], 2: []}


def _plain_repair(roles, faults):
    """All edit lists with up to two inserts in a row, the cheapest and then the first in ASCII order."""
    sound = lambda r: not r or r.removeprefix("s") and r.removeprefix("s") == "ua" * (len(r.removeprefix("s")) // 2)
    choices = []
    for role, fault in zip(roles, faults):
        extra = 1 if fault == "truncated" else 0
        kept = [] if fault in ("blank", "duplicate") else [("K", role, extra), ("R", "u", 2 + extra), ("R", "a", 2 + extra)]
        choices.append([("D", "", 3), *kept])
    inserts = [(), *[tuple(("I", r, 2) for r in x) for n in (1, 2) for x in itertools.product("ua", repeat=n)]]
    found = []
    for edits in itertools.product(*choices):
        for before in itertools.product(inserts, repeat=len(roles) + 1):
            steps = [s for i, edit in enumerate(edits) for s in (*before[i], edit)] + list(before[-1])
            if sound("".join(s[1] for s in steps)):
                found.append((sum(s[2] for s in steps), "".join(s[0] for s in steps)))
    return min(found)


def test_repairs_are_the_cheapest():
    chance = random.Random(5)
    for _ in range(60):
        n = chance.randrange(4)
        roles, faults = [chance.choice("suax ") for _ in range(n)], [chance.choice([None, None, "truncated", "blank"]) for _ in range(n)]
        cost, edits = turn_repair.cheapest_edits(roles, faults)
        assert (cost, "".join(e for e, _ in edits)) == _plain_repair(roles, faults), (roles, faults)


def test_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello \n"), (1, 5, "user", " \t"),
        (2, None, None, None), (3, 7, "assistant", "Yes."), (3, 8, "assistant", "No."),
    ]
    got = {r["conv_id"]: r for r in turn_repair.repair(turns.gather(spark.createDataFrame(rows, SCHEMA))).collect()}
    first = got[1]
    assert [first[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [2, 1, 1, 1, 1, 7, "KKDKD"]
    assert [tuple(t) for t in first["repaired"]] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello \n")]
    assert (got[2]["gaps"], got[2]["blank"], got[2]["audit"], got[2]["repaired"]) == (0, 1, "D", [])
    assert [tuple(t) for t in got[3]["repaired"]] == [("user", "Yes."), ("assistant", "No.")]
    assert turn_repair.repair(turns.gather(spark.createDataFrame([], SCHEMA))).count() == 0


def test_very_long_conversation_is_repaired():
    talk = [{"turn": i, "role": ["user", "assistant"][i % 2], "text": f"Turn {i}."} for i in range(100_000)]
    *counts, cost, audit, repaired = turn_repair.repair_turns(talk[1:])
    assert (counts, cost) == ([0] * 5, 2) and audit == "I" + "K" * 99_999 and len(repaired) == 100_000


def _plain_trie(conversations):
    """Every node by its members; the digest is of those that end at it."""
    members, ends, below = {}, {}, {}
    for conv, talk in sorted(conversations.items()):
        path = tuple((role or "", text or "") for role, text in talk)
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
        ends.setdefault(path, []).append(str(conv))
    found = []
    for node in sorted(members, key=len, reverse=True):
        children = [below[n] for n in members if n and n[:-1] == node]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = (sum(c[0] for c in children) or 1, own + sum(c[1] for c in children))
        digest = hashlib.sha256(",".join(ends.get(node, [])).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        found.append((members[node][0], len(node), parent, len(members[node]), len(children), *below[node], digest))
    return sorted(found, key=repr)


def test_trie_over_many_shards(spark):
    chance = random.Random(3)
    talks = {i: [(chance.choice(["user", None]), chance.choice(["a", "é" * 9, None])) for _ in range(chance.randrange(5))] for i in range(300)}
    # A third of the conversations are equal, so their nodes run through several shards.
    hot = [("user", "Hello"), ("assistant", "Hi")]
    talks |= {i: hot + [("user", "bye")] * (i % 90 == 0) for i in range(300, 450)}
    table = spark.createDataFrame(list(talks.items()), "conv_id long, turns array<struct<role: string, text: string>>")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "40"}
    for shards in (40, 1):
        for name, value in (settings | {"spark.sql.shuffle.partitions": str(shards)}).items():
            spark.conf.set(name, value)
        try:
            got = prefix_trie.prefix_trie(table.repartition(7)).collect()
        finally:
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert sorted(map(tuple, got), key=repr) == _plain_trie(talks), shards
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0
    only_root = prefix_trie.prefix_trie(spark.createDataFrame([(5, [])], table.schema)).collect()
    assert [tuple(r)[:7] for r in only_root] == [(5, 0, None, 1, 0, 1, 0)]
