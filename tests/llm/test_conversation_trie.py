"""The prefix trie against a plain Python trie over made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from heatwatch.llm.conversation_trie import describe_trie

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, depth STRING, a INT, block INT"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """All nodes from the definition: members, children, leaves and savings of every prefix."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.append(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                sum(len(n) == len(node) + 1 for n in below),
                sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below),
                sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return sorted(rows, key=lambda r: r[:2])


def check(spark, conversations):
    rows = [(c, i, r or None, t or None, "x", 1, 2) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id BIGINT")
    got = describe_trie(spark.createDataFrame([*rows, (None, 1, "user", "no id", "x", 1, 2)], SCHEMA), ids)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == expected(conversations)


@pytest.mark.parametrize("seed", range(3))
def test_random_conversations(spark, seed):
    rng = random.Random(seed)
    made = {}
    for conv in rng.sample(range(100_000), 120):
        turns = list(made[rng.choice([*made])][: rng.randrange(14)]) if made and rng.random() < 0.7 else []
        turns += [(rng.choice(["user", ""]), rng.choice(["", "a", "né", "long " * 9])) for _ in range(rng.randrange(6))]
        made[conv] = turns
    check(spark, made)


def test_copies_long_and_empty_conversations(spark):
    turn = ("user", "same")
    check(spark, {9: [], 4: []})
    check(spark, {i: [turn] * 4 for i in range(0, 60_000, 3_000)} | {7: [turn] * 4 + [("user", "x" * 100_000)], 8: [turn] * 130, 90_000: [turn] * 8})


def test_equal_and_missing_turn_numbers(spark):
    rows = [(1, None, "user", "first", "", 0, 0), (1, 0, "user", "second", "", 0, 0), (1, 0, "user", "second", "", 0, 0)]
    got = describe_trie(spark.createDataFrame([*rows, *[(2, *r[1:]) for r in rows[::-1]]], SCHEMA)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in got) == [(1, d, 2) for d in range(4)]
    assert describe_trie(spark.createDataFrame([], SCHEMA)).count() == 0
