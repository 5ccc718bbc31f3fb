"""The prefix trie against one built turn by turn in Python."""

import hashlib
import random
from collections import defaultdict

from orderlens.llm.prefix_trie import trie_summary

TURN = "conv_id long, turn long, role string, text string, node string, level int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
        ends[tuple(turns)].append(conv)

    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    return {
        (
            found[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(found),
            len(children[node]),
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        )
        for node, found in members.items()
    }


def rows(conversations):
    """One row per turn, with columns whose names the trie uses itself."""
    return [(conv, i, role, text, "own", 1) for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def test_trie_equals_one_built_turn_by_turn(spark):
    # Made-up conversations from few turns, so that many share starts; some are longer than a block, some are copies.
    pick = random.Random(1)
    turns = [("user", "a"), ("assistant", "é"), ("user", ""), ("user:a", ""), ("user", ":a"), ("assistant", "long " * 2000)]
    conversations = {i: pick.choices(turns, weights=(9, 4, 1, 1, 1, 1), k=pick.randint(1, 20)) for i in range(0, 600, 3)}
    conversations |= {i + 100_000: list(conversations[i]) for i in range(0, 90, 3)} | {200_000 + i: [turns[0]] * 40 for i in range(30)}
    silent = {7: [], 8: []}
    ids = spark.createDataFrame([(i,) for i in [*conversations, 7, 8, 8, None]], "conv_id long")
    got = trie_summary(spark.createDataFrame(rows(conversations), TURN), ids).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_trie(conversations | silent)


def test_odd_turns(spark):
    # Made up: NULL and equal turn numbers, a repeated row, NULL role and text, and a row without an id.
    odd = [(1, None, None, None), (1, 5, "user", "b"), (1, 5, "user", "b"), (1, 2, "user", "a"), (2, 0, "", ""), (None, 0, "user", "x")]
    got = trie_summary(spark.createDataFrame([(*r, "own", 1) for r in odd], TURN)).collect()
    assert {tuple(r) for r in got} == plain_trie({1: [("", ""), ("user", "a"), ("user", "b"), ("user", "b")], 2: [("", "")]})


def test_equal_turn_numbers_are_ordered_alike(spark):
    same = [(1, 0, "user", "a"), (1, 0, "user", "b"), (2, 0, "user", "b"), (2, 0, "user", "a")]
    assert trie_summary(spark.createDataFrame([(*r, "own", 1) for r in same], TURN)).count() == 3


def test_no_conversations(spark):
    assert trie_summary(spark.createDataFrame([], TURN)).count() == 0
