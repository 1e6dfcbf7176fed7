"""Shared beginnings of conversations against a plain dictionary of all beginnings.  All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from visalens.llm import conversation_trie
from visalens.llm.conversation_trie import ROOT, ZFastTrie, shared_beginnings, two_fattest

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def all_beginnings(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                below[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in below[node]) or 1
        saved[node] = sum(saved[child] for child in below[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        out.append((members[node][0], len(node), parent, len(members[node]), len(below[node]), leaves[node], saved[node], digest))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    """Branching talks of few different turns, many copies of one, and a very long one."""
    draw = random.Random(4)
    turn = lambda depth: (("user", "assistant")[depth % 2], "é" * draw.randint(0, 2) + "?")
    found = {i: [turn(d) for d in range(draw.randint(0, 9))] for i in range(1, 300)}
    found |= {1000 + i: [("user", "hi"), ("assistant", "hello")] for i in range(200)}
    return found | {5: [("user", str(d)) for d in range(3000)]}


@pytest.fixture(scope="module")
def tables(spark, conversations):
    rows = [(c, d if d else None, role or None, text or None, 1, "n") for c, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int, node string").repartition(4)
    return turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long")


def test_beginnings_equal_a_plain_dictionary(tables, conversations):
    found = shared_beginnings(*tables)
    assert sorted((tuple(r) for r in found.select(COLUMNS).collect()), key=repr) == all_beginnings(conversations)


def test_small_batches_pieces_and_crowded_parents_give_the_same(tables, conversations, monkeypatch):
    for name, value in (("BATCH", 7), ("PIECE", 3), ("CROWDED", 20)):
        monkeypatch.setattr(conversation_trie, name, value)
    found = [tuple(r) for r in shared_beginnings(*tables).select(COLUMNS).collect()]
    assert sorted(found, key=repr) == all_beginnings(conversations)


def test_empty_table_and_conversations_without_turns(spark, tables):
    turns, _ = tables
    assert shared_beginnings(turns.limit(0)).count() == 0
    only = shared_beginnings(turns.limit(0), spark.createDataFrame([(3,), (2,), (3,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(2, 0, None, 2, 0, 1, 0)]


def test_two_fattest_depths_lead_to_the_exit_node():
    assert [two_fattest(0, 7), two_fattest(4, 7), two_fattest(6, 7), two_fattest(7, 8)] == [4, 6, 7, 8]
    trie = ZFastTrie()
    for member, word in enumerate(("abcdefgh", "abcdxy", "abcdx", "q", "")):
        trie.insert([ROOT, *(word[: i + 1].encode() for i in range(len(word)))], [0] * (len(word) + 2), member)
    keys = [ROOT, *("abcdxyz"[: i + 1].encode() for i in range(7))]
    assert trie.locate(keys).keys[trie.locate(keys).depth] == b"abcdxy"
