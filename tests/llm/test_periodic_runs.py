"""Periodic runs against a search over all periods.  All texts are made up."""

import hashlib
import random

import numpy as np
import pytest

from visalens.llm.periodic_runs import WaveletTree, collapse_runs, periodic_runs, run_report
from visalens.llm.token_hash import word_hashes


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) by comparing words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        equal = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                length = i - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def repetitive(draw: random.Random) -> list[int]:
    letters = draw.choice([1, 2, 3, 8])
    words = [draw.randrange(letters) for _ in range(draw.choice([0, 3, 10, 60]))]
    for _ in range(draw.randint(0, 3)):
        phrase = [draw.randrange(letters + 1) for _ in range(draw.randint(1, 20))]
        words += (phrase * 130)[: draw.randint(1, 130)] + [draw.randrange(letters) for _ in range(draw.randint(0, 5))]
    return words


def test_runs_equal_comparison_at_every_distance():
    draw = random.Random(3)
    for _ in range(300):
        texts = [repetitive(draw) for _ in range(4)]
        found = periodic_runs(*word_hashes([" ".join(map(str, words)).encode() for words in texts]))
        for i, words in enumerate(texts):
            assert [tuple(run) for run in found[found[:, 0] == i][:, 1:].tolist()] == all_runs(words)


def test_wavelet_tree_ranks():
    draw = np.random.default_rng(0)
    values = draw.permutation(100).astype(np.int32)
    low, high = np.sort(draw.integers(0, 101, (2, 500)), axis=0)
    low, high = low[low < high], high[low < high]
    k = draw.integers(0, high - low)
    tree = WaveletTree(values)
    expected = [np.sort(values[a:b])[i] for a, b, i in zip(low, high, k)]
    assert tree.smallest(low, high, k).tolist() == expected
    assert tree.below(low, high, np.array(expected)).tolist() == k.tolist()


ROWS = [
    (1, "so " * 9 + "it goes"), (2, "x a b c a b c\na b c\ta b c a y"), (3, None), (4, " \n"), (5, "a a a a a"), (5, "b b b b b b"), (None, "plain words"),
    (7, "é\x85 é\x85 é\x85 é\x85 é\x85 é\x85"), (8, "one two three " * 30_000),
]


@pytest.fixture(scope="module")
def docs(spark):
    """With columns whose names the operator uses for itself."""
    return spark.createDataFrame([(i, t, "r", 1) for i, t in ROWS], "doc_id long, text string, runs string, length int").repartition(3)


def test_collapsed_texts(docs):
    got = {(r.doc_id, r.text) for r in collapse_runs(docs).collect()}
    assert got == {
        (1, "so it goes"), (2, "x a b c y"), (3, ""), (4, ""), (5, "a a a a a"), (5, "b"), (None, "plain words"), (7, "é\x85"), (8, "one two three"),
    }


def test_report_names_the_longest_run(docs):
    got = {r.doc_id: r for r in run_report(docs.filter("doc_id <> 5")).collect()}
    assert tuple(got[2])[1:6] == (1, 1, 13, 3, 4333)
    assert got[2].runs_sha256 == hashlib.sha256(b"1,13,3\n").hexdigest()
    assert got[8].length == 90_000 and got[8].collapsed_sha256 == hashlib.sha256(b"one two three").hexdigest()
    assert tuple(got[3])[1:6] == (0, None, None, None, None) and got[3].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_report(docs.limit(0)).count() == 0
