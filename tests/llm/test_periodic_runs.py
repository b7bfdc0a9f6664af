"""Periodic runs against a search that tries every start and period."""

import hashlib
import random

import numpy as np
import pytest

from cabmeter.llm.periodic_runs import find_runs, periodic_runs, run_summary


def plain_runs(words):
    """Every run by definition: for each period, the stretches in which it holds and no divisor does."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def random_text(draw):
    """Made up for the test: words of a small alphabet with repeated stretches, some of them nested or damaged."""
    words = []
    while len(words) < draw.choice([0, 5, 40, 300, 900]):
        piece = draw.choices("abcdefgh"[:draw.choice([1, 2, 3, 8])], k=draw.choice([1, 2, 3, 5, 9, 17, 40, 130]))
        if draw.random() < 0.4:
            piece = piece * 4 + draw.choices("abc", k=2)
        words += piece * draw.choice([1, 3, 4, 6]) + piece[:draw.randrange(len(piece))]
        if draw.random() < 0.3:
            words[draw.randrange(len(words))] = "X"
    return words


def test_runs_are_complete():
    draw = random.Random(11)
    texts = [random_text(draw) for _ in range(400)]
    hashes = [np.array([hash(w) for w in text], np.int64).view(np.uint64) for text in texts]
    want = [plain_runs(text) for text in texts]
    assert find_runs(hashes) == want
    assert sum(map(len, want)) > 500 and max(p for text in want for _, _, p in text) > 250
    assert find_runs([]) == []


@pytest.fixture(scope="module")
def found(spark):
    long_text = " ".join(f"w{i % 700}" for i in range(40_000)) + " end"
    texts = [None, "", " \t\n", "a a a a a", "a a\na a\ta a", "x a b A b a b a b a b y", "a b " * 4, "u " + "é z " * 4 + "v " * 6, long_text, long_text]
    rows = [(None if i == 3 else min(i, 8), t, "x", 1) for i, t in enumerate(texts)]
    return periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(2))


def test_odd_rows(found):
    got = {r.doc_id: (r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in found.collect()}
    assert found.count() == 10
    assert got[0] == got[1] == got[2] == (0, [], "") and got[None] == (5, [], "a a a a a")
    assert got[4] == (6, [(0, 6, 1)], "a")
    assert got[5] == (12, [], "x a b A b a b a b a b y")
    assert got[6] == (8, [(0, 8, 2)], "a b")
    assert got[7] == (15, [(1, 8, 2), (9, 6, 1)], "u é z v")
    assert got[8][1] == [(0, 40_000, 700)] and got[8][2] == " ".join(f"w{i}" for i in range(700)) + " end"


def test_summary(found):
    got = {r.doc_id: r for r in run_summary(found).collect()}
    assert tuple(got[1])[1:6] == (0, None, None, None, None) and got[1].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert tuple(got[7])[1:6] == (2, 1, 8, 2, 4000)
    assert got[7].runs_sha256 == hashlib.sha256(b"1,8,2\n9,6,1\n").hexdigest()
    assert got[7].collapsed_sha256 == hashlib.sha256("u é z v".encode()).hexdigest()


def test_empty_table(found, spark):
    assert run_summary(periodic_runs(spark.createDataFrame([], "doc_id string, text string"))).count() == 0
