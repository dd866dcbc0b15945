"""Repeated stretches of words against a search that tries every period and place."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from marquee.llm.periodic_runs import common_length, find_runs, grammar, periodic_runs, run_digests

DOCS = "doc_id long, text string"


def plain_runs(words):
    """(start, length, period) of all runs, by start and period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def plain_digests(doc_id, text):
    words = (text or "").encode().split()
    runs = plain_runs(words)
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
    lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()
    kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
    return (doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2], hashlib.sha256(lines).hexdigest(), hashlib.sha256(kept).hexdigest())


def repetitive(rng, size):
    """Words of a small vocabulary with repeats inside repeats."""
    words = [rng.choice("abcdefghij") for _ in range(rng.randint(0, size))]
    for _ in range(rng.randint(0, 4)):
        at, q = rng.randint(0, len(words)), rng.randint(1, 9)
        words[at:at] = (words[at : at + q] or ["z"]) * rng.randint(2, 7)
    return words


def test_common_lengths_equal_a_scan():
    rng = random.Random(5)
    for _ in range(40):
        text = np.array([ord(w) for w in repetitive(rng, 200)] + [7])
        pairs = np.array([sorted(rng.sample(range(len(text)), 2)) for _ in range(200)]) if len(text) > 1 else np.zeros((0, 2), int)
        wanted = [next(k for k in range(len(text)) if text[a + k] != text[b + k]) for a, b in pairs]
        assert common_length(grammar(text), pairs[:, 0], pairs[:, 1]).tolist() == wanted


@pytest.mark.parametrize("size", [12, 60, 400])
def test_runs_equal_a_full_search(size):
    rng = random.Random(size)
    texts = [repetitive(rng, size) for _ in range(300)]
    found = find_runs([np.array([ord(w) - 97 for w in text], np.int64) for text in texts])
    assert [list(map(tuple, runs.tolist())) for runs in found] == [plain_runs(text) for text in texts]
    assert sum(map(len, found)) > 100


def test_digests_of_odd_texts(spark):
    rng = random.Random(2)
    rows = [(1, None), (2, ""), (3, " \t"), (4, "a a a a a a"), (5, "a a a a a"), (6, "A a " * 4), (6, "A a " * 4), (None, "é b\x1cc x " * 9), (8, "la\n" * 50_000)]
    rows += [(10 + i, " ".join(repetitive(rng, 100))) for i in range(100)]
    found = run_digests(spark.createDataFrame(rows[:8] + rows[9:], DOCS)).collect()
    assert sorted(map(tuple, found), key=str) == sorted((plain_digests(*row) for row in rows[:8] + rows[9:]), key=str)
    long = periodic_runs(spark.createDataFrame(rows[8:9], DOCS)).first()
    assert (long.collapsed, [tuple(r) for r in long.runs]) == ("la", [(0, 50_000, 1)])


def test_an_empty_table_stays_empty(spark):
    assert run_digests(spark.createDataFrame([], DOCS)).count() == 0
