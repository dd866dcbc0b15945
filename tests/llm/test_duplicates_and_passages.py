"""Near-duplicate groups, benchmark passages and connected components against brute force."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from marquee.llm.components import connected_components
from marquee.llm.decontamination import contamination, drop_contaminated
from marquee.llm.near_duplicates import _linked, drop_near_duplicates, fingerprint, links, near_duplicate_groups

DOCS = "doc_id long, text string"


def roots(nodes, pairs):
    """Smallest member of each node's component."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= (root[a], root[b]) != (low, low)
            root[a] = root[b] = low
    return root


def test_components_of_a_long_path_and_a_large_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 300)] + [(7, 7), (5, 4)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    nodes = {n for pair in pairs for n in pair}
    assert found == {n: r for n, r in roots(nodes, pairs).items() if n != r}


def test_links_connect_exactly_the_close_fingerprints(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for value in sorted(prints):
        for bits in (1, 2, 3, 4):
            prints.add(value ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    found = links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    assert roots(signed, found) == roots(signed, close)


def test_a_crowded_anchor_gives_one_forest():
    prints = np.arange(512, dtype=np.int64)
    child, parent = _linked(np.zeros(512, np.int64), prints, 1)
    assert len(child) == 511 and set(parent) == {0}


def test_texts_group_by_fingerprint(spark):
    base = " ".join(f"word{i}" for i in range(300))
    rows = [(5, base), (3, base.upper().replace("WORD", "word")), (9, base + " tail"), (4, None), (8, ""), (2, "other words here"), (2, "other words here"), (None, base)]
    docs = spark.createDataFrame(rows, DOCS)
    found = sorted((r.doc_id or 0, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert found == [(0, 3), (2, 2), (2, 2), (3, 3), (4, 4), (5, 3), (8, 4), (9, 3)]
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [2, 3, 4]


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(200)) for name in "abcd"]
    rows = [(5, texts[0], 1), (5, texts[1], 2), (3, texts[1], 3), (None, texts[2], 4), (None, texts[2], 4), (None, texts[3], 5), (7, texts[3] + " end", 6), (7, texts[3], 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.root for r in kept.collect()) == [1, 3, 4, 6]


def test_a_text_in_parts_has_the_same_fingerprint(monkeypatch):
    import marquee.llm.near_duplicates as module

    text = " ".join(str(i * i) for i in range(3000)).encode()
    whole, split = fingerprint(text), module._word_blocks
    monkeypatch.setattr(module, "_word_blocks", lambda text, width: split(text, width, 1000))
    assert fingerprint(text) == whole


def brute_hits(docs, items):
    """(words, hit words, items) of each text, by comparing all windows."""
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    windows = defaultdict(set)
    for item, text in items:
        words = split((text or "").translate(lower))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i : i + size])].add(str(item))
    out = []
    for doc, text in docs:
        words, hit, found = split((text or "").translate(lower)), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= names
        out.append((doc, len(words), len(hit), sorted(found)))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_benchmark_passages_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    vocabulary = ["The", "ä", "É", "red", "fox", "x1", "ran"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 9, 10, 14, 30])))) for i in range(1, 12)] + [(50, None), (51, "..."), (52, "")]
    docs = []
    for i in range(40):
        text = " ".join(rng.choices(vocabulary, k=rng.choice([0, 5, 40])))
        passage = rng.choice(items)[1] or ""
        docs.append((i, None if i == 7 else text + rng.choice([" ", "-", "\n"]) + passage))
    docs += [(3, items[0][1]), (3, "clean"), (None, items[4][1] * 2), (None, "clean"), docs[8], (60, "fox " * 50)]  # ids that repeat or are missing
    found = contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=str) == sorted(brute_hits(docs, items), key=str)


def test_passages_in_empty_tables_and_in_very_long_texts(spark):
    items = spark.createDataFrame([(1, "seven " * 20), (2, "one two three")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "seven " * 100_000), (2, "two three")], DOCS)
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs, items).collect()}
    assert found == {1: (100_000, 100_000, ["1"]), 2: (2, 0, [])}
    assert contamination(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in contamination(docs, items.where("false")).collect()] == [0, 0]
    assert drop_contaminated(docs, items.where("false")).count() == 2


def test_only_clean_documents_stay(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"start {item} end"), (2, "one two three four five"), (3, None), (None, item), (None, "six"), (1, "six")], DOCS)
    kept = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "six"), (1, "six"), (2, "one two three four five"), (3, "")]
