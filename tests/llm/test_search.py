"""Ranked search against a plain evaluation of the scores."""

import random
import re
from math import floor, log

import pytest

from marquee.llm.lexical_search import benchmark_search, search, shared_sets
from tests.conftest import data_dir

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_search(docs, items, k):
    """(item_id, rank, doc_id, score), one document and word at a time."""
    texts = [(doc, found) for doc, text in docs if (found := words(text))]
    N, L = len(texts), sum(len(found) for _, found in texts)
    sets = [(doc, set(found), found) for doc, found in texts]
    out = []
    for item in sorted({item for item, _ in items}, key=lambda i: (i is None, i)):
        terms = {term for name, text in items if name == item for term in words(text)}
        scores = dict.fromkeys(range(N), 0)
        for term in terms:
            df = sum(term in known for _, known, _ in sets)
            weight = floor(1000 * log((2 * N + 2) / (2 * df + 1)))
            for place, (_, known, found) in enumerate(sets):
                if term in known:
                    tf, m = found.count(term), 10 + 90 * len(found) * N // L
                    scores[place] += weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        best = sorted((-score, sets[place][0]) for place, score in scores.items() if score > 0 and sets[place][0] is not None)
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(best[:k], 1)]
    return out


def rows(found):
    return sorted(map(tuple, found.collect()), key=lambda r: (r[0] is None, r))


@pytest.mark.parametrize("items_at_once", [1000, 5])
def test_search_equals_a_plain_evaluation(spark, items_at_once):
    rng = random.Random(4)
    vocabulary = ["The", "the", "É", "é", "fox", "x1", "2024", "ran", "Ünder", "slow", "river", "old", "gate"]
    docs = [(i, rng.choice([" ", "-", "_"]).join(rng.choices(vocabulary, k=rng.choice([0, 3, 12, 60])))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "..."), (7, "fox fox"), (7, "fox fox"), (None, "fox"), (203, "river " * 30_000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 4, 9])))) for i in range(20)]
    items += [(30, None), (31, "!"), (32, "unheard"), (3, "gate GATE"), (None, "old river")]
    found = search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), 10, items_at_once)
    assert rows(found) == sorted(plain_search(docs, items, 10), key=lambda r: (r[0] is None, r))


def test_empty_tables_give_an_empty_result(spark):
    docs, items = spark.createDataFrame([(1, "a fox")], DOCS), spark.createDataFrame([(1, "fox")], ITEMS)
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == search(docs, items.where("false")).count() == 0


def test_shared_sets_stand_for_the_same_terms():
    rng = random.Random(1)
    common = [rng.sample(range(60), 8) for _ in range(5)]
    items = [sorted({*rng.choice(common), *rng.choice(common), *rng.sample(range(60), 4)}) for _ in range(40)]
    pairs, sets = shared_sets(items, 60)

    def members(node):
        return [node] if node < 60 else members(pairs[node - 60][0]) + members(pairs[node - 60][1])

    assert [sorted(t for node in nodes for t in members(node)) for nodes in sets] == items
    assert len(pairs) + sum(map(len, sets)) < 0.7 * sum(map(len, items))


def test_benchmark_search_on_the_odd_tables(spark):
    tables = data_dir("odd")
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{tables}/{name}.parquet").select(key, "text").collect()] for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    found = benchmark_search(spark, tables)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows(found) == sorted(plain_search(docs, items, 10))
