"""Packed token ids give every text back, and the mix keeps to its weights."""

import time
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from marquee.llm.mixing import in_mixed_order, mix_sources, schedule, slot_shares
from marquee.llm.packing import best_fit_decreasing, pack_tokens, read_ranks, tokenizer


def brute_best_fit(lengths, capacity):
    free = []
    for length in sorted(lengths, reverse=True):
        fits = [(f, i) for i, f in enumerate(free) if f >= length]
        if fits:
            free[min(fits)[1]] -= length
        else:
            free.append(capacity - length)
    return sorted(free)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_decreasing_equals_a_plain_search(capacity):
    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, 400)
    rows = best_fit_decreasing(lengths, capacity)
    assert sorted(i for row in rows for i in row) == list(range(400))
    assert sorted(capacity - lengths[row].sum() for row in rows) == brute_best_fit(lengths.tolist(), capacity)


def test_packed_rows_give_every_text_back(spark):
    texts = {1: "short", 2: None, 3: "", 4: "many words é 漢字 " * 900, 5: " \n\t", 6: "a" * 5000}
    ranks = read_ranks()
    rows = pack_tokens(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), ranks, 128).collect()
    encoding, parts = tokenizer(ranks), defaultdict(dict)
    for row in rows:
        assert len(row.ids) == len(row.positions) == 128 and row.lengths[-1] <= 128
        for doc, start, low, high in zip(row.doc_ids, row.doc_starts, row.lengths, row.lengths[1:]):
            assert row.positions[low:high] == list(range(high - low))
            parts[doc][start] = row.ids[low:high]
    for doc, text in texts.items():
        ids = [i for _, part in sorted(parts[doc].items()) for i in part]
        assert ids[-1] == encoding.n_vocab and encoding.decode(ids[:-1]) == (text or "")


def test_long_texts_get_the_ids_of_the_whole_text(spark):
    text, ranks = "information, international don't  stop " * 12_000, read_ranks()
    rows = pack_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string"), ranks).collect()
    parts = {start: r.ids[low:high] for r in rows for start, low, high in zip(r.doc_starts, r.lengths, r.lengths[1:])}
    assert [i for _, part in sorted(parts.items()) for i in part][:-1] == tokenizer(ranks).encode_ordinary(text)


def test_packed_rows_keep_the_mixed_order(spark):
    rows = [(i, "word " * (1500 if i % 2 else 1100), "long" if i % 2 else "short") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    packed = corpus_pipeline.pack_token_ids(spark, docs, "").orderBy("mix_position").collect()
    sources = [r.doc_ids[0] % 2 for r in packed]
    assert sorted(d for r in packed for d in r.doc_ids) == list(range(400))
    assert all(abs(sum(sources[:end]) - end / 2) <= 16 for end in range(len(sources)))


@pytest.mark.parametrize("weights", [{"a": 1, "b": 1}, {"a": 7, "b": 2, "c": 1}, {c: i + 0.5 for i, c in enumerate("abcdefghijk")}])
def test_every_source_stays_within_one_block_of_its_share(weights):
    slots = slot_shares(weights)
    period, had = sum(slots.values()), Counter()
    for source, turn, slot in schedule(slots):
        assert turn == had[source]
        had[source] += 1
        assert all(abs(had[s] * period - slots[s] * (slot + 1)) < period for s in slots)
    assert had == slots


def test_the_mix_never_drifts_from_the_given_weights(spark):
    weights = {"a": 2**0.5, "b": 1, "c": 1e-4}
    docs = spark.range(60_000).selectExpr("id AS doc_id", "CASE WHEN id < 35000 THEN 'a' WHEN id < 59900 THEN 'b' ELSE 'c' END AS source")
    mixed = mix_sources(docs, weights, block_docs=1).where("mix_on_target").orderBy("mix_slot").collect()
    had, total = Counter(), sum(weights.values())
    assert len(mixed) > 50_000
    for slot, row in enumerate(mixed):
        assert row.mix_slot == slot
        had[row.source] += 1
        assert all(abs(had[s] - w / total * (slot + 1)) < 1 + 1e-6 for s, w in weights.items())


def test_mix_keeps_all_rows_and_follows_the_weights(spark):
    rows = [(i, "big" if i % 4 else ("small" if i % 8 else None), "x") for i in range(4000)] + [(1, "big", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, _group string")
    mixed = mix_sources(docs, {"big": 2, "small": 1, None: 1}, block_docs=10).orderBy("mix_slot", "mix_place").collect()
    assert Counter((r.doc_id, r.source, r._group) for r in mixed) == Counter(rows)
    target = [r.source for r in mixed if r.mix_on_target]
    assert len(target) > 1500
    for end in range(0, len(target), 10):
        assert abs(target[:end].count("big") - end / 2) <= 10
    assert in_mixed_order(docs).columns == docs.columns and in_mixed_order(docs).count() == 4001


def test_other_columns_stay_whatever_their_names(spark):
    docs = spark.createDataFrame([(i, "a", i + 0.5, -1) for i in range(40)], "doc_id long, source string, mix_weight double, mix_slot int")
    mixed = mix_sources(docs)
    assert mixed.columns == ["doc_id", "source", "mix_weight", "mix_block", "mix_slot", "mix_place", "mix_on_target"]
    assert all(r.mix_weight == r.doc_id + 0.5 and r.mix_slot >= 0 for r in mixed.collect())


def test_two_million_blocks_are_planned_within_seconds():
    began, slots = time.monotonic(), slot_shares({str(i): i + 1 for i in range(6)})
    assert sum(1 for _ in schedule(slots, dict.fromkeys(slots, 333_334))) == 2_000_004
    assert time.monotonic() - began < 60
