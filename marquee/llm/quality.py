"""Text quality from heuristic labellers that disagree.

Simple rules vote good, bad or not at all on each text. Expectation-maximisation
over the counts of all vote patterns estimates how reliable each rule is, without
any true label, and gives each pattern a probability of being good. Those
probabilities train a linear scorer on hashed byte trigrams and the votes, which
then judges every text, also where the rules say nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.llm.tables import labelled_sample, stored
from marquee.llm.words import NOT_SPACE, per_document, split_words, text_buffers
from marquee.session import table_path

#: Documents of each vote pattern that the scorer is fitted on, about.
SAMPLE_PER_PATTERN = 200
KEEP_FROM = 0.5
_GRAM_BITS = 18
_STEPS, _RATE = 200, 0.1
_BLOCK_BYTES = 2_000_000


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER = _bytes("abcdefghijklmnopqrstuvwxyz")
_SIGNS = _bytes("#$%&*+<=>@\\^_`{|}~")
_SHOUTS = _bytes("!")

RULES = ("few_signs", "few_capitals", "calm", "no_stutter", "varied_words")
#: Share of good texts that a rule may call bad, at most. Without this bound the two
#: classes could settle on two kinds of bad text instead of good and bad.
MAX_FALSE_ALARMS = 0.001
#: Fewer words than this say nothing about how varied a text is.
_VARIED_FROM = 40


def _votes(column: pa.Array) -> Iterator[np.ndarray]:
    """Votes of RULES per document: 2 good, 1 bad, 0 none."""
    data, breaks = text_buffers(column)
    for words in split_words(column, NOT_SPACE):
        text = data[breaks[words.rows.start] : breaks[words.rows.stop]]

        def count(table: np.ndarray) -> np.ndarray:
            return per_document(table[text].astype(np.int64), words.breaks)

        n = np.diff(words.first)
        some = np.maximum(n, 1)
        upper, lower = count(_UPPER), count(_LOWER)
        document = np.repeat(np.arange(len(n)), n)
        order = np.lexsort((hashes := words.hashes(), document))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (document[1:] != document[:-1])
        variety = np.where(n >= _VARIED_FROM, per_document(new.astype(np.int64), words.first) / np.sqrt(some), 4)
        same = np.zeros(len(document), np.int64)
        same[1:] = (hashes[1:] == hashes[:-1]) & (document[1:] == document[:-1])
        measures = [  # good at or below the first bound, bad at or above the second
            (count(_SIGNS) / some, 0.05, 0.3),
            (upper / np.maximum(upper + lower, 1), 0.1, 0.4),
            (count(_SHOUTS) / some, 0.02, 0.3),
            (per_document(same, words.first) / some, 0.05, 0.3),
            (-variety, -5.0, -2.5),
        ]
        yield np.stack([np.where(x <= good, 2, np.where(x >= bad, 1, 0)) for x, good, bad in measures], axis=1)


def vote(docs: DataFrame) -> DataFrame:
    """(doc_id, pattern): the rules' votes as base-3 digits. Null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = 3 ** np.arange(len(RULES))
        for batch in batches:
            patterns = [np.zeros(0, np.int64), *(votes @ places for votes in _votes(batch.column(1)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(patterns), pa.int32())], ["doc_id", "pattern"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, pattern int")


def weigh_rules(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each vote pattern is good, and each rule's vote rates by true class.

    Starts by taking any bad vote for a bad text and alternates between the rules'
    rates and the patterns' probabilities. ``rates[k, c, v]`` is how often rule k votes v on
    texts of class c (0 bad, 1 good).
    """
    votes = patterns[:, None] // 3 ** np.arange(len(RULES)) % 3
    chance = np.where((votes == 1).any(axis=1), 0.1, 0.9)
    rates = np.full((len(RULES), 2, 3), 1 / 3)
    for _ in range(rounds if len(patterns) else 0):
        sizes = np.stack([counts * (1 - chance), counts * chance])
        for k in range(len(RULES)):
            rates[k] = np.stack([np.bincount(votes[:, k], size, 3) + 1 for size in sizes])
            rates[k] /= rates[k].sum(axis=1, keepdims=True)
            rates[k, 1, 1] = min(rates[k, 1, 1], MAX_FALSE_ALARMS)
        log = np.log(sizes.sum(axis=1) + 1)[:, None] + sum(np.log(rates[k][:, votes[:, k]]) for k in range(len(RULES)))
        chance = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return chance, rates


def _trigrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed byte trigrams of blocks of texts, and each text's offset in them."""
    data, breaks = text_buffers(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(breaks, breaks[low] + _BLOCK_BYTES, "right")) - 1)
        text = np.append(data[breaks[low] : breaks[high]], [0, 0]).astype(np.uint32)
        code = (text[:-2] << np.uint32(16) | text[1:-1] << np.uint32(8) | text[2:]) * np.uint32(0x9E3779B1)
        yield (code >> np.uint32(32 - _GRAM_BITS)).astype(np.int64), breaks[low : high + 1] - breaks[low]
        low = high


def _vote_columns(column: pa.Array) -> np.ndarray:
    """Per text, the places of its votes among the last weights of the scorer."""
    votes = np.concatenate([np.zeros((0, len(RULES)), np.int64), *_votes(column)])
    return (1 << _GRAM_BITS) + 3 * np.arange(len(RULES)) + votes


def fit_scorer(texts: list[str | None], targets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logistic weights of the mean trigrams and the votes for soft targets."""
    column = pa.array(texts, pa.string())
    parts = list(_trigrams(column))
    size = 1 << _GRAM_BITS
    model = np.zeros(size + 3 * len(RULES))
    squares = np.full(len(model), 1e-12)
    if not parts:
        return model
    sizes = np.concatenate([np.diff(breaks) for _, breaks in parts])
    keys, counts = [], []
    for first, (codes, breaks) in zip(np.cumsum([0] + [len(b) - 1 for _, b in parts]), parts):
        document = first + np.repeat(np.arange(len(breaks) - 1), np.diff(breaks))
        key, count = np.unique(document * size + codes, return_counts=True)
        keys.append(key)
        counts.append(count)
    document, code = np.divmod(np.concatenate(keys), size)
    value = np.concatenate(counts) / np.maximum(sizes, 1)[document]
    votes = _vote_columns(column)
    document = np.append(document, np.repeat(np.arange(len(texts)), len(RULES)))
    code, value = np.append(code, votes.ravel()), np.append(value, np.ones(votes.size))
    weights = weights / weights.sum()
    for _ in range(_STEPS):
        score = np.bincount(document, model[code] * value, len(texts))
        error = weights * (targets - 1 / (1 + np.exp(-np.clip(score, -30, 30))))
        slope = np.bincount(code, error[document] * value, len(model))
        squares += slope**2
        model += _RATE * slope / np.sqrt(squares)
    return model


def score_quality(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """(doc_id, score): the chance that each text is good. Every row gives one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = [per_document(model[codes], breaks) / np.maximum(np.diff(breaks), 1) for codes, breaks in _trigrams(batch.column(1))]
            total = np.concatenate([np.zeros(0), *means]) + model[_vote_columns(batch.column(1))].sum(axis=1)
            score = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def learn_quality(docs: DataFrame, per_pattern: int = SAMPLE_PER_PATTERN) -> np.ndarray:
    """Weigh the rules on all texts and fit the scorer on some texts of every vote pattern.

    There are at most 3 ** len(RULES) patterns, so their counts fit on the driver.
    """
    votes = stored(vote(docs), "quality-votes")
    seen = votes.groupBy("pattern").count().toArrow()
    patterns, counts = (seen.column(k).to_numpy() for k in (0, 1))
    chance, _ = weigh_rules(patterns, counts)
    sample = labelled_sample(votes, "pattern", per_pattern)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").collect()
    known = {p: (c, n) for p, c, n in zip(patterns.tolist(), chance, counts)}
    drawn = {p: sum(r.pattern == p for r in rows) for p in {r.pattern for r in rows}}
    weights = np.array([known[r.pattern][1] / drawn[r.pattern] for r in rows])
    return fit_scorer([r.text for r in rows], np.array([known[r.pattern][0] for r in rows]), weights)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of each row of ``documents``, and whether to keep it. No true label is read."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return score_quality(docs, learn_quality(docs)).withColumn("keep", F.col("score") >= KEEP_FROM)
