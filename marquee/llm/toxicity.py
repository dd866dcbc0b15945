"""Toxicity of texts by multiple-instance learning.

Only whole documents are labelled, but it is single sentences that offend. Each
sentence gets a probability from its words and their beginnings; a document is toxic if any sentence
is (noisy-or), or by a small background chance that covers labels without a
visible reason. Fitting this to document labels finds the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marquee.llm.tables import labelled_sample, text_remainder
from marquee.llm.words import LETTERS, Words, per_document, split_words, text_buffers
from marquee.session import table_path

THRESHOLD = 0.3
#: Documents of each label that the model is fitted on, about.
SAMPLE_PER_LABEL = 3000
#: Beginnings of words that get a weight of their own, in bytes, beside whole words.
_PREFIXES = (4, 5, 6)
#: A word counts if this many sample documents hold it and toxic ones do so more
#: often than by chance, by this many standard deviations.
_MIN_DOCS, _MIN_DEVIATIONS = 8, 5.0
_WORD_BITS = 18
_STEPS, _RATE, _DECAY = 150, 0.3, 2e-4
_BIAS = -10.0
_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


@dataclass
class ToxicityModel:
    weights: np.ndarray
    background: float


def _sentences(words: Words, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First feature of each sentence with words, its document, and the hashed features.

    The features of a word, itself and its beginnings, lie side by side.
    """
    number = np.cumsum(_ENDS[text])[words.start]
    document = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    opens = np.ones(len(number), bool)
    opens[1:] = (number[1:] != number[:-1]) | (document[1:] != document[:-1])
    first = np.flatnonzero(opens)
    features = np.stack([words.hashes(), *(words.hashes(size) + np.uint64(size << 40) for size in _PREFIXES)], axis=1)
    return first, document[first], (features.ravel() * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _WORD_BITS)).astype(np.int64)


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score + _BIAS, -30, 30)))


def fit_toxicity(texts: list[str | None], labels: list[int], importance: dict[int, float] | None = None) -> ToxicityModel:
    """Fit word weights to document labels; ``importance`` weighs each label's documents.

    Only words and beginnings that toxic documents hold more often than by chance get
    a weight, so the fit itself works on the few places where these occur.
    """
    size, toxic = 1 << _WORD_BITS, np.array(labels) == 1
    model = ToxicityModel(np.zeros(size), float(toxic.mean()) if labels else 0.0)
    if len(set(labels)) < 2:
        return model
    column = pa.array(texts, pa.string())
    data, breaks = text_buffers(column)
    spread, bad, blocks, sentences, owners = np.zeros(size), np.zeros(size), [], 0, []
    for words in split_words(column, LETTERS):
        first, document, hashed = _sentences(words, data[breaks[words.rows.start] : breaks[words.rows.stop]])
        owner = words.rows.start + np.repeat(np.arange(len(words.first) - 1), np.diff(words.first) * (1 + len(_PREFIXES)))
        held, holder = np.divmod(np.unique(hashed * len(texts) + owner), len(texts))
        spread += np.bincount(held, minlength=size)
        bad += np.bincount(held, toxic[holder], size)
        number = sentences + np.repeat(np.arange(len(first)), np.diff(np.append(first * (1 + len(_PREFIXES)), len(hashed))))
        blocks.append((hashed.astype(np.int32), number.astype(np.int32)))
        owners.append(words.rows.start + document)
        sentences += len(first)
    rate = toxic.mean()
    usable = (spread >= _MIN_DOCS) & (bad - rate * spread >= _MIN_DEVIATIONS * np.sqrt(rate * (1 - rate) * spread))
    hashed, number = (np.concatenate(x) for x in zip(*((h[usable[h]], n[usable[h]]) for h, n in blocks)))
    document = np.concatenate(owners)

    weight = np.array([(importance or {}).get(x, 1.0) for x in labels])
    weight /= weight.sum()
    model.background = 0.5 * float(weight[toxic].sum())
    squares = np.full(size, 1e-12)
    for _ in range(_STEPS):
        chance = _chance(np.bincount(number, model.weights[hashed], sentences))
        clean = np.exp(np.bincount(document, np.log1p(-chance), len(texts)))  # no sentence offends
        whole = 1 - (1 - model.background) * clean
        pull = np.where(toxic, (1 - whole) / np.maximum(whole, 1e-9), -1.0) * weight
        slope = np.bincount(hashed, (pull[document] * chance)[number], size) - _DECAY / len(texts) * model.weights
        squares += slope**2
        model.weights += _RATE * slope / np.sqrt(squares)
        # Toxic labels that the sentences don't explain are the background's.
        model.background = float((weight * toxic * model.background / np.maximum(whole, 1e-9)).sum())
    return model


def _lower() -> Column:
    """The text in lower case, each character in its place; only this capital would become two."""
    return F.lower(F.translate("text", "\u0130", "i"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of each text: doc_id, score and sentences.

    ``sentences`` lists the offending ones, each with a probability of one half or
    more, as start and end (exclusive) in characters. Null and empty texts and texts
    without letters get the background chance. Every row gives one row; no other
    column is used.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, breaks = text_buffers(batch.column(1))
            for words in split_words(batch.column(1), LETTERS):
                text = data[breaks[words.rows.start] : breaks[words.rows.stop]]
                first, document, hashed = _sentences(words, text)
                places = first * (1 + len(_PREFIXES))
                chance = _chance(np.add.reduceat(model.weights[hashed], places) if len(first) else np.zeros(0))
                offsets = np.searchsorted(document, np.arange(len(words.first)))
                score = 1 - (1 - model.background) * np.exp(per_document(np.log1p(-chance), offsets))
                bad = np.flatnonzero(chance >= 0.5)
                start = words.start[first[bad]]
                stop = np.append(words.start[first[1:]], len(text))[bad] if len(first) else start
                stop = np.minimum(stop, words.breaks[document[bad] + 1])
                characters = np.append(0, np.cumsum((text & 0xC0) != 0x80))
                begin = characters[words.breaks[document[bad]]]
                found = [characters[start] - begin, characters[stop] - begin, chance[bad]]
                spans = pa.StructArray.from_arrays([pa.array(found[0], pa.int32()), pa.array(found[1], pa.int32()), pa.array(found[2])], ["start", "end", "score"])
                listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(document[bad], np.arange(len(words.first))).astype(np.int32)), spans)
                yield pa.RecordBatch.from_arrays([batch.column(0)[words.rows], pa.array(score), listed], ["doc_id", "score", "sentences"])

    schema = "doc_id long, score double, sentences array<struct<start:int,end:int,score:double>>"
    return docs.select(F.col("doc_id").cast("long"), _lower()).mapInArrow(run, schema)


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit the model on about ``per_label`` documents of each value of ``toxic``."""
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    sample = labelled_sample(labels, "toxic", per_label)
    rows = docs.select("doc_id", _lower().alias("text")).join(F.broadcast(sample), "doc_id").collect()
    if not rows:
        return ToxicityModel(np.zeros(1 << _WORD_BITS), 0.0)
    drawn = {label: sum(r.toxic == label for r in rows) for label in sizes}
    return fit_toxicity([r.text for r in rows], [r.toxic for r in rows], {k: sizes[k] / n for k, n in drawn.items() if n})


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of each row of ``documents``, learned from the labels of the three quarters not held out."""
    docs, labels = (spark.read.parquet(table_path(tables, name)) for name in ("documents", "labels"))
    remainder = text_remainder("doc_id", 4)
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(remainder != 2)))
    return scored.select("doc_id", (remainder == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "sentences")
