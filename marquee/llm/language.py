"""Language identification of whole texts by a linear-chain conditional random field.

Every word gets a score per language from its letter trigrams (those at its
edges are its affixes) and from a lexicon of whole words; learned transitions
tie neighbouring words together, so text that switches language is labelled
word by word. A document's language is the one most of its words belong to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.llm.tables import labelled_sample, row_key, text_remainder
from marquee.llm.words import LETTERS, Words, per_document, split_words
from marquee.session import table_path

UNDETERMINED = "und"
#: Documents of each language that the field is fitted on, at most.
SAMPLE_PER_LANGUAGE = 300
#: Words in one chain; a longer text is several chains.
CHAIN_WORDS = 1024
_GRAM_BITS, _WORD_BITS = 16, 18
_STEPS, _RATE, _DECAY = 20, 0.5, 1e-4


@dataclass
class Field:
    """Weights of a fitted field; row 0 of ``grams`` belongs to bytes outside words."""

    languages: list[str]
    grams: np.ndarray
    lexicon: np.ndarray
    moves: np.ndarray


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of each byte's trigram and of each word."""
    around = np.concatenate([[0], words.data, [0]]).astype(np.uint32)
    code = around[:-2] * np.uint32(0x9E3779B1) + around[1:-1] * np.uint32(0x85EBCA77) + around[2:] * np.uint32(0xC2B2AE3D)
    grams = ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - _GRAM_BITS)) + np.uint32(1)
    grams[words.data == 0] = 0
    return grams.astype(np.int64), (words.hashes() >> np.uint64(64 - _WORD_BITS)).astype(np.int64)


def _chains(first: np.ndarray) -> np.ndarray:
    """Offsets of the chains that the words of each document are cut into."""
    pieces = -(-np.diff(first) // CHAIN_WORDS)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.append(np.repeat(first[:-1], pieces) + within * CHAIN_WORDS, first[-1])


def _posteriors(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once: word posteriors and expected transitions.

    The chains are sorted by length, so those that go on at step t are a prefix.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin = first[:-1][order]
    going = len(order) - np.searchsorted(np.sort(lengths), np.arange(1, lengths.max(initial=0) + 1))
    word = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-1e30))
    step = np.exp(moves).astype(np.float32)
    ahead, expected = np.empty_like(word), np.zeros(moves.shape)
    for t, n in enumerate(going):
        at = begin[:n] + t
        now = word[at] if t == 0 else (now[:n] @ step) * word[at]
        now /= now.sum(axis=1, keepdims=True)
        ahead[at] = now
    back = np.ones((len(order), moves.shape[0]), np.float32)
    out = ahead.copy()
    for t in range(len(going) - 1, 0, -1):
        n = going[t]
        at = begin[:n] + t
        coming = word[at] * back[:n]
        earlier = coming @ step.T
        scale = (ahead[at - 1] * earlier).sum(axis=1, keepdims=True)
        expected += (ahead[at - 1] / scale).T @ coming * step
        back[:n] = earlier / earlier.sum(axis=1, keepdims=True)
        out[at - 1] *= back[:n]
    return out / out.sum(axis=1, keepdims=True), expected


def _word_scores(field: Field, words: Words, grams: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    return np.stack([words.sums(column[grams]) for column in field.grams.T], axis=1) + field.lexicon[lexicon]


def fit_field(texts: list[str | None], languages: list[str]) -> Field:
    """Fit the field to lower-case texts of one main language each.

    A first fit takes every word for its document's language. Its own labelling
    then corrects passages in another language, and the second fit learns the
    words and the transitions of switching text from that.
    """
    names = sorted(set(languages)) or [UNDETERMINED]
    size = len(names)
    [words] = list(split_words(pa.array(texts, pa.string()), LETTERS, block_bytes=1 << 40)) or [None]
    field = Field(names, np.zeros(((1 << _GRAM_BITS) + 1, size), np.float32), np.zeros((1 << _WORD_BITS, size), np.float32), np.zeros((size, size), np.float32))
    if words is None or not len(words.start) or size == 1:
        return field
    grams, lexicon = _features(words)
    chains = _chains(words.first)
    inner = np.setdiff1d(np.arange(1, len(words.start)), chains)  # words with one before them
    spans = np.diff(np.append(words.start, len(words.data)))
    main = np.repeat([names.index(x) for x in languages], np.diff(words.first))
    truth = main
    sticky = np.log(np.where(np.eye(size, dtype=bool), 1.0, 0.02)).astype(np.float32)
    for phase in range(2):
        squares = [np.full_like(x, 1e-8) for x in (field.grams, field.lexicon, field.moves)]
        wanted = np.zeros((size, size))
        np.add.at(wanted, (truth[inner - 1], truth[inner]), 1)
        for _ in range(_STEPS):
            scores = _word_scores(field, words, grams, lexicon)
            if phase:
                surplus, expected = _posteriors(scores, chains, field.moves)
            else:
                surplus, expected = np.exp(scores - scores.max(axis=1, keepdims=True)), wanted
                surplus /= surplus.sum(axis=1, keepdims=True)
            surplus[np.arange(len(truth)), truth] -= 1
            slopes = [
                np.stack([np.bincount(grams[words.start[0] :], np.repeat(x, spans), len(field.grams)) for x in surplus.T], axis=1),
                np.stack([np.bincount(lexicon, x, len(field.lexicon)) for x in surplus.T], axis=1),
                expected - wanted,
            ]
            slopes[0][0] = 0
            for weights, slope, square in zip((field.grams, field.lexicon, field.moves), slopes, squares):
                slope = slope / len(truth) + _DECAY * weights / len(truth)
                square += slope**2
                weights -= (_RATE * slope / np.sqrt(square)).astype(np.float32)
        if not phase:
            truth = _posteriors(_word_scores(field, words, grams, lexicon), chains, sticky)[0].argmax(axis=1)
    return field


def label_languages(docs: DataFrame, field: Field) -> DataFrame:
    """Language of each text: doc_id, lang_pred, score and runs.

    ``runs`` lists how many consecutive words are in which language, in order.
    ``score`` is the mean probability of the text's words to be in ``lang_pred``.
    A text that is null or has no letter gives 'und', score 0 and no runs. Every
    row gives one row; the columns lang and source are not used.
    """
    runs_type = pa.struct([("lang", pa.string()), ("words", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*field.languages, UNDETERMINED])
        for batch in batches:
            for words in split_words(batch.column(1), LETTERS):
                counts = np.diff(words.first)
                if len(words.start):
                    chance, _ = _posteriors(_word_scores(field, words, *_features(words)), _chains(words.first), field.moves)
                else:
                    chance = np.zeros((0, len(field.languages)), np.float32)
                share = per_document(chance.astype(float), words.first) / np.maximum(counts, 1)[:, None]
                best = np.where(counts > 0, share.argmax(axis=1), len(field.languages))
                label = chance.argmax(axis=1)
                opens = np.ones(len(label), bool)
                opens[1:] = label[1:] != label[:-1]
                opens[words.first[:-1][counts > 0]] = True
                at = np.flatnonzero(opens)
                lengths = np.diff(np.append(at, len(label))).astype(np.int32)
                spans = pa.StructArray.from_arrays([names.take(pa.array(label[at])), pa.array(lengths)], fields=list(runs_type))
                offsets = pa.array(np.searchsorted(at, words.first).astype(np.int32))
                score = np.minimum(share.max(axis=1), 1.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[words.rows], names.take(pa.array(best)), pa.array(score), pa.ListArray.from_arrays(offsets, spans)],
                    ["doc_id", "lang_pred", "score", "runs"],
                )

    text = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text"))
    schema = "doc_id long, lang_pred string, score double, runs array<struct<lang:string,words:int>>"
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(run, schema)


def learn_field(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Field:
    """Fit the field on about ``per_language`` documents of each value of ``lang``."""
    rows = labelled_sample(docs, "lang", per_language).select(F.lower("text").alias("text"), "lang").collect()
    return fit_field([r.text for r in rows], [r.lang for r in rows])


def keep_identified(docs: DataFrame, field: Field) -> DataFrame:
    """Drop the documents without a language: those with a null text or no letter.

    Each row is judged by its own text, also where doc_id is missing or repeats.
    The columns are those of ``docs``.
    """
    labelled = label_languages(docs.select(row_key().alias("doc_id"), "text"), field)
    unknown = labelled.where(F.col("lang_pred") == UNDETERMINED).select(F.col("doc_id").alias("_unknown")).distinct()
    return docs.join(unknown, row_key() == F.col("_unknown"), "left_anti")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of each row of ``documents``, learned from the four fifths not held out."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    remainder = text_remainder("doc_id", 5)
    found = label_languages(docs, learn_field(docs.where(remainder != 0)))
    return found.select("doc_id", (remainder == 0).alias("held_out"), "lang_pred", "score", "runs")
