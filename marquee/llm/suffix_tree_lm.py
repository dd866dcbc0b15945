"""Language-model scores of texts from a probabilistic suffix tree.

The tree predicts a text's next byte from the bytes before it. Contexts of up to
five bytes that were seen MIN_COUNT times are tested: one stays if its next-byte
distribution diverges from that of the longest retained context inside it. The
distributions are smoothed towards those of the shorter contexts, and every byte
is scored in the longest context that the tree holds. The tree grows with the
corpus: its frequent part travels with the job, and the rest is joined by key.

Word counts of the whole training corpus give an add-0.1 unigram score to compare
with. The words of a text are separated by one space and followed by an end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marquee.llm.tables import stored, text_remainder
from marquee.llm.words import NOT_SPACE, Words, per_document, split_words
from marquee.session import table_path

DEPTH = 5
#: Times that a context must occur to be tested, in a corpus of any size.
MIN_COUNT = 20
#: Share of all bytes from which a context travels with the job instead of being joined.
COMMON_CONTEXT = 3e-7
#: Contexts with the same last bytes, so many, are grown in one task; shorter ones on the driver.
_ENDING = 3
#: Mean gain per byte, in nats, over the shorter context for a context to stay.
MIN_DIVERGENCE = 0.005
_SMOOTHING = 4.0
#: Share of all tokens from which a word's count travels with the job instead of being joined.
COMMON_WORD = 1e-5
_SPACE, _END = 32, 10
_END_WORD = np.uint64(1)
_PRIOR = 0.1


def symbols(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The texts as bytes with one space after each word and an end, and each text's offset."""
    lengths = words.sums(words.inside.astype(np.int64))
    ends = np.append(0, np.cumsum(lengths))
    at = np.concatenate([ends[1:], ends[words.first[1:]]])
    marks = np.concatenate([np.full(len(lengths), _SPACE, np.uint8), np.full(len(words.first) - 1, _END, np.uint8)])
    return np.insert(words.data[words.inside], at, marks), ends[words.first] + words.first + np.arange(len(words.first))


def contexts(text: np.ndarray) -> np.ndarray:
    """Each byte with the DEPTH bytes before it, latest lowest; nothing from before an end."""
    code, open_ = text.astype(np.uint64), np.ones(len(text), bool)
    for back in range(1, DEPTH + 1):
        before = np.append(np.full(min(back, len(text)), _END, np.uint8), text[:-back])[: len(text)]
        code |= np.where(open_, before, 0).astype(np.uint64) << np.uint64(8 * back)
        open_ &= before != _END
    return code


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are in the sorted ``keys``, and where."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return (keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)), at


def _slots(codes: np.ndarray, bits: int, number: int) -> np.ndarray:
    """Places of ``codes`` in hash table ``number``, which has 2**bits places."""
    mixed = (codes ^ np.uint64(number * 0x51ED2701)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - bits)


@dataclass
class SuffixTree:
    """Per context length: known (context, next byte) codes and, for other bytes, what each context passes down."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    tables: list[tuple[int, np.ndarray, np.ndarray]] = field(default_factory=list)
    whole: bool = True  # whether no context was left to the join

    def log_chance(self, code: np.ndarray) -> np.ndarray:
        """Natural logarithm of each code's chance, in its longest context."""
        out = np.zeros(len(code))
        left = np.arange(len(code))
        for size in range(len(self.levels) - 1, -1, -1):
            keys, values, held, passed = self.levels[size]
            part = code[left] & np.uint64((1 << 8 * (size + 1)) - 1)
            known, at = _find(keys, part)
            out[left[known]] += values[at[known]]
            left, part = left[~known], part[~known]
            inside, at = _find(held, part >> np.uint64(8))
            out[left[inside]] += passed[at[inside]]
        out[left] -= np.log(256)
        return out

    def add_level(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add contexts one byte longer than before; keys are sorted (context, next byte) codes."""
        if not len(keys):
            self.levels.append((keys, counts.astype(float), keys, counts.astype(float)))
            return
        held, first = np.unique(keys >> np.uint64(8), return_index=True)
        sizes = np.diff(np.append(first, len(keys)))
        totals = np.add.reduceat(counts, first).astype(float)
        shorter = self.log_chance(keys)
        share = counts / np.repeat(totals, sizes)
        gain = np.add.reduceat(share * (np.log(share) - shorter), first)
        keep = (gain >= MIN_DIVERGENCE) & (totals >= MIN_COUNT) | (len(self.levels) == 0)
        chance = (counts + _SMOOTHING * np.exp(shorter)) / (np.repeat(totals, sizes) + _SMOOTHING)
        rows = np.repeat(keep, sizes)
        self.levels.append((keys[rows], np.log(chance[rows]), held[keep], np.log(_SMOOTHING / (totals[keep] + _SMOOTHING))))

    def add_levels(self, codes: np.ndarray, counts: np.ndarray, last: int) -> None:
        """Add the levels up to ``last`` that are missing, from codes of at least that length."""
        for size in range(len(self.levels), last + 1):
            self.add_level(*_merged([(codes & np.uint64((1 << 8 * (size + 1)) - 1), counts)]))

    def index(self, codes: np.ndarray) -> None:
        """Keep the scores of frequent codes in hash tables; each next one takes what collided."""
        values = self.log_chance(codes).astype(np.float32)
        while len(codes):
            bits = max(10, len(codes).bit_length() + 1)
            slot = _slots(codes, bits, len(self.tables))
            keys, scores = np.full(1 << bits, ~np.uint64(0)), np.zeros(1 << bits, np.float32)
            keys[slot], scores[slot] = codes, values
            self.tables.append((bits, keys, scores))
            left = keys[slot] != codes
            codes, values = codes[left], values[left]

    def common_scores(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores from the hash tables, and the places of the codes that are not there, which score 0."""
        out, left = np.zeros(len(code), np.float32), None
        for number, (bits, keys, scores) in enumerate(self.tables):
            part = code if left is None else code[left]
            slot = _slots(part, bits, number)
            hit = keys[slot] == part
            if left is None:
                out, left = scores[slot], np.flatnonzero(~hit)
            else:
                out[left[hit]] = scores[slot[hit]]
                left = left[~hit]
        left = np.arange(len(code)) if left is None else left
        out[left] = 0
        return out, left

    def score(self, code: np.ndarray) -> np.ndarray:
        """As ``log_chance``, through the hash tables where they have the code."""
        out, left = self.common_scores(code)
        rare, at = np.unique(code[left], return_inverse=True)
        out[left] = self.log_chance(rare)[at]
        return out


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def corpus_counts(docs: DataFrame) -> DataFrame:
    """(is_word, key, n): counts of all words by their hash and of all bytes in context."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, tokens = [], [(np.array([_END_WORD]), np.array([len(batch)]))]
            for words in split_words(batch.column(0), NOT_SPACE):
                grams.append(np.unique(contexts(symbols(words)[0]), return_counts=True))
                tokens.append(np.unique(words.hashes(), return_counts=True))
            for is_word, parts in ((False, grams), (True, tokens)):
                if parts:
                    keys, n = _merged(parts)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), is_word)), pa.array(keys.view(np.int64)), pa.array(n)], ["is_word", "key", "n"])

    return docs.select("text").mapInArrow(run, "is_word boolean, key long, n long").groupBy("is_word", "key").agg(F.sum("n").alias("n"))


def grow_tree(counts: DataFrame) -> SuffixTree:
    """Build the part of the tree that travels with the job from the byte rows of ``corpus_counts``.

    It holds the contexts with COMMON_CONTEXT of all bytes. All contexts inside one
    of these are as frequent, so its scores are those of the whole tree.
    """
    grams = counts.where("not is_word").select("key", "n")
    total = grams.agg(F.sum("n")).first()[0] or 0
    least = min(total, max(MIN_COUNT, COMMON_CONTEXT * total))
    tree = SuffixTree(whole=least <= MIN_COUNT)
    sizes = F.explode(F.sequence(F.lit(0), F.lit(DEPTH)))
    mask = F.expr("shiftleft(1L, 8 * (size + 1)) - 1")
    parts = grams.select("key", "n", sizes.alias("size")).groupBy("size", F.col("key").bitwiseAND(mask).alias("key")).agg(F.sum("n").alias("n"))
    whole = Window.partitionBy("size", F.shiftright("key", 8))
    rows = parts.withColumn("seen", F.sum("n").over(whole)).where(F.col("seen") >= least).select("size", "key", "n").toArrow()
    size, key, n = (rows.column(k).to_numpy() for k in range(3))
    for level in range(DEPTH + 1):
        chosen = size == level
        order = np.argsort(key[chosen])
        tree.add_level(key[chosen][order].astype(np.uint64), n[chosen][order])
    tree.index(key[(size == DEPTH) & (n >= COMMON_CONTEXT * total)].astype(np.uint64))
    return tree


def rare_scores(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """(key, score) of the codes in ``asked`` by the whole tree.

    A context depends only on those it ends in, so each task grows the contexts of
    some endings, on top of the shortest ones, which are few in any corpus.
    """
    grams = counts.where("not is_word").select("key", "n")
    short = grams.groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * _ENDING) - 1)).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    top = SuffixTree()
    top.add_levels(short["key"].to_numpy().astype(np.uint64), short["n"].to_numpy(), _ENDING - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy().astype(np.uint64), b.column(1).to_numpy()) for b in batches]
        if parts:
            keys, n = map(np.concatenate, zip(*parts))
            tree = SuffixTree(list(top.levels))
            tree.add_levels(keys[n > 0], n[n > 0], DEPTH)
            wanted = keys[n == 0]
            for low in range(0, len(wanted), 100_000):
                part = wanted[low : low + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), pa.array(tree.log_chance(part))], ["key", "score"])

    ending = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * _ENDING) - 1))
    rows = grams.union(asked.select("key").distinct().withColumn("n", F.lit(0).cast("long")))
    return rows.repartition(ending).mapInArrow(run, "key long, score double")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of ``docs`` by what the texts of ``training`` teach.

    Returns doc_id, n_tokens (words and one end), n_known (those in the training
    texts), train_tokens, base_score (log10 unigram score) and score (log10 of the
    tree's probability). Null and empty texts are the end alone. Every row gives one
    row. Without training texts all words are equally unknown.
    """
    counts = stored(corpus_counts(training), "corpus-counts")
    tree = grow_tree(counts)
    vocabulary = counts.where("is_word").select("key", "n")
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = vocabulary.where(F.col("n") >= max(1.0, COMMON_WORD * tokens)).toArrow()
    order = np.argsort(common.column(0).to_numpy().view(np.uint64))
    common_keys = common.column(0).to_numpy().view(np.uint64)[order]
    common_scores = np.log10(common.column(1).to_numpy()[order] + _PRIOR)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1), NOT_SPACE):
                text, begins = symbols(words)
                codes = contexts(text)
                scores, unscored = (tree.score(codes), np.zeros(0, int)) if tree.whole else tree.common_scores(codes)
                score = per_document(scores.astype(float), begins) / np.log(10)
                known, at = _find(common_keys, hashes := words.hashes())
                points = np.zeros(len(hashes))
                points[known] = common_scores[at[known]]
                rest = np.flatnonzero(~known)
                offsets = np.searchsorted(rest, words.first).astype(np.int32)
                columns = [np.diff(words.first), per_document(known.astype(np.int64), words.first), per_document(points, words.first), score]
                rare = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[rest].view(np.int64)))
                offsets = np.searchsorted(unscored, begins).astype(np.int32)
                rare_codes = pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes[unscored].view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[words.rows], *map(pa.array, columns), rare, rare_codes], ["doc_id", "n", "known", "points", "score", "rare", "rare_codes"])

    schema = "doc_id long, n long, known long, points double, score double, rare array<long>, rare_codes array<long>"
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id())
    scored = stored(scored, "scored-texts")
    # Common words are settled above, so no key of this join is frequent.
    rare = scored.select("row", F.explode("rare").alias("key")).join(vocabulary, "key", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + _PRIOR)).alias("rare_points"), F.count("n").alias("rare_known"))
    scored = scored.drop("rare")
    if not tree.whole:
        codes = scored.select("row", F.explode("rare_codes").alias("key"))
        further = codes.join(rare_scores(counts, codes), "key").groupBy("row").agg((F.sum("score") / float(np.log(10))).alias("rare_score"))
        scored = scored.join(further, "row", "left").withColumn("score", F.col("score") + F.coalesce("rare_score", F.lit(0.0)))
    end = vocabulary.where(F.col("key") == int(_END_WORD)).first()
    end_count = end.n if end else 0
    size = float(np.log10(tokens + _PRIOR * (distinct + 1)))
    n_tokens = F.col("n") + 1
    return scored.join(rare, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(end_count > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("points") + F.coalesce("rare_points", F.lit(0.0)) + float(np.log10(end_count + _PRIOR)) - n_tokens * size).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of each row of ``documents``, learned from the nine tenths not held out."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    remainder = text_remainder("doc_id", 10)
    scores = score_texts(docs, docs.where(remainder != 0))
    return scores.select("doc_id", (remainder == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
