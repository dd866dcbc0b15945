"""Stretches of a text that repeat the same words over and over.

A run has a smallest period q: words q apart are equal. Every run of four periods
holds four equal words at consecutive multiples of q, so these multiples are the
places to look at. How far the words go on alike from two such places is answered by
a grammar of the text, made by recompression: in turns, equal neighbours become one
symbol with a length, and pairs of different neighbours become one symbol. Equal
stretches get the same symbols but for their ends, so two places are compared in a
few steps, whatever the length of what follows them. All places are compared at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: A run repeats its period so many times, and has so many words, at least.
LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Words of several texts that are searched together, about.
_BLOCK_WORDS = 100_000
#: Pairs of places that are compared at once, about.
_PLACES = 1_000_000


class Level:
    """One level of the grammar: its symbols, and which of them the next level joins."""

    def __init__(self, symbols: np.ndarray, first: np.ndarray, blocks: bool) -> None:
        self.symbols = symbols
        self.first = first  # where each symbol of the next level begins, and the end
        self.up = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.blocks = blocks  # whether equal neighbours are joined, or pairs

    def backwards(self) -> Level:
        return Level(self.symbols[::-1], (len(self.symbols) - self.first)[::-1], self.blocks)

    def begins(self, at: np.ndarray) -> np.ndarray:
        return self.first[self.up[at]] == at

    def step(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many symbols surely agree from both places on."""
        same = self.symbols[one] == self.symbols[other]
        if not self.blocks:
            return same.astype(np.int64)
        return same * np.minimum(self.first[self.up[one] + 1] - one, self.first[self.up[other] + 1] - other)


def grammar(symbols: np.ndarray) -> list[Level]:
    """Join symbols by turns until all are different."""
    levels, names, blocks, rng = [], int(symbols.max()) + 1, True, np.random.default_rng(0)
    while np.bincount(symbols).max() > 1:
        if blocks:
            joined = symbols[1:] == symbols[:-1]
        else:
            # Pairs join a symbol of one half of the alphabet with a following one of the other.
            left = rng.integers(0, 2, names, np.int8)[symbols]
            joined = max(left[:-1] > left[1:], left[:-1] < left[1:], key=np.count_nonzero)
        if joined.any():
            first = np.append(np.flatnonzero(np.append(True, ~joined)), len(symbols))
            length, above = np.diff(first), symbols[first[:-1]]
            long = length > 1
            after = length[long] if blocks else symbols[first[:-1][long] + 1]
            known, place = np.unique(above[long] * max(names, len(symbols) + 1) + after, return_inverse=True)
            above[long] = names + place
            names += len(known)
            levels.append(Level(symbols, first, blocks))
            symbols = above
        blocks = not blocks
    return levels


def common_length(levels: list[Level], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many symbols of the text agree from each place in ``one`` and its different partner in ``other`` on.

    Both places climb while they begin a symbol of the next level together, and
    then go down to where they differ. The text must end with a symbol of its own.
    """
    here, there = one.copy(), other.copy()
    top = np.full(len(one), len(levels))
    climbing = np.arange(len(one))
    for height, level in enumerate(levels):
        a, b = here[climbing], there[climbing]
        step = np.where(level.begins(a) & level.begins(b), 0, level.step(a, b))
        a, b = a + step, b + step
        fits = level.begins(a) & level.begins(b)
        here[climbing], there[climbing] = np.where(fits, level.up[a], a), np.where(fits, level.up[b], b)
        top[climbing[~fits]] = height
        climbing = climbing[fits]
    for height, level in reversed(list(enumerate(levels))):
        down = np.flatnonzero(top > height)
        a, b = level.first[here[down]], level.first[there[down]]
        step = level.step(a, b)
        here[down], there[down] = a + step, b + step
    return here - one


def _grid(text: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of all multiples of a period where four equal words begin, in portions."""
    places, periods, held = [], [], 0
    for period in range(1, longest // LEAST_PERIODS + 1):
        line = text[::period]
        same = line[1:] == line[:-1]
        found = np.flatnonzero(same[2:] & same[1:-1] & same[:-2])
        if len(found):
            places.append(found * period)
            periods.append(np.full(len(found), period))
            held += len(found)
        if held > _PLACES:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def _smallest_periods(start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Distinct (start, length, period) rows by start; of equal stretches that with the smallest period."""
    rows = np.stack([start, length, period], axis=1)[np.lexsort((period, length, start))]
    return rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))[: len(rows)]]


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """(start, length, period) of the runs of each text, given as word numbers, by start and period."""
    nothing = np.zeros((0, 3), np.int64)
    out, longest = [nothing] * len(texts), max(map(len, texts), default=0)
    if longest < LEAST_WORDS:
        return out
    # A symbol of its own before each text and after the last keeps runs inside the texts.
    names = 1 + max(int(text.max()) for text in texts if len(text))
    text = np.concatenate([part for i, text in enumerate(texts) for part in ([names + i], text)] + [[names + len(texts)]])
    begins = np.cumsum([1, *(len(text) + 1 for text in texts)])
    levels, mirrored, found = [], [], [nothing]
    for place, period in _grid(text, longest):
        if not levels:
            levels = grammar(text)
            mirrored = [level.backwards() for level in levels]
        ahead = common_length(levels, place, place + period)
        back = common_length(mirrored, len(text) - place, len(text) - place - period)
        length = back + ahead + period
        run = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(_smallest_periods((place - back)[run], length[run], period[run]))
    runs = _smallest_periods(*np.concatenate(found).T)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs[:, 0] -= begins[owner]
    for i in np.unique(owner):
        out[i] = runs[owner == i]
    return out


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that only repeat a run's first period."""
    if len(runs):
        start, length, period = runs.T
        change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
        words = compress(words, np.cumsum(change)[:-1] == 0)
    return b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The repeated stretches of each text, and the text with only the first period of each.

    Returns doc_id, runs (start, length and period in words, by start and period) and
    collapsed, whose words are joined by single spaces. Words end at ASCII white
    space; case counts. A run lasts as long as words one period apart are equal. A
    null or empty text has no runs and collapses to an empty one. Each row is
    handled on its own, also where doc_id is missing or repeats.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def output(ids: list, words: list[list[bytes]]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        runs = find_runs([np.fromiter(map(numbers.__getitem__, text), np.int64, len(text)) for text in words])
        flat = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(runs).T], fields=list(run_type))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), flat)
        collapsed = pa.array(map(_collapsed, words, runs), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), lists, collapsed], ["doc_id", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, words, held = [], [], 0
            for doc_id, text in zip(*batch.columns):
                ids.append(doc_id.as_py())
                words.append((text.as_py() or b"").split())
                held += len(words[-1])
                if held > _BLOCK_WORDS:
                    yield output(ids, words)
                    ids, words, held = [], [], 0
            if ids:
                yield output(ids, words)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per text: number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods, counted exactly, the first counts, then the one
    with the smallest period. Without a run its four columns are null.
    """
    # Runs are in order, so of equally good ones the first stays.
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = periodic_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    exponent = F.expr("1000 * best.length div best.period").alias("exponent_milli")
    return found.select("doc_id", "n_runs", "best.start", "best.length", "best.period", exponent, "runs_sha256", "collapsed_sha256")
