"""Credentials in texts: known forms, and strings that look like them.

Three patterns find credentials that are assigned to a telling name, access keys
and long hexadecimal strings. From what they find, a probabilistic automaton is
learned for each kind: a prefix tree of the strings whose states are merged while
their continuations are statistically compatible. Every other long string is then
scored by how much likelier an automaton makes it than ordinary strings are, which
also finds credentials without a name next to them. Ordinary strings are words,
numbers and signs joined together, such as dates, paths, constants and identifiers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from marquee.llm.words import text_buffers
from marquee.session import table_path

KINDS = ("assign", "access", "hex")
#: Strings of each kind that an automaton is learned from, at most.
SAMPLE_PER_KIND = 500
#: A kind with fewer examples gets no automaton; its known form is found all the same.
LEAST_EXAMPLES = 10
#: Characters that an automaton learns from one credential, from its beginning.
LEARNED_LENGTH = 200
#: Mean log-likelihood gain over ordinary strings, per character, of a further credential.
MIN_GAIN = 0.25
_ALPHA = 0.01
_UNSEEN = 1e-3
_PATTERNS = (
    re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
    re.compile(r"(AKIA[A-Z0-9]+)"),
    re.compile(r"([0-9a-f]{24,})"),
)
_LEAST = (6, 20, 24)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_PARTS = re.compile(r"([A-Za-z]+)|([0-9]+)|.")
_UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
#: Place of a byte among the letters, upper case as lower; 0 for all others.
_LETTER = np.zeros(256, np.int64)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)


def known_credentials(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of the three patterns' matches, by start and kind."""
    return sorted(
        (m.start(), kind, m.end(), m[1]) for kind, pattern in enumerate(_PATTERNS) for m in pattern.finditer(text) if len(m[1]) >= _LEAST[kind]
    )


class Automaton:
    """A probabilistic automaton over characters, learned by merging prefix-tree states."""

    def __init__(self, strings: list[str]) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[Counter] = [Counter()]
        for string in strings:
            state = 0
            for character in string:
                self.seen[state][character] += 1
                if character not in self.next[state]:
                    self.next[state][character] = len(self.next)
                    self.next.append({})
                    self.seen.append(Counter())
                state = self.next[state][character]
            self.seen[state][""] += 1
        kept, edge = [0], [(0, c) for c in sorted(self.next[0])]
        while edge:
            parent, character = edge.pop(0)
            state = self.next[parent][character]
            if state in kept:
                continue
            for other in kept:
                if self._compatible(other, state):
                    self.next[parent][character] = other
                    self._fold(other, state)
                    break
            else:
                kept.append(state)
            edge = [(s, c) for s in kept for c in sorted(self.next[s]) if self.next[s][c] not in kept]

    def _compatible(self, one: int, other: int) -> bool:
        """Whether two states go on alike, by Hoeffding bounds, as do the states after them."""
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.seen[a].total(), self.seen[b].total()
            if a == b or not n or not m:
                continue
            bound = sqrt(0.5 * log(2 / _ALPHA)) * (1 / sqrt(n) + 1 / sqrt(m))
            if bound < 1 and any(abs(self.seen[a][c] / n - self.seen[b][c] / m) > bound for c in self.seen[a].keys() | self.seen[b].keys()):
                return False
            pairs += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()] if bound < 1 else []
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a subtree's counts to a state and those after it."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.seen[a] += self.seen[b]
            for character, after in self.next[b].items():
                if character in self.next[a]:
                    pairs.append((self.next[a][character], after))
                else:
                    self.next[a][character] = after

    def log_chance(self, string: str) -> float:
        """Log-likelihood of a string's characters; unseen steps are rare and stay in their state."""
        state, total = 0, 0.0
        for character in string:
            seen = self.seen[state]
            total += log(max(_UNSEEN, seen[character] / max(1, seen.total())))
            state = self.next[state].get(character, state)
        return total


def letter_pairs(text: np.ndarray) -> np.ndarray:
    """How often each letter follows each other or begins a word: 27 x 27 counts, flat, of UTF-8 bytes."""
    places = _LETTER[np.append(np.uint8(32), text)]
    return np.bincount(27 * places[:-1] + places[1:], minlength=27 * 27)


class OrdinaryStrings:
    """How likely strings of words, numbers and signs are, by the letter pairs of ordinary text."""

    def __init__(self, pairs: np.ndarray) -> None:
        counts = pairs.reshape(27, 27)[:, 1:] + 0.5
        # Names and foreign words hold other pairs, so every letter keeps a fair chance.
        self.follows = np.log(0.5 * counts / counts.sum(axis=1, keepdims=True) + 0.5 / 26)

    def log_chance(self, string: str) -> float:
        if _UUID.fullmatch(string):
            return -32 * log(16)
        total = 0.0
        for part in _PARTS.finditer(string):
            total -= log(3)  # a word, a number or a sign
            if part[1]:
                places = _LETTER[np.frombuffer(part[1].encode(), np.uint8)]
                total += float(self.follows[np.append(0, places[:-1]), places - 1].sum())
                total -= log(3) if part[1].islower() or part[1].isupper() or part[1].istitle() else log(2) * len(part[1])
            else:
                total -= log(10) * len(part[0]) if part[2] else log(4)
        return total


class CredentialModel:
    """Automata of the known kinds, and the ordinary strings that they must outdo."""

    def __init__(self, credentials: dict[int, list[str]], pairs: np.ndarray) -> None:
        self.automata = [Automaton(strings) for _, strings in sorted(credentials.items()) if len(strings) >= LEAST_EXAMPLES]
        self.ordinary = OrdinaryStrings(pairs)

    def looks_secret(self, string: str) -> bool:
        least = self.ordinary.log_chance(string) + MIN_GAIN * len(string) if self.automata else 0
        return any(a.log_chance(string) >= least for a in self.automata)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text")


def learn_credentials(docs: DataFrame, per_kind: int = SAMPLE_PER_KIND) -> CredentialModel:
    """Learn the automata from a bounded sample of distinct known credentials of each kind.

    The letter pairs of ordinary text are counted in all texts, outside their known credentials.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[tuple[int, str], int] = {}
            data, offsets = text_buffers(batch.column(1))
            seen = letter_pairs(data[offsets[0] : offsets[-1]])
            for text in batch.column(1):
                text, passed, rest = text.as_py() or "", 0, []
                for start, kind, end, value in known_credentials(text):
                    rows[kind, value[:LEARNED_LENGTH]] = 1
                    rest.append(text[passed:start])  # nothing if they overlap
                    passed = max(passed, end)
                if passed:
                    whole, rest = (np.frombuffer(part.encode(), np.uint8) for part in (text, "\n".join([*rest, text[passed:]])))
                    seen += letter_pairs(rest) - letter_pairs(whole)
            rows.update({(-1, str(pair)): int(seen[pair]) for pair in np.flatnonzero(seen)})
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int32()), pa.array([v for _, v in rows], pa.string()), pa.array(list(rows.values()), pa.int64())], ["kind", "value", "n"])

    found = _texts(docs).mapInArrow(run, "kind int, value string, n long").groupBy("kind", "value").agg(F.sum("n").alias("n"))
    # The smallest hashes are an even draw, of which each task passes on its own smallest only.
    first = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    sample: dict[int, list[str]] = {}
    pairs = np.zeros(27 * 27, np.int64)
    for row in found.withColumn("place", first).where(F.col("place") <= max(per_kind, len(pairs))).orderBy("kind", "place").collect():
        if row.kind < 0:
            pairs[int(row.value)] = row.n
        elif row.place <= per_kind:
            sample.setdefault(row.kind, []).append(row.value)
    return CredentialModel(sample, pairs)


def find_credentials(docs: DataFrame, model: CredentialModel) -> DataFrame:
    """Credentials in each text: doc_id and spans, by start and then kind.

    Each span has its kind, start and end (exclusive) in characters and the matched
    text. The kind 'format' marks strings that only the automata take for a
    credential; they never overlap the others. Null and empty texts have none.
    """
    kinds = [*KINDS, "format"]
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())])

    def spans(text: str) -> list[dict]:
        known = known_credentials(text)
        further, passed, taken = [], 0, 0  # ``taken``: where the known ones before a candidate's end stop
        for m in _CANDIDATE.finditer(text):
            while passed < len(known) and known[passed][0] < m.end():
                taken = max(taken, known[passed][2])
                passed += 1
            if taken <= m.start() and model.looks_secret(m[0]):
                further.append((m.start(), len(KINDS), m.end(), m[0]))
        return [dict(kind=kinds[kind], start=start, end=end, text=text[start:end]) for start, kind, end, _ in sorted(known + further)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spans(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    return _texts(docs).mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:int,end:int,text:string>>")


def document_credentials(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in each row of ``documents``: counts by kind, their places, and a digest of the known kinds'."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    found = find_credentials(docs, learn_credentials(docs))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind"] != "format")
    counts = [F.size(F.filter(F.col("spans.kind"), lambda k: k == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(places(known), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
