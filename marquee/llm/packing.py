"""Token ids packed into rows of one length for training.

Texts are tokenized, cut at the row length where they are longer, and packed by
best-fit decreasing: the longest piece goes first, each into the row whose free
space it fills best. A segment tree over the free lengths finds that row.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.session import table_path

ROW_TOKENS = 2048
TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"
#: Tokens that one packing looks at together; a task holds no more in memory.
WINDOW_TOKENS = 4_000_000
#: Characters tokenized at a time, or more up to the next place where PATTERN always splits.
_TEXT_PART = 200_000
#: No match of PATTERN goes on from a letter or digit to one of these signs.
_SPLIT = re.compile(r"[^\W_](?=[ \n!-/:-@、。，])")
#: How byte-level BPE splits a text before merging: contractions, letters, digits, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer(ranks_file: bytes) -> tiktoken.Encoding:
    """The encoding of a file of base64 tokens and ranks."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows of piece numbers; every length is from 1 to ``capacity``."""
    half = 1 << capacity.bit_length()
    rows_below = [0] * (2 * half)  # per tree node: open rows with a free length under it
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    rows: list[list[int]] = []

    def count(length: int, change: int) -> None:
        node = length + half
        while node:
            rows_below[node] += change
            node >>= 1

    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        node = need + half
        while node > 1 and not rows_below[node]:
            while node & 1:  # no longer free length under this parent
                node >>= 1
            node += node > 0
        if node > 1:
            while node < half:
                node = 2 * node + (not rows_below[2 * node])
            left = node - half
            row = free[left].pop()
            count(left, -1)
        else:
            left, row = capacity, len(rows)
            rows.append([])
        rows[row].append(piece)
        if left > need:
            free[left - need].append(row)
            count(left - need, 1)
    return rows


def pack_tokens(docs: DataFrame, ranks_file: bytes, row_tokens: int = ROW_TOKENS, place: str | None = None) -> DataFrame:
    """Tokenize and pack every text into rows of ``row_tokens`` ids.

    ids holds the tokens of several pieces and is filled up with the end token;
    lengths holds the cumulative piece lengths from 0 on; positions counts from 0
    again at each piece. doc_ids and doc_starts say which document each piece
    comes from and at which of its tokens it starts, so all texts can be put
    together again. Every document ends with the end token, the first id that the
    tokenizer leaves free; null and empty texts are that token alone.

    ``place`` names a column by which ``docs`` is sorted. Each packed row then has
    that of its longest piece, and sorting by it restores the order, but for the
    shorter pieces that fill the rows up, which come from the same stretch.
    """
    size = ranks_file.count(b"\n") + (not ranks_file.endswith(b"\n"))

    def packed(pieces: list[tuple[int | None, int, np.ndarray, int]]) -> Iterator[pa.RecordBatch]:
        rows = best_fit_decreasing(np.array([len(p[2]) for p in pieces]), row_tokens)
        if place:
            rows.sort(key=lambda row: (pieces[row[0]][3], pieces[row[0]][1]))
        for low in range(0, len(rows), 512):
            part = rows[low : low + 512]
            ids = np.full((len(part), row_tokens), size, np.int32)
            positions = np.zeros_like(ids)
            ends = []
            for k, row in enumerate(part):
                at = 0
                ends.append([0])
                for piece in row:
                    tokens = pieces[piece][2]
                    ids[k, at : at + len(tokens)] = tokens
                    positions[k, at : at + len(tokens)] = np.arange(len(tokens))
                    at += len(tokens)
                    ends[-1].append(at)
            offsets = pa.array(np.arange(len(part) + 1, dtype=np.int32) * row_tokens)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(offsets, pa.array(ids.ravel())),
                    pa.array(ends, pa.list_(pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(positions.ravel())),
                    pa.array([[pieces[p][0] for p in row] for row in part], pa.list_(pa.int64())),
                    pa.array([[pieces[p][1] for p in row] for row in part], pa.list_(pa.int64())),
                    *([pa.array([pieces[row[0]][3] for row in part], pa.int64())] if place else []),
                ],
                ["ids", "lengths", "positions", "doc_ids", "doc_starts", *([place] if place else [])],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(ranks_file).encode_ordinary
        pieces, held = [], 0
        for batch in batches:
            for doc_id, text, at_place in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                text, start, high = text.as_py() or "", 0, -1
                while high < len(text):
                    low = max(high, 0)
                    split = _SPLIT.search(text, low + _TEXT_PART)
                    high = split.end() if split else len(text)
                    tokens = encode(text[low:high])
                    if high == len(text):
                        tokens.append(size)
                    tokens = np.array(tokens, np.int32)
                    for at in range(0, len(tokens), row_tokens):
                        pieces.append((doc_id, start + at, tokens[at : at + row_tokens], at_place))
                    start += len(tokens)
                    held += len(tokens)
                    if held >= WINDOW_TOKENS:
                        yield from packed(pieces)
                        pieces, held = [], 0
        if pieces:
            yield from packed(pieces)

    schema = "ids array<int>, lengths array<int>, positions array<int>, doc_ids array<long>, doc_starts array<long>" + (f", `{place}` long" if place else "")
    return docs.select(F.col("doc_id").cast("long"), "text", F.col(place) if place else F.lit(0)).mapInArrow(run, schema)


def read_ranks(folder: str | None = None, name: str = TOKENIZER_FILE) -> bytes:
    """A token rank file from ``folder``, or from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All rows of ``documents`` as packed token ids."""
    return pack_tokens(spark.read.parquet(table_path(tables, "documents")), read_ranks())
