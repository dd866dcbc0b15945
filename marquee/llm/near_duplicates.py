"""SimHash near-duplicate groups, found through anchor points of a covering code.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit in one of their two halves. The anchors of a half are the words of a
covering code with radius 1: the 31-bit Hamming code with one free bit. Every
fingerprint is copied to the anchors within radius plus threshold (two bits) of
each half, about 33 in all, so both members of each such pair meet at the anchor
nearest to either. There are 2**27 anchors a half, which keeps them short.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from marquee.llm.components import connected_components
from marquee.llm.tables import stored
from marquee.session import table_path

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
_BLOCK = 1_000_000


def _word_blocks(text: bytes, width: int, size: int = 8_000_000) -> Iterator[list[bytes]]:
    """The words of a text in lists that overlap by width - 1 words; mostly there is one list."""
    kept: list[bytes] = []
    while text:
        cut = len(text)
        if cut > size:
            cut = next((i for i in range(size, len(text)) if text[i : i + 1].isspace()), len(text))
        kept += text[:cut].lower().split()
        text = text[cut:]
        if text:
            if len(kept) >= width:
                yield kept
                kept = kept[len(kept) - width + 1 :]
    yield kept


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text over shingles of ``width`` words; 0 without words."""
    ones, total = np.zeros(64, np.int64), 0
    for words in _word_blocks(text, width):
        if not words or total and len(words) < width:
            continue
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, _SEED) for s in shingles), np.uint64)
        for block in np.split(hashes, range(_BLOCK, len(hashes), _BLOCK)):
            ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of each document; a null text counts as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text or b"", width) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values, pa.int64())], ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def _flips() -> list[list[int]]:
    """Per Hamming syndrome, the bit patterns of weight 0 to 2 that lead to a code word."""
    patterns: list[list[int]] = [[] for _ in range(32)]
    for weight in range(3):
        for bits in combinations(range(32), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= (bit + 1) % 32
            patterns[syndrome].append(sum(1 << bit for bit in bits))
    return patterns


def _anchors(half: Column) -> Column:
    """The code words within two bits of the low 32 bits of a value; its other bits stay."""
    syndrome = F.lit(0)
    for j in range(5):
        mask = sum(1 << bit for bit in range(31) if (bit + 1) >> j & 1)
        syndrome += (F.bit_count(half.bitwiseAND(F.lit(mask))) % 2) * (1 << j)
    flips = F.array(*(F.array(*(F.lit(x).cast("long") for x in row)) for row in _flips()))
    return F.transform(F.element_at(flips, syndrome + 1), lambda flip: half.bitwiseXOR(flip))


def _linked(anchor: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between fingerprints that share an anchor.

    Rows come sorted by anchor. Row i meets rows i+1, i+2, ... of its anchor, for
    all anchors at once; an anchor whose rows are all connected is left.
    """
    rows = np.arange(len(anchor))
    group = np.cumsum(np.append(False, anchor[1:] != anchor[:-1])) if len(anchor) else rows
    root, i, step = rows.copy(), rows, 0
    while True:
        step += 1
        i = i[i + step < len(anchor)]
        i = i[group[i] == group[i + step]]
        if not len(i):
            break
        near = i[np.bitwise_count((prints[i] ^ prints[i + step]).view(np.uint64)) <= max_bits]
        while len(near := near[root[near] != root[near + step]]):
            a, b = root[near], root[near + step]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
        if step & (step - 1) == 0 and step > 8:
            i = i[np.bincount(group, root == rows)[group[i]] > 1]
    child = np.flatnonzero(root != rows)
    return prints[child], prints[root[child]]


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` bits apart.

    The links of one anchor form a forest, so a large group of near copies gives
    about as many links as it has members, not one for each pair.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors cover distances of 0 to 3 bits")
    value = F.col("fingerprint")
    low, high = value.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(value, 32)
    anchors = F.concat(_anchors(low), _anchors(high.bitwiseOR(F.lit(1 << 32))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(anchor: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in _linked(anchor, prints, max_bits)], ["a", "b"])

        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            anchor, prints = (batch.column(k).to_numpy() for k in (0, 1))
            if not len(anchor):
                continue
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut or parts and parts[-1][0][-1] != anchor[-1]:
                parts.append((anchor[:cut], prints[:cut]))
                yield out(*map(np.concatenate, zip(*parts)))
                parts = []
            parts.append((anchor[cut:], prints[cut:]))
        if parts:
            yield out(*map(np.concatenate, zip(*parts)))

    placed = prints.select(F.explode(anchors).alias("anchor"), value)
    return placed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "a long, b long").distinct()


def _grouped(docs: DataFrame, width: int, max_bits: int) -> DataFrame:
    """The fingerprints with their group: ``root``, one of its fingerprints, and ``component_id``."""
    found = stored(fingerprints(docs, width), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    joined = connected_components(links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(joined, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return found.join(rooted.join(lowest, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are chained by steps of at most ``max_bits`` bits.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id of
    the group. Every row of ``docs`` gives one row. Texts without words share the
    fingerprint 0. Rows without a doc_id keep their fingerprint and never name a
    group that has another id. Other columns of ``docs`` are not used.
    """
    return _grouped(docs, width, max_bits).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest doc_id.

    This also holds for rows that repeat a doc_id: different texts under one id are
    judged apart, and of equal rows one stays. A row without a doc_id stays only
    where its group has no id at all.
    """
    groups = stored(_grouped(docs, width, max_bits).select("doc_id", "text_hash", "root", "component_id"), "duplicate-groups")
    is_first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    contested = groups.where(is_first).groupBy("root").count().where("count > 1").select("root")
    # Few groups have several rows with the smallest id; only these are numbered.
    tied = stored(groups.where(is_first).join(contested, "root").select("doc_id", "text_hash", "root").distinct(), "tied-rows")
    gone = groups.where(~is_first).select("doc_id", "text_hash").distinct().unionByName(tied.drop("root"))

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    number = F.row_number().over(Window.partitionBy("root").orderBy("hash"))
    one_each = rows.join(tied, same).withColumn("number", number).where("number = 1")
    return rows.join(gone, same, "left_anti").select("row.*").unionByName(one_each.select("row.*"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of each row of ``documents``, with its fingerprint in hexadecimal."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(tables, "documents")))
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", text.alias("fingerprint"), "component_id")
