"""Ranked lexical search for many search texts at once.

Search texts have words in common, and whole sets of words. These sets are mined
first: words that several texts share are joined two by two, again and again, which
gives a graph whose nodes are sums of two others. The score of a document for a text
is a sum over words, so for each block of documents every shared set is summed once
and each text then adds up the few sets it is made of.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marquee.llm.tables import stored
from marquee.llm.words import LETTERS, split_words
from marquee.session import table_path

RESULTS = 10
#: Search texts that share one graph, and one pass over the documents, about.
ITEMS_AT_ONCE = 1000
#: Partial scores that a task holds at a time, about.
_CELLS = 4_000_000
#: Result rows that a task gathers before it drops those that are beaten.
_POOL = 500_000
#: Groups in which the tasks' results are ranked before the last ranking.
_SHARES = 64

#: Words are runs of ASCII letters and digits and of other characters.
_WORD = LETTERS.copy()
_WORD[48:58] = True


def shared_sets(items: list[list[int]], terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Find what the items' term sets have in common.

    Returns pairs and, for each item, the nodes it is made of. Nodes below ``terms``
    are the terms themselves; node ``terms + i`` joins the two nodes of pair i. The
    work grows with the number of terms in all items.
    """
    holders: dict[int, int] = {}
    for place, item in enumerate(items):
        for term in item:
            holders[term] = holders.get(term, 0) | 1 << place
    # Terms of the same items become neighbours, the most common terms come first.
    order = {t: i for i, t in enumerate(sorted(holders, key=lambda t: (-holders[t].bit_count(), holders[t], t)))}
    rows = [sorted(set(item), key=order.__getitem__) for item in items]
    nodes: dict[tuple[int, int], int] = {}
    while True:
        seen = Counter(pair for row in rows for pair in zip(row, row[1:]))
        joined = False
        for place, row in enumerate(rows):
            out, i = [], 0
            while i < len(row):
                pair = tuple(row[i : i + 2])
                if seen[pair] > 1 and seen[pair] >= seen[tuple(row[i + 1 : i + 3])]:
                    out.append(nodes.setdefault(pair, terms + len(nodes)))
                    i, joined = i + 2, True
                else:
                    out.append(row[i])
                    i += 1
            rows[place] = out
        if not joined:
            return list(nodes), rows


def _item_terms(items: DataFrame) -> DataFrame:
    """(item_id, terms): hashes of each item's distinct words; rows that repeat an item_id are one item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1), _WORD):
                lists = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(words.hashes().view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[words.rows], lists], ["item_id", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    found = items.select("item_id", "text").mapInArrow(run, f"item_id {kind}, terms array<long>")
    return found.select("item_id", F.explode("terms").alias("term")).groupBy("item_id").agg(F.collect_set("term").alias("terms"))


def _postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts) of each row with words: its length, and which of the sorted ``terms`` it has how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1), _WORD):
                n, hashes = np.diff(words.first), words.hashes().view(np.int64)
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[place] == hashes
                cells, counts = np.unique(np.repeat(np.arange(len(n)), n)[known] * len(terms) + place[known], return_counts=True)
                ends = pa.array(np.searchsorted(cells, np.arange(len(n) + 1) * len(terms)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(values, pa.int64())) for values in (cells % len(terms), counts)]
                out = pa.RecordBatch.from_arrays([batch.column(0)[words.rows], pa.array(n, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])
                yield out.filter(pa.array(n > 0))

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, n long, terms array<long>, counts array<long>")


def _best(score: np.ndarray, item: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each item; ties go to the smaller document."""
    order = np.lexsort((doc, -score, item))
    item = item[order]
    return order[np.arange(len(order)) - np.searchsorted(item, item) < k]


def _search_together(docs: DataFrame, items: list[list[int]], k: int) -> DataFrame:
    """(item, doc_id, score): the best documents of each of some term lists, and of each task's rows at least."""
    terms = np.unique(np.concatenate([np.array(item, np.int64) for item in items]))
    postings = stored(_postings(docs, terms), "search-postings")
    totals = postings.agg(F.count("*").alias("docs"), F.sum("n").alias("words")).first()
    holding = np.zeros(len(terms), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]
    weights = np.array([floor(1000 * log((2 * totals.docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    pairs, sets = shared_sets([np.searchsorted(terms, item).tolist() for item in items], len(terms))
    nodes = np.concatenate([np.array(row) for row in sets])
    begins = np.cumsum([0, *map(len, sets[:-1])])
    width = max(1, _CELLS // (len(terms) + len(pairs) + len(nodes)))

    def scores(batch: pa.RecordBatch) -> np.ndarray:
        """Score of every item (rows) and document (columns)."""
        n, found = batch["n"].to_numpy(), batch["terms"]
        size = 100 - 90 + (90 * n * totals.docs) // totals.words
        doc = np.repeat(np.arange(len(n)), np.diff(found.offsets.to_numpy()))
        term, count = found.flatten().to_numpy(), batch["counts"].flatten().to_numpy()
        part = np.zeros((len(terms) + len(pairs), len(n)), np.int64)
        part[term, doc] = weights[term] * ((1_000_000_000 * count) // (1000 * count + 8 * size[doc]))
        for node, (one, other) in enumerate(pairs, len(terms)):
            np.add(part[one], part[other], out=part[node])
        return np.add.reduceat(part[nodes], begins, axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(items), np.int64)  # what a document must score to be listed
        pool = [np.zeros(0, np.int64)] * 3
        gathered: list[tuple[np.ndarray, ...]] = []

        def rank() -> None:
            nonlocal pool
            score, item, doc = (np.concatenate(columns) for columns in zip(pool, *gathered))
            kept = _best(score, item, doc, k)
            pool = [score[kept], item[kept], doc[kept]]
            gathered.clear()
            full = np.flatnonzero(np.bincount(pool[1], minlength=len(items)) == k)
            least[full] = pool[0][np.searchsorted(pool[1], full, "right") - 1]

        for batch in batches:
            for low in range(0, len(batch), width):
                part = batch.slice(low, width)
                part = pa.RecordBatch.from_arrays([pa.concat_arrays([c]) for c in part.columns], schema=part.schema)
                found = scores(part)
                item, place = np.nonzero(found >= least[:, None])
                gathered.append((found[item, place], item, part["doc_id"].to_numpy()[place]))
                if sum(len(rows[0]) for rows in gathered) > _POOL or low == 0:
                    rank()
        rank()
        yield pa.RecordBatch.from_arrays([pa.array(pool[1], pa.int64()), pa.array(pool[2]), pa.array(pool[0])], ["item", "doc_id", "score"])

    return postings.where("doc_id is not null").mapInArrow(run, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = RESULTS, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The ``k`` documents that score highest for the words of each item: item_id, rank (from 1), doc_id, score.

    Rare words weigh more, and a word counts more in a short document. Only scores
    above zero are listed, equal ones by doc_id. Case matters for letters beyond
    A-Z only. Rows that repeat an item_id are searched as one item, with the words
    of all; an item without words finds nothing. Each row of ``docs`` is ranked on
    its own, also where doc_id repeats. Rows without an id count in the statistics
    but are not listed, and rows without words count nowhere. Empty tables give an
    empty result.
    """
    wanted = stored(_item_terms(items), "search-items")
    groups = -(-wanted.count() // items_at_once)
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    found = [spark.createDataFrame([], f"item_id {kind}, doc_id long, score long")]
    for group in range(groups):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        if rows:
            names = spark.createDataFrame([(place, row.item_id) for place, row in enumerate(rows)], f"item long, item_id {kind}")
            near = _search_together(docs, [row.terms for row in rows], k).join(F.broadcast(names), "item")
            found.append(stored(near.select("item_id", "doc_id", "score"), "search-found"))
    best = [F.desc("score"), F.asc("doc_id")]
    share = F.pmod(F.xxhash64("doc_id"), F.lit(_SHARES))
    first = F.row_number().over(Window.partitionBy("item_id", share).orderBy(*best))
    ranked = reduce(DataFrame.union, found).withColumn("rank", first).where(F.col("rank") <= k)
    last = F.row_number().over(Window.partitionBy("item_id").orderBy(*best))
    return ranked.withColumn("rank", last).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The best matches in ``documents`` for each item of ``benchmark``."""
    return search(*(spark.read.parquet(table_path(tables, name)) for name in ("documents", "benchmark")))
