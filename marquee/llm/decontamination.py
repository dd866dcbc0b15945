"""Benchmark passages in training documents, found by winnowing.

Of each ten consecutive words, both sides keep the word 5-gram with the smallest
hash. Two texts that share ten words therefore keep a common 5-gram, so a join on
the kept ones finds every document that may share a passage. Only the ten-word
windows of these documents are then compared with those of the benchmark. Only
built-in expressions run, so the work stays in the JVM.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from marquee.llm.tables import broadcast_if_small, row_key, stored
from marquee.session import table_path

WINDOW_WORDS = 10
GRAM_WORDS = 5
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """Words of ASCII letters, digits and other characters, with A-Z lower-cased."""
    ascii_only = F.length(text) == F.octet_length(text)
    plain = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.coalesce(F.regexp_extract_all(plain, F.lit(_WORD), F.lit(0)), F.array().cast("array<string>"))


def _upto(last: Column) -> Column:
    """0, 1, ..., last; nothing if last is negative."""
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _grams(size: int) -> Column:
    """A hash of each ``size`` consecutive words of the column ``words``."""
    return F.transform(_upto(F.size("words") - size), lambda i: F.xxhash64(F.lit(size), *(F.col("words")[i + k] for k in range(size))))


def _winnowed() -> Column:
    """The smallest hash of each window over the column ``grams``."""
    width = WINDOW_WORDS - GRAM_WORDS + 1
    return F.transform(_upto(F.size("grams") - width), lambda i: F.least(*(F.col("grams")[i + k] for k in range(width))))


def _marked(rows: DataFrame, short: list[int]) -> DataFrame:
    """Add ``marks``: the winnowed 5-grams of each row, and all its grams of the sizes in ``short``."""
    return rows.withColumn("grams", _grams(GRAM_WORDS)).withColumn("marks", F.array_distinct(F.concat(_winnowed(), *map(_grams, short)))).drop("grams")


def _windows(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """One row per window of the column ``words`` for each size: its ``place``, ``size`` and ``text``."""

    def windows(size: int) -> Column:
        return F.transform(
            _upto(F.size("words") - size),
            lambda i: F.struct(i.alias("place"), F.lit(size).alias("size"), F.array_join(F.slice("words", i + 1, size), " ").alias("text")),
        )

    return rows.withColumn("window", F.explode(F.concat(*map(windows, sizes)))).select(*(c for c in rows.columns if c != "words"), "window.*")


def _passages(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the texts share with the items, found by the rows' own texts, whatever their ids.

    Returns the rows (key, doc_id, n_words), the windows they share with an item (key,
    place, size, text), and the items of each window (text, item_id).
    """
    tests = stored(items.select("item_id", _words("text").alias("words")).where("item_id is not null and size(words) > 0").distinct(), "benchmark")
    sizes = [r.n for r in tests.select(F.least(F.size("words"), F.lit(WINDOW_WORDS)).alias("n")).distinct().orderBy("n").collect()]
    short = [size for size in sizes if size < WINDOW_WORDS]
    whole = [_windows(tests.where(F.size("words") == size), [size]) for size in short]
    long = _windows(tests.where(F.size("words") >= WINDOW_WORDS), [WINDOW_WORDS])
    wanted = stored(reduce(DataFrame.union, whole, long).select("text", "item_id").distinct(), "benchmark-windows")
    marks = [_marked(tests.where(F.size("words") == size), [size]) for size in short] + [_marked(tests.where(F.size("words") >= WINDOW_WORDS), [])]
    marks = stored(reduce(DataFrame.union, marks).select(F.explode("marks").alias("mark")).distinct(), "benchmark-marks")

    words = docs.select(row_key().alias("key"), "doc_id", _words("text").alias("words"))
    texts = stored(_marked(words, short).select("key", "doc_id", F.size("words").cast("long").alias("n_words"), "marks"), "text-marks")
    near = texts.select("key", F.explode("marks").alias("mark")).join(broadcast_if_small(marks), "mark", "left_semi").select("key").distinct()
    near = broadcast_if_small(stored(near, "texts-to-compare"))
    compared = words.join(near, "key", "left_semi").select("key", "words").distinct() if sizes else words.select("key", "words").limit(0)
    found = _windows(compared, sizes or [WINDOW_WORDS]).join(broadcast_if_small(wanted.select("text").distinct()), "text", "left_semi")
    return texts.drop("marks"), stored(found.select("key", "place", "size", "text"), "passages"), wanted


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit, n_items and the sorted item ids as ``items``.

    A window is ten consecutive words of an item, or all words of a shorter one; n_hit
    counts the row's words inside any. Each row is judged by its own text, also where
    doc_id is missing or repeats. Null and empty texts have no words. Items without an
    id or words are ignored, and those that repeat an id are one.
    """
    rows, found, wanted = _passages(docs, items)
    end = F.col("place") + F.col("size")
    so_far = F.max(end).over(Window.partitionBy("key").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), end - F.greatest("place", F.coalesce(so_far, F.lit(0))))
    hits = found.withColumn("fresh", fresh).groupBy("key").agg(F.sum("fresh").alias("n_hit"))
    tests = found.select("key", "text").distinct().join(broadcast_if_small(wanted), "text").groupBy("key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return rows.join(hits.join(tests, "key"), "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the documents that hold no window of a benchmark item.

    Each row is judged by its own text, also where doc_id is missing or repeats.
    """
    _, found, _ = _passages(docs, items)
    keys = stored(found.select(F.col("key").alias("_contaminated")).distinct(), "contaminated")
    return docs.join(broadcast_if_small(keys), row_key() == F.col("_contaminated"), "left_anti")


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each row of ``documents`` stands in ``benchmark``, and in which items."""
    docs, items = (spark.read.parquet(table_path(tables, name)) for name in ("documents", "benchmark"))
    return contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )
