"""Titles that one typing error separates.

Two such titles become equal when one character is taken out of one or both of them.
So each title is filed under all texts it can become that way, and only titles that
share such a text are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(title: Column) -> Column:
    """Hashes of the title and of all texts that lack one of its characters."""
    places = F.when(F.length(title) > 0, F.sequence(F.lit(1), F.length(title))).otherwise(F.array().cast("array<int>"))
    without = F.transform(places, lambda i: F.xxhash64(F.concat(F.substr(title, F.lit(1), i - 1), F.substr(title, i + 1))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(title)), without))


def _swapped(a: Column, b: Column) -> Column:
    """Whether swapping two neighbouring characters of ``a`` gives ``b``."""
    def swap(i: Column) -> Column:
        return F.concat(F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2))

    return F.when((F.length(a) == F.length(b)) & (F.length(a) > 1), F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: swap(i) == b)).otherwise(False)


def similar_titles(entries: DataFrame) -> DataFrame:
    """Pairs of different titles with one error between them, and how many entries have each.

    An error is a character inserted, removed or replaced, or two neighbouring ones
    swapped. Entries without a title are left out. A title of n characters is filed n + 1 times.
    """
    titles = entries.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    filed = titles.select("title", "n", F.explode(_shortened(F.col("title"))).alias("key"))
    pairs = filed.toDF("title_a", "n_a", "key").join(filed.toDF("title_b", "n_b", "key"), "key").where("title_a < title_b")
    near = F.coalesce(F.levenshtein("title_a", "title_b", 1) == 1, F.lit(False)) | _swapped(F.col("title_a"), F.col("title_b"))
    return pairs.drop("key").distinct().where(near).select("title_a", "title_b", "n_a", "n_b")
