"""The derived inputs most jobs start from: catalog, current ratings, tag rows.

They are computed from a folder of raw tables, or read as they are from the
stored tables of a ``Warehouse``, which saves the deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.catalog import normalize_movies
from marquee.operators.ratings import current_ratings, rated_keys, valid_ratings
from marquee.operators import tags as tag_ops
from marquee.schemas import RATINGS_KEY
from marquee.sources.tables import read_raw
from marquee.sources.warehouse import Warehouse

Source = str | Warehouse


def movies(spark: SparkSession, root: Source) -> DataFrame:
    """The normalized catalog (movieid, title, genres, year)."""
    if isinstance(root, Warehouse):
        return root.movies_df(spark)
    return normalize_movies(read_raw(spark, root, "movies_raw"))


def ratings(spark: SparkSession, root: Source, by: str = "user") -> DataFrame:
    """The current ratings (userid, movieid, rating, time); ``by`` picks the stored copy to read."""
    if isinstance(root, Warehouse):
        return root.ratings_df(spark, by)
    return current_ratings(read_raw(spark, root, "rating_log"))


def rated(spark: SparkSession, root: Source) -> DataFrame:
    """The (userid, movieid) keys holding a current rating."""
    if isinstance(root, Warehouse):
        return root.ratings_df(spark).select(*RATINGS_KEY)
    return rated_keys(read_raw(spark, root, "rating_log"))


def tags(spark: SparkSession, root: Source, by: str = "user") -> DataFrame:
    """The tag rows (userid, movieid, tag, time); ``by`` picks the stored copy to read."""
    if isinstance(root, Warehouse):
        return root.tags_df(spark, by)
    return tag_ops.tag_rows(read_raw(spark, root, "tag_log"))


def tag_occurrences(spark: SparkSession, root: Source) -> DataFrame:
    """Valid tag rows with exact repeats kept: enough to ask whether something was tagged."""
    if isinstance(root, Warehouse):
        return root.tags_df(spark)
    return tag_ops.tag_occurrences(read_raw(spark, root, "tag_log"))


def raters(spark: SparkSession, root: Source) -> DataFrame:
    """User ids of valid rating rows: enough to ask whether a user holds a current rating."""
    if isinstance(root, Warehouse):
        return root.ratings_df(spark).select("userid")
    return valid_ratings(read_raw(spark, root, "rating_log")).select("userid")
