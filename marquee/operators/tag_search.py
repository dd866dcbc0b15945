"""A stored word index over the tags of movies, and ranked searches in it.

A search reads the index only: the postings of its words, which lie together in
the file, and one row of totals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.tags import spelling_key
from marquee.sources.store import write_clustered

# A letter or digit, and what follows of letters, digits and combining marks.
WORD = r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*"
# How much repeated words and long tag lists count in a score.
_REPEATS, _LENGTH = 1.2, 0.75


@dataclass(frozen=True)
class TagIndex:
    """Where the tables of one index are."""

    postings: str
    movies: str
    totals: str

    @classmethod
    def under(cls, base: str) -> "TagIndex":
        base = base.rstrip("/")
        return cls(f"{base}/postings", f"{base}/movies", f"{base}/totals")


def _words(text: str) -> Column:
    """Words in lower case with composed accents."""
    return F.regexp_extract_all(spelling_key(text), F.lit(WORD), F.lit(0))


def build_tag_index(movies: DataFrame, tags: DataFrame, index: TagIndex) -> None:
    """Write the index of the catalog movies that have tag rows.

    Tags are split once per distinct text, and a movie's equal tags are counted
    before they meet their words.
    """
    spark = movies.sparkSession
    counted = tags.groupBy("movieid", "tag").agg(F.count(F.lit(1)).alias("n")).join(movies.select("movieid"), "movieid")
    words = tags.select("tag").distinct().select("tag", _words("tag").alias("words"))
    found = counted.join(words, "tag").select("movieid", "n", F.explode_outer("words").alias("word"))
    found.groupBy("movieid", "word").agg(F.sum("n").alias("n")).write.parquet(f"{index.postings}-unsorted")
    # A movie whose tags hold no word has one row without a word and the length 0.
    counts = spark.read.parquet(f"{index.postings}-unsorted")
    lengths = counts.groupBy("movieid").agg(F.coalesce(F.sum(F.when(F.col("word").isNotNull(), F.col("n"))), F.lit(0)).alias("length"))
    movies.select("movieid", "title").join(lengths, "movieid").write.parquet(index.movies)
    lengths = spark.read.parquet(index.movies)
    lengths.agg(F.count(F.lit(1)).alias("n_movies"), F.avg("length").alias("mean_length")).write.parquet(index.totals)
    postings = counts.where(F.col("word").isNotNull()).join(lengths.drop("title"), "movieid")
    write_clustered(postings.select("word", "movieid", "n", "length"), index.postings, ("word", "movieid"))


def search_tags(spark: SparkSession, index: TagIndex, words: str) -> DataFrame:
    """Movies whose tags hold at least one of ``words``, best match first: movieid, title, score.

    Rare words weigh more, and a word counts more where a movie has few words.
    """
    asked = spark.createDataFrame([(words,)], "text string").select(F.array_distinct(_words("text")).alias("words")).first().words
    found = spark.read.parquet(index.postings).where(F.col("word").isin(asked))
    holding = found.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    totals = spark.read.parquet(index.totals).first()
    weight = F.log1p((F.lit(totals.n_movies) - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    size = _REPEATS * (1 - _LENGTH + _LENGTH * F.col("length") / F.lit(totals.mean_length))
    part = weight * (_REPEATS + 1) * F.col("n") / (F.col("n") + size)
    # One row per searched word, and parts are summed by word, so equal matches get equal scores.
    parts = found.join(F.broadcast(holding), "word").groupBy("movieid").agg(F.array_sort(F.collect_list(F.struct("word", part.alias("part")))).alias("parts"))
    score = F.aggregate("parts", F.lit(0.0), lambda total, p: total + p["part"])
    titles = spark.read.parquet(index.movies).select("movieid", "title")
    return parts.join(titles, "movieid").select("movieid", "title", score.alias("score")).orderBy(F.desc("score"), "movieid")
