"""The movie catalog: normalization and catalog-only questions.

``normalize_movies`` turns raw catalog rows into the movies table: the title
is split into a name and a release year, and the genre text becomes a sorted
set. Every other function here takes that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numbers import half_up_hundredths, hundredths_label
from marquee.functions.text import genre_set, title_without_year, title_year, trim_control_blanks


def normalize_movies(movies_raw: DataFrame, keep_raw_title: bool = False, strict: bool = False) -> DataFrame:
    """movieid, title, genres, year from raw catalog rows; one row per input row.

    A title that does not end in '(digits)' keeps its whole trimmed text and
    gets a NULL year, so 'X ()' and 'X (2007-)' survive for later correction. With ``strict`` the job fails
    on such a title instead.
    """
    trimmed = trim_control_blanks(F.col("title"))
    year = title_year(trimmed)
    if strict:
        message = F.concat(F.lit("no release year in the title of movie "), F.col("movieid").cast("string"))
        year = F.coalesce(year, F.raise_error(message).cast("int"))
    cols = [
        F.col("movieid"),
        title_without_year(trimmed).alias("title"),
        genre_set(F.col("genres")).alias("genres"),
        year.alias("year"),
    ]
    if keep_raw_title:
        cols.append(F.col("title").alias("raw_title"))
    return movies_raw.select(*cols)


def movie_count(movies: DataFrame) -> DataFrame:
    return movies.agg(F.count(F.lit(1)).alias("n"))


def movies_in_year(movies: DataFrame, year: int = 2000) -> DataFrame:
    return movies.agg(F.count_if(F.col("year") == F.lit(year)).alias("n"))


def titles_containing(movies: DataFrame, text: str = "The") -> DataFrame:
    """Case-sensitive substring count over normalized titles."""
    return movies.agg(F.count_if(F.col("title").contains(F.lit(text))).alias("n"))


def movies_in_genre(movies: DataFrame, genre: str = "Drama") -> DataFrame:
    """Movies whose genre set holds ``genre`` exactly ('Docudrama' is not 'Drama')."""
    return movies.where(F.array_contains("genres", F.lit(genre)))


def in_period(lo: int, hi: int):
    return F.col("year").between(F.lit(lo), F.lit(hi))


def movies_in_period(movies: DataFrame, lo: int = 1980, hi: int = 1989) -> DataFrame:
    return movies.agg(F.count_if(in_period(lo, hi)).alias("n"))


def period_share(movies: DataFrame, lo: int = 1980, hi: int = 1989) -> DataFrame:
    """Fraction (0 to 1) of all catalog movies released in [lo, hi], in one pass."""
    counted = movies.agg(
        F.count_if(in_period(lo, hi)).alias("n_period"), F.count(F.lit(1)).alias("n_all")
    )
    return counted.select(
        "n_period", "n_all", F.try_divide(F.col("n_period").cast("double"), F.col("n_all")).alias("share")
    )


def year_shares(movies: DataFrame, lo: int = 1980, hi: int = 1989) -> DataFrame:
    """Each year of [lo, hi] with movies: its count and percentage of the period.

    The whole-frame window runs over at most hi - lo + 1 rows, one per year.
    """
    per_year = movies.where(in_period(lo, hi)).groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    with_total = per_year.withColumn("period_n", total)
    return with_total.select(
        "year",
        "n",
        (F.lit(100.0) * F.col("n") / F.col("period_n")).alias("pct"),
        hundredths_label(half_up_hundredths(F.col("n"), F.col("period_n"), scale=10000), "%").alias(
            "pct_label"
        ),
    ).orderBy("year")


def year_stats(movies: DataFrame) -> DataFrame:
    """Earliest, latest and mean release year in one aggregation; NULL years skipped."""
    return movies.agg(
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.avg(F.col("year").cast("double")).alias("avg_year"),
    )


def movie_id_by_title(movies: DataFrame, title: str) -> DataFrame:
    """The lowest movieid with exactly this normalized title; no row when none matches."""
    found = movies.where(F.col("title") == F.lit(title)).agg(F.min("movieid").alias("movieid"))
    return found.where(F.col("movieid").isNotNull())


def shared_titles(movies: DataFrame) -> DataFrame:
    """Normalized titles held by two or more movies, with their ids and distinct years.

    Titles are counted first, so id arrays are built only for the shared
    titles rather than for every title of the catalog.
    """
    titled = movies.where(F.col("title").isNotNull()).select("title", "movieid", "year")
    shared = titled.groupBy("title").count().where(F.col("count") >= 2).select("title")
    return titled.join(shared, "title", "left_semi").groupBy("title").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.array_sort(F.collect_list("movieid")).alias("movieids"),
        F.array_sort(F.collect_set("year")).alias("years"),
    )


def titles_without_year(movies_raw: DataFrame) -> DataFrame:
    """Catalog entries whose title carries no usable year, with the raw title."""
    movies = normalize_movies(movies_raw, keep_raw_title=True)
    return movies.where(F.col("year").isNull()).select("movieid", "raw_title", "title")
