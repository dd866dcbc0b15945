"""Catalog jobs: load the movies table and answer catalog-only questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import catalog as cat
from marquee.plans import inputs
from marquee.plans.oracle_views import MOVIES_CTE, with_ctes
from marquee.schemas import MOVIES, MOVIES_KEY
from marquee.session import work_dir
from marquee.sources.store import upsert, write_version
from marquee.sources.tables import read_raw

_M = with_ctes(MOVIES_CTE)


def load_movie_catalog(spark: SparkSession, root: str, stored: str | None = None, out: str | None = None) -> DataFrame:
    """Normalize the raw catalog and store the movies table clustered by movieid.

    With ``stored`` (a previous version) the new rows replace stored rows by
    movieid and other stored movies stay; the result goes to a new folder
    ``out``, so a rerun gives the same table and never duplicates rows.
    """
    movies = cat.normalize_movies(read_raw(spark, root, "movies_raw"))
    if stored is not None:
        movies = upsert(spark.read.schema(MOVIES).parquet(stored), movies, MOVIES_KEY)
    return write_version(spark, movies, out or work_dir(spark, "movies"), MOVIES_KEY)


LOAD_MOVIE_CATALOG_SQL = _M + "SELECT movieid, title, genres, year FROM movies"


def movie_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of catalog movies."""
    return cat.movie_count(inputs.movies(spark, root))


MOVIE_COUNT_SQL = _M + "SELECT count(*) AS n FROM movies"


def movies_in_year(spark: SparkSession, root: str, year: int = 2000) -> DataFrame:
    """Number of catalog movies released in ``year``."""
    return cat.movies_in_year(inputs.movies(spark, root), year)


MOVIES_IN_YEAR_SQL = _M + "SELECT count(*) FILTER (WHERE year = 2000) AS n FROM movies"


def titles_containing(spark: SparkSession, root: str, text: str = "The") -> DataFrame:
    """Number of catalog movies whose title contains ``text``, case-sensitively."""
    return cat.titles_containing(inputs.movies(spark, root), text)


TITLES_CONTAINING_SQL = _M + "SELECT count(*) FILTER (WHERE contains(title, 'The')) AS n FROM movies"


def movies_in_genre(spark: SparkSession, root: str, genre: str = "Drama") -> DataFrame:
    """Catalog movies of one exact genre."""
    return cat.movies_in_genre(inputs.movies(spark, root), genre)


MOVIES_IN_GENRE_SQL = _M + "SELECT movieid, title, genres, year FROM movies WHERE list_contains(genres, 'Drama')"


def movies_in_period(spark: SparkSession, root: str, lo: int = 1980, hi: int = 1989) -> DataFrame:
    """Number of catalog movies released from ``lo`` to ``hi``."""
    return cat.movies_in_period(inputs.movies(spark, root), lo, hi)


MOVIES_IN_PERIOD_SQL = _M + "SELECT count(*) FILTER (WHERE year BETWEEN 1980 AND 1989) AS n FROM movies"


def movie_id_by_title(spark: SparkSession, root: str, title: str) -> DataFrame:
    """The lowest movieid with exactly this normalized title."""
    return cat.movie_id_by_title(inputs.movies(spark, root), title)


def period_share(spark: SparkSession, root: str, lo: int = 1980, hi: int = 1989) -> DataFrame:
    """Fraction of the catalog released from ``lo`` to ``hi``."""
    return cat.period_share(inputs.movies(spark, root), lo, hi)


PERIOD_SHARE_SQL = _M + """SELECT n_period, n_all, CASE WHEN n_all > 0 THEN n_period / n_all END AS share
FROM (SELECT count(*) FILTER (WHERE year BETWEEN 1980 AND 1989) AS n_period, count(*) AS n_all FROM movies) AS c"""


def year_shares(spark: SparkSession, root: str, lo: int = 1980, hi: int = 1989) -> DataFrame:
    """Per year of the period: movie count, percentage of the period, two-decimal label."""
    return cat.year_shares(inputs.movies(spark, root), lo, hi)


YEAR_SHARES_SQL = _M + """, per_year AS (
  SELECT year, count(*) AS n FROM movies WHERE year BETWEEN 1980 AND 1989 GROUP BY year
), total AS (SELECT sum(n) AS t FROM per_year)
SELECT year, n, 100.0 * n / t AS pct,
       printf('%d.%02d%%', ((20000 * n + t) // (2 * t)) // 100, ((20000 * n + t) // (2 * t)) % 100) AS pct_label
FROM per_year, total ORDER BY year"""


def year_stats(spark: SparkSession, root: str) -> DataFrame:
    """Earliest, latest and mean release year."""
    return cat.year_stats(inputs.movies(spark, root))


YEAR_STATS_SQL = _M + "SELECT min(year) AS min_year, max(year) AS max_year, avg(year) AS avg_year FROM movies"


def shared_titles(spark: SparkSession, root: str) -> DataFrame:
    """Normalized titles held by several movies, with their ids and years."""
    return cat.shared_titles(inputs.movies(spark, root))


SHARED_TITLES_SQL = _M + """SELECT title, count(*) AS n_movies, list_sort(list(movieid)) AS movieids,
       coalesce(list_sort(list(DISTINCT year) FILTER (WHERE year IS NOT NULL)), []::INTEGER[]) AS years
FROM movies WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2"""


def titles_without_year(spark: SparkSession, root: str) -> DataFrame:
    """Catalog entries whose title has no usable year, with the raw title."""
    return cat.titles_without_year(read_raw(spark, root, "movies_raw"))


TITLES_WITHOUT_YEAR_SQL = (
    _M + "SELECT m.movieid, r.title AS raw_title, m.title FROM movies m JOIN movies_raw r USING (movieid) "
    "WHERE m.year IS NULL"
)
